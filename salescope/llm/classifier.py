"""Quality classifier: logistic regression on hashed word n-grams, trained online.

Words, runs of signs and pairs of neighbours are hashed into a fixed number of
features.  Follow-the-regularised-leader updates learn one weight for each,
text by text.  A score is the sparse dot product of a text's features with the
weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.blocks import BYTE_BASE, LOWER, SPACE, mix, range_hashes, text_blocks, with_text_columns

BITS = 18
#: The last two features: every text has the first once, and the second for each pair of words it has had before.
INTERCEPT, AGAIN = 1 << BITS, (1 << BITS) + 1
FEATURES = AGAIN + 1
#: Learning rate, its early damping, and the absolute and squared penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 1e-4
EPOCHS, ROUNDS, SHARD = 2, 3, 2500
#: White space 0, letters and digits 1, signs 2.
_KIND = np.array([0 if SPACE[b] else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def sparse_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, their values, and each text's first entry.  A text's n-gram values have length 1 as a vector."""
    n = len(offsets) - 1
    kind = _KIND[data]
    edge = np.ones(len(data), bool)
    edge[1:] = kind[1:] != kind[:-1]
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge)
    ends = np.r_[starts[1:], len(data)][: len(starts)]
    filled = kind[starts] > 0
    starts, ends = starts[filled], ends[filled]
    one = range_hashes(LOWER[data], starts, ends, BYTE_BASE)
    text = np.searchsorted(offsets, starts, "right") - 1
    inside = text[1:] == text[:-1]
    two = mix(one[:-1] * np.uint64(3) + one[1:])[inside]
    down = np.uint64(64 - BITS)
    keys = np.sort(np.concatenate([text << 20 | (one >> down).astype(np.int64), text[:-1][inside] << 20 | 1 << 19 | (two >> down).astype(np.int64)]))
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    counts = np.diff(np.r_[new, len(keys)]).astype(np.float64)
    keys = keys[new]
    text, pair = keys >> 20, keys >> 19 & 1 == 1
    length = np.sqrt(np.bincount(text, counts**2, n))
    total = np.bincount(text, counts, n)
    again = np.bincount(text[pair], counts[pair] - 1, n) / np.maximum(total, 1)
    extra = np.arange(n)
    owner = np.concatenate([text, extra, extra])
    order = np.argsort(owner, kind="stable")
    codes = np.concatenate([keys & (1 << BITS) - 1, np.full(n, INTERCEPT), np.full(n, AGAIN)])
    values = np.concatenate([counts / length[text], np.ones(n), again])
    return codes[order], values[order], np.searchsorted(owner[order], np.arange(n + 1))


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _chance(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def learn(rows: list[tuple[float, np.ndarray, np.ndarray]], z: np.ndarray, n: np.ndarray) -> None:
    """One update for each text (label, distinct feature numbers, values), in place: ``z`` sums adjusted gradients, ``n`` their squares."""
    for label, codes, values in rows:
        seen, weight = n[codes], _weights(z[codes], n[codes])
        slope = (_chance(weight @ values) - label) * values
        grown = seen + slope**2
        z[codes] += slope - (np.sqrt(grown) - np.sqrt(seen)) / ALPHA * weight
        n[codes] = grown


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in text_blocks(batch.column(2)):
            codes, values, first = sparse_features(data, offsets)
            # The same feature can stand for a word and for a pair of words.
            rows = [np.unique(codes[a:b], return_inverse=True) + (values[a:b],) for a, b in zip(first, first[1:])]
            blobs = [pa.array([c.tobytes() for c in column], pa.binary()) for column in zip(*((c, np.bincount(at, v)) for c, at, v in rows))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), batch.column(1).slice(low, high - low), *blobs], names=["spread", "label", "codes", "values"])


def _train(state: np.ndarray):
    """What a shard adds to the state of every feature that it meets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(label, np.frombuffer(codes, np.int64), np.frombuffer(values)) for b in batches for _, label, codes, values in zip(*(c.to_pylist() for c in b.columns))]
        if rows:
            z, n = state.copy()
            for _ in range(EPOCHS):
                learn(rows, z, n)
            met = np.flatnonzero(n != state[1])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (met, z[met] - state[0, met], n[met] - state[1, met])], names=["feature", "z", "n"])

    return run


def train_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> np.ndarray:
    """Feature weights fitted on about ``max_labelled`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1), chosen by the hash of their id.

    ``docs`` has ``doc_id`` and ``text``.  Rows with nulls are left out; an id
    labelled twice counts as good if any label says so.  Shards of some 2,500
    texts learn side by side from common weights, and what they add to a feature
    is averaged over those that met it, three times over.  Without labelled texts all weights are 0.
    """
    labels = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    count = labels.count()
    spread = F.xxhash64("doc_id")
    chosen = labels.filter(F.pmod(spread, F.lit(1 << 20)) < min(1.0, max_labelled / max(count, 1)) * (1 << 20))
    # The chosen labels are bounded by max_labelled, so they can travel to the texts.
    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select(spread.alias("spread"), "label", "text")
    shards = -(-min(count, max_labelled) // SHARD) or 1
    rows = texts.mapInArrow(_featured, "spread long, label double, codes binary, values binary")
    rows = rows.repartition(shards, "spread").sortWithinPartitions("spread", "codes").persist()
    state = np.zeros((2, FEATURES))
    try:
        for _ in range(ROUNDS):
            learned = rows.mapInArrow(_train(state), "feature long, z double, n double").groupBy("feature").agg(F.avg("z"), F.avg("n")).toArrow()
            met, *change = (c.to_numpy() for c in learned.columns)
            state[:, met] += change
    finally:
        rows.unpersist()
    return _weights(*state)


def score_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """``docs`` plus ``quality_score`` from 0 to 1.  A null text is scored as an empty one, which has no feature but the intercept."""

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        codes, values, first = sparse_features(data, offsets)
        return [pa.array(_chance(np.add.reduceat(weights[codes] * values, first[:-1])))]

    return with_text_columns(docs, text_column, compute, "quality_score double")
