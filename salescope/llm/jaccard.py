"""Exact join of documents by the Jaccard similarity of their word shingles.

One minus the Jaccard similarity is a metric, so the join works by regions
around pivots.  The first pivots are single shingles: a text lies in the
regions of its rarest ones, as many as a linked text may lack, so linked texts
share a region.  Most texts have more shingles of their own than that and need
no region at all.  Regions that overlap form an area.  Within an area the
pivots are texts: a pivot is compared with all others, and the triangle
inequality rules out pairs whose distances to it differ by more than the
allowed distance.  An area is done when no pair of separate texts is left that
could still be linked.

Texts with equal shingles count as one text throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.areas import link_areas
from salescope.llm.blocks import BYTE_BASE, LOWER, WORD_BASE, deal, hash_parts, mix, range_hashes, text_blocks, window_starts, words
from salescope.llm.components import connected_components
from salescope.session import fresh_output_dir


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ordered by text and hash, and each text's first one."""
    starts, ends, first = words(data, offsets)
    hashes = range_hashes(LOWER[data], starts, ends, BYTE_BASE)
    at = window_starts(first, size)
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    begin, end = np.r_[at, first[short]], np.r_[at + size, first[short + 1]]
    shingles, text = range_hashes(hashes, begin, end, WORD_BASE), np.searchsorted(first, begin, "right") - 1
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])][: len(text)]
    return shingles[new], np.searchsorted(text[new], np.arange(len(offsets)))


_MESSAGE = "part long, block long, shingles binary, texts binary, ids binary, sets binary, first binary"
MESSAGE = pa.schema([("part", pa.int64()), ("block", pa.int64()), *((n, pa.binary()) for n in ("shingles", "texts", "ids", "sets", "first"))])


def _batch(rows: list[tuple], schema: pa.Schema = MESSAGE) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], schema=schema)


def _ask(size: int, parts: int):
    """For each block: the shingles of its distinct texts by part, and a layout row that stays with the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column(1)):
                block += 1
                shingles, first = shingle_sets(data, offsets, size)
                n = np.diff(first)
                sums = np.r_[np.uint64(0), np.cumsum(mix(shingles))]
                sets = mix(sums[first[1:]] - sums[first[:-1]] + n.astype(np.uint64)) >> np.uint64(1)
                sets[n == 0] = 0
                _, leader = np.unique(sets, return_index=True)
                lead = np.zeros(high - low, bool)
                lead[leader] = True
                text = np.repeat(np.arange(high - low), n)
                shingles, text = shingles[lead[text]], text[lead[text]]
                rows = [(part, block, s.tobytes(), t.astype("<u4").tobytes(), None, None, None) for part, s, t in deal(shingles, parts, shingles, text)]
                ids = batch.column(0).slice(low, high - low)
                rows.append((-1 - block % parts, block, None, None, np.packbits(ids.is_null().to_numpy(zero_copy_only=False)).tobytes() + ids.fill_null(0).to_numpy().astype("<i8").tobytes(), sets.tobytes(), n.astype("<i8").tobytes()))
                yield _batch(rows)

    return run


_SHARED = np.dtype([("shingle", "<u8"), ("holders", "<u4"), ("text", "<u4")])


def _answer(messages: pa.Table) -> pa.Table:
    """For one part of the shingles: those that several texts hold, with the number of holders."""
    if messages["part"][0].as_py() < 0:
        return messages
    held = [np.frombuffer(b, "<u8") for b in messages["shingles"].to_pylist()]
    everything = np.concatenate(held)
    order = np.argsort(everything)
    ranked = everything[order]
    new = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    n = np.diff(np.r_[new, len(ranked)])
    holders = np.empty(len(ranked), np.int64)
    holders[order] = np.repeat(n, n)
    rows, low = [], 0
    for block, mine, texts in zip(messages["block"].to_pylist(), held, messages["texts"].to_pylist()):
        count = holders[low : low + len(mine)]
        low += len(mine)
        some = count > 1
        if some.any():
            shared = np.zeros(some.sum(), _SHARED)
            shared["shingle"], shared["holders"], shared["text"] = mine[some], count[some], np.frombuffer(texts, "<u4")[some]
            rows.append((None, block, shared.tobytes(), None, None, None, None))
    return pa.Table.from_batches([_batch(rows)])


_TEXTS = "doc_id long, n_shingles long, set long, near binary, pivots array<long>"
TEXTS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set", pa.int64()), ("near", pa.binary()), ("pivots", pa.list_(pa.int64()))])


def _place(percent: int):
    """For one block: each text's size and set; for texts that may have links also their shared shingles, and the rarest as pivots."""

    def run(answers: pa.Table) -> pa.Table:
        layout = next(r for r in answers.to_pylist() if r["first"] is not None)
        n, sets = np.frombuffer(layout["first"], "<i8"), np.frombuffer(layout["sets"], np.int64)
        nulls = np.unpackbits(np.frombuffer(layout["ids"][: -8 * len(n)], np.uint8))[: len(n)].astype(bool)
        ids = pa.array(np.frombuffer(layout["ids"][-8 * len(n) :], "<i8"), mask=nulls)
        blobs = [b for b in answers["shingles"].to_pylist() if b is not None]
        shared = np.frombuffer(b"".join(blobs), _SHARED)
        shared = shared[np.lexsort((shared["shingle"], shared["holders"], shared["text"]))]
        first = np.searchsorted(shared["text"], np.arange(len(n) + 1))
        # A linked text holds at least this many of the text's shingles, so at most the others can be its own.
        least = -(-percent * n // 100)
        own = n - np.diff(first)
        near, pivots = [None] * len(n), [None] * len(n)
        for t in np.flatnonzero((np.diff(first) >= least) & (n > 0)).tolist():
            mine = shared["shingle"][first[t] : first[t + 1]]
            near[t] = np.sort(mine).tobytes()
            pivots[t] = mine[: n[t] - least[t] + 1 - own[t]].view(np.int64)
        return pa.table([ids, pa.array(n), pa.array(sets), pa.array(near, pa.binary()), pa.array(pivots, pa.list_(pa.int64()))], schema=TEXTS)

    return run


def similar_documents(docs: DataFrame, shingle_words: int = 4, percent: int = 85, text_column: str = "text", task_shingles: int = 1_000_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two texts are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``percent`` / 100; a shorter text is
    one shingle.  ``component_id`` is the smallest ``doc_id`` that links lead
    to.  A text without words, or null, is linked with nothing.  Words are
    separated by ASCII white space and compared without regard to the case of
    A-Z.  Rows with one id are separate rows of the result.  ``docs`` has to
    give the same rows when read again, as a stored table does.  A group of
    similar texts with more than ``task_shingles`` shingles is divided among
    tasks.
    """
    spark = docs.sparkSession
    parts = hash_parts(spark)

    def stored(frame: DataFrame) -> DataFrame:
        folder = fresh_output_dir(spark, "similar-documents")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    answers = rows.mapInArrow(_ask(shingle_words, parts), _MESSAGE).groupBy("part").applyInArrow(_answer, _MESSAGE)
    texts = stored(answers.groupBy("block").applyInArrow(_place(percent), _TEXTS))
    near = texts.filter("pivots IS NOT NULL")
    regions = near.groupBy("set").agg(F.first("pivots").alias("pivots")).select("set", F.explode("pivots").alias("pivot"))
    # Each region's smallest set stands for it.
    hubs = regions.groupBy("pivot").agg(F.min("set").alias("hub"))
    links = regions.join(hubs, "pivot").filter("set <> hub").select("set", "hub")
    areas = connected_components(links).toDF("set", "area")
    near = near.groupBy("set").agg(F.first("n_shingles").alias("n_shingles"), F.first("near").alias("near"))
    groups = link_areas(near, areas, percent, task_shingles, parts, stored)
    first = texts.filter("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("first")).join(groups, "set", "left")
    group = F.coalesce("group", "set")
    first = stored(first.select("set", group.alias("group"), "first"))
    smallest = first.groupBy("group").agg(F.min("first").alias("component_id"))
    found = first.join(smallest, "group").select("set", "component_id")
    return texts.select("doc_id", "n_shingles", "set").join(found, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
