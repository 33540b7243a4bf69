"""Text probability under a class-based bigram model in which every word has a class.

The commonest words and the endings of all other words are clustered first:
exchange clustering moves them between classes while the likelihood of the
corpus grows.  Then each other word goes to the class that makes its own
neighbours likeliest.  A token's probability is that of its class after the
previous class, times that of the word within its class.

Counts come from every training text.  The units clustered first are few, so
their pair counts fit in a matrix.  All other words are counted and given a
class in parts dealt out by hash, which answer each block of texts for its
words; the vocabulary is nowhere held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.blocks import BYTE_BASE, LOWER, hash_parts, range_hashes, text_blocks, words
from salescope.session import fresh_output_dir

HEAD, ENDINGS, CLASSES = 767, 256, 32
#: Unit of a text's end, which is also what stands before its first word.
END = HEAD + ENDINGS
UNITS = END + 1
SMOOTHING = 0.5


def _hashed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each lower-cased word, the ending it belongs to, and each text's first word."""
    starts, ends, first = words(data, offsets)
    data = LOWER[data]
    tail = data[ends - 1].astype(np.uint32) * np.uint32(0x9E3779B1)
    for back, factor in ((2, 0x85EBCA77), (3, 0xC2B2AE3D)):
        tail = (tail ^ np.where(ends - back >= starts, data[np.maximum(ends - back, 0)], 0).astype(np.uint32)) * np.uint32(factor)
    return range_hashes(data, starts, ends, BYTE_BASE), HEAD + (tail >> np.uint32(24)).astype(np.int64), first


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word stands in a block."""
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column(0)):
            hashes, n = np.unique(_hashed(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["word", "n"])


def common_words(texts: DataFrame) -> np.ndarray:
    """Hashes of up to ``HEAD`` words, commonest first."""
    counts = texts.select("text").mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return np.array([r.word for r in counts.orderBy(F.desc("n"), "word").limit(HEAD).collect()], np.int64).view(np.uint64)


def _units(hashes: np.ndarray, endings: np.ndarray, head: np.ndarray) -> np.ndarray:
    if not len(head):
        return endings
    order = np.argsort(head)
    at = np.minimum(np.searchsorted(head[order], hashes), len(head) - 1)
    return np.where(head[order][at] == hashes, order[at], endings)


def _sequence(units: np.ndarray, first: np.ndarray, end: int = END) -> np.ndarray:
    """Units of a block as one sequence in which ``end`` stands before, between and after its texts."""
    return np.r_[end, np.insert(units, first[1:], end)]


def _pairs(head: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                hashes, endings, first = _hashed(data, offsets)
                line = _sequence(_units(hashes, endings, head), first)
                total += np.bincount(line[:-1] * UNITS + line[1:], minlength=len(total))
        rows = total.reshape(UNITS, UNITS)
        some = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([r.tobytes() for r in rows[some]], pa.binary())], names=["unit", "counts"])

    return run


def _add(rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b.as_py(), np.int64) for b in rows["counts"])
    return pa.table({"unit": rows["unit"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def pair_counts(texts: DataFrame, head: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one; a matrix of fixed size."""
    rows = texts.select("text").mapInArrow(_pairs(head), "unit long, counts binary").groupBy("unit").applyInArrow(_add, "unit long, counts binary")
    out = np.zeros((UNITS, UNITS))
    for unit, counts in rows.toLocalIterator():
        out[unit] = np.frombuffer(counts, np.int64)
    return out


def _weigh(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 6) -> np.ndarray:
    """Class of each unit: units move, commonest first, to the class that makes the pairs likeliest, until none moves.

    The end of texts keeps a class of its own, the last.
    """
    units, size = np.argsort(-pairs.sum(axis=0), kind="stable"), len(pairs)
    units = units[(units != size - 1) & (pairs.sum(axis=0)[units] > 0)]
    of = np.zeros(size, int)
    of[units] = np.arange(len(units)) % (classes - 1)
    of[size - 1] = classes - 1
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member
    between = member.T @ after
    lanes = np.arange(classes - 1)
    for _ in range(rounds):
        moved = 0
        for u in units:
            own, itself = of[u], pairs[u, u]
            out, into = after[u].copy(), before[u].copy()
            out[own] -= itself
            into[own] -= itself
            rest = between.copy()
            rest[own] -= out
            rest[:, own] -= into
            rest[own, own] -= itself
            tried = np.repeat(rest[None], classes - 1, axis=0)
            tried[lanes, lanes] += out
            tried[lanes, :, lanes] += into
            tried[lanes, lanes, lanes] += itself
            gain = _weigh(tried).sum((1, 2)) - _weigh(tried.sum(1)).sum(1) - _weigh(tried.sum(2)).sum(1)
            new = int(np.argmax(gain))
            if gain[new] <= gain[own] + 1e-6:
                continue
            moved += 1
            of[u], between = new, tried[new]
            after[:, own] -= pairs[:, u]
            after[:, new] += pairs[:, u]
            before[:, own] -= pairs[u]
            before[:, new] += pairs[u]
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """Classes and counts of the units, and how often each class follows each other one."""

    head: np.ndarray
    of: np.ndarray
    count: np.ndarray
    between: np.ndarray

    def likeliest(self, near: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Class of words that stand ``count`` times, by how often each class comes before (first half of ``near``) and after them."""
        between = self.between + SMOOTHING
        size = np.log(between.sum(axis=0))
        step = np.log(between / between.sum(axis=1, keepdims=True))
        gain = near[:, :CLASSES] @ step + near[:, CLASSES:] @ step.T - count[:, None] * size
        return np.argmax(gain[:, : CLASSES - 1], axis=1)


def train_class_model(texts: DataFrame) -> ClassModel:
    """Cluster the commonest words and the endings of all others."""
    head = common_words(texts)
    pairs = pair_counts(texts, head)
    of = exchange_classes(pairs)
    member = np.eye(CLASSES)[of]
    return ClassModel(head, of, pairs.sum(axis=0), member.T @ pairs @ member)


_MESSAGE = "part long, block long, words binary, cells binary, counts binary, layout binary, texts binary"
_KINDS = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
MESSAGE = pa.schema(list(zip((f.split(" ")[0] for f in _MESSAGE.split(", ")), _KINDS)))
_WORD = np.dtype([("hash", "<u8"), ("trained", "<u4"), ("cells", "u1"), ("class", "u1")])
_TEXT = np.dtype([("id", "<i8"), ("null_id", "?"), ("trained", "?"), ("tokens", "<i8"), ("known", "<i8"), ("logs", "<f8")])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(MESSAGE.types)], schema=MESSAGE)


def _ask(model: ClassModel, parts: int):
    """For each block: its rarer words by part, with the classes of their neighbours, and a layout of its texts.

    The layout numbers head words by unit and rarer words, from HEAD on, in the order of parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column(2)):
                block += 1
                n = high - low
                ids = batch.column(0).slice(low, n)
                hashes, endings, first = _hashed(data, offsets)
                units = _units(hashes, endings, model.head)
                texts = np.zeros(n, _TEXT)
                texts["id"], texts["null_id"] = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
                texts["trained"] = batch.column(1).slice(low, n).to_numpy(zero_copy_only=False)
                texts["tokens"] = np.diff(first) + 1
                rare = np.flatnonzero(units >= HEAD)
                word, which = np.unique(hashes[rare], return_inverse=True)
                order = np.argsort(word % np.uint64(parts), kind="stable")
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                which = rank[which]
                found = np.zeros(len(word), _WORD)
                found["hash"] = word[order]
                found["class"][which] = model.of[endings[rare]]
                text = np.repeat(np.arange(n), np.diff(first))[rare]
                learned = texts["trained"][text]
                found["trained"] = np.bincount(which[learned], minlength=len(word))
                classes = model.of[_sequence(units, first)]
                at, row = (rare + text + 1)[learned], which[learned] * 2 * CLASSES
                cells, times = np.unique(np.r_[row + classes[at - 1], row + CLASSES + classes[at + 1]], return_counts=True)
                found["cells"] = np.bincount(cells // (2 * CLASSES), minlength=len(word))
                units[rare] = HEAD + which
                rows = [(-1 - block % parts, block, None, None, None, units.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), texts.tobytes())]
                part = (found["hash"] % np.uint64(parts)).astype(np.int64)
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
                cell = np.r_[0, np.cumsum(found["cells"], dtype=np.int64)]
                cells, times = (cells % (2 * CLASSES)).astype("u1"), times.astype("<u4")
                for a, b in zip(cuts, [*cuts[1:], len(part)]):
                    rows.append((int(part[a]), block, found[a:b].tobytes(), cells[cell[a] : cell[b]].tobytes(), times[cell[a] : cell[b]].tobytes(), None, None))
                yield _batch(rows)

    return run


def _answer(model: ClassModel):
    """For one part of the words: count and class of each, sent to every block that holds it, and how many words each class got."""

    def run(messages: pa.Table) -> pa.Table:
        part = messages["part"][0].as_py()
        if part < 0:
            return messages
        held = [np.frombuffer(b, _WORD) for b in messages["words"].to_pylist()]
        everything = np.concatenate(held)
        word, at = np.unique(everything["hash"], return_inverse=True)
        count = np.bincount(at, everything["trained"], minlength=len(word))
        cells = np.repeat(at, everything["cells"]) * 2 * CLASSES + np.frombuffer(b"".join(messages["cells"].to_pylist()), "u1")
        near = np.bincount(cells, np.frombuffer(b"".join(messages["counts"].to_pylist()), "<u4"), minlength=len(word) * 2 * CLASSES)
        # A word that no training text holds keeps the class of its ending.
        of = np.zeros(len(word), np.int64)
        of[at] = everything["class"]
        of = np.where(count > 0, model.likeliest(near.reshape(-1, 2 * CLASSES), count), of)
        rows = [(part, -1 - part, None, None, np.bincount(of[count > 0], minlength=CLASSES).astype("<i8").tobytes(), None, None)]
        low = 0
        for block, mine in zip(messages["block"].to_pylist(), held):
            some = at[low : low + len(mine)]
            low += len(mine)
            rows.append((part, block, None, of[some].astype("u1").tobytes(), count[some].astype("<i8").tobytes(), None, None))
        return pa.Table.from_batches([_batch(rows)])

    return run


_PLACED = "block long, texts binary, line binary, counts array<long>"


def _place(model: ClassModel):
    """For one block: the classes of its tokens in a line, and how often each follows each other one in training texts."""

    def run(answers: pa.Table) -> pa.Table:
        block = answers["block"][0].as_py()
        if block < 0:
            texts = line = None
            counts = np.frombuffer(answers["counts"][0].as_py(), "<i8")
        else:
            rows = sorted(answers.to_pylist(), key=lambda r: r["part"])
            layout, rows = rows[0], rows[1:]
            texts = np.frombuffer(layout["texts"], _TEXT).copy()
            count = np.r_[model.count[:HEAD], np.frombuffer(b"".join(r["counts"] for r in rows), "<i8")]
            of = np.r_[model.of[:HEAD], np.frombuffer(b"".join(r["cells"] for r in rows), "u1")]
            tokens = np.ascontiguousarray(np.frombuffer(layout["layout"], np.uint8).reshape(4, -1).T).view("<u4").ravel()
            text = np.repeat(np.arange(len(texts)), texts["tokens"] - 1)
            texts["known"] = np.bincount(text, count[tokens] > 0, minlength=len(texts)) + (model.count[END] > 0)
            texts["logs"] = np.bincount(text, np.log10(count[tokens] + 1), minlength=len(texts))
            line = _sequence(of[tokens], np.r_[0, np.cumsum(texts["tokens"] - 1)], CLASSES - 1)
            learned = np.repeat(texts["trained"], texts["tokens"])
            counts = np.bincount((line[:-1] * CLASSES + line[1:])[learned], minlength=CLASSES * CLASSES)
            texts, line = texts.tobytes(), line.astype("u1").tobytes()
        return pa.table({"block": [block], "texts": pa.array([texts], pa.binary()), "line": pa.array([line], pa.binary()), "counts": pa.array([counts.tolist()], pa.list_(pa.int64()))})

    return run


def class_steps(between: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """Log10 of what to multiply a word's count plus one with, by the class before it and its own.

    Each class keeps the share of one count for words it has not seen.  The
    last class is the end of texts alone, so its entries are probabilities.
    """
    after = between + SMOOTHING
    inside = between.sum(axis=0) + distinct + 1
    inside[-1] = 1
    return np.log10(after / after.sum(axis=1, keepdims=True)) - np.log10(inside)


_SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _finish(step: np.ndarray, total: float, distinct: float, ends: float):
    """Scores of each block's texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, line in zip(batch.column(0), batch.column(1)):
                texts, line = np.frombuffer(texts.as_py(), _TEXT), np.frombuffer(line.as_py(), "u1")
                owner = np.repeat(np.arange(len(texts)), texts["tokens"])
                score = texts["logs"] + np.bincount(owner, step[line[:-1], line[1:]], minlength=len(texts))
                base = texts["logs"] + np.log10(ends + 1) - texts["tokens"] * np.log10(total + distinct + 1)
                ids = pa.array(texts["id"], mask=texts["null_id"])
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "n_tokens": texts["tokens"], "n_known": texts["known"], "train_tokens": np.full(len(texts), int(total)), "base_score": base, "score": score})

    return run


def score_texts(docs: DataFrame, training: str = "true", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of every text, learned from the rows that fulfil the SQL condition ``training``.

    Tokens are lower-cased words between ASCII white space, then one end; a
    null text is empty.  Returns ``doc_id, n_tokens, n_known, train_tokens,
    base_score, score`` for each row: ``base_score`` is that of single words
    with one added to each count, ``score`` that of the class model.  Without
    training rows all words are unknown.  ``docs`` has to give the same rows
    when read again, as a stored table does.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.expr(training), F.lit(False)).alias("trained"), F.col(text_column).alias("text"))
    model = train_class_model(rows.filter("trained"))
    parts = hash_parts(spark)
    folder = fresh_output_dir(spark, "word-counts")
    answers = rows.mapInArrow(_ask(model, parts), _MESSAGE).groupBy("part").applyInArrow(_answer(model), _MESSAGE)
    answers.groupBy("block").applyInArrow(_place(model), _PLACED).write.parquet(folder)
    placed = spark.read.parquet(folder)
    sums = placed.select((F.col("block") < 0).alias("words"), F.posexplode("counts").alias("at", "n")).groupBy("words", "at").agg(F.sum("n").alias("n"))
    between, distinct = np.zeros(CLASSES * CLASSES), np.bincount(model.of[:HEAD], model.count[:HEAD] > 0, minlength=CLASSES)
    for row in sums.collect():
        (distinct if row.words else between)[row.at] += row.n
    step, ends = class_steps(between.reshape(CLASSES, CLASSES), distinct), model.count[END]
    return placed.filter("block >= 0").select("texts", "line").mapInArrow(_finish(step, model.count.sum(), distinct.sum() + (ends > 0), ends), _SCORES)
