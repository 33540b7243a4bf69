"""Removal of passages that repeat anywhere in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash.  Windows
whose hash occurs at two places or more are repeated; overlapping ones merge
into maximal intervals of words, which are removed.

Hashes travel once, in blobs dealt out by hash.  A block of texts sends each
distinct hash once, so a passage held by a third of all documents reaches its
part once for each block and not once for each document.  Answers go back to
the block as word places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.blocks import WORD_BASE, BYTE_BASE, deal, hash_parts, pack_places, range_hashes, text_blocks, unpack_places, window_starts, words

_MESSAGE = "part long, block long, hashes binary, places binary, ids binary, prints binary, first binary"
_INTERVALS = "id long, print long, starts array<int>, ends array<int>"


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split(" ") for field in ddl.split(", "))])


MESSAGE, INTERVALS = _arrow(_MESSAGE), _arrow(_INTERVALS)


def _ask(window: int, parts: int):
    """For each block of texts: its distinct window hashes by part, and one row with the block's layout."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, prints = (batch.column(i).to_numpy() for i in (0, 1))
            for low, high, data, offsets in text_blocks(batch.column(2)):
                starts, ends, first = words(data, offsets)
                at = window_starts(first, window)
                if not len(at):
                    continue
                block += 1
                hashes = range_hashes(range_hashes(data, starts, ends, BYTE_BASE), at, at + window, WORD_BASE)
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                new = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
                copies = np.diff(np.r_[new, len(ranked)])
                once = np.zeros(len(at), bool)
                once[order[new[copies == 1]]] = True
                rows = [(part, block, h.tobytes(), pack_places(p), None, None, None) for part, h, p in deal(hashes[once], parts, hashes[once], at[once])]
                known = ranked[new[copies > 1]]
                rows += [(part, block, h.tobytes(), None, None, None, None) for part, h in deal(known, parts, known)]
                rows.append((-1 - block % parts, block, None, pack_places(at[~once]), ids[low:high].tobytes(), prints[low:high].tobytes(), first.astype(np.int64).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), MESSAGE.types)], schema=MESSAGE)

    return run


def _answer(messages: pa.Table) -> pa.Table:
    """For one part of all hashes: the places of those that occur again; layouts pass through."""
    if messages["part"][0].as_py() < 0:
        return messages
    blocks, blobs, places = (messages[c].to_pylist() for c in ("block", "hashes", "places"))
    hashes = [np.frombuffer(b, np.uint64) for b in blobs]
    # A hash that its own block holds repeatedly counts twice.
    everything = np.concatenate(hashes + [h for h, p in zip(hashes, places) if p is None])
    order = np.argsort(everything)
    same = np.diff(everything[order]) == 0
    again = np.zeros(len(everything), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    rows, low = [], 0
    for block, h, p in zip(blocks, hashes, places):
        if p is not None and (mine := again[low : low + len(h)]).any():
            rows.append((block, pack_places(unpack_places(p)[mine])))
        low += len(h)
    empty = pa.nulls(len(rows), pa.binary())
    block, answer = (pa.array([r[i] for r in rows], t) for i, t in ((0, pa.int64()), (1, pa.binary())))
    return pa.table([pa.nulls(len(rows), pa.int64()), block, empty, answer, empty, empty, empty], schema=MESSAGE)


def _merge(window: int):
    """For one block: overlapping repeated windows as maximal intervals of each text's words."""

    def run(answers: pa.Table) -> pa.Table:
        layout = next(r for r in answers.to_pylist() if r["first"] is not None)
        ids, prints, first = (np.frombuffer(layout[c], np.int64) for c in ("ids", "prints", "first"))
        places = np.concatenate([unpack_places(p) for p in answers["places"].to_pylist()])
        size = first[-1] + 1
        change = np.bincount(places, minlength=size) - np.bincount(places + window, minlength=size)
        # Intervals of neighbouring texts may touch, so a text's first word always begins one.
        covered = np.cumsum(change)[:-1] > 0
        edge = covered.copy()
        edge[1:] &= ~covered[:-1]
        heads = first[:-1][first[:-1] < first[1:]]
        edge[heads] = covered[heads]
        starts = np.flatnonzero(edge)
        edge = covered.copy()
        edge[:-1] &= ~covered[1:]
        tails = first[1:][first[:-1] < first[1:]] - 1
        edge[tails] = covered[tails]
        ends = np.flatnonzero(edge) + 1
        text = np.searchsorted(first, starts, "right") - 1
        cuts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.zeros(0, int)
        hit = text[cuts]
        bounds = pa.array(np.r_[cuts, len(text)].astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array((x - first[text]).astype(np.int32))) for x in (starts, ends)]
        return pa.table([pa.array(ids[hit]), pa.array(prints[hit]), *lists], schema=INTERVALS)

    return run


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Documents under a key that holds for repeated or missing ids too: what repeats in a text depends on the text alone."""
    text = F.col(text_column)
    return docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(id_column).cast("long"), F.lit(0)).alias("id"), F.xxhash64(text).alias("print"), text.alias("text"))


def repeated_intervals(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word intervals ``[start, end)`` covered by repeated windows, for each document that has any.

    ``docs`` has to give the same rows in the same order when it is read again, as a stored table does.
    """
    parts = hash_parts(docs.sparkSession)
    texts = _keyed(docs, id_column, text_column).select("id", "print", "text")
    answers = texts.mapInArrow(_ask(window, parts), _MESSAGE).groupBy("part").applyInArrow(_answer, _MESSAGE)
    found = answers.groupBy("block").applyInArrow(_merge(window), _INTERVALS)
    # Rows with the same id and text have the same intervals.
    return found.groupBy("id", "print").agg(F.first("starts").alias("starts"), F.first("ends").alias("ends"))


_KEPT = "doc_id long, n_words long, n_removed long, kept string"
KEPT = _arrow(_KEPT)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            part = batch.slice(low, 500)
            sizes, removed, kept = [], [], []
            for text, starts, ends in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist(), part.column(3).to_pylist()):
                tokens = (text or b"").split()
                sizes.append(len(tokens))
                for start, end in zip(reversed(starts or ()), reversed(ends or ())):
                    del tokens[start:end]
                removed.append(sizes[-1] - len(tokens))
                kept.append(b" ".join(tokens))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], schema=KEPT)


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's words without those in windows that repeat anywhere, its own text included.

    Returns ``doc_id, n_words, n_removed, kept``, one row for each row of
    ``docs``; ``kept`` joins the remaining words by one space.  A null text
    has no words.  A repeated row repeats all its windows.  Other columns are
    neither read nor returned.
    """
    texts = _keyed(docs, id_column, text_column)
    joined = texts.join(repeated_intervals(docs, window, id_column, text_column), ["id", "print"], "left")
    return joined.select(F.col("doc_id").cast("long"), "text", "starts", "ends").mapInArrow(_cut, _KEPT)
