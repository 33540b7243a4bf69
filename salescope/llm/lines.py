"""Removal of lines that an earlier document already holds.

Lines travel as 64-bit hashes with their document and position.  They are
range-partitioned by hash and sorted by document and position, so one pass
over a partition keeps the first document of each line.  What returns is one
compressed bitmap of kept lines for each document that loses any, not text.

Within a block of texts only the smallest document of a line is undecided, so
a line that a third of all documents hold costs one row for each block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.blocks import BYTE_BASE, LOWER, mix, range_hashes, spans, text_blocks, words

_LINES = "line long, doc long, print long, at int, dropped boolean"
LINES = pa.schema([("line", pa.int64()), ("doc", pa.int64()), ("print", pa.int64()), ("at", pa.int32()), ("dropped", pa.bool_())])
_MAPS = "doc long, print long, keep binary"
MAPS = pa.schema([("doc", pa.int64()), ("print", pa.int64()), ("keep", pa.binary())])
#: Documents without an id count as one document after all others.
NO_ID = (1 << 63) - 1


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and number within the text of every line with a key of at least ``min_chars`` code points."""
    starts, ends, first = spans(data != 10, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    # A line's key reaches from its first word to its last.
    word_starts, word_ends, _ = words(data, offsets)
    low, high = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    some = low < high
    text, starts, low, high = text[some], starts[some], word_starts[low[some]], word_ends[high[some] - 1]
    inner = np.flatnonzero((data & 0xC0) == 0x80)
    points = high - low - (np.searchsorted(inner, high) - np.searchsorted(inner, low))
    long_enough = points >= min_chars
    text, starts, low, high = (x[long_enough] for x in (text, starts, low, high))
    breaks = np.flatnonzero(data == 10)
    number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[text])
    return range_hashes(LOWER[data], low, high, BYTE_BASE), text, number


def _read(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(i).to_numpy() for i in (0, 1))
            for low, high, data, offsets in text_blocks(batch.column(2)):
                line, text, at = line_keys(data, offsets, min_chars)
                doc = ids[low:high][text]
                order = np.lexsort((doc, line))
                line, doc, text, at = line[order], doc[order], text[order], at[order]
                new = np.r_[True, line[1:] != line[:-1]][: len(line)]
                dropped = doc != doc[np.flatnonzero(new)][np.cumsum(new) - 1]
                # What is decided here needs no meeting place, so it goes anywhere.
                line = np.where(dropped, mix(line ^ mix(doc.astype(np.uint64))), line)
                yield pa.RecordBatch.from_arrays([pa.array(line.view(np.int64)), pa.array(doc), pa.array(prints[low:high][text]), pa.array(at.astype(np.int32)), pa.array(dropped)], schema=LINES)

    return run


def _later_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lines sorted by hash and document: those of all but the first document."""
    last_line, last_doc = None, None
    for batch in batches:
        line, doc, decided = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 4))
        open_ = np.flatnonzero(~decided)
        drop = decided.copy()
        if len(open_):
            line, doc = line[open_], doc[open_]
            new = np.r_[line[0] != last_line, line[1:] != line[:-1]]
            heads = np.r_[last_doc if last_doc is not None else 0, doc[new]]
            first = heads[np.cumsum(new)]
            drop[open_] = doc != first
            last_line, last_doc = line[-1], first[-1]
        yield batch.filter(pa.array(drop))


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for places in batch.column(2).to_pylist():
            bits = np.ones(max(places) // 8 * 8 + 8, np.uint8)
            bits[places] = 0
            keep.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keep, pa.binary())], schema=MAPS)


def _keys(docs: DataFrame, id_column: str, text_column: str) -> list:
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)), F.xxhash64(text_column)]


def kept_line_bitmaps(docs: DataFrame, min_chars: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc, print, keep`` for each document that loses lines: its id, its text's hash and a compressed bitmap.

    Lines after the bitmap's last zero bit are kept.
    """
    doc, text_print = _keys(docs, id_column, text_column)
    lines = docs.select(doc.alias("doc"), text_print.alias("print"), F.col(text_column).alias("text")).mapInArrow(_read(min_chars), _LINES)
    dropped = lines.repartitionByRange("line").sortWithinPartitions("line", "doc", "at").mapInArrow(_later_documents, _LINES)
    return dropped.groupBy("doc", "print").agg(F.collect_set("at").alias("places")).mapInArrow(_bitmaps, _MAPS)


def _rewrite(text_at: int, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                columns, sizes, gone, texts = part.columns[:-1], [], [], []
                for text, keep in zip(columns[text_at].cast(pa.binary()).to_pylist(), part.columns[-1].to_pylist()):
                    lines = (text or b"").count(b"\n") + 1
                    dropped = 0
                    if keep is not None:
                        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
                        kept = [line for line, bit in zip_longest(text.split(b"\n"), bits[:lines], fillvalue=1) if bit]
                        dropped, text = lines - len(kept), b"\n".join(kept)
                    sizes.append(lines)
                    gone.append(dropped)
                    texts.append(text)
                columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())], names=names)

    return run


def remove_repeated_lines(docs: DataFrame, min_chars: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the lines that a document with a smaller id holds too, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without white space at their ends and without regard
    to the case of A-Z; shorter ones than ``min_chars`` code points stay.  A
    line that only one document holds stays however often it occurs there,
    and rows with one id are one document.  Documents without an id come
    last and count as one.  A null text is one empty line and stays null.
    Columns of ``docs`` named ``n_lines`` or ``n_dropped`` are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    doc, text_print = _keys(docs, id_column, text_column)
    maps = kept_line_bitmaps(docs, min_chars, id_column, text_column).toDF("__doc", "__print", "__keep")
    joined = docs.withColumns({"__doc": doc, "__print": text_print}).join(maps, ["__doc", "__print"], "left")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns), "__keep").mapInArrow(_rewrite(docs.columns.index(text_column), schema.names), schema)
