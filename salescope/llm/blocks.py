"""Words of Arrow text columns as numpy arrays, and blobs of them dealt out by key.

Hashing every word of a large corpus is only affordable without a Python
object per word, so texts are read in blocks of a few megabytes and words are
kept as byte ranges.  Hashes have 64 bits: two different keys among N agree
with probability N / 2**64 for each key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20
#: ASCII white space: U+0020 and U+0009 to U+000D.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
#: A-Z to a-z, other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
_STEP = 4096


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in blocks: first row, end row, their bytes, and byte offsets of the texts.

    A null is an empty text.  A text longer than ``block_bytes`` is a block of its own.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, ends, values = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block_bytes, "right")) - 1)
        high = min(high, len(column))
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``inside`` bytes that stay within a text: starts, ends, and the first run of every text."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    filled = offsets[:-1] < offsets[1:]
    begins, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    edge[begins] = inside[begins]
    starts = np.flatnonzero(edge)
    edge = inside.copy()
    edge[:-1] &= ~inside[1:]
    edge[lasts] = inside[lasts]
    return starts, np.flatnonzero(edge) + 1, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: start bytes, end bytes, first word of every text."""
    return spans(~SPACE[data], offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (splitmix64's finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base`` to the power of 0 to ``_STEP`` - 1, and to the multiples of ``_STEP`` below n: two factors of every power."""
    steps = np.full(_STEP, base, np.uint64)
    steps[0] = 1
    low = np.cumprod(steps, dtype=np.uint64)
    steps = np.full(-(-n // _STEP), pow(base, _STEP, 1 << 64), np.uint64)
    steps[:1] = 1
    return low, np.cumprod(steps, dtype=np.uint64)


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for every range, from one running sum.

    The sum is the only array with 8 bytes for each value: powers are multiplied in step by step.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    sums = total[1:]
    np.add(values, np.uint64(1), out=sums, dtype=np.uint64)
    low, high = _powers_of(base, len(values))
    for at, power in zip(range(0, len(values), _STEP), high):
        part = sums[at : at + _STEP]
        part *= low[: len(part)] * power
    np.cumsum(total, out=total)
    low, high = _powers_of(pow(base, -1, 1 << 64), len(values) + 1)
    hashes = total[ends]
    hashes -= total[starts]
    hashes *= low[starts % _STEP]
    hashes *= high[starts // _STEP]
    return mix(hashes)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Words where a window of ``size`` words of one text begins."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= size)


def deal(key: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Split columns by ``key % parts``, order kept: part number, then each column's share."""
    part = (key % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)
    order = np.argsort(part, kind="stable")
    part = part[order]
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, int)
    for low, high in zip(cuts, [*cuts[1:], len(part)]):
        yield int(part[low]), *(c[order[low:high]] for c in columns)


def pack_places(places: np.ndarray) -> bytes:
    """Ascending places as byte planes of their steps, which shuffle compression shrinks well."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_places(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(blob, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def hash_parts(spark) -> int:
    """Parts to deal hashes into: a few for each shuffle partition, so that each fits in a task's memory."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_text_columns(docs: DataFrame, text_column: str, compute: Callable[[np.ndarray, np.ndarray], list[pa.Array]], added: str) -> DataFrame:
    """``docs`` plus columns that ``compute`` derives from blocks of whole texts, without a shuffle.

    ``added`` lists the new columns as DDL; columns of ``docs`` with these names are replaced.
    """
    new = T.StructType.fromDDL(added)
    docs = docs.drop(*new.names)
    schema = T.StructType([*docs.schema.fields, *new.fields])
    at, names = docs.columns.index(text_column), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column(at)):
                yield pa.RecordBatch.from_arrays([*batch.slice(low, high - low).columns, *compute(data, offsets)], names=names)

    return docs.mapInArrow(run, schema)
