"""Search for benchmark passages in documents, with a few edits allowed.

Every run of 80 characters of an item is a window to search for.  By the
q-gram lemma a window of ``m`` characters that stands in a text with at most
``k`` edits shares at least ``m - q + 1 - k * q`` q-grams with it, all near one
diagonal.  Shared q-grams are counted in overlapping diagonal bands; only
windows that reach the bound are aligned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.blocks import LOWER, mix, with_text_columns

Q = 12
WINDOW, EDITS = 80, 5
#: Items with fewer letters and digits than this are too common to search for.
LEAST = 40
#: Characters of items held by a task at once; more items are searched in further passes.
ITEM_CHARS = 16_000_000
_SOLID = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_TABLE_BITS = 24
#: Windows aligned at once.
_LANES = 1 << 16


def grams(text: np.ndarray) -> np.ndarray:
    """Hash of the ``Q`` bytes from each place on."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    text = np.ascontiguousarray(text)
    head = np.ndarray((n,), "<u8", text, 0, (1,))
    tail = np.ndarray((n,), "<u8", text, Q - 8, (1,))
    return head * np.uint64(0x9E3779B97F4A7C15) ^ (tail * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(5))


@dataclass
class Items:
    """Letters of benchmark items, one after the other, with an index of their q-grams."""

    ids: np.ndarray
    sizes: np.ndarray
    text: np.ndarray

    def __post_init__(self):
        self.begin = np.cumsum(self.sizes) - self.sizes
        flat = mix(np.concatenate([grams(self.letters(i)) for i in range(len(self.ids))]))
        order = np.argsort(flat, kind="stable")
        self.hashes = flat[order]
        counts = self.sizes - Q + 1
        self.item = np.repeat(np.arange(len(self.ids)), counts)[order]
        self.place = (np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts))[order]
        self.window = np.minimum(self.sizes, WINDOW)
        self.budget = self.window * EDITS // WINDOW
        self.least = self.window - Q + 1 - self.budget * Q
        self.text = np.r_[self.text, np.zeros(WINDOW, np.uint8)]

    def letters(self, item: int) -> np.ndarray:
        return self.text[self.begin[item] : self.begin[item] + self.sizes[item]]

    def search(self, data: np.ndarray, offsets: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, item and edits of windows found in a block of texts, among them one with the fewest edits for each text and item."""
        solid = _SOLID[data]
        ends = np.r_[0, np.cumsum(solid)][offsets]
        text = LOWER[data[solid]]
        hashes = grams(text)
        at = np.flatnonzero(present[hashes >> np.uint64(64 - _TABLE_BITS)])
        wanted = mix(hashes[at])
        low, high = np.searchsorted(self.hashes, wanted), np.searchsorted(self.hashes, wanted, "right")
        counts = high - low
        at = np.repeat(at, counts)
        entry = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        where = np.searchsorted(ends, at, "right") - 1
        whole = at + Q <= ends[where + 1]
        at, entry, where = at[whole], entry[whole], where[whole]
        # Edits move an alignment by at most EDITS diagonals, so one of two overlapping bands holds all of it.
        width = EDITS + 1
        shift = int(self.sizes.max()) + width
        band = (at - self.place[entry] + shift) // width
        key = np.concatenate([band, band - 1]) * len(self.ids) + np.tile(self.item[entry], 2)
        place, where = np.tile(self.place[entry], 2), np.tile(where, 2)
        order = np.lexsort((place, where, key))
        key, where, place = key[order], where[order], place[order]
        other = np.r_[True, (key[1:] != key[:-1]) | (where[1:] != where[:-1])][: len(key)]
        fresh = other | np.r_[True, place[1:] != place[:-1]][: len(key)]  # a place counts once in a band
        group = np.cumsum(other)[fresh]
        key, where, place = key[fresh], where[fresh], place[fresh]

        # Windows with enough q-grams: those that reach from a place to the one that completes the number.
        item = key % len(self.ids)
        last = np.arange(len(key)) + self.least[item] - 1
        reach = self.window[item] - Q
        full = np.flatnonzero(last < len(key))
        full = full[(group[last[full]] == group[full]) & (place[last[full]] - place[full] <= reach[full])]
        low = np.maximum(place[last[full]] - reach[full], 0)
        high = np.minimum(place[full], self.sizes[item[full]] - self.window[item[full]]) + 1
        again = np.flatnonzero(group[full[1:]] == group[full[:-1]]) + 1
        low[again] = np.maximum(low[again], high[again - 1])
        counts = np.maximum(high - low, 0)
        start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        full = np.repeat(full, counts)
        stride = int(self.sizes.max()) + 1
        line = group * stride + place
        base = group[full] * stride + start
        shared = np.searchsorted(line, base + reach[full], "right") - np.searchsorted(line, base)
        bound = -(-(reach[full] + 1 - shared) // Q)  # fewest edits that leave so few q-grams
        band, item, where = key[full] // len(self.ids), item[full], where[full]

        # The most promising window of each text and item first, then all that could have fewer edits.
        order = np.lexsort((bound, item, where))
        band, item, where, start, bound = (x[order] for x in (band, item, where, start, bound))
        first = np.r_[True, (item[1:] != item[:-1]) | (where[1:] != where[:-1])][: len(item)]
        edits = np.full(len(item), WINDOW)

        def align(some: np.ndarray) -> None:
            for i in range(0, len(some), _LANES):
                x = some[i : i + _LANES]
                edits[x] = self.align(text, band[x] * width - shift + start[x], item[x], start[x], ends[where[x]], ends[where[x] + 1], 2 * width)

        align(np.flatnonzero(first))
        align(np.flatnonzero(~first & (bound < edits[first][np.cumsum(first) - 1])))
        good = edits <= self.budget[item]
        return where[good], item[good], edits[good]

    def align(self, text: np.ndarray, start: np.ndarray, item: np.ndarray, first: np.ndarray, low: np.ndarray, high: np.ndarray, width: int) -> np.ndarray:
        """Fewest edits between each item's window from ``first`` on and any part of its text within ``width`` diagonals from ``start``."""
        best = np.full(len(start), WINDOW)
        lanes = np.arange(width)
        cost = np.zeros((len(start), width), np.int64)
        padded = np.r_[text, np.uint8(0)]
        first = self.begin[item] + first
        for i in range(WINDOW):
            place = start[:, None] + lanes + i
            outside = (place < low[:, None]) | (place >= high[:, None])
            letters = padded[np.where(outside, len(text), place)]
            change = cost + (letters != self.text[first + i][:, None])
            skip = np.c_[cost[:, 1:], np.full(len(start), WINDOW)] + 1
            cost = np.minimum.accumulate(np.minimum(change, skip) - lanes, axis=1) + lanes
            done = self.window[item] == i + 1
            best[done] = cost[done].min(axis=1)
        return best


def _index(items: list[tuple[int, str]]) -> Items | None:
    ids, texts = [], []
    for item, text in items:
        raw = np.frombuffer(text.encode(), np.uint8)
        raw = LOWER[raw[_SOLID[raw]]]
        if len(raw) >= LEAST:
            ids.append(item)
            texts.append(raw)
    return Items(np.array(ids), np.array([len(t) for t in texts]), np.concatenate(texts)) if texts else None


def with_benchmark_matches(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` plus ``matches``: items of ``benchmark`` (``item_id``, ``text``) found in the text, with their fewest edits.

    Letters, digits and characters beyond ASCII are compared, without regard
    to the case of A-Z.  An item is found where 80 of them in a row stand with
    at most 5 edits, or a whole shorter item of at least 40 with as large a
    share of edits.  Items without an id or text, and shorter ones, are never found.
    """
    docs = docs.withColumn("matches", F.array().cast("array<struct<item_id:long,edits:int>>"))
    held, chars = [], 0

    def search(docs: DataFrame) -> DataFrame:
        index = _index(held)
        if index is None:
            return docs
        table = docs.sparkSession.sparkContext.broadcast(index)

        def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            items = table.value
            if not hasattr(items, "present"):
                items.present = np.zeros(1 << _TABLE_BITS, bool)
                for i in range(len(items.ids)):
                    items.present[grams(items.letters(i)) >> np.uint64(64 - _TABLE_BITS)] = True
            found: list[dict[int, int]] = [{} for _ in offsets[1:]]
            for text, at, edits in zip(*(x.tolist() for x in items.search(data, offsets, items.present))):
                item = int(items.ids[at])
                found[text][item] = min(edits, found[text].get(item, edits))
            return [pa.array([[{"item_id": i, "edits": e} for i, e in sorted(f.items())] for f in found], pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))]

        more = with_text_columns(docs, text_column, compute, "__more array<struct<item_id:long,edits:int>>")
        return more.withColumn("matches", F.concat("matches", "__more")).drop("__more")

    for row in benchmark.select(F.col("item_id").cast("long"), "text").filter("item_id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        held.append(tuple(row))
        chars += len(row.text)
        if chars >= ITEM_CHARS:
            docs, held, chars = search(docs), [], 0
    return search(docs)
