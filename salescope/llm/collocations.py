"""Phrases whose words stand together far more often than apart, mined for each language.

Words and frequent phrases are ranked by how often they occur.  A phrase one
word longer is a pair: a phrase and the word after it.  Pairs of high ranks
are counted by direct address, in square tiles of one counter for each pair;
pairs outside the full tiles are counted as sorted coordinates.  The frequent
pairs are ranked in turn, and their pairs are counted in the next pass.
Counts travel in blobs dealt out by key, so that no phrase is a row of its own
before it is known to be frequent.

Ranks are given to a fixed number of words and phrases, and a bitmap of fixed
size tells which shorter phrases can be frequent, so what tasks are sent does
not grow with the corpus.  Neither decides what is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.blocks import BYTE_BASE, LOWER, deal, hash_parts, mix, range_hashes, spans, text_blocks
from salescope.session import fresh_output_dir, ship_package

STOPS = b".,;:!?\n\x0b\x0c\r"
_STOP = np.isin(np.arange(256), list(STOPS))
_GAP = _STOP | np.isin(np.arange(256), list(b" \t"))
RANKED, SIDE = 2048, 256
#: Pairs of one block that make it worth keeping a tile's counters.
FULL_TILE = SIDE * SIDE // 64
HELD_ROWS = 200_000
BLOCK_BYTES = 1 << 19
FILTER_BITS = 1 << 25
_WORDS = "lang string, word string, key long, n long"


def _longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases with one more word."""
    return mix(phrases * np.uint64(3) + words)


def phrase_keys(words: np.ndarray, size: int) -> np.ndarray:
    """Key of the phrase of ``size`` words that begins at each word."""
    keys = words[: max(len(words) - size + 1, 0)]
    for k in range(1, size):
        keys = _longer(keys, words[k : k + len(keys)])
    return keys


def _parsed(batches: Iterator[pa.RecordBatch]):
    """For each block of texts: word keys (equal for equal words of a language), the piece each stands in, its place, its language, and the bytes."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names = langs.dictionary.to_pylist()
        salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in names], np.uint64)
        for low, high, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
            starts, ends, first = spans(~_GAP[data], offsets)
            text = np.repeat(np.arange(high - low), np.diff(first))
            lang = langs.indices.slice(low, high - low).to_numpy()[text]
            data = LOWER[data]
            keys = mix(range_hashes(data, starts, ends, BYTE_BASE) + salts[lang])
            yield keys, np.cumsum(_STOP[data])[starts] + text, (starts, ends), (lang, names), data


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, and each language's number of words under a null word."""
    for keys, _, (starts, ends), (lang, names), data in _parsed(batches):
        _, at, n = np.unique(keys, return_index=True, return_counts=True)
        order = np.argsort(at)
        at, n = at[order], n[order]
        # Every second stretch between these bounds is a word.
        bounds = np.stack([starts[at], ends[at]], axis=1).ravel() if len(at) else np.zeros(1, np.int64)
        text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        words = text.take(pa.array(np.arange(0, len(bounds) - 1, 2))).cast(pa.binary()).cast(pa.string())
        total = np.bincount(lang, minlength=len(names))
        columns = [
            pa.concat_arrays([pa.array(names, pa.string()).take(pa.array(lang[at])), pa.array(names, pa.string())]),
            pa.concat_arrays([words, pa.nulls(len(names), pa.string())]),
            pa.array(np.r_[keys[at].view(np.int64), np.zeros(len(names), np.int64)]),
            pa.array(np.r_[n, total]),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "key", "n"])


class Ranks:
    """The commonest phrases of one size in order: rank by key, and the words of each rank."""

    def __init__(self, rows: list):
        self.words = np.array([r[1:] for r in rows], np.int64).view(np.uint64).reshape(len(rows), len(rows[0]) - 1 if rows else 1)
        keys = np.array([r[0] for r in rows], np.int64).view(np.uint64)
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each key, -1 for those without."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], -1)


class PairCounter:
    """Counts pairs of a phrase and its next word: columns key, words of the pair, count."""

    def __init__(self, phrases: Ranks, words: Ranks, full_tile: int = FULL_TILE):
        self.phrases, self.words, self.full = phrases, words, full_tile
        self.tiles: dict[tuple[int, int], np.ndarray] = {}
        self.sparse: list[np.ndarray] = []

    def add(self, phrases: np.ndarray, parts: list[np.ndarray]) -> None:
        """Pairs by the keys of their phrases and, column by column, of all their words."""
        x, y = self.phrases.of(phrases), self.words.of(parts[-1])
        left = np.ones(len(x), bool)
        ranked = np.flatnonzero((x >= 0) & (y >= 0))
        tile = x[ranked] // SIDE * (RANKED // SIDE) + y[ranked] // SIDE
        for t in np.flatnonzero(np.bincount(tile)):
            mine, place = ranked[tile == t], (int(t) // (RANKED // SIDE), int(t) % (RANKED // SIDE))
            if place in self.tiles or len(mine) >= self.full:
                counters = self.tiles.setdefault(place, np.zeros(SIDE * SIDE, np.int64))
                counters += np.bincount(x[mine] % SIDE * SIDE + y[mine] % SIDE, minlength=SIDE * SIDE)
                left[mine] = False
        left = np.flatnonzero(left)
        keys = _longer(phrases[left], parts[-1][left])
        self.hold(np.stack([keys, *(p[left] for p in parts), np.ones(len(left), np.uint64)]))

    def hold(self, rows: np.ndarray) -> None:
        """Keep coordinates sorted by key, each once with its count."""
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        new = np.flatnonzero(np.r_[True, rows[0][1:] != rows[0][:-1]][: rows.shape[1]])
        if len(new):
            self.sparse.append(np.vstack([rows[:-1, new], np.add.reduceat(rows[-1], new)[None]]))

    def take(self, everything: bool) -> Iterator[np.ndarray]:
        """Counts to send on: sparse ones when too many are held, all of them at the end."""
        if everything or sum(s.shape[1] for s in self.sparse) > HELD_ROWS:
            held, self.sparse = self.sparse, []
            if held:
                self.hold(np.concatenate(held, axis=1))
            if everything or sum(s.shape[1] for s in self.sparse) > HELD_ROWS // 2:
                yield from self.sparse
                self.sparse = []
        if everything:
            for (across, down), counters in self.tiles.items():
                cell = np.flatnonzero(counters)
                phrase, word = self.phrases.words[across * SIDE + cell // SIDE], self.words.words[down * SIDE + cell % SIDE]
                words = [*phrase.T, word[:, 0]]
                key = words[0]
                for w in words[1:]:
                    key = _longer(key, w)
                yield np.stack([key, *words, counters[cell].astype(np.uint64)])


def _count_pairs(size: int, often: np.ndarray, phrases: Ranks, words: Ranks, parts: int):
    """Phrases of ``size`` words, both of whose shorter phrases can be frequent by the bitmap ``often``, as blobs by part of their keys."""

    def batch_of(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        dealt = [(part, counts.T.tobytes()) for part, counts in deal(rows[0], parts, rows[1:].T)]
        if dealt:
            yield pa.RecordBatch.from_arrays([pa.array([part for part, _ in dealt]), pa.array([blob for _, blob in dealt], pa.binary())], names=["part", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PairCounter(phrases, words)
        for keys, piece, *_ in _parsed(batches):
            if len(keys) < size:
                continue
            shorter = phrase_keys(keys, size - 1)
            slot = shorter & np.uint64(FILTER_BITS - 1)
            known = often[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1) == 1
            at = np.flatnonzero(known[:-1] & known[1:] & (piece[: len(keys) - size + 1] == piece[size - 1 :]))
            counter.add(shorter[at], [keys[at + k] for k in range(size)])
            for rows in counter.take(False):
                yield from batch_of(rows)
        for rows in counter.take(True):
            yield from batch_of(rows)

    return run


def _frequent(size: int, min_count: int):
    """For one part of all keys: its phrases that occur at least ``min_count`` times, with their words and counts."""
    names = ["key", *(f"w{k}" for k in range(1, size + 1)), "n"]

    def run(blobs: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(blob, np.uint64).reshape(size + 1, -1) for blob in blobs["counts"].to_pylist()], axis=1)
        key = rows[0]
        for w in rows[1:size]:
            key = _longer(key, w)
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        n = np.add.reduceat(rows[-1][order], new)
        often = n >= min_count
        columns = [key[new[often]], *(w[order[new[often]]] for w in rows[:-1]), n[often]]
        return pa.table([pa.array(c.view(np.int64)) for c in columns], names=names)

    return run


def _bitmap(table: DataFrame) -> np.ndarray:
    """FILTER_BITS bits, set at the lower bits of every key of ``table``."""
    slot = F.col("key").bitwiseAND(FILTER_BITS - 1)
    cells = table.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.expr(f"bit_or(shiftleft(1L, CAST(key & 63 AS int)))").alias("bits")).toArrow()
    often = np.zeros(FILTER_BITS // 64, np.int64)
    often[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return often.view(np.uint64)


def _parts_of(size: int):
    """Shorter phrases in each phrase of ``size`` words: the two sides of every cut, and (cut 0) all phrases of two words or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, *words, n = (c.to_numpy() for c in batch.columns)
            words = [w.view(np.uint64) for w in words]

            def part(low: int, high: int) -> np.ndarray:
                out = words[low]
                for w in words[low + 1 : high]:
                    out = _longer(out, w)
                return out.view(np.int64)

            inner = [(part(low, low + length), None, 0) for length in range(2, size) for low in range(size - length + 1)]
            for left, right, cut in inner + [(part(0, k), part(k, size), k) for k in range(1, size)]:
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n), pa.array(np.full(len(key), cut)), pa.array(left), pa.nulls(len(key), pa.int64()) if right is None else pa.array(right)], names=["key", "a", "cut", "left", "right"])

    return run


def mine_collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, top: int = 2000, inside_percent: int = 80, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased (A-Z) and stand between blanks; phrases do not cross
    punctuation or line ends.  ``a`` is how often a phrase occurs, at least
    ``min_count`` times; ``l`` and ``r`` are the counts of its two sides at the
    cut with the lowest score ``2,000,000 a / (l + r)``, rounded down, and ``n``
    all words of the language.  A phrase is left out if a longer one around it
    occurs at least ``inside_percent`` % as often.  Ties go to the commoner
    phrase, then to the first in byte order.  A null language is ``und``, a
    null text has no words; a language without phrases has no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))

    def stored(frame: DataFrame, label: str) -> DataFrame:
        folder = fresh_output_dir(spark, label)
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    counted = texts.mapInArrow(_count_words, _WORDS).groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    vocabulary = stored(counted.filter(f"word IS NULL OR n >= {min_count}"), "frequent-words")
    words = vocabulary.filter("word IS NOT NULL")

    def ranks(table: DataFrame, columns: list[str]) -> Ranks:
        return Ranks([tuple(r) for r in table.orderBy(F.desc("n"), "key").limit(RANKED).select("key", *columns).collect()])

    tables, last, single = [words.select("key", "n")], words, ranks(words, ["key"])
    phrases, parts = single, []
    for size in range(2, longest + 1):
        columns = [f"w{k}" for k in range(1, size + 1)]
        schema = ", ".join(f"{c} long" for c in ["key", *columns, "n"])
        pairs = texts.mapInArrow(_count_pairs(size, _bitmap(last), phrases, single, hash_parts(spark)), "part long, counts binary")
        last = stored(pairs.groupBy("part").applyInArrow(_frequent(size, min_count), schema), "frequent-phrases")
        phrases = ranks(last, columns)
        tables.append(last.select("key", "n", *columns))
        parts.append(last.mapInArrow(_parts_of(size), "key long, a long, cut long, left long, right long"))

    together = lambda frames: frames[0] if len(frames) == 1 else frames[0].unionByName(together(frames[1:]), allowMissingColumns=True)
    counts, parts = together([t.select("key", "n") for t in tables]), together(parts)
    side = lambda name, count: counts.select(F.col("key").alias(name), F.col("n").alias(count))
    cuts = parts.filter("cut > 0").join(side("left", "l"), "left").join(side("right", "r"), "right")
    # Two million times a count can pass 64 bits.
    cuts = cuts.withColumn("score", F.expr("CAST(a AS decimal(28,0)) * 2000000BD DIV (CAST(l AS decimal(28,0)) + r)").cast("long"))
    scored = cuts.groupBy("key").agg(F.min(F.struct("score", "cut", "l", "r", "a")).alias("best")).select("key", "best.*")
    around = parts.filter("cut = 0").groupBy(F.col("left").alias("key")).agg(F.max("a").alias("around"))
    apart = scored.join(around, "key", "left").filter(f"around IS NULL OR 100BD * around < {inside_percent}BD * a")

    spelled = apart.join(together([t for t in tables[1:]]).drop("n"), "key").join(words.select(F.col("key").alias("w1"), "lang", F.col("word").alias("phrase")), "w1")
    best_first = [F.desc("score"), F.desc("a")]
    # Ties at the last place stay until their words are known.
    spelled = spelled.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*best_first))).filter(F.col("rank") <= top)
    for k in range(2, longest + 1):
        spelled = spelled.join(words.select(F.col("key").alias(f"w{k}"), F.col("word").alias(f"word{k}")), f"w{k}", "left")
    spelled = spelled.withColumn("phrase", F.concat_ws(" ", "phrase", *(f"word{k}" for k in range(2, longest + 1))))
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best_first, "phrase")).cast("long")).filter(F.col("rank") <= top)
    totals = vocabulary.filter("word IS NULL").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
