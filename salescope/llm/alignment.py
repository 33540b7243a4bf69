"""Alignment of two tokenizers' vocabularies by the text that their tokens share.

Both encode every text.  Tokens that cover common bytes are linked, and each
pair of linked ids keeps a compressed bitmap of the documents that hold it,
split into planes: plane k holds the documents whose number of such links has
bit k set.  Planes are merged and their bits counted for a pair's documents
and links in the whole corpus.  These counts return to the blocks of texts,
whose bitmaps say which documents they score.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.blocks import pack_places, text_blocks, unpack_places
from salescope.session import fresh_output_dir, ship_package

#: How a byte-level BPE cuts texts before it merges.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The fast encoder fails on runs of white space far longer than this.
_LONG_GAP = re.compile(r"\s{5000}")
BLOCK_BYTES = 2 << 20
MERGED_PAIRS = 2_000_000
_BLOCKS = "block long, documents long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>, pairs binary, places array<binary>, masks array<binary>"
_SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_loaded: dict[tuple, ByteTokenizers] = {}


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else the next one from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteTokenizers:
    """A byte-level BPE (JSON text of the tokenizers library) and a piece model (sentencepiece bytes), with the bytes of their tokens."""

    def __init__(self, definition: str, pieces: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        vocabulary, added = parts["model"]["vocab"], {t["content"] for t in parts["added_tokens"]}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
        if parts["normalizer"] or (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or merged != sorted(merged):
            raise ValueError("this tokenizer is not a byte-level BPE with ids in the order of its merges")
        letters = _byte_letters()
        ranks = {bytes(map(letters.get, token)): n for token, n in vocabulary.items() if token not in added}
        self.fast = tiktoken.Encoding("a", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.exact = Tokenizer.from_str(definition)
        self.exact.encode_special_tokens = True
        self.exact.no_truncation()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, n in ranks.items():
            self.a_bytes[n] = token
        spell = lambda n, piece: bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(n) else piece.replace("▁", " ").encode()
        self.b_bytes = [spell(n, self.pieces.id_to_piece(n)) for n in range(self.pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        # Each id as text, with the mark that follows it within a group and at a group's end.
        self.a_names, self.b_names = (np.array([[f"{n}," for n in range(len(side))], [f"{n}{mark}" for n in range(len(side))]], object) for side, mark in ((self.a_bytes, "|"), (self.b_bytes, ";")))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers for a space and the text; none if the text is empty or either side spells other bytes."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not text:
            return none
        spaced = " " + text
        a = self.exact.encode(spaced, add_special_tokens=False).ids if _LONG_GAP.search(spaced) else self.fast.encode_ordinary(spaced)
        b = self.pieces.encode(text, num_threads=1)
        raw = spaced.encode()
        if b"".join([self.a_bytes[i] for i in a]) != raw or b"".join([self.b_bytes[i] for i in b]) != raw:
            return none
        return np.array(a, np.int64), np.array(b, np.int64)


def load_tokenizers(definition: str, pieces: bytes) -> ByteTokenizers:
    key = hash(definition), hash(pieces)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteTokenizers(definition, pieces)
    return _loaded[key]


def link_tokens(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links between the tokens of texts laid end to end, as token numbers on both sides, and whether each token ends a group.

    Two tokens share at most one stretch of bytes, which ends where the first
    of them does, so every distinct token end is one link.
    """
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    ends = np.union1d(a_ends, b_ends)
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends), np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)


def document_planes(pair: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[list[bytes], list[bytes]]:
    """Bitmaps of the texts of each pair, by bit of the number of links: places of the bytes that are not 0, and these bytes."""
    width = -(-n_texts // 8)
    held, links = np.unique(pair * (8 * width) + text, return_counts=True)
    places, masks = [], []
    while len(held):
        bit = links & 1 == 1
        at = held[bit]
        new = np.flatnonzero(np.diff(at >> 3, prepend=-1))
        places.append(pack_places((at >> 3)[new]))
        masks.append(np.bitwise_or.reduceat(np.uint8(1) << (at & 7).astype(np.uint8), new).tobytes() if len(new) else b"")
        more = links > 1
        held, links = held[more], links[more] >> 1
    return places, masks


def _encode_blocks(definition: str, pieces: bytes, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        known, block = load_tokenizers(definition, pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                block += 1
                raw, n = data.tobytes(), high - low
                sides = [known.encode(raw[x:y].decode()) for x, y in zip(offsets.tolist(), offsets[1:].tolist())]
                (a, b), firsts = (np.concatenate(s) for s in zip(*sides)), [np.cumsum([0, *map(len, s)]) for s in zip(*sides)]
                a_at, b_at, a_last, b_last = link_tokens(a, b, known.a_sizes, known.b_sizes)
                a_text, b_text = (np.repeat(np.arange(n), np.diff(f)) for f in firsts)
                # A group's tokens of the first side, then those of the second.
                group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
                names = np.concatenate([known.a_names[a_last.astype(int), a], known.b_names[b_last.astype(int), b]])[np.argsort(group, kind="stable")]
                cuts = (firsts[0] + firsts[1]).tolist()
                groups = ["".join(names[x:y])[:-1] for x, y in zip(cuts, cuts[1:])]
                if digest:
                    groups = [g and sha256(g.encode()).hexdigest() for g in groups]
                pairs, pair = np.unique(a[a_at] << 32 | b[b_at], return_inverse=True)
                places, masks = document_planes(pair, a_text[a_at], n)
                counts = [np.diff(firsts[0]), np.diff(firsts[1]), np.bincount(a_text[a_last], minlength=n), np.bincount(a_text[a_at], minlength=n)]
                row = [block, n, batch.column(0).slice(low, n).to_pylist(), *counts, groups, pairs.tobytes(), places, masks]
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, _BLOCK_TYPES)], names=_BLOCK_NAMES)

    return run


_BLOCK_NAMES = [field.split(" ")[0] for field in _BLOCKS.split(", ")]
_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()), "array<binary>": pa.list_(pa.binary())}
_BLOCK_TYPES = [_KINDS[field.split(" ")[1]] for field in _BLOCKS.split(", ")]


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and links of each pair, added up over the task's blocks."""
    held: list[np.ndarray] = []

    def merged() -> np.ndarray:
        rows = np.concatenate(held, axis=1)
        rows = rows[:, np.argsort(rows[0], kind="stable")]
        new = np.flatnonzero(np.diff(rows[0], prepend=-1))
        return np.vstack([rows[0][new], np.add.reduceat(rows[1:], new, axis=1)])

    def send() -> pa.RecordBatch:
        code, documents, links = held.pop()
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (code >> 32, code & 0xFFFFFFFF, documents, links)], names=["a", "b", "documents", "links"])

    for batch in batches:
        for n, pairs, places, masks in zip(*(c.to_pylist() for c in batch.columns)):
            pairs, width = np.frombuffer(pairs, np.int64), -(-n // 8)
            if not len(pairs):
                continue
            at, masks = [unpack_places(p) for p in places], [np.frombuffer(m, np.uint8) for m in masks]
            links = sum(np.bincount(x // width, np.bitwise_count(m), len(pairs)).astype(np.int64) << k for k, (x, m) in enumerate(zip(at, masks)))
            # A document counts once, whichever of its planes hold it.
            everywhere, order = np.concatenate(at), np.argsort(np.concatenate(at), kind="stable")
            new = np.flatnonzero(np.diff(everywhere[order], prepend=-1))
            either = np.bitwise_or.reduceat(np.concatenate(masks)[order], new)
            documents = np.bincount(everywhere[order][new] // width, np.bitwise_count(either), len(pairs)).astype(np.int64)
            held.append(np.stack([pairs, documents, links]))
            if sum(x.shape[1] for x in held) > MERGED_PAIRS:
                held[:] = [merged()]
                if held[0].shape[1] > MERGED_PAIRS // 2:
                    yield send()
    if held:
        held[:] = [merged()]
        yield send()


def _ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, pairs in zip(*(c.to_pylist() for c in batch.columns)):
            pairs = np.frombuffer(pairs, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(np.arange(len(pairs))), pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF)], names=["block", "pair", "a", "b"])


def _spread(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of one block's documents: each posting adds its pair's count once for each link."""
    row = blocks.to_pylist()[0]
    n, width = row["documents"], -(-row["documents"] // 8)
    order = np.argsort(answers["pair"].to_numpy())
    count, best = answers["links"].to_numpy()[order], answers["best"].to_numpy(zero_copy_only=False)[order]
    total, n_best = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for k, (places, masks) in enumerate(zip(row["places"], row["masks"])):
        at, bits = np.nonzero(np.unpackbits(np.frombuffer(masks, np.uint8)[:, None], axis=1, bitorder="little"))
        at = unpack_places(places)[at]
        pair, text = at // width, at % width * 8 + bits
        # Sums of doubles are exact below 2**53, so the two halves of a count are added apart.
        total += np.bincount(text, count[pair] & (1 << 26) - 1, n).astype(np.int64) << k
        total += np.bincount(text, count[pair] >> 26, n).astype(np.int64) << k + 26
        n_best += np.bincount(text, best[pair], n).astype(np.int64) << k
    columns = [row["ids"], *(row[c] for c in _COUNTS), n_best, total, row["groups"]]
    return pa.table([pa.array(c, pa.int64() if k < 7 else pa.string()) for k, c in enumerate(columns)], names=["doc_id", *_COUNTS, "n_best", "count_sum", "groups"])


def align_tokenizers(docs: DataFrame, byte_bpe: str, piece_model: str, id_column: str = "doc_id", text_column: str = "text", digest: bool = False) -> tuple[DataFrame, DataFrame]:
    """Scored documents, and the table of linked id pairs.

    Documents: ``doc_id``, tokens on both sides, groups (stretches between
    bytes where tokens of both sides end), links, links whose pair is the
    commonest of its second id (ties included), the sum of all links' pair
    counts, and ``groups`` as text, or its SHA-256 with ``digest``.  Pairs:
    ``a, b``, ``documents`` and ``links`` that hold them, and ``best``.

    A text that is null or empty, or that either tokenizer does not spell
    exactly, has zeros and an empty ``groups``.  Rows with equal ids stay
    apart.  Both files are read where the plan is built.  Blocks and pairs are
    written to the shared folder, so texts are encoded once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(byte_bpe, encoding="utf-8") as a, open(piece_model, "rb") as b:
        encode = _encode_blocks(a.read(), b.read(), digest)

    def stored(frame: DataFrame, label: str) -> DataFrame:
        folder = fresh_output_dir(spark, label)
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    blocks = stored(docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(encode, _BLOCKS), "token-blocks")
    counted = blocks.select("documents", "pairs", "places", "masks").mapInArrow(_count_bits, "a long, b long, documents long, links long")
    pairs = counted.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    # The first vocabulary bounds the pairs of an id of the second.
    pairs = stored(pairs.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b"))), "token-pairs")
    asked = blocks.select("block", "pairs").mapInArrow(_ask, "block long, pair long, a long, b long")
    answers = asked.join(pairs, ["a", "b"]).select("block", "pair", "links", "best")
    layout = blocks.select("block", "documents", "ids", *_COUNTS, "groups", "places", "masks")
    return layout.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_spread, _SCORED), pairs
