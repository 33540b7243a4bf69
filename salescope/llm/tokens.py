"""Tokenizer encoding that reuses the work on text shared between documents.

A rolling hash over the last bytes cuts texts into chunks at places that
depend on nearby content alone, so a passage yields the same chunks wherever
it stands.  Whole words inside a chunk are encoded once for each Python worker,
which keeps them from task to task, as long as they are in use.  The
word that straddles a cut is put together again and encoded as a whole, from
white space to white space, which makes the result equal to that of the
undivided text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.blocks import BYTE_BASE, SPACE, range_hashes, text_blocks

REACH = 16
MEAN_CHUNK = 512
#: Remembered words and chunks of a worker.  Words that were not met while this many others came are forgotten.
WORDS_KEPT, CHUNKS_KEPT = 200_000, 10_000
_ENCODED = "doc_id long, ids binary, decoded string"
ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])
_loaded: dict[str, object] = {}
_encoders: dict[str, ChunkEncoder] = {}


def load_tokenizer(definition: str):
    """The tokenizer of a ``tokenizers`` JSON text, without truncation or padding."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
    if definition not in _loaded:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded.clear()
        _loaded[definition] = tokenizer
    return _loaded[definition]


def separates_at_space(definition: str) -> bool:
    """Whether white space always ends a token and leaves none itself, and decoding joins tokens by one space."""
    tokenizer = load_tokenizer(definition)
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    parts = ["ab", "'s", "12", "é!", "<|x"]
    return all(encode(a + s + b) == encode(a) + encode(b) for a in parts for b in parts for s in (" ", "\n", "\t \r")) and tokenizer.decoder is None


def case_folder(definition: str):
    """A function that lower-cases A-Z in a block's bytes where that changes no token, so more words are alike."""
    tokenizer = load_tokenizer(definition)
    added = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
    letters = "".join(map(chr, range(65, 91)))
    same = tokenizer.encode(letters, add_special_tokens=False).ids == tokenizer.encode(letters.lower(), add_special_tokens=False).ids

    def fold(data: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        small = raw.lower()
        # Added tokens are told from text by case.
        return np.frombuffer(small, np.uint8) if same and all(small.count(t) == raw.count(t) for t in added) else data

    return fold


class ChunkEncoder:
    """Encodes texts and remembers their words and chunks."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.words: dict[bytes, tuple[bytes, bytes]] = {}
        self.older: dict[bytes, tuple[bytes, bytes]] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes, bytes]] = {}

    def learn(self, words: set[bytes]) -> None:
        if len(self.words) > WORDS_KEPT:
            self.words, self.older = {}, self.words
        new = words.difference(self.words)
        met = new.intersection(self.older)
        self.words.update((w, self.older[w]) for w in met)
        new = list(new - met)
        for low in range(0, len(new), 5_000):
            some = new[low : low + 5_000]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)]
            texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
            sizes = np.cumsum([0, *map(len, ids)]) * 4
            flat = np.fromiter(chain.from_iterable(ids), "<u4", sizes[-1] // 4).tobytes()
            self.words.update((w, (flat[a:b], t.encode())) for w, a, b, t in zip(some, sizes.tolist(), sizes[1:].tolist(), texts))

    def encode(self, texts: list[list[bytes]]) -> Iterator[tuple[bytes, bytes]]:
        """Little-endian 32-bit ids and decoded text of each text, given as its chunks."""
        if len(self.chunks) > CHUNKS_KEPT:
            self.chunks = {}
        split: dict[bytes, tuple[bytes, list[bytes], bytes | None]] = {}
        joints: list[list[bytes | None]] = []
        needed: set[bytes] = set()
        for chunks in texts:
            open_, between = b"", []
            for chunk in chunks:
                if chunk in self.chunks:
                    head, _, _, tail = self.chunks[chunk]
                else:
                    if chunk not in split:
                        split[chunk] = cut_words(chunk)
                        needed.update(split[chunk][1])
                    head, _, tail = split[chunk]
                if tail is None:  # no white space: the word goes on
                    open_ += head
                    between.append(None)
                else:
                    between.append(open_ + head)
                    open_ = tail
            between.append(open_)
            joints.append(between)
            needed.update(w for w in between if w)
        self.learn(needed)
        known = self.words
        for chunk, (head, inner, tail) in split.items():
            found = [known[w] for w in inner]
            self.chunks[chunk] = head, b"".join([f[0] for f in found]), b" ".join([f[1] for f in found if f[1]]), tail
        for chunks, between in zip(texts, joints):
            ids, decoded = [], []
            for chunk, joint in zip([*chunks, None], between):
                if joint:
                    ids.append(known[joint][0])
                    decoded.append(known[joint][1])
                if chunk is not None and joint is not None:
                    ids.append(self.chunks[chunk][1])
                    decoded.append(self.chunks[chunk][2])
            yield b"".join(ids), b" ".join([d for d in decoded if d])


def worker_encoder(definition: str) -> ChunkEncoder:
    """This process's encoder of a tokenizer: words that one task has met need no encoding in the next."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = ChunkEncoder(definition)
    return _encoders[definition]


def cut_words(chunk: bytes) -> tuple[bytes, list[bytes], bytes | None]:
    """The part up to the first white space, the whole words after it, and the part after the last; None: no white space."""
    words = chunk.split()
    if not words:
        return b"", [], b""
    if len(words) == 1 and len(words[0]) == len(chunk):
        return chunk, [], None
    head = b"" if SPACE[chunk[0]] else words.pop(0)
    tail = b"" if SPACE[chunk[-1]] else words.pop()
    return head, words, tail


def chunk_texts(data: np.ndarray, offsets: np.ndarray, mean_bytes: int = MEAN_CHUNK) -> list[list[bytes]]:
    """Texts cut where the hash of the last ``REACH`` bytes is a multiple of ``mean_bytes``."""
    ends = np.arange(REACH, len(data) + 1)
    cuts = ends[range_hashes(data, ends - REACH, ends, BYTE_BASE) % np.uint64(mean_bytes) == 0] if len(ends) else ends
    low, high = np.searchsorted(cuts, offsets[:-1] + REACH), np.searchsorted(cuts, offsets[1:])
    raw, out = data.tobytes(), []
    for start, end, a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), low.tolist(), high.tolist()):
        marks = [start, *cuts[a:b].tolist(), end]
        out.append([raw[x:y] for x, y in zip(marks, marks[1:]) if x < y])
    return out


def _encode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, fold = worker_encoder(definition), case_folder(definition)
        for batch in batches:
            for low, high, data, offsets in text_blocks(batch.column(1), 1 << 20):
                ids, decoded = zip(*encoder.encode(chunk_texts(fold(data), offsets)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())], schema=ENCODED)

    return run


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` of every row: its token ids (little-endian, 32 bits each) and the text they decode to.

    Equal to encoding each whole text with ``add_special_tokens=False`` and
    decoding it with ``skip_special_tokens=False``.  A null or empty text has
    no ids and decodes to ''.  The tokenizer has to drop white space and to
    join tokens by a space, or ValueError is raised.  The file is read where
    the plan is built; tasks get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    if not separates_at_space(definition):
        raise ValueError(f"{tokenizer_file}: tokens of this tokenizer can span white space")
    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(_encode(definition), _ENCODED)
