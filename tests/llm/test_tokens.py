"""Chunked encoding against the library on undivided texts."""

import os

import pyarrow as pa
import pytest

from salescope.llm import tokens
from tests.llm.conftest import invented_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("extra", [[], ["<|ENDOFTEXT|> A"]])
def test_equals_whole_text_encoding(make_docs, extra):
    # Made-up corner cases: special tokens as text, a word of many chunks, combining marks, odd spaces.
    odd = ["<|endoftext|> a<|startoftext|>b", "Ab1é" * 3000, "é ́x A b c\x85d", "it's we'LL 'S ' s", "!!?? 12345 Σας", "\x01 a\x01b \x85 \u2003 c"]
    texts = invented_texts() + odd + [" ".join(odd) * 40] + extra
    rows = sorted(tokens.encode_and_decode(make_docs(texts), FILE).collect())
    with open(FILE, encoding="utf-8") as f:
        whole = tokens.load_tokenizer(f.read())
    for row, text in zip(rows, texts, strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert row.ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == whole.decode(ids, skip_special_tokens=False)


def test_forgetting_changes_nothing(monkeypatch):
    with open(FILE, encoding="utf-8") as f:
        definition = f.read()
    texts = [[t.encode()] for t in invented_texts() if t]
    expected = list(tokens.ChunkEncoder(definition).encode(texts))
    monkeypatch.setattr(tokens, "WORDS_KEPT", 50)
    monkeypatch.setattr(tokens, "CHUNKS_KEPT", 1)
    small = tokens.ChunkEncoder(definition)
    assert [r for t in texts for r in small.encode([t])] == expected


def test_next_task_encodes_no_known_word(monkeypatch):
    with open(FILE, encoding="utf-8") as f:
        definition = f.read()
    texts = [t for t in invented_texts() if t]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], names=["doc_id", "text"])
    first = list(tokens._encode(definition)(iter([batch])))
    known = set(tokens.worker_encoder(definition).words)
    monkeypatch.setattr(tokens.worker_encoder(definition), "tokenizer", None)
    assert list(tokens._encode(definition)(iter([batch]))) == first
    assert set(tokens.worker_encoder(definition).words) == known


def test_refuses_tokenizers_that_keep_space(make_docs):
    with pytest.raises(ValueError, match="white space"):
        tokens.encode_and_decode(make_docs(["a"]), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
