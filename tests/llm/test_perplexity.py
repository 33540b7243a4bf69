"""Word counts and scores against direct sums; the class model against single words on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from salescope.llm import perplexity
from tests.llm.conftest import ascii_words, invented_texts


def tokens(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in ascii_words(text)] + ["\n"]


def test_base_score_is_a_direct_sum(make_docs):
    texts = invented_texts(n=90) + ["Never Seen"]
    rows = sorted(perplexity.score_texts(make_docs(texts), "doc_id % 3 <> 0").collect())
    counts = Counter(t for i, x in enumerate(texts) if i % 3 for t in tokens(x))
    total, distinct = sum(counts.values()), len(counts)
    for row, text in zip(rows, texts, strict=True):
        words = tokens(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words), rel=1e-5)


def test_word_order_is_learned(make_docs):
    draw = random.Random(1)
    # Made-up language in which nouns and verbs alternate.
    texts = [" ".join(draw.choice(["cat", "dog", "cow", "hen"] if i % 2 else ["runs", "eats", "naps", "digs"]) for i in range(40)) for _ in range(60)]
    rows = perplexity.score_texts(make_docs(texts), "doc_id < 40").filter("doc_id >= 40").collect()
    assert all(r.score > r.base_score + 8 for r in rows)


def test_common_words_are_counted_over_all_blocks(make_docs):
    # In either text each word is less than one in 10,000; only "twice" is in both.
    texts = [" ".join(["twice", *(f"{name}{i}" for i in range(10_500))]) for name in "ab"]
    head = perplexity.common_words(make_docs(texts))
    twice = perplexity._hashed(np.frombuffer(b"twice", np.uint8), np.array([0, 5]))[0]
    assert len(head) == perplexity.HEAD and head[0] == twice[0]


def test_rare_words_have_classes_of_their_own(make_docs):
    draw = random.Random(2)
    # Made-up language in which 1,500 nouns and 1,500 verbs with one ending alternate.
    texts = [" ".join(f"{'nv'[i % 2]}{draw.randrange(1500)}ing" for i in range(600)) for _ in range(70)]
    rows = perplexity.score_texts(make_docs(texts), "doc_id < 60").filter("doc_id >= 60").collect()
    # Knowing which of the two comes next doubles each word's probability.
    assert len(rows) == 10 and all(r.score - r.base_score > 0.8 * 600 * math.log10(2) for r in rows)


def test_probabilities_of_words_add_up_to_one():
    draw = np.random.default_rng(1)
    between = draw.integers(0, 50, (4, 4))
    distinct = np.array([3, 9, 1, 0])
    # Counts of a class's words, one more for each, and one for an unseen word; the end of texts is one token.
    weights = np.r_[between.sum(axis=0)[:3] + distinct[:3] + 1, 1]
    assert np.allclose(10 ** perplexity.class_steps(between, distinct) @ weights, 1)


def test_without_rows_or_training(make_docs):
    assert perplexity.score_texts(make_docs([])).collect() == []
    rows = perplexity.score_texts(make_docs(["a b", None]), "false").collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows) == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
