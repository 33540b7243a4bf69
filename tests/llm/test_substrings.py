"""Passage removal against a direct count of every window."""

from collections import Counter

import pytest

from salescope.llm.substrings import remove_repeated_passages
from tests.llm.conftest import ascii_words, invented_texts


def expected(texts, window):
    docs = [ascii_words(t) for t in texts]
    seen = Counter(tuple(d[i : i + window]) for d in docs for i in range(len(d) - window + 1))
    out = []
    for d in docs:
        gone = {j for i in range(len(d) - window + 1) if seen[tuple(d[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(d), len(gone), " ".join(w for j, w in enumerate(d) if j not in gone)))
    return out


@pytest.mark.parametrize("window", [1, 5, 35])
def test_matches_direct_count(make_docs, window):
    texts = invented_texts()
    rows = sorted(remove_repeated_passages(make_docs(texts), window).collect())
    assert [tuple(r)[1:] for r in rows] == expected(texts, window)


def test_repeated_and_missing_ids(make_docs):
    texts = ["a b c d", "a b c d", "e f g", None, "h a b c"]
    rows = remove_repeated_passages(make_docs(texts, ids=[1, 1, None, None, 1]), 3).collect()
    assert Counter((r.doc_id, r.kept) for r in rows) == Counter([(1, ""), (1, ""), (None, "e f g"), (None, ""), (1, "h")])


def test_empty_table(make_docs):
    assert remove_repeated_passages(make_docs([])).collect() == []
