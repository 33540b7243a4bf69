"""Documents made up for the tests: nulls, empty and repeated rows, ties, and columns whose names could clash."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, part string, print string"


def invented_texts(seed: int = 7, n: int = 60) -> list[str | None]:
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]
    shared = " ".join(draw.choices(vocabulary, k=70))
    texts: list[str | None] = [None, "", " \n\t ", "one", "A b c\x1cd", "x " * 120, "same line here\nsame line here\n"]
    for i in range(n):
        words = draw.choices(vocabulary, k=draw.randint(1, 130))
        if i % 5 == 0:
            words[len(words) // 2 : len(words) // 2] = shared.split()[: draw.randint(30, 70)]
        texts.append("".join(w + draw.choice([" ", " ", " ", "\n", ", ", "  "]) for w in words))
    return texts + texts[10:14]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents table of the given texts; ids count from 0 unless given."""

    def make(texts, ids=None, langs=None):
        ids = list(range(len(texts))) if ids is None else ids
        langs = langs or [None] * len(texts)
        rows = [(i, t, lang, "s", len(t or ""), 1, "p", "q") for i, t, lang in zip(ids, texts, langs)]
        return spark.createDataFrame(rows, COLUMNS)

    return make


def ascii_words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]
