"""Line removal against a direct search for each line's first document."""

import re
import tracemalloc
from collections import defaultdict

import numpy as np

from salescope.llm.lines import line_keys, remove_repeated_lines
from tests.llm.conftest import invented_texts

ENDS = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(ENDS))


def expected(texts, min_chars):
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or min(holders[key(x)]) == i]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_matches_direct_search(make_docs):
    common = ["  Terms apply here. ", "TERMS apply here.", "short", "ÀÉß éàü 1", "ÀÉß éàü 12", "\x1cnot space here"]
    texts = [*invented_texts(), *("\n".join(common[i % 3 :] + [f"line of {i}"] * 20 + common) for i in range(40)), "\n\n\n"]
    rows = sorted(remove_repeated_lines(make_docs(texts)).collect(), key=lambda r: r.doc_id)
    assert [(r.n_lines, r.n_dropped, r.text or "") for r in rows] == expected(texts, 10)
    assert rows[0].text is None and rows[0].part == "p"


def test_rows_with_one_id_are_one_document(make_docs):
    texts = ["a line to keep", "a line to keep", "a line to keep", "a line to keep\nend"]
    rows = remove_repeated_lines(make_docs(texts, ids=[2, 2, None, 5])).collect()
    assert sorted((r.doc_id or 99, r.text) for r in rows) == [(2, texts[0]), (2, texts[0]), (5, "end"), (99, "")]


def test_empty_table(make_docs):
    assert remove_repeated_lines(make_docs([])).collect() == []


def test_hashing_lines_takes_little_memory_beside_the_text():
    data = np.frombuffer(b"a line of words, made up for this test\n" * 50_000, np.uint8)
    tracemalloc.start()
    line, _, number = line_keys(data, np.array([0, len(data)]), 10)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(set(line.tolist())) == 1 and number.tolist() == list(range(50_000))
    assert peak < 20 * len(data)
