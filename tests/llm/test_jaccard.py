"""Similarity groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from salescope.llm.components import connected_components
from salescope.llm.jaccard import similar_documents
from tests.llm.conftest import ascii_words, invented_texts


def expected(texts, size, percent, ids):
    sets = []
    for text in texts:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in ascii_words(text)]
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return [(ids[i], len(s), min(ids[j] for j, g in enumerate(group) if g == group[i])) for i, s in enumerate(sets)]


def near_copies(seed):
    """Made-up texts in chains: each copy changes a word or two of the last one, so the ends of a chain are not linked."""
    draw = random.Random(seed)
    texts = invented_texts(seed)
    for _ in range(8):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice([8, 40, 90, 200]))]
        for _ in range(draw.randint(2, 14)):
            texts.append(" ".join(words))
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = f"W{draw.randint(0, 400)}"
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "percent", "seed"), [(4, 85, 1), (4, 60, 2), (1, 85, 3), (5, 80, 4)])
def test_matches_all_pairs(make_docs, size, percent, seed):
    texts = near_copies(seed)
    ids = random.Random(seed).sample(range(1000), len(texts))
    rows = similar_documents(make_docs(texts, ids=ids), size, percent).collect()
    assert sorted(map(tuple, rows)) == sorted(expected(texts, size, percent, ids))


@pytest.mark.parametrize(("percent", "seed", "task_shingles"), [(85, 6, 150), (60, 7, 400)])
def test_divided_areas_match_all_pairs(make_docs, percent, seed, task_shingles):
    """Texts made up from one template: some linked by chains, some too different, all in one area."""
    draw = random.Random(seed)
    template = [f"t{i}" for i in range(60)]
    texts = near_copies(seed)
    for changes in [0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 10] * 6:
        words = list(template)
        for _ in range(changes):
            words[draw.randrange(60)] = f"c{draw.randint(0, 9)}"
        texts.append(" ".join(words))
    rows = similar_documents(make_docs(texts), 2, percent, task_shingles=task_shingles).collect()
    assert sorted(map(tuple, rows)) == sorted(expected(texts, 2, percent, range(len(texts))))


def test_empty_table(make_docs):
    assert similar_documents(make_docs([])).collect() == []


def test_components_of_chains_and_stars(spark):
    draw = np.random.default_rng(5)
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(int(a), int(b)) for a, b in draw.integers(200, 260, (25, 2))]
    label = {n: n for p in pairs for n in p}
    for a, b in pairs * 1:
        low, high = sorted((label[a], label[b]))
        label = {n: low if g == high else g for n, g in label.items()}
    found = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()))
    assert found == {n: g for n, g in label.items() if any(a != b for a, b in pairs if n in (a, b))}
