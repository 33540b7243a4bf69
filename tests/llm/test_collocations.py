"""Mined phrases against counts of every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salescope.llm import collocations
from salescope.llm.blocks import mix
from salescope.llm.collocations import PairCounter, Ranks, mine_collocations, phrase_keys


def expected_phrases(texts, langs, min_count, longest, top):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in zip(texts, langs):
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * found[p[i:j]]}
        best = []
        for p in phrases.keys() - inside:
            score, cut = min((2_000_000 * found[p] // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -found[p], " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        rows += [(lang, k + 1, p.decode(), -a, left, right, sizes[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(best)[:top])]
    return sorted(rows)


def test_phrases_of_each_language(make_docs):
    draw = random.Random(11)
    common = ["of", "the", "New", "york", "é", "x\x1cy", "a" * 300]
    texts = [None, "", " \t. ,", "the " * 400, "one,two. " * 40]
    texts += ["".join(draw.choice([*common, "new york city", f"w{draw.randint(0, 40)}"]) + draw.choice([" ", " ", "\t", " ", ", ", "\n", "  "]) for _ in range(draw.randint(1, 200))) for _ in range(90)]
    langs = [draw.choice(["en", "de", None, ""]) for _ in texts]
    for settings in ({"min_count": 8, "longest": 4, "top": 50}, {"min_count": 3, "longest": 2, "top": 5}):
        found = mine_collocations(make_docs(texts + texts[:9], langs=langs + langs[:9]), **settings)
        assert sorted(map(tuple, found.collect())) == expected_phrases(texts + texts[:9], langs + langs[:9], **settings)


def test_tiles_and_coordinates_count_alike(monkeypatch):
    monkeypatch.setattr(collocations, "HELD_ROWS", 500)
    draw = np.random.default_rng(5)
    words = mix(draw.zipf(1.3, 20_000).astype(np.uint64))
    kinds, n = np.unique(words, return_counts=True)
    ranks = Ranks([(int(k), int(k)) for k in kinds[np.argsort(-n)][:1500].view(np.int64)])
    direct = Counter(zip(words[:-1].tolist(), words[1:].tolist()))
    for full_tile in (1, 200, 10**9):
        counter, total = PairCounter(ranks, ranks, full_tile), Counter()
        for low in range(0, len(words) - 1, 1000):
            part = words[low : low + 1001]
            counter.add(part[:-1], [part[:-1], part[1:]])
            for rows in counter.take(low + 1000 >= len(words) - 1):
                assert (rows[0] == np.array([phrase_keys(np.array(pair), 2)[0] for pair in rows[1:3].T])).all()
                total.update({(a, b): n for a, b, n in rows[1:].T.tolist()})
        assert total == direct
        assert bool(counter.tiles) == (full_tile < 10**9)


def test_rare_phrases_are_no_rows():
    draw, nothing = np.random.default_rng(3), Ranks([])
    everything = np.full(collocations.FILTER_BITS // 64, -1, np.int64).view(np.uint64)
    texts = [" ".join(f"w{k}" for k in draw.integers(0, 5000, 3000)) + " one two three four" for _ in range(20)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * 20), pa.array(texts)], names=["lang", "text"])
    sent = pa.Table.from_batches(collocations._count_pairs(4, everything, nothing, nothing, 8)(iter([batch])))
    assert sent.num_rows <= 8
    found = [collocations._frequent(4, 20)(sent.filter(pc.equal(sent["part"], part))) for part in set(sent["part"].to_pylist())]
    assert pa.concat_tables(found)["n"].to_pylist() == [20]


def test_no_documents_or_no_words(make_docs):
    assert mine_collocations(make_docs([])).collect() == []
    assert mine_collocations(make_docs([None, "", "few words"])).collect() == []
