"""Links between two tokenizers' tokens against a walk along both, token by token."""

import os
from collections import Counter
from hashlib import sha256

import pytest

from salescope.llm.alignment import align_tokenizers, load_tokenizers
from tests.llm.conftest import invented_texts

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(a, b, known):
    """Links and groups, by stepping over whichever token ends first."""
    links, groups, left, right = [], [], [], []
    i = j = a_end = b_end = 0
    while i < len(a):
        links.append((a[i], b[j]))
        x, y = a_end + len(known.a_bytes[a[i]]), b_end + len(known.b_bytes[b[j]])
        if x <= y:
            left.append(a[i])
            i, a_end = i + 1, x
        if y <= x:
            right.append(b[j])
            j, b_end = j + 1, y
        if x == y:
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            left, right = [], []
    return links, ";".join(groups)


def test_links_counts_and_groups(make_docs):
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        known = load_tokenizers(a.read(), b.read())
    texts = [*invented_texts(), "▁ is not spelled as itself", "<|endoftext|> </s> it's", " " * 6000 + "x", "\x00 👩‍👧 ½\r\n", "word " * 30_000]
    ids = [*range(len(texts) - 2), 3, None]
    walked = []
    for text in texts:
        a = known.exact.encode(" " + (text or ""), add_special_tokens=False).ids
        b = known.pieces.encode(text or "")
        spelled = all(b"".join(side[i] for i in ids) == (" " + (text or "")).encode() for side, ids in ((known.a_bytes, a), (known.b_bytes, b)))
        walked.append((a, b, *walk(a, b, known)) if text and spelled else ([], [], [], ""))
    total = Counter(link for row in walked for link in row[2])
    best = {}
    for (_, b), n in total.items():
        best[b] = max(best.get(b, 0), n)
    expected = Counter((i, len(a), len(b), groups.count("|"), len(links), sum(total[x] == best[x[1]] for x in links), sum(total[x] for x in links), groups) for i, (a, b, links, groups) in zip(ids, walked))
    docs = make_docs(texts, ids=ids)
    scored, pairs = align_tokenizers(docs, *FILES)
    assert Counter(map(tuple, scored.collect())) == expected
    held = Counter(link for row in walked for link in set(row[2]))
    assert {(r.a, r.b): (r.documents, r.links, r.best) for r in pairs.collect()} == {x: (held[x], n, n == best[x[1]]) for x, n in total.items()}
    digests = Counter(r.groups for r in align_tokenizers(docs, *FILES, digest=True)[0].collect())
    assert digests == Counter(row[3] and sha256(row[3].encode()).hexdigest() for row in walked)


def test_empty_table(make_docs):
    scored, pairs = align_tokenizers(make_docs([]), *FILES)
    assert scored.collect() == [] == pairs.collect()


def test_other_kinds_of_tokenizer_are_refused(make_docs):
    with pytest.raises((ValueError, KeyError)):
        load_tokenizers(open(os.path.join(os.path.dirname(FILES[0]), "word_bpe_49k.json"), encoding="utf-8").read(), b"")
