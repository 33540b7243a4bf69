"""License templates and benchmark passages against direct searches."""

import random
import re

from salescope.llm.decontamination import with_benchmark_matches
from salescope.llm.licenses import PHRASES, TEMPLATES, Template, _hashes, scan_licenses
from tests.llm.conftest import invented_texts


def test_license_names_match_direct_search(make_docs):
    odd = ["MIT License, mit-license; the MIT\nLicensed", "cc  BY cc by", "éMIT License MIT Licensé", "GNU General Public License v3 Apache. License", "apache", "mit", "license"]
    texts = invented_texts() + odd + [" ".join(odd) * 50]
    rows = sorted(scan_licenses(make_docs(texts)).collect(), key=lambda r: r.doc_id)
    for row, text in zip(rows, texts, strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        found = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        labels = ",".join(sorted({label for _, label in found}))
        ends = (found[0][0], found[-1][0]) if found else (None, None)
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (len(words), len(found), *ends, labels)
        assert set(filter(None, labels.split(","))) <= set(row.labels.split(","))


def accepts(template: str, text: str) -> bool:
    return Template(template).accepts(_hashes(text)) > 0


def test_templates():
    assert accepts("[some of] the work <1-3> end", "the work is end") and accepts("[some of] the work <1-3> end", "some of the work is is is end")
    assert not accepts("[some of] the work <1-3> end", "the work end") and not accepts("[some of] the work <1-3> end", "the work a b c d end")
    assert not accepts("[some of] the work", "some the work")
    assert accepts("a {b|c d} e", "a b e") and accepts("a {b|c d} e", "a c d e")
    assert not any(accepts("a {b|c d} e", text) for text in ("a e", "a b c d e", "a c e", "a d e"))


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

BSD_OPENING = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
BSD_CONDITIONS = """
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_template_labels(make_docs):
    expected = {
        "Released under the terms of the MIT License.": "mit,mit-notice",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        f"Copyright\n\n{MIT}\n\nmore": "mit-text",
        "\n".join(f" * {line}" for line in MIT.splitlines()): "mit-text",
        MIT.replace("without restriction", "with restriction"): "",
        MIT[: MIT.index(", including")]: "",
        MIT.replace("\nTHE SOFTWARE IS", "\nThe Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS"): "",
        BSD_OPENING + BSD_CONDITIONS + BSD_DISCLAIMER: "bsd-2-clause-text",
        BSD_OPENING + BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER: "bsd-3-clause-text",
        BSD_OPENING: "",
        BSD_OPENING + BSD_CONDITIONS + "3. Not for military use.\n" + BSD_DISCLAIMER: "",
    }
    rows = sorted(scan_licenses(make_docs(list(expected))).collect(), key=lambda r: r.doc_id)
    assert [r.labels for r in rows] == list(expected.values())
    assert [r.license_score for r in rows] == [float(bool(x)) for x in expected.values()] and len(TEMPLATES) > 5


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_benchmark_passages_with_edits(spark, make_docs):
    draw = random.Random(6)
    letters = lambda n: "".join(draw.choices("abcdefghij ", k=n))
    items = [letters(n) for n in (60, 110, 250, 400, 700)]
    texts, planted = [], []
    for i in range(60):
        item = draw.randrange(len(items))
        passage = list(items[item])
        for _ in range(draw.choice([0, 1, 2, 3])):
            passage[draw.randrange(len(passage))] = draw.choice(["", "x", "xy"])
        texts.append(letters(draw.randint(0, 300)) + ("".join(passage).upper().replace(" ", "\n ") if i % 2 else "") + letters(200))
        planted.append({item} if i % 2 else set())
    rows = sorted(with_benchmark_matches(make_docs([*texts, None, ""]), benchmark(spark, [*enumerate(items), (None, items[0]), (9, None), (10, "short")])).collect(), key=lambda r: r.doc_id)
    assert [{m.item_id for m in r.matches} for r in rows] == [*planted, set(), set()]


def test_any_80_characters_of_an_item_are_found(spark, make_docs):
    draw = random.Random(3)
    item = "".join(draw.choices("abcdefghij", k=230))
    runs = [item[i : i + 80] for i in range(151)]
    # Five letters that no item has, with 12 or more left between them.
    edited = ["".join("z" if k % 15 == 9 else c for k, c in enumerate(run)) for run in runs]
    texts = [f"{'x' * draw.randrange(9)} {run} yyyyyy" for run in runs + edited]
    rows = sorted(with_benchmark_matches(make_docs(texts), benchmark(spark, [(4, item)])).collect(), key=lambda r: r.doc_id)
    assert [[tuple(m) for m in r.matches] for r in rows] == [[(4, 0)]] * 151 + [[(4, 5)]] * 151


def test_empty_benchmark(spark, make_docs):
    assert [r.matches for r in with_benchmark_matches(make_docs(["a"]), benchmark(spark, [])).collect()] == [[]]


def test_items_beyond_one_index(spark, make_docs, monkeypatch):
    monkeypatch.setattr("salescope.llm.decontamination.ITEM_CHARS", 100)
    items = [" ".join(f"{k}word{i}" for i in range(20)) for k in range(4)]
    rows = with_benchmark_matches(make_docs([items[3] + " and " + items[0]]), benchmark(spark, [*enumerate(items)])).collect()
    assert [m.item_id for m in rows[0].matches] == [0, 3]
