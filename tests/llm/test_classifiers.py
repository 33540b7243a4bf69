"""Language, toxicity and quality on small made-up corpora whose right answers are known."""

import random
from collections import Counter

import pytest

from salescope.llm.language import identify_languages, train_language_model
from salescope.llm.quality import fit_votes, judge_quality, with_quality_signals
from salescope.llm.toxicity import train_toxicity
from tests.llm.conftest import ascii_words, invented_texts

STEMS = {"en": "the and ing th wh ly sh ou", "de": "sch ung der ich keit ein ö pf", "fr": "eau oi que ez les é ux ç", "es": "ción os ñ que ar las ll í"}


def sentence(draw, lang, n=30):
    return " ".join("".join(draw.choices(STEMS[lang].split(), k=draw.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(make_docs):
    draw = random.Random(3)
    langs = [draw.choice(list(STEMS)) for _ in range(240)]
    docs = make_docs([sentence(draw, x) for x in langs], langs=langs)
    model = train_language_model(docs.filter("doc_id < 160"), per_language=30)
    rows = identify_languages(docs.filter("doc_id >= 160"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95
    assert all(0 <= r.lang_score <= 1 for r in rows)
    odd = make_docs([None, "", "12 !?", "ö", "a", "the " * 50_000])
    found = [r.lang_pred for r in sorted(identify_languages(odd, model).collect(), key=lambda r: r.doc_id)]
    assert found[:3] == ["und"] * 3 and set(found[3:]) <= set(STEMS)


def test_language_without_or_with_one_label(make_docs):
    docs = make_docs(["some text", None])
    assert {r.lang_pred for r in identify_languages(docs, train_language_model(docs)).collect()} == {"und"}
    one = make_docs(["some text", "more"], langs=["en", None])
    assert [r.lang_pred for r in identify_languages(one, train_language_model(one)).collect()] == ["en", "en"]


def test_toxicity_of_held_out_texts(spark, make_docs):
    draw = random.Random(4)
    toxic = [i % 4 == 0 for i in range(900)]
    # Made-up insults, some in disguise.
    texts = [sentence(draw, "en") + (f" you {draw.choice(['blorg', 'SNIRP', 'bl0rg'])}, you {draw.choice(['fnarg', 'blorg'])}! " if t else " ") + sentence(draw, "en") for t in toxic]
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 700] + [(None, 1), (3, None)], "doc_id long, toxic int")
    docs = make_docs([*texts, None, ""])
    rows = {r.doc_id: r.toxicity for r in train_toxicity(docs, labels).score(docs).collect()}
    assert all(0 <= s <= 1 for s in rows.values()) and len(rows) == 902
    assert sum((rows[i] >= 0.5) == toxic[i] for i in range(700, 900)) >= 190
    assert rows[900] == rows[901] < 0.5


def direct_counts(text):
    words = ascii_words(text)
    lines = [x for x in (text or "").split("\n") if ascii_words(x)]
    seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again)


def test_quality_counts_and_verdict(make_docs):
    draw = random.Random(5)
    clean = [sentence(draw, "fr", 120) for _ in range(80)]
    junk = [" ".join(w + "$%" for w in sentence(draw, "en", 90).split()) for _ in range(12)] + [sentence(draw, "en", 90).upper().replace(" ", "!! ") for _ in range(12)]
    texts = [*invented_texts(), "a b a b a", "a a a a", "x y z " * 400, *clean, *junk]
    rows = sorted(judge_quality(make_docs(texts)).collect(), key=lambda r: r.doc_id)
    for row, text in zip(rows, texts, strict=True):
        counts = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert counts == direct_counts(text)
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
    verdicts = [r.kept for r in rows]
    assert all(verdicts[-len(clean) - len(junk) : -len(junk)]) and not any(verdicts[-len(junk) :])


def test_repeats_in_a_text_of_many_different_words(spark):
    numbers = "array_join(transform(sequence(1, {}), i -> string(i)), ' ')"
    texts = spark.range(1).selectExpr(f"{numbers.format(3_000_000)} AS text").union(spark.range(1).selectExpr(f"concat({numbers.format(200_000)}, ' 7 8 9 10') AS text"))
    assert sorted(r.n_repeat_words for r in with_quality_signals(texts).select("n_repeat_words").collect()) == [0, 8]


def test_toxicity_without_enough_labels(spark, make_docs):
    docs, empty = make_docs(["a text", None, ""]), make_docs([])
    for labels in ([], [(0, 1)], [(0, 0), (1, 1)]):
        labels = spark.createDataFrame(labels, "doc_id long, toxic int")
        model = train_toxicity(docs, labels)
        rows = model.score(docs.withColumnRenamed("part", "toxicity"))
        assert rows.columns.count("toxicity") == 1 and all(0 <= r.toxicity <= 1 for r in rows.collect())
        assert train_toxicity(empty, labels).score(empty).collect() == []


def test_vote_model_without_texts(make_docs):
    assert 0 < fit_votes({}, ["a"]).good < 1
    assert judge_quality(make_docs([])).collect() == []


@pytest.mark.parametrize("column", ["toxicity", "lang_pred"])
def test_clashing_columns_are_replaced(make_docs, column):
    docs = make_docs(["a text", "b"], langs=["en", "en"]).withColumnRenamed("part", column)
    assert identify_languages(docs, train_language_model(docs)).columns.count(column) == 1


def test_agreement_decides_which_single_vote_is_believed(spark):
    # "a" mostly speaks together with "b", while "c" speaks against texts that nothing else is wrong with.
    votes = {(1, 1, 1): 1000, (-1, -1, 1): 100, (-1, 1, 1): 5, (1, 1, -1): 60}
    model = fit_votes(votes, ["a", "b", "c"])
    df = spark.createDataFrame(list(votes), "vote_a int, vote_b int, vote_c int").withColumn("good", model.probability() >= 0.5)
    assert {tuple(r)[:3]: r.good for r in df.collect()} == {(1, 1, 1): True, (-1, -1, 1): False, (-1, 1, 1): False, (1, 1, -1): True}


def test_one_vote_against_drops_one_text_and_keeps_another(make_docs):
    draw = random.Random(7)
    prose = [sentence(draw, "en", 120) for _ in range(200)]
    # Two kinds of noise: symbols at every word, which many marks confirm, and bars between words, which words without a letter confirm.
    noise = [text.replace(" ", "$% ") for text in prose[:25]] + [text.replace(" ", " | ") for text in prose[25:50]]
    # Nothing but its symbols speaks against the first text, too few for the rule on marks to take a side, and nothing but their exclamations against the others.
    few_symbols = prose[0].replace(" ", "## ", 45)
    lively = ["! ".join(" ".join(text.split()[i : i + 4]) for i in range(0, 120, 4)) for text in prose[:30]]
    rows = sorted(judge_quality(make_docs([*prose, *noise, few_symbols, *lively])).collect(), key=lambda r: r.doc_id)
    against = [{name for name, vote in r.asDict().items() if name.startswith("vote_") and vote == -1} for r in rows]
    assert against[250] == {"vote_symbols"} and not rows[250].kept
    assert all(a == {"vote_exclamation"} for a in against[251:]) and all(r.kept for r in rows[251:])
