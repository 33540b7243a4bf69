"""The whole pipeline on a small table."""

import corpus_pipeline
from tests.llm.conftest import invented_texts


def test_stages_keep_columns_and_clean_rows(spark, make_docs, tmp_path):
    texts = invented_texts() + ["12345", "\n".join(f"own line {i} of this text" for i in range(30))]
    langs = ["en" if i % 2 else None for i in range(len(texts))]
    make_docs(texts, langs=langs).write.parquet(str(tmp_path / "documents.parquet"))
    item = " ".join(texts[20].split())[:200]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert len(texts) - 1 in kept and not kept & {0, 1, 2, 20, len(texts) - 2}


def test_near_copies_share_four_fifths_of_five_word_runs(spark, make_docs, tmp_path):
    def pair(name, n):
        words = [f"{name}{i}" for i in range(n)]
        return [" ".join(words), " ".join([*words[: n // 2], "changed", *words[n // 2 + 1 :]])]

    # One changed word of n leaves n - 9 of n + 1 runs: 41 / 51 and 39 / 49.
    make_docs(pair("a", 50) + pair("b", 48)).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path)).collect()) == [0, 2, 3]


def test_repeated_and_missing_ids_among_near_copies(spark, make_docs, tmp_path):
    text = {name: " ".join(f"{name}{i}" for i in range(60)) for name in "abc"}
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "a"), (None, "b"), (None, "c"), (None, "c")]
    make_docs([text[t] for _, t in rows], ids=[i for i, _ in rows]).repartition(1).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = [(r.doc_id, r.text[0]) for r in corpus_pipeline.keep_one_of_similar(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == [(1, "a"), (2, "b"), (None, "c")]


def test_no_documents(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_missing_languages_are_filled_in(spark, make_docs, tmp_path):
    # Made-up sentences; some of the last documents have no language given.
    words = {"en": "the house and the garden with this river", "de": "das haus und der garten mit diesem fluss"}
    truth = ["en" if i % 2 else "de" for i in range(40)]
    texts = [" ".join(words[lang].split()[i % 5 :] * 3) for i, lang in enumerate(truth)]
    make_docs(texts, langs=[None if i % 4 > 1 and i > 29 else lang for i, lang in enumerate(truth)]).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert [r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).orderBy("doc_id").collect()] == truth
