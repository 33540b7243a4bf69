"""Hashed n-gram classifier: held-out accuracy, scores against direct dot products, and odd inputs."""

import random
import zlib

import numpy as np

from salescope.llm.classifier import AGAIN, INTERCEPT, learn, score_quality, sparse_features, train_quality
from salescope.llm.jobs import quality_classifier
from tests.llm.conftest import invented_texts


def made_up(draw, good):
    words = ["".join(draw.choices("abcdefg", k=draw.randint(2, 6))) for _ in range(60)]
    return " ".join(words) if good else draw.choice([" ".join(w + "###" for w in words), " ".join(words[:3] * 20)])


def test_held_out_accuracy_of_the_job(spark, make_docs, tmp_path):
    draw = random.Random(2)
    truth = [draw.random() < 0.7 for _ in range(600)]
    make_docs([*(made_up(draw, t) for t in truth), None, ""]).write.parquet(str(tmp_path / "documents.parquet"))
    # Labels of held-out documents are wrong on purpose: learning from them would show.
    held = [zlib.crc32(str(i).encode()) % 4 == 2 for i in range(602)]
    labels = [(i, int(t != held[i])) for i, t in enumerate(truth)] + [(None, 1), (5, None), (10**9, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = sorted(quality_classifier(spark, str(tmp_path)).collect())
    assert [r.held_out for r in rows] == held and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)
    assert np.mean([r.predicted == t for r, t in zip(rows, truth) if r.held_out]) > 0.95
    assert rows[600].score == rows[601].score


def test_scores_are_dot_products(make_docs):
    texts = [*invented_texts(), "long " * 100_000]
    weights = np.random.default_rng(1).normal(size=AGAIN + 1)
    docs = make_docs(texts).withColumnRenamed("part", "quality_score")
    scored = score_quality(docs, weights)
    assert scored.columns.count("quality_score") == 1
    for row in scored.collect():
        data = np.frombuffer((row.text or "").encode(), np.uint8)
        codes, values, _ = sparse_features(data, np.array([0, len(data)]))
        assert np.isclose(row.quality_score, 1 / (1 + np.exp(-np.dot(weights[codes], values))))
        grams = codes < INTERCEPT
        assert np.isclose((values[grams] ** 2).sum(), 1) or not grams.any()


def test_updates_follow_the_closed_form():
    # After one update from nothing, the weight of a feature is that of the regularised leader for its one gradient.
    z, n = np.zeros(3), np.zeros(3)
    learn([(1.0, np.array([0, 2]), np.array([1.0, 0.01]))], z, n)
    assert z.tolist() == [-0.5, 0.0, -0.005] and n.tolist() == [0.25, 0.0, 0.000025]


def test_without_labels_or_documents(spark, make_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = make_docs(["a", None])
    weights = train_quality(docs, labels)
    assert not weights.any() and [r.quality_score for r in score_quality(docs, weights).collect()] == [0.5, 0.5]
    assert score_quality(make_docs([]), weights).collect() == []
