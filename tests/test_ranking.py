"""Distributed exact ranks and percentiles against brute force, and RFM buckets against pandas' qcut."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from salescope.operators.ranking import exact_percentiles, exact_rank, select_ranks
from salescope.operators.rfm import cut_ranks


def _brute_ranks(rows):
    return {r[1]: i + 1 for i, r in enumerate(sorted(rows))}


@pytest.mark.parametrize("rows_per_bucket", [7, 50, 10_000])
def test_exact_rank_matches_sorting(spark, rows_per_bucket):
    rng = random.Random(5)
    # Heavy ties on the metric (a third of all rows share one value), IDs as text.
    rows = [(rng.choice([1, 1, 1, 2, 3, 5, 8]), str(rng.randint(1, 10**6)) + f"-{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "metric long, id string").repartition(5)
    ranked = exact_rank(df, ["metric", "id"], "r", rows_per_bucket=rows_per_bucket)
    got = {r.id: r.r for r in ranked.collect()}
    assert got == _brute_ranks(rows)


@pytest.mark.parametrize("few", [5, 60, 10_000])
def test_selected_ranks_match_sorting(spark, few):
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, 2, 3, 5, 8]), f"{rng.randint(1, 10**6)}-{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "metric long, id string").repartition(5)
    wanted = [1, 2, 750, 1500, 1501, 2999, 3000]
    assert select_ranks(df, ["metric", "id"], [*wanted, 0, 3001], few=few) == {r: sorted(rows)[r - 1] for r in wanted}
    assert select_ranks(df.limit(0), ["metric", "id"], [1]) == {}


def test_exact_rank_of_empty_and_single(spark):
    empty = spark.createDataFrame([], "metric long, id string")
    assert exact_rank(empty, ["metric", "id"], "r").count() == 0
    one = spark.createDataFrame([(3, "a")], "metric long, id string")
    assert [r.r for r in exact_rank(one, ["metric", "id"], "r").collect()] == [1]


def test_exact_percentiles_match_numpy(spark):
    rng = random.Random(11)
    values = [round(rng.uniform(-50, 500), 2) for _ in range(333)] + [7.0] * 40
    df = spark.createDataFrame([(v, f"c{i}") for i, v in enumerate(values)], "v double, id string")
    probs = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    got = exact_percentiles(df, "v", "id", probs, rows_per_bucket=25).first()
    expected = np.percentile(np.array(values), [p * 100 for p in probs], method="linear")
    for i, e in enumerate(expected):
        assert got[f"p{i}"] == pytest.approx(e, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("n", list(range(2, 40)) + [97, 250])
def test_bucket_formula_equals_qcut(n):
    k = min(4, n)
    ranks = pd.Series(range(1, n + 1))
    expected = pd.qcut(ranks, q=k, labels=False) + 1
    got = [1 + sum(r > cut for cut in cut_ranks(n, k)) for r in ranks]
    assert got == list(expected)


def test_rfm_scores_do_not_depend_on_bucketing(spark):
    import os

    from salescope.operators import rfm
    from salescope.plans import analytics
    from tests.conftest import assert_rows_equal, data_root

    clean = analytics.clean_lines(spark, os.path.join(data_root(), "sf0.001"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one_bucket = rfm.rfm(clean).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many_buckets = rfm.rfm(clean).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(one_bucket) > 20
    assert_rows_equal(many_buckets, one_bucket, ordered=True)


def test_scores_of_ties_and_few_customers(spark):
    from salescope.operators.rfm import score_rfm

    for n, expected in ((1, [1]), (2, [3, 4]), (3, [2, 3, 4]), (4, [1, 2, 3, 4]), (5, [1, 1, 2, 3, 4])):
        rows = spark.createDataFrame([(f"c{i}", 7, 2, 5.0) for i in range(n)], "CustomerID string, Recency long, Frequency long, Monetary double")
        scored = sorted(score_rfm(rows).collect(), key=lambda r: r.CustomerID)
        # All metrics tie, so the customer number decides.
        assert [r.F_Score for r in scored] == [r.M_Score for r in scored] == expected
        assert [r.R_Score for r in scored] == ([1] if n == 1 else [5 - x for x in expected] if n >= 4 else [n + 1 - x + (4 - n) for x in expected])
