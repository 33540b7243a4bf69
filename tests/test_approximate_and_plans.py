"""Approximate analyses within their stated error, and the shape of the physical plans."""

from __future__ import annotations

import os

import numpy as np
import pytest

from salescope.operators import customers
from salescope.operators.ranking import exact_rank
from salescope.plans import analytics
from tests.conftest import data_root


@pytest.fixture(scope="module")
def clean(spark):
    return analytics.clean_lines(spark, os.path.join(data_root(), "sf0.01"))


def test_approx_clv_percentiles_within_rank_window(clean):
    clv = customers.customer_lifetime_value(clean)
    values = np.sort(np.array([float(r.TotalRevenue) for r in clv.collect()]))
    n = len(values)
    for r in customers.approx_clv_percentiles(clv).collect():
        ranks = np.nonzero(values == r.value)[0] + 1
        assert len(ranks) > 0
        target = r.percentile * n
        assert np.min(np.abs(ranks - target)) <= 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        analytics.monthly_revenue,
        analytics.product_return_rate,
        analytics.kpi_summary,
        analytics.customer_lifetime_value,
        analytics.recommendations,
    ],
)
def test_analytic_plans_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_rank_windows_are_partitioned(spark):
    df = spark.range(0, 1000).selectExpr("id % 7 AS metric", "cast(id AS string) AS id")
    plan = _plan(exact_rank(df, ["metric", "id"], "r", rows_per_bucket=100))
    windows = [line for line in plan.splitlines() if "Window [" in line or "Window " in line.strip()[:8]]
    ranked_windows = [w for w in windows if "row_number" in w]
    assert ranked_windows and all("_bucket" in w for w in ranked_windows)


def test_clean_scan_prunes_columns(spark):
    df = analytics.monthly_revenue(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    # Monthly revenue needs the invoice, date, revenue and customer only.
    for scan in scans:
        assert "Description" not in scan.split("ReadSchema")[-1]
