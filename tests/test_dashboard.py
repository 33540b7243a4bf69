"""Dashboard panels of every selection equal the analysis of that selection's lines alone."""

from __future__ import annotations

import pytest

from salescope.operators import cleaning
from salescope.plans import analytics
from tests.test_golden import HEADER, ROWS


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_transactions(spark.createDataFrame(ROWS, ", ".join(f"`{h}` string" for h in HEADER))).cache()


def test_published_panels_of_a_date_range_are_replaced(spark, small_dir, tmp_path):
    out = str(tmp_path / "panels")
    analytics.publish_dashboard(spark, small_dir, out_dir=out)
    panels = analytics.publish_dashboard(spark, small_dir, "2024-11-01", "2024-11-30", out).filter("panel = 'monthly_revenue'")
    assert {r.item for r in panels.collect()} == {"2024-11"}
    assert panels.groupBy("selection", "item", "measure").count().filter("count > 1").isEmpty()
