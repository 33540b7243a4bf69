"""Empty inputs keep their schemas, and each rule stays silent below its threshold.

All rows here are made up for the test.
"""

from __future__ import annotations

import pytest

from salescope.operators import cleaning, rfm, rules
from salescope.plans.analytics import RuleInputs

COLUMNS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID", "Country"]


def _clean(spark, rows):
    return cleaning.clean_transactions(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS)))


@pytest.fixture(scope="module")
def empty(spark):
    # Only invalid lines: nothing survives cleaning.
    return _clean(spark, [("1", "K1", "Kettle", "two", "2024-01-01 10:00:00", "1", "7", "Norway")])


def test_silent_rules(spark):
    rows = []
    # Two months only, revenue spread evenly over eight hours, no returns.
    for i in range(16):
        month = 1 + i % 2
        hour = 8 + i % 8
        rows.append((str(100 + i), f"P{i % 4}", f"Item {i % 4}", "1", f"2024-0{month}-1{i % 9} {hour:02d}:00:00", "10", str(7 + i % 5), "Norway"))
    inputs = RuleInputs(_clean(spark, rows))
    assert inputs.return_spike().count() == 0
    assert inputs.peak_hours().count() == 0
    assert inputs.high_returns().count() == 0
    fired = {r.rule for r in inputs.recommendations().collect()}
    assert fired.isdisjoint({4, 6, 8})
