"""Exact values on a small hand-made table whose results were worked out by hand.

The rows are invented for this test.  Line 2 repeats line 1 once normalised,
the last two lines are invalid, March has no sales, and six known customers
are enough for quantile bucketing to differ from ``ntile``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salescope.operators import cleaning, customers, products, rfm, rules, scenarios, summary
from salescope.plans.analytics import RuleInputs

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
ROWS = [
    ("1001", "k1", "Kettle", "2", "2023-01-02 09:00:00", "20.00", "7.0", "Norway"),
    ("1001", " K1", "Kettle", "2", "2023-01-02 09:00:00", "20.00", "7", "Norway"),
    ("1001", "post", "Postage", "1", "2023-01-02 09:00:00", "5.00", "7", "Norway"),
    ("1002", "K1", "Kettle", "1", "2023-01-10 14:00:00", "20.00", "10", "Chile"),
    ("1003", "L2", "Lamp", "3", "2023-01-20 14:00:00", "10.00", None, "Norway"),
    ("1004", "K1", "Kettle", "5", "2023-02-06 09:00:00", "20.00", "8", "Japan"),
    ("C1005", "K1", "Kettle", "-2", "2023-02-14 11:00:00", "20.00", "8", "Japan"),
    ("1006", "L2", "Lamp", "1", "2023-04-03 14:00:00", "10.00", "9", "Chile"),
    ("1007", "L2", "Lamp", "6", "2023-04-11 09:00:00", "10.00", "7", "Norway"),
    ("1008", "T3", "Tray", "4", "2023-04-12 16:00:00", "2.50", "11", "Norway"),
    ("1009", "T3", "Tray", "2", "2023-04-19 23:00:00", "2.50", "10", "Chile"),
    ("1010", "T3", "Tray", "6", "2023-04-20 08:00:00", "2.50", "12", "Japan"),
    ("1011", "T3", "Tray", "0", "2023-04-20 08:00:00", "2.50", "12", "Japan"),
    ("1012", "T3", "Tray", "1", "2023-04-20 08:00:00", "0", "12", "Japan"),
    ("1013", "T3", "Tray", "1", "not a date", "2.50", "12", "Japan"),
]


@pytest.fixture(scope="module")
def clean(spark):
    raw = spark.createDataFrame(ROWS, ", ".join(f"`{h}` string" for h in HEADER))
    return cleaning.clean_transactions(raw).cache()


def test_cleaning_keeps_twelve_rows(clean):
    rows = clean.collect()
    assert len(rows) == 12
    assert sum(not r.IsProduct for r in rows) == 1
    assert sum(r.IsReturn for r in rows) == 1
    assert sum(r.CustomerID == "Guest" for r in rows) == 1
    assert sum(r.Quantity == 0 for r in rows) == 1
    assert {r.CustomerID for r in rows} == {"7", "8", "9", "10", "11", "12", "Guest"}


def test_kpi_summary(clean):
    k = summary.kpi_summary(clean).first()
    assert k.total_revenue == 255.0
    assert k.total_orders == 11
    assert k.avg_order_value == 23.18
    assert k.unique_customers == 6
    assert k.top_country == "Norway"
    assert k.best_product == "Kettle"
    assert k.return_rate_pct == 8.33


def test_figures_without_their_columns_are_null(clean):
    full = summary.kpi_summary(clean).first().asDict()
    lacking = {
        "Invoice": {"total_orders", "avg_order_value"},
        "CustomerID": {"unique_customers"},
        "Country": {"top_country"},
        "Description": {"best_product"},
        "IsReturn": {"return_rate_pct", "best_product"},
    }
    for column, figures in lacking.items():
        found = summary.kpi_summary(clean.drop(column)).first().asDict()
        assert found == {name: None if name in figures else value for name, value in full.items()}
    values = customers.customer_lifetime_value(clean.drop("Invoice")).collect()
    assert {(r.Orders, r.AvgOrderValue) for r in values} == {(None, None)}
    assert [r.TotalRevenue for r in values] == [r.TotalRevenue for r in customers.customer_lifetime_value(clean).collect()]


def test_dense_month_grid_for_top_two(clean):
    rows = products.monthly_product_revenue(clean, 2).collect()
    grid = {(r.YearMonth, r.Description): r.Revenue for r in rows}
    assert len(rows) == 8
    assert [grid[(m, "Kettle")] for m in ("2023-01", "2023-02", "2023-03", "2023-04")] == [60, 100, 0, 0]
    assert [grid[(m, "Lamp")] for m in ("2023-01", "2023-02", "2023-03", "2023-04")] == [30, 0, 0, 70]
    assert products.monthly_product_revenue(clean, 0).count() == 0


def test_product_return_rate(clean):
    rows = products.public_return_rates(products.product_return_rate(clean)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.StockCode, r.SalesUnits, r.ReturnedUnits) == ("K1", 8, 2)
    assert (r.SalesTransactions, r.ReturnTransactions, r.ReturnRate_pct) == (3, 1, 25.0)


def test_rfm_scores_with_reference_date(clean):
    scored = rfm.rfm(clean, reference_date=dt.datetime(2023, 4, 21, 8, 0))
    got = {r.CustomerID: (r.Recency, r.Frequency, float(r.Monetary), r.R_Score, r.F_Score, r.M_Score, r.Segment) for r in scored.collect()}
    assert got == {
        "10": (1, 2, 25.0, 4, 4, 3, "Champions"),
        "11": (8, 1, 10.0, 3, 1, 1, "One-Time Buyers"),
        "12": (1, 1, 15.0, 4, 1, 2, "One-Time Buyers"),
        "7": (9, 2, 100.0, 2, 4, 4, "At Risk"),
        "8": (73, 1, 100.0, 1, 2, 4, "One-Time Buyers"),
        "9": (17, 1, 10.0, 1, 3, 1, "One-Time Buyers"),
    }


def test_recommendations_in_impact_order(clean):
    inputs = RuleInputs(clean, reference_date=dt.datetime(2023, 4, 21, 8, 0))
    recs = inputs.recommendations().collect()
    assert [(r.rule, r.impact_pct) for r in recs] == [
        (8, 15.4),
        (2, 7.7),
        (7, 6.7),
        (6, 4.2),
        (4, 2.5),
        (5, 1.5),
        (1, 0.5),
    ]
    assert [r.position for r in recs] == list(range(1, 8))
    peak = inputs.peak_hours().first()
    assert peak.share_pct == 103.9
    assert inputs.potential_loyalists().count() == 0
    counts = rules.recommendation_counts(inputs.recommendations()).first()
    assert (counts.total, counts.high, counts.medium, counts.low) == (7, 4, 2, 1)


def test_scenario_bases_and_default_projection(spark, clean):
    scored = rfm.rfm(clean, reference_date=dt.datetime(2023, 4, 21, 8, 0))
    bases = scenarios.scenario_bases(clean, scored).first()
    assert (bases.base_revenue, bases.vip_pool, bases.risk_pool, bases.lost_revenue) == (255.0, 25.0, 100.0, 40.0)
    assert bases.new_pool == pytest.approx(12.75)
    proj = scenarios.scenario_projection(scenarios.default_scenario(spark), scenarios.scenario_bases(clean, scored)).first()
    assert proj.total_uplift == pytest.approx(29.1375)
    assert proj.projected_revenue == pytest.approx(284.1375)


def test_fired_rules_match_the_duckdb_statement(clean):
    import duckdb
    import pandas as pd

    con = duckdb.connect()
    frame = pd.DataFrame(ROWS, columns=[h.replace(" ", "_") for h in HEADER])
    con.register("golden", frame)
    con.execute("CREATE VIEW invoice_lines AS SELECT * FROM golden")
    expected = con.execute(rules.FIRED_RULES_SQL).fetchall()
    got = sorted((r.rule, r.priority) for r in RuleInputs(clean).recommendations().collect())
    assert got == expected
    assert 3 not in {rule for rule, _ in expected}
