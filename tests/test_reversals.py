"""Returns matched to purchases, lines put aside, and analyses of lines that lack columns: values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salescope.operators import quarantine
from salescope.operators.reversals import match_returns


def _line(customer, code, day, hour, quantity, product=True):
    return customer, code, dt.datetime(2024, 1, day, hour), Decimal(quantity), product


def test_returns_take_back_the_latest_purchases_first(spark):
    lines = [
        _line("5", "K1", 1, 9, 4), _line("5", "K1", 3, 9, 1), _line("5", "K1", 3, 9, 1), _line("5", "K1", 4, 8, -3),
        _line("5", "K1", 5, 9, 2), _line("5", "K1", 5, 9, -1), _line("5", "K1", 6, 9, -9), _line("5", "K1", 7, 9, 50),
        _line("6", "K1", 2, 9, -1), _line("6", "L2", 1, 9, 7), _line("Guest", "K1", 2, 9, -1), _line("6", "", 2, 9, -1), _line("6", "POST", 2, 9, -1, False),
        (None, "K1", None, None, True),
    ]
    df = spark.createDataFrame(lines, "CustomerID string, StockCode string, InvoiceDate timestamp_ntz, Quantity decimal(12,3), IsProduct boolean")
    found = {(r.CustomerID, r.ReturnedAt.day, r.BoughtAt and r.BoughtAt.day): (r.Units, r.DaysKept) for r in match_returns(df).collect()}
    assert found == {
        ("5", 4, 3): (2, 0),
        ("5", 4, 1): (1, 2),
        ("5", 5, 5): (1, 0),
        ("5", 6, 5): (1, 1),
        ("5", 6, 1): (3, 5),
        ("5", 6, None): (5, None),
        ("6", 2, None): (1, None),
    }
    assert match_returns(df.limit(0)).count() == 0


def test_returns_are_matched_with_one_shuffle(spark):
    lines = spark.createDataFrame([_line("5", "K1", 1, 9, 4), _line("5", "K1", 2, 9, -1)], "CustomerID string, StockCode string, InvoiceDate timestamp_ntz, Quantity decimal(12,3), IsProduct boolean")
    assert match_returns(lines)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_quarantine_gives_every_reason_once_per_distinct_line(spark):
    rows = [("a", "1", "2.5", "2024-01-01 10:00")] * 2 + [("b", "x", "0", "soon")] * 3 + [("B", "x", "0", "soon"), (None, None, None, None), ("c", "1", "-1", "2024-01-01 10:00")]
    df = spark.createDataFrame(rows, "Invoice string, Quantity string, Price string, InvoiceDate string")
    found = {r.Invoice: tuple(r)[4:] for r in quarantine.quarantined_lines(df).collect()}
    assert found == {"b": (3, True, True, True), "B": (1, True, True, True), None: (1, True, True, True), "c": (1, False, True, False)}
