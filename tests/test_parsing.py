"""Text clean-up and strict parsing of export fields."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salescope.functions import elapsed_whole_days, parse_decimal, parse_local_timestamp, strip_ws
from salescope.operators.cleaning import normalize_customer_id, normalize_stock_code


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_timestamps_in_accepted_layouts_only(spark):
    values = [
        "2024-01-05 09:07:00",
        "2024-05-26 16:12",
        "2025-04-22T12:41:00",
        "5/19/2025 9:07",
        "12/18/2024 13:24",
        "2024-1-5 09:07:00",
        "2024-02-30 10:00:00",
        "2023-02-29 10:00:00",
        "0000-00-00 00:00:00",
        "2024-13-01 09:00:00",
        "31/31/2024 10:00",
        "2024-03-10 24:30:00",
        "TBC",
        "",
        None,
        "2024-03-10 02:30:00",
    ]
    got = _one_col(spark, values, parse_local_timestamp)
    assert got[:5] == [
        dt.datetime(2024, 1, 5, 9, 7),
        dt.datetime(2024, 5, 26, 16, 12),
        dt.datetime(2025, 4, 22, 12, 41),
        dt.datetime(2025, 5, 19, 9, 7),
        dt.datetime(2024, 12, 18, 13, 24),
    ]
    assert got[5:15] == [None] * 10
    # Local wall-clock time: a daylight-saving gap in some zone does not move it.
    assert got[15] == dt.datetime(2024, 3, 10, 2, 30)


def test_plain_decimals_only(spark):
    values = ["3", "-2", "12.0", "2.5", "+4", ".5", "NaN", "inf", "1,000", "12 pcs", "£2.50", "1e3", "", None, "two"]
    got = _one_col(spark, values, lambda c: parse_decimal(c, 12, 3))
    assert got[:6] == [Decimal("3"), Decimal("-2"), Decimal("12"), Decimal("2.5"), Decimal("4"), Decimal("0.5")]
    assert got[6:] == [None] * 9


def test_customer_ids(spark):
    values = ["12345.0", " 12345 ", "\t12345.0", "", None, ".0", "12345.00", "Guest"]
    assert _one_col(spark, values, normalize_customer_id) == ["12345", "12345", "12345", "Guest", "Guest", "Guest", "12345.00", "Guest"]


def test_stock_codes_and_white_space(spark):
    assert _one_col(spark, [" post", "\t60614l ", None, "bank charges"], normalize_stock_code) == ["POST", "60614L", "", "BANK CHARGES"]
    assert _one_col(spark, ["  a b  \t"], strip_ws) == ["a b"]


def test_elapsed_days_floor(spark):
    df = spark.createDataFrame(
        [
            (dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 2, 1, 0)),
            (dt.datetime(2024, 1, 1, 8, 0), dt.datetime(2024, 1, 3, 8, 0)),
            (dt.datetime(2024, 1, 3, 9, 0), dt.datetime(2024, 1, 2, 8, 0)),
        ],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(elapsed_whole_days(F.col("a"), F.col("b"))).collect()] == [0, 2, -2]


def test_values_that_end_in_a_line_break_are_rejected(spark):
    # Made-up dirt: a plain value followed by a line break is not a plain value.
    from salescope.functions.parse import parse_decimal, parse_local_timestamp

    rows = spark.createDataFrame([("3\n", "2024-01-02 09:00\n"), ("3", "1/2/2024 9:00\n"), ("3", "2024-01-02 09:00")], "n string, t string")
    found = [tuple(r) for r in rows.select(parse_decimal(F.col("n"), 12, 3).isNull(), parse_local_timestamp(F.col("t")).isNull()).collect()]
    assert found == [(True, True), (False, True), (False, False)]
