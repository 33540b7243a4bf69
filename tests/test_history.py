"""Merged sales history and monthly segment moves."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from salescope.operators.migration import segment_migration
from salescope.operators.rfm import rfm
from salescope.plans.analytics import clean_lines
from salescope.plans.history import merge_sources, sales_history

RAW = "Invoice string, StockCode string, Description string, Quantity string, InvoiceDate string, Price string, `Customer ID` string, Country string"


def test_a_line_in_several_places_counts_once(spark):
    line = ("1", "a1", "Mug", "2", "2024-01-05 10:00:00", "1.50", "7.0", None)
    lines = spark.createDataFrame([line, line, ("2", "B", None, "x", "2024-01-05 10:00:00", "1", "7", "")], RAW)
    upload = [(f, "1", "A1", "Mug", "2.0", "1/5/2024 10:00", "1.5", "7", "") for f in ("x.csv", "x.csv", "y.csv")]
    uploads = spark.createDataFrame(upload, "SourceFile string, Invoice string, StockCode string, Description string, Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string")
    cleaned = spark.createDataFrame(
        [("1", "A1", "Mug", 2.0, dt.datetime(2024, 1, 5, 10), 1.50001, "7", None, True, 9.0)],
        "Invoice string, StockCode string, Description string, Quantity double, InvoiceDate timestamp_ntz, UnitPrice double, CustomerID string, Country string, IsReturn boolean, Revenue double",
    )
    (row,) = merge_sources(lines, uploads, cleaned).collect()
    assert (row.Sources, row.Revenue, row.IsReturn, row.CustomerID, row.Country) == (4, Decimal(3), False, "7", "")


def test_history_is_written_again_in_place(spark, small_dir, tmp_path):
    first = sorted(map(str, sales_history(spark, small_dir, str(tmp_path / "history")).collect()))
    assert first and first == sorted(map(str, sales_history(spark, small_dir, str(tmp_path / "history")).collect()))


def test_segments_of_a_month_are_those_scored_at_its_end(spark, small_dir):
    clean = clean_lines(spark, small_dir)
    moves = segment_migration(clean).collect()
    months = sorted({m.YearMonth for m in moves})
    for month, after in [(months[0], months[1]), (months[7], months[8])]:
        end = f"{after}-01 00:00:00"
        scored = rfm(clean.filter(f"InvoiceDate < TIMESTAMP_NTZ '{end}'"), end).collect()
        money, people = Counter(), Counter()
        for m in moves:
            if m.YearMonth == month:
                people[m.ToSegment] += m.Customers
                money[m.ToSegment] += m.Monetary
        assert people == Counter(r.Segment for r in scored)
        assert sum(money.values()) == sum(r.Monetary for r in scored)
        left = Counter()
        for m in moves:
            if m.YearMonth == after and m.FromSegment != "New":
                left[m.FromSegment] += m.Customers
        assert left == people
