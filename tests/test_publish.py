"""Writers: the partitioned clean table, CSV copies and the recommendation export round trip."""

from __future__ import annotations

import os

from salescope.plans.publish import read_csv, write_clean_table
from salescope.plans.reports import RECOMMENDATION_SCHEMA, export_recommendations
from salescope.sources.tables import read_clean_table
from tests.conftest import assert_rows_equal

COLUMNS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID", "Country"]


def test_clean_table_round_trip_and_rerun(spark, tmp_path):
    from salescope.operators.cleaning import clean_transactions

    raw = spark.createDataFrame(
        [
            ("1", "K1", "Kettle, large", "2", "2024-01-02 09:00:00", "20", "7", "Norway"),
            ("2", "L2", 'Lamp "Deluxe"\nsecond line', "1", "2024-02-03 10:00:00", "10", None, None),
        ],
        ", ".join(f"{c} string" for c in COLUMNS),
    )
    clean = clean_transactions(raw)
    path, csv_path = str(tmp_path / "clean"), str(tmp_path / "clean_csv")
    write_clean_table(clean, path, csv_path)
    assert sorted(d for d in os.listdir(path) if d.startswith("YearMonth=")) == ["YearMonth=2024-01", "YearMonth=2024-02"]
    assert_rows_equal(read_clean_table(spark, path).collect(), clean.collect())
    back = read_csv(spark, csv_path, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in clean.schema))
    assert_rows_equal(back.collect(), clean.collect())
    write_clean_table(clean, path)
    assert read_clean_table(spark, path).count() == 2


def test_recommendation_export_round_trip(spark, tmp_path):
    # Made-up recommendation text with a comma, quotes and a line break.
    rows = [
        (1, 8, "Quality / Operations", "All", "Spike, again", 'Check "March"\nbatches', 15.4, "High", "Heuristic estimate"),
        (2, 5, "Pricing / Catalogue", "All", "Weak items", "Reprice them", 1.5, "Low", "Heuristic estimate"),
    ]
    recs = spark.createDataFrame(rows, RECOMMENDATION_SCHEMA)
    out = str(tmp_path / "recs")
    export_recommendations(recs, out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    back = read_csv(spark, out, RECOMMENDATION_SCHEMA).orderBy("position").collect()
    assert_rows_equal(back, rows, ordered=True)
