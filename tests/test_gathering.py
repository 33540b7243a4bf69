"""Lines are gathered by month in the one shuffle that finds repeats, and a stored export streams in as one batch."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salescope.operators import cleaning
from salescope.plans.publish import write_months
from salescope.sources.tables import read_clean_table, read_invoice_lines
from salescope.streaming.ingest import incremental_clean_ingest, streaming_monthly_revenue
from tests.conftest import data_root


def test_one_shuffle_cleans_and_gathers(spark, small_dir, tmp_path):
    raw = read_invoice_lines(spark, small_dir)
    expected = cleaning.clean_transactions(raw.union(raw))
    gathered = cleaning.clean_by_month(raw.union(raw))
    assert gathered._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    write_months(gathered, str(tmp_path / "clean"))
    written = read_clean_table(spark, str(tmp_path / "clean"))
    assert written.count() == expected.count() and written.exceptAll(expected).isEmpty()
    files = [name for _, _, names in os.walk(tmp_path / "clean") for name in names if name.endswith(".parquet")]
    assert len(files) == cleaning.with_month(expected).select("YearMonth").distinct().count()


def test_each_field_is_parsed_once(spark, small_dir):
    plan = cleaning.parse_lines(read_invoice_lines(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("try_cast(Quantity") == 1


def test_lines_of_one_file_are_dealt_out_before_parsing(spark, small_dir):
    raw = read_invoice_lines(spark, small_dir)
    assert raw.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
    lines = cleaning.clean_by_month(raw, spread=True)
    # The lines are dealt out once before parsing and once by month.
    assert lines._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    expected = cleaning.clean_transactions(raw)
    assert lines.count() == expected.count() and lines.exceptAll(expected).isEmpty()


def test_months_of_year_zero_are_gathered(spark):
    row = ("1", "K1", "Kettle", "2", "0000-02-03 10:00:00", "20", "7", "Norway")  # made up: a year that Python's dates lack
    raw = spark.createDataFrame([row] * 2, ", ".join(f"{c} string" for c in ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID", "Country")))
    assert cleaning.clean_by_month(raw).count() == 1


def test_large_months_are_shared_out(spark, small_dir):
    lines = cleaning.parse_lines(read_invoice_lines(spark, small_dir))
    parts = cleaning.gather_months(lines, lines.limit(5000), lines.columns, part_lines=100)
    assert parts.count() == lines.count()
    assert parts.dropDuplicates().count() == lines.distinct().count()
    assert parts.select(cleaning.MONTH_PART).distinct().count() >= 50


def test_no_task_gets_several_parts(spark, small_dir):
    lines = cleaning.parse_lines(read_invoice_lines(spark, small_dir))
    parts = cleaning.gather_months(lines, lines, lines.columns, part_lines=100)
    held = parts.select(F.spark_partition_id().alias("task"), cleaning.MONTH_PART).distinct().groupBy("task").count()
    assert held.count() == parts.rdd.getNumPartitions()
    assert held.agg({"count": "max"}).first()[0] == 1


def _export_of_many_files(folder) -> str:
    lines = pq.read_table(os.path.join(data_root(), "sf0.001", "invoice_lines.parquet"))
    (folder / "invoice_lines.parquet").mkdir()
    for k in range(6):
        pq.write_table(lines.slice(k * 500, 700), folder / "invoice_lines.parquet" / f"part-{k}.parquet")
    return str(folder)


def test_many_stored_files_stream_in_one_batch(spark, tmp_path):
    data_dir = _export_of_many_files(tmp_path)
    streamed = incremental_clean_ingest(spark, data_dir)
    expected = cleaning.clean_transactions(read_invoice_lines(spark, data_dir))
    assert streamed.count() == expected.count() and streamed.exceptAll(expected).isEmpty()
    assert {file.split("ingest_batch=")[1].split("/")[0] for file in streamed.inputFiles()} == {"0"}
