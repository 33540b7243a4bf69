"""The clean table and scores are published once per input version and re-published when the export changes."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from salescope.plans.store import published_clean_lines, published_scores
from tests.conftest import data_root


def test_publish_once_per_input_version(spark, tmp_path):
    folder = tmp_path / "data"
    folder.mkdir()
    source = os.path.join(data_root(), "sf0.001", "invoice_lines.parquet")
    shutil.copyfile(source, folder / "invoice_lines.parquet")
    first = published_clean_lines(spark, str(folder))
    again = published_clean_lines(spark, str(folder))
    assert first.inputFiles() == again.inputFiles()
    scores = published_scores(spark, str(folder))
    assert scores.inputFiles() == published_scores(spark, str(folder)).inputFiles()
    # A changed export (here: the first thousand lines only) is cleaned again.
    table = pq.read_table(source).slice(0, 1000)
    pq.write_table(table, folder / "invoice_lines.parquet")
    changed = published_clean_lines(spark, str(folder))
    assert changed.inputFiles() != first.inputFiles()
    assert changed.count() < first.count()


def test_one_day_reads_one_month(spark, small_dir):
    from salescope.plans.analytics import clean_lines_between

    day = clean_lines_between(spark, small_dir, "2024-11-14", "2024-11-14")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(YearMonth" in plan
    assert day.count() == published_clean_lines(spark, small_dir).filter("date(InvoiceDate) = '2024-11-14'").count() > 0


def test_a_broken_first_batch_can_be_repeated(spark, small_dir, tmp_path):
    from salescope.sources.tables import read_invoice_lines
    from salescope.streaming.ingest import CleanTableSink, read_streamed_clean_table

    table = tmp_path / "clean"
    (table / "_temporary").mkdir(parents=True)  # what a writer leaves that died in its first batch
    CleanTableSink(str(table)).process(read_invoice_lines(spark, small_dir), 0)
    assert read_streamed_clean_table(spark, str(table)).count() == published_clean_lines(spark, small_dir).count()
