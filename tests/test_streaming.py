"""The streaming sink keeps the clean and monthly tables equal to the batch results, across replays and restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from salescope.operators.cleaning import clean_transactions
from salescope.streaming.ingest import  raw_line_stream, read_streamed_clean_table, start_clean_ingest
from tests.conftest import assert_rows_equal

COLUMNS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer_ID", "Country"]
# Made-up export lines: a repeat inside a batch, a repeat in a later batch, a late line, junk.
BATCHES = [
    [
        ("1", "k1", "Kettle", "2", "2024-03-01 09:00:00", "20", "7.0", "Norway"),
        ("1", "K1 ", "Kettle", "2", "2024-03-01 09:00:00", "20.00", "7", "Norway"),
        ("2", "L2", "Lamp", "1", "2024-03-05 10:00:00", "10", None, "Chile"),
    ],
    [
        ("3", "T3", None, "4", "2024-04-02 11:00", "2.5", "8", None),
        ("2", "L2", "Lamp", "1", "2024-03-05 10:00:00", "10", None, "Chile"),
        ("4", "L2", "Lamp", "-1", "2024-01-15 12:00:00", "10", "9", "Chile"),
        ("5", "L2", "Lamp", "two", "2024-04-03 12:00:00", "10", "9", "Chile"),
    ],
    [
        ("6", "POST", "Postage", "1", "4/7/2024 8:30", "5", "8", "Norway"),
        ("3", "T3", None, "4", "2024-04-02T11:00:00", "2.5", "8", None),
    ],
]


def _frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def test_stream_restarts_from_checkpoint(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    schema = _frame(spark, BATCHES[0]).schema
    table, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")

    def drop(i, rows):
        path = landing / f"part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist([dict(zip(COLUMNS, r)) for r in rows], schema=pa.schema([(c, pa.string()) for c in COLUMNS])), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    drop(0, BATCHES[0])
    start_clean_ingest(raw_line_stream(spark, str(landing), schema), table, ckpt, available_now=True).awaitTermination()
    drop(1, BATCHES[1])
    drop(2, BATCHES[2])
    drop(3, BATCHES[0])
    start_clean_ingest(raw_line_stream(spark, str(landing), schema), table, ckpt, available_now=True).awaitTermination()
    expected = clean_transactions(_frame(spark, [r for b in BATCHES for r in b]))
    assert_rows_equal(read_streamed_clean_table(spark, table).collect(), expected.collect())


def test_stored_export_streams_into_the_batch_result(spark, small_dir):
    from salescope.plans import analytics
    from salescope.streaming.ingest import incremental_clean_ingest, streaming_monthly_revenue

    streamed, batch = incremental_clean_ingest(spark, small_dir), analytics.clean_transactions(spark, small_dir)
    assert streamed.count() == batch.count() and streamed.exceptAll(batch).isEmpty()
    assert streaming_monthly_revenue(spark, small_dir).collect() == analytics.monthly_revenue(spark, small_dir).collect()
