"""The delivery table equals a clean of all lines, before, during and after compaction."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from salescope import schema as S
from salescope.operators.cleaning import clean_transactions
from salescope.sources.tables import read_table
from salescope.sources.versions import VersionedTable
from salescope.streaming.deliveries import DELIVERY, DeliverySink, clean_table_compaction, compact, read_deliveries
from tests.conftest import assert_rows_equal

COLUMNS = "line_id long, batch_no long, arrived_at timestamp_ntz, Invoice string, StockCode string, Description string, Quantity string, InvoiceDate string, Price string, Customer_ID string, Country string"
DAY = dt.datetime(2024, 5, 1, 2)


def _batch(spark, *lines):
    """Made-up deliveries: day of arrival, stock code, date and quantity of each line."""
    rows = [(i, day, DAY + dt.timedelta(days=day), "1", code, None, quantity, when, "2.5", "7", "Norway") for i, (day, code, when, quantity) in enumerate(lines)]
    return spark.createDataFrame(rows, COLUMNS)


def _files(table):
    return {os.path.join(folder, name) for path in table.paths() for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


@pytest.fixture
def filled(spark, tmp_path):
    batches = [
        _batch(spark, (0, "a", "2024-04-30 09:00", "1"), (0, "A ", "2024-04-30 09:00", "1.0"), (1, "a", "2024-04-30 09:00", "1"), (1, "b", "2024-03-02 09:00", "2"), (1, "b", "no date", "2")),
        _batch(spark, (9, "b", "2024-03-02 09:00", "2"), (9, "c", "2024-03-02 09:00", "2"), (10, "d", "2024-05-09 10:00", "-1")),
        _batch(spark, (11, "x", "2024-05-10 10:00", "none")),
    ]
    root = str(tmp_path / "table")
    for number, batch in enumerate(batches):
        DeliverySink(root)(batch, number)
    everything = batches[0].union(batches[1]).union(batches[2])
    return VersionedTable(spark, root), clean_transactions(everything.drop("line_id", "batch_no", "arrived_at")).collect(), batches


def _clean(table):
    return read_deliveries(table).select(*S.CLEAN_COLUMNS).collect()


def test_repeated_batches_change_nothing(filled):
    table, expected, batches = filled
    assert_rows_equal(_clean(table), expected)
    DeliverySink(table.root)(batches[1], 1)
    assert table.current()[0] == 3
    assert_rows_equal(_clean(table), expected)


def test_compaction_moves_old_deliveries_only(filled):
    table, expected, batches = filled
    before = _files(table)
    reader = read_deliveries(table).select(*S.CLEAN_COLUMNS)
    # The latest delivery came on day 11, so days 0 and 1 are more than a week old.
    assert compact(table) == 2
    after = _files(table)
    assert_rows_equal(_clean(table), expected)
    assert_rows_equal(reader.collect(), expected)
    assert len(after - before) == 2 and len(after & before) == 2  # two months; the deliveries of days 9 and 10
    table.remove_replaced()
    assert not any(os.path.exists(f) for f in before - after) and all(os.path.exists(f) for f in after)
    assert compact(table) == 0 and _files(table) == after
    # The stream goes on, and later settled rows join their month's files.
    batch = batches[0].union(batches[1]).sparkSession
    DeliverySink(table.root)(_batch(batch, (30, "a", "2024-04-30 09:00", "1"), (30, "e", "2024-04-30 09:00", "1")), 3)
    assert compact(table) == 2
    rows = read_deliveries(table).groupBy(S.YEAR_MONTH, DELIVERY).count().collect()
    assert {(r[0], r[1] == "settled"): r[2] for r in rows} == {("2024-03", True): 2, ("2024-04", True): 1, ("2024-05", True): 1, ("2024-04", False): 1}


def test_interrupted_compaction_is_repeated(filled, monkeypatch):
    table, expected, _ = filled
    with monkeypatch.context() as broken:
        broken.setattr(VersionedTable, "update", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            compact(table)
    assert_rows_equal(_clean(table), expected)
    assert compact(table) == 2
    assert_rows_equal(_clean(table), expected)


def test_stored_feed_streams_and_compacts(spark, small_dir):
    found = clean_table_compaction(spark, small_dir).collect()
    assert clean_table_compaction(spark, small_dir).collect() == found  # resumes: nothing new arrives
    lines = read_table(spark, small_dir, "export_feed")
    latest = lines.agg({"arrived_at": "max"}).first()[0]
    first = {}
    for row in clean_transactions(lines.drop("line_id", "batch_no")).collect():
        key = tuple(row[c] for c in S.CLEAN_COLUMNS)
        first[key] = min(first.get(key, row.arrived_at), row.arrived_at)
    months = defaultdict(lambda: [0, 0, 0])
    for key, arrived in first.items():
        month = months[f"{key[4]:%Y-%m}"]
        month[arrived >= latest - dt.timedelta(days=7)] += 1
        month[2] += key[-1]
    assert [tuple(r) for r in found] == [(m, *v) for m, v in sorted(months.items())]
