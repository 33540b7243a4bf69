"""Versioned tables: readers see whole versions, broken writers leave nothing, only own folders are removed."""

from __future__ import annotations

import os

import pytest

from salescope.sources import versions
from salescope.sources.versions import VersionedTable, VersionTaken


def _write(spark, n):
    return lambda path: spark.range(n).write.parquet(path)


def _rows(table):
    return table.spark.read.parquet(*table.paths()).count()


def test_replacing_a_table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.current() == (0, {"folders": []}) and table.paths() == []
    first = table.replace(_write(spark, 3))
    held = spark.read.parquet(first)
    table.replace(_write(spark, 5))
    # A reader of the version before can finish.
    assert _rows(table) == 5 and held.count() == 3
    table.replace(_write(spark, 7))
    assert _rows(table) == 7 and not os.path.exists(first)
    assert table.numbers() == [1, 2, 3] and len(os.listdir(table.root)) == 3


def test_a_failed_write_changes_nothing(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.replace(_write(spark, 3))

    def broken(path):
        _write(spark, 9)(path)
        raise OSError("disk full")

    with pytest.raises(OSError):
        table.replace(broken)
    assert table.current()[0] == 1 and _rows(table) == 3


def test_writers_at_the_same_time(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    table.commit(0, {"folders": ["a"]})
    with pytest.raises(VersionTaken):
        table.commit(0, {"folders": ["b"]})
    assert table.current() == (1, {"folders": ["a"]})
    seen = []

    def change(entry):
        if not seen:
            table.commit(1, {"folders": ["a", "c"]})
        seen.append(entry["folders"])
        return {"folders": [*entry["folders"], "d"]}

    table.update(change)
    assert seen == [["a"], ["a", "c"]] and table.current() == (3, {"folders": ["a", "c", "d"]})


def test_folders_of_other_processes_stay(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path / "t"))
    first = table.replace(_write(spark, 1))
    monkeypatch.setattr(versions, "_MADE", {})
    table.replace(_write(spark, 2))
    table.replace(_write(spark, 3))
    assert os.path.exists(first) and [f"{table.root}/{f}" for f in table.unused_folders(keep=2)] == [first]


def test_jobs_replace_their_earlier_output(spark, small_dir):
    from salescope.plans.history import sales_history
    from salescope.session import stable_output_dir

    first = sales_history(spark, small_dir)
    table = VersionedTable(spark, stable_output_dir(spark, "sales-history", small_dir))
    number = table.current()[0]
    second = sales_history(spark, small_dir + "/")
    assert table.current()[0] == number + 1 and len(table.paths()) == 1
    assert all(table.paths()[0].split("/")[-1] in f for f in second.inputFiles())
    assert first.count() == second.count() > 0
