"""A clean line table fed by nightly deliveries, and its compaction.

Every delivery (the lines with one arrival time) leaves its new clean rows in
a folder of its own, so many small files gather.  Once no delivery that old is
sent again, compaction brings them into one file set for each month.  Each
batch and each compaction is one new version of the table: readers and the
stream go on while it runs, and a run that broke off is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope import schema as S
from salescope.operators.cleaning import derive_columns, parse_lines, with_month
from salescope.session import stable_output_dir
from salescope.sources.tables import read_table, table_path
from salescope.sources.versions import VersionedTable

EXPORT_FEED = "export_feed"
ARRIVED = "arrived_at"
#: Partition columns: the run that wrote a file, and the delivery it holds or SETTLED.
RUN, DELIVERY, SETTLED = "run", "delivery", "settled"
TRANSPORT_COLUMNS = ("line_id", "batch_no")


def clean_deliveries(lines: DataFrame) -> DataFrame:
    """Distinct clean rows of delivered lines, each with the earliest arrival of the lines that give it."""
    parsed = parse_lines(lines.drop(*TRANSPORT_COLUMNS))
    return derive_columns(parsed.groupBy(*[c for c in parsed.columns if c != ARRIVED]).agg(F.min(ARRIVED).alias(ARRIVED)))


def _row_schema() -> T.StructType:
    names = [RUN, DELIVERY, S.YEAR_MONTH]
    return T.StructType([*S.CLEAN_SCHEMA.fields, T.StructField(ARRIVED, T.TimestampNTZType()), *(T.StructField(n, T.StringType()) for n in names)])


def read_deliveries(table: VersionedTable) -> DataFrame:
    """All rows of the current version, with their arrival and partition columns."""
    paths = table.paths()
    if not paths:
        return table.spark.createDataFrame([], _row_schema())
    return table.spark.read.schema(_row_schema()).option("basePath", table.root).parquet(*paths)


def _with_folders(entry: dict) -> dict:
    return entry | {"folders": [*entry["settled"].values(), *entry["pending"]]}


_EMPTY = {"batch": -1, "latest": None, "settled": {}, "pending": {}}


class DeliverySink:
    """``foreachBatch`` handler that adds a batch's new clean rows as one version; a repeated batch changes nothing."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = VersionedTable(spark, self.root)
        if (_EMPTY | table.current()[1])["batch"] >= batch_id:
            return
        rows = with_month(clean_deliveries(batch)).persist()
        months = [r[0] for r in rows.select(S.YEAR_MONTH).distinct().collect()]
        latest = batch.agg(F.max(ARRIVED)).first()[0]
        # Only rows of the same minute can be copies, so few earlier rows leave the scan.
        stamps = rows.select(S.YEAR_MONTH, S.INVOICE_DATE).distinct()
        earlier = read_deliveries(table).filter(F.col(S.YEAR_MONTH).isin(months)).join(stamps, [S.YEAR_MONTH, S.INVOICE_DATE], "left_semi")
        earlier = earlier.select(*(F.col(c).alias(f"_{c}") for c in S.CLEAN_COLUMNS))
        fresh = rows.join(earlier, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in S.CLEAN_COLUMNS], "left_anti")
        fresh = fresh.withColumn(DELIVERY, F.date_format(ARRIVED, "yyyy-MM-dd'T'HH-mm-ss.SSSSSS")).persist()
        run = table.new_folder()
        fresh.repartition(DELIVERY).write.partitionBy(DELIVERY, S.YEAR_MONTH).parquet(f"{self.root}/{run}")
        added = {f"{run}/{DELIVERY}={r[0]}": r[1].isoformat() for r in fresh.select(DELIVERY, ARRIVED).distinct().collect()}

        def change(entry: dict) -> dict:
            entry = _EMPTY | entry
            known = [x for x in (entry["latest"], latest and latest.isoformat()) if x]
            return _with_folders(entry | {"batch": batch_id, "latest": max(known, key=dt.datetime.fromisoformat, default=None), "pending": entry["pending"] | added})

        table.update(change)
        fresh.unpersist()
        rows.unpersist()


def compact(table: VersionedTable, horizon: dt.timedelta = dt.timedelta(days=7)) -> int:
    """Bring deliveries older than ``horizon`` before the latest one into one file set for each month; returns how many.

    Months without such deliveries, and later deliveries, keep their files.
    """
    entry = _EMPTY | table.current()[1]
    if entry["latest"] is None:
        return 0
    limit = dt.datetime.fromisoformat(entry["latest"]) - horizon
    ripe = [folder for folder, arrived in entry["pending"].items() if dt.datetime.fromisoformat(arrived) < limit]
    if not ripe:
        return 0
    read = lambda folders: table.spark.read.schema(_row_schema()).option("basePath", table.root).parquet(*(f"{table.root}/{f}" for f in folders))
    months = [r[0] for r in read(ripe).select(S.YEAR_MONTH).distinct().collect()]
    rows = read([*ripe, *(entry["settled"][m] for m in months if m in entry["settled"])])
    run = table.new_folder()
    rows.withColumn(DELIVERY, F.lit(SETTLED)).drop(RUN).hint("rebalance", S.YEAR_MONTH).write.partitionBy(DELIVERY, S.YEAR_MONTH).parquet(f"{table.root}/{run}")
    moved = {m: f"{run}/{DELIVERY}={SETTLED}/{S.YEAR_MONTH}={m}" for m in months}
    # The stream may have added deliveries meanwhile; they stay.
    table.update(lambda now: _with_folders(now | {"settled": now["settled"] | moved, "pending": {f: a for f, a in now["pending"].items() if f not in ripe}}))
    return len(ripe)


def ingest_deliveries(spark: SparkSession, data_dir: str, root: str) -> VersionedTable:
    """Stream the stored feed into the table at ``root`` from where the last call stopped."""
    # As a pattern the path may be a single file; Spark wants a plain one to be a folder.
    pattern = f"{os.path.dirname(table_path(data_dir, EXPORT_FEED))}/{{{EXPORT_FEED}.parquet}}"
    lines = spark.readStream.schema(read_table(spark, data_dir, EXPORT_FEED).schema).parquet(pattern)
    sink = lines.writeStream.foreachBatch(DeliverySink(f"{root}/clean")).option("checkpointLocation", f"{root}/progress")
    sink.trigger(availableNow=True).start().awaitTermination()
    return VersionedTable(spark, f"{root}/clean")


def clean_table_compaction(spark: SparkSession, data_dir: str, horizon_days: float = 7) -> DataFrame:
    """Settled and pending rows and revenue of each month, after the feed has streamed in and the table was compacted."""
    table = ingest_deliveries(spark, data_dir, stable_output_dir(spark, "deliveries", data_dir))
    compact(table, dt.timedelta(days=horizon_days))
    table.remove_replaced()
    settled = F.col(DELIVERY) == SETTLED
    return (
        read_deliveries(table)
        .groupBy(S.YEAR_MONTH)
        .agg(F.count_if(settled).alias("SettledRows"), F.count_if(~settled).alias("PendingRows"), F.sum(S.REVENUE).cast("decimal(37,7)").alias("Revenue"))
        .orderBy(S.YEAR_MONTH)
    )


