"""Keep the clean line table, and optionally the monthly revenue table, current while export lines stream in.

Design
------
Raw lines arrive as files in a landing folder and are read with Structured
Streaming.  Each micro-batch is cleaned (parse, filter, de-duplicate within
the batch) and then compared with the rows already published by *earlier*
batches, restricted to the months the batch touches (partition pruning).
Only rows not seen before are written, into the partitions
``YearMonth=<m>/ingest_batch=<id>`` with dynamic partition overwrite.

Because a batch only ever compares with batches of smaller id and only ever
overwrites its own partitions, a replay of a batch after a crash or restart
recomputes and rewrites exactly the same rows: nothing is lost or written
twice.  Progress is recorded by the stream's checkpoint; the table itself is
the de-duplication state, so no state store grows with the history.

The monthly table is maintained from per-batch deltas (revenue, and counts of
invoices and customers first seen in a month), written the same idempotent
way; the published month table is rebuilt from the deltas after every batch
(one row per month, so it stays small) with growth against the previous
present month.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope import schema as S
from salescope.operators.cleaning import clean_by_month, with_month
from salescope.operators.revenue import with_growth
from salescope.session import stable_output_dir
from salescope.sources.tables import INVOICE_LINES, read_invoice_lines, table_path

BATCH_COLUMN = "ingest_batch"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def _null_safe_anti(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` without a match in ``right`` on all ``keys`` (nulls equal)."""
    r = right.select(*[F.col(f"`{k}`").alias(f"_r_{k}") for k in keys])
    cond = [F.col(f"`{k}`").eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, "left_anti")


@dataclass
class CleanTableSink:
    """``foreachBatch`` handler that appends only new clean rows, idempotently per batch id."""

    table_path: str
    monthly_path: str | None = None

    @property
    def deltas_path(self) -> str:
        return f"{self.monthly_path.rstrip('/')}_deltas" if self.monthly_path else ""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_id)

    def _published(self, batch: DataFrame) -> DataFrame:
        # Declared, because a first batch that broke off leaves a folder without data files.
        schema = T.StructType([*batch.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        return batch.sparkSession.read.schema(schema).parquet(self.table_path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cleaned = with_month(clean_by_month(batch, spread=True))
        if not _exists(spark, self.table_path):
            # Nothing to compare with: a whole history is written as it is cleaned.
            earlier = None
            self._write(cleaned, batch_id)
        else:
            cleaned = cleaned.persist()
            months = [r[0] for r in cleaned.select(S.YEAR_MONTH).distinct().collect()]
            earlier = self._published(cleaned).filter(F.col(S.YEAR_MONTH).isin(months) & (F.col(BATCH_COLUMN) < batch_id))
            keys = [S.YEAR_MONTH, *S.CLEAN_COLUMNS]
            # Only earlier rows with an invoice time present in the batch can be
            # copies.  The batch's keys are small, so the semi join filters the
            # month's rows where they are read instead of shuffling them all.
            stamps = cleaned.select(S.YEAR_MONTH, S.INVOICE_DATE).distinct()
            candidates = earlier.select(*keys).join(stamps, [S.YEAR_MONTH, S.INVOICE_DATE], "left_semi")
            if months:
                self._write(_null_safe_anti(cleaned, candidates, keys).hint("rebalance", S.YEAR_MONTH), batch_id)
            cleaned.unpersist()
        if self.monthly_path:
            fresh = self._published(cleaned).filter(F.col(BATCH_COLUMN) == batch_id)
            if not fresh.isEmpty():
                self._write_deltas(spark, fresh, earlier, batch_id)
            self._publish_monthly(spark)

    def _write(self, fresh: DataFrame, batch_id: int) -> None:
        (
            fresh.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(S.YEAR_MONTH, BATCH_COLUMN)
            .parquet(self.table_path)
        )

    def _write_deltas(self, spark: SparkSession, fresh: DataFrame, earlier: DataFrame | None, batch_id: int) -> None:
        month = S.YEAR_MONTH
        revenue = fresh.groupBy(month).agg(F.sum(S.REVENUE).alias("Revenue"))
        invoices = fresh.filter(F.col(S.INVOICE).isNotNull()).select(month, S.INVOICE).distinct()
        customers = fresh.select(month, S.CUSTOMER_ID).distinct()
        if earlier is not None:
            # Earlier keys are narrowed to the batch's own keys before the anti join.
            seen_invoices = earlier.select(month, S.INVOICE).join(invoices, [month, S.INVOICE], "left_semi").distinct()
            seen_customers = earlier.select(month, S.CUSTOMER_ID).join(customers, [month, S.CUSTOMER_ID], "left_semi").distinct()
            invoices = invoices.join(seen_invoices, [month, S.INVOICE], "left_anti")
            customers = customers.join(seen_customers, [month, S.CUSTOMER_ID], "left_anti")
        deltas = (
            revenue.join(invoices.groupBy(month).agg(F.count(F.lit(1)).alias("Orders")), month, "left")
            .join(customers.groupBy(month).agg(F.count(F.lit(1)).alias("Customers")), month, "left")
            .select(
                month,
                "Revenue",
                F.coalesce(F.col("Orders"), F.lit(0)).cast("long").alias("Orders"),
                F.coalesce(F.col("Customers"), F.lit(0)).cast("long").alias("Customers"),
                F.lit(batch_id).cast("long").alias(BATCH_COLUMN),
            )
        )
        (
            deltas.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(self.deltas_path)
        )

    def _publish_monthly(self, spark: SparkSession) -> None:
        if not _exists(spark, self.deltas_path):
            return
        monthly_table(spark, self.deltas_path).write.mode("overwrite").parquet(self.monthly_path)


def monthly_table(spark: SparkSession, deltas_path: str) -> DataFrame:
    """Monthly revenue rebuilt from per-batch deltas (one row per month present)."""
    months = (
        spark.read.parquet(deltas_path)
        .groupBy(S.YEAR_MONTH)
        .agg(
            F.sum("Revenue").cast("decimal(37,7)").alias("Revenue"),
            F.sum("Orders").cast("long").alias("Orders"),
            F.sum("Customers").cast("long").alias("Customers"),
        )
    )
    return with_growth(months)


def read_streamed_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean table kept by :class:`CleanTableSink`, with the usual clean columns."""
    return spark.read.parquet(table_path).select(*S.CLEAN_COLUMNS)


def raw_line_stream(spark: SparkSession, landing: str, schema, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw export lines arriving as Parquet files in ``landing``, oldest file first; without a limit, all that are there at once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start_clean_ingest(
    stream: DataFrame,
    table_path: str,
    checkpoint_path: str,
    monthly_path: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start keeping ``table_path`` (and ``monthly_path``) current from a stream of raw lines."""
    writer = stream.writeStream.foreachBatch(CleanTableSink(table_path, monthly_path)).option(
        "checkpointLocation", checkpoint_path
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _ingest_stored_lines(spark: SparkSession, data_dir: str, folder: str, monthly_path: str | None = None) -> None:
    """Stream the stored export of ``data_dir`` into a clean table below ``folder`` until no line is left."""
    # As a pattern the path may be a single file; Spark wants a plain one to be a folder.
    pattern = f"{os.path.dirname(table_path(data_dir, INVOICE_LINES))}/{{{INVOICE_LINES}.parquet}}"
    # One batch for all new files: every further one would compare itself with the history again.
    lines = raw_line_stream(spark, pattern, read_invoice_lines(spark, data_dir).schema, max_files_per_trigger=None)
    start_clean_ingest(lines, f"{folder}/clean", f"{folder}/progress", monthly_path, available_now=True).awaitTermination()


def incremental_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table after the stored export has streamed in, from where the last call stopped."""
    folder = stable_output_dir(spark, "clean-stream", data_dir)
    _ingest_stored_lines(spark, data_dir, folder)
    return read_streamed_clean_table(spark, f"{folder}/clean")


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly revenue table kept while the stored export streams in, from where the last call stopped."""
    folder = stable_output_dir(spark, "monthly-stream", data_dir)
    _ingest_stored_lines(spark, data_dir, folder, f"{folder}/monthly")
    return spark.read.parquet(f"{folder}/monthly").orderBy(S.YEAR_MONTH)
