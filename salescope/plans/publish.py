"""Writers for the published tables.

Every writer overwrites its target, so a rerun replaces the earlier output
instead of appending to it.  Partitioned writes use dynamic partition
overwrite only where a job deliberately replaces a subset of partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salescope import schema as S
from salescope.operators.cleaning import with_month
from salescope.session import stable_output_dir
from salescope.sources.tables import read_clean_table
from salescope.sources.versions import VersionedTable


def write_clean_table(clean: DataFrame, path: str, csv_path: str | None = None) -> None:
    """Publish the clean line table as Parquet partitioned by ``YearMonth``; optionally a CSV copy with header.

    Rows are gathered by month first, so files do not multiply with the tasks;
    Spark splits the large months over several tasks.
    """
    with_month(clean).hint("rebalance", S.YEAR_MONTH).write.mode("overwrite").partitionBy(S.YEAR_MONTH).parquet(path)
    if csv_path is not None:
        written = read_clean_table(clean.sparkSession, path)
        write_csv(written, csv_path)


def write_months(lines: DataFrame, path: str) -> None:
    """Publish lines that are gathered by month already (see ``cleaning.gather_months``) as Parquet partitioned by ``YearMonth``."""
    with_month(lines).write.mode("overwrite").partitionBy(S.YEAR_MONTH).parquet(path)


def publish_output(spark: SparkSession, label: str, data_dir: str, out_dir: str | None, write: Callable[[str], None]) -> str:
    """Have ``write`` fill the folder of a job's output and return its path.

    That is ``out_dir`` if one is given.  Otherwise the output is a versioned
    table below the shared folder, one for each data folder: a rerun replaces
    it in one step, and readers of the version before can finish.
    """
    if out_dir is not None:
        write(out_dir)
        return out_dir
    return VersionedTable(spark, stable_output_dir(spark, label, data_dir)).replace(write)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header row; fields holding commas, quotes or line breaks are quoted, quotes doubled."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", "true")
        .option("lineSep", "\n")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV written by :func:`write_csv` back with a declared schema (multi-line fields allowed)."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .csv(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """A small result table as Parquet, replacing any earlier output."""
    df.write.mode("overwrite").parquet(path)