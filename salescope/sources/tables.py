"""Readers for the stored input tables.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Readers only declare the scan; Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope import schema as S

INVOICE_LINES = "invoice_lines"
UPLOAD_FILES = "upload_files"
CLEANED_UPLOADS = "cleaned_uploads"
SCENARIOS = "scenarios"
#: Rows that a task compares with each other as a whole.
COMPARED_ROWS = 500_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice-line export: every column as text, export header names."""
    return read_table(spark, data_dir, INVOICE_LINES)


def read_cleaned_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """An earlier cleaned export re-read with types."""
    return read_table(spark, data_dir, CLEANED_UPLOADS)


def read_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """A binary-file listing (path, modificationTime, length, content) of uploaded files."""
    return read_table(spark, data_dir, UPLOAD_FILES)


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCENARIOS)


def read_landing_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Uploaded files straight from a landing folder, in the same shape as ``upload_files``.

    ``binaryFile`` never splits a file, so each file is decoded by one task.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(folder)
        .select("path", "modificationTime", "length", "content")
    )


def read_clean_table(spark: SparkSession, path: str, months: tuple[str, str] | None = None) -> DataFrame:
    """A published clean line table (Parquet partitioned by ``YearMonth``), with its usual columns.

    ``months`` (first and last, ``yyyy-MM``) reads only those partitions.  The
    month column is kept out of the result so it has the columns of
    ``clean_transactions``.
    """
    df = spark.read.parquet(path)
    if months:
        df = df.filter(F.col(S.YEAR_MONTH).between(*months))
    cols = [c for c in (S.SOURCE_FILE, S.SOURCE_SHEET) if c in df.columns] + list(S.CLEAN_COLUMNS)
    return df.select(*cols)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large export arrives as many files and row groups and is left alone; a
    single small file would otherwise be parsed by one task.  Rows are hashed
    on all their columns, so the placement is the same on every recomputation.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *[F.col(f"`{c}`") for c in df.columns])


def gather_copies(df: DataFrame, count: int) -> DataFrame:
    """Deal ``count`` rows (or fewer) out by their content, so that equal rows meet in one partition of bounded size.

    Grouping by whole rows then takes no further shuffle.  Without this, each
    task first groups all rows of its share of the files, which can be many
    more than fit in memory although few of them are equal.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-count // COMPARED_ROWS)), *[F.col(f"`{c}`") for c in df.columns])
