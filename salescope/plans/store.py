"""Clean once, analyse many times.

Cleaning is the expensive step (parsing every field and a whole-row
de-duplication shuffle).  Analyses therefore read a *published* clean table:
the first job of a session that needs the clean rows of a data folder writes
them, partitioned by ``YearMonth``, as a new version of the table kept for that
folder below ``spark.checkpoint.dir``; later jobs read that table back, so their scans are
parallel, pruned to the columns they use and, for date filters, to the month
partitions they need.  Writing to shared storage also cuts the lineage: a
lost executor never forces the export to be parsed again.

The published copy is keyed by the input files (names, sizes and
modification times), so a changed export is cleaned again.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import rfm
from salescope.operators.cleaning import clean_by_month
from salescope.plans.publish import publish_output, write_months
from salescope.sources.tables import INVOICE_LINES, read_clean_table, read_invoice_lines, table_path

_LOCK = threading.Lock()
_PUBLISHED: dict[tuple, str] = {}
_SCORED: dict[tuple, str] = {}


def _input_signature(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files behind ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    files = fs.listFiles(root, True)
    entries = []
    while files.hasNext():
        st = files.next()
        entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(entries))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def published_clean_lines(spark: SparkSession, data_dir: str, months: tuple[str, str] | None = None) -> DataFrame:
    """The clean lines of ``data_dir``'s export, published once per session and input version; all months or a range."""
    source = table_path(data_dir, INVOICE_LINES)
    key = (spark.sparkContext.applicationId, source, _input_signature(spark, source))
    with _LOCK:
        path = _PUBLISHED.get(key)
        if path is not None and not _exists(spark, path):
            path = None
        if path is None:
            clean = clean_by_month(read_invoice_lines(spark, data_dir), spread=True)
            path = publish_output(spark, "clean-lines", data_dir, None, lambda folder: write_months(clean, folder))
            _PUBLISHED[key] = path
    return read_clean_table(spark, path, months)


def published_scores(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    """RFM scores of ``data_dir``'s clean lines, written once per clean-table version and reference date.

    Every rule, scenario, segment view and report of the session reads the
    same scored table, so scores are computed once and cannot differ between
    the jobs that show them.
    """
    clean = published_clean_lines(spark, data_dir)
    source = table_path(data_dir, INVOICE_LINES)
    key = (spark.sparkContext.applicationId, source, _input_signature(spark, source), str(reference_date))
    with _LOCK:
        path = _SCORED.get(key)
        if path is not None and _exists(spark, path):
            return rfm.read_scores(spark, path)
        path = publish_output(spark, f"rfm-scores-{reference_date}", data_dir, None, lambda folder: rfm.rfm(clean, reference_date, path=folder))
        _SCORED[key] = path
    return rfm.read_scores(spark, path)
