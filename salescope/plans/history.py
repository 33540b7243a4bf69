"""One sales history from the main export, accepted uploads and earlier cleaned exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.operators.cleaning import MONTH_PART, derive_columns, gather_months, normalize_columns, parse_lines
from salescope.plans.publish import publish_output, write_months
from salescope.plans.uploads import union_sources
from salescope.sources.tables import read_cleaned_uploads, read_invoice_lines


def merge_sources(lines: DataFrame, uploads: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Distinct clean lines of all three, with ``Sources``, the number of places that hold each line.

    The export is one place, the earlier cleaned exports are one, and so is each upload file.
    """
    cleaned = normalize_columns(cleaned)
    typed = {
        S.QUANTITY: F.col(S.QUANTITY).try_cast(S.QUANTITY_TYPE),
        S.UNIT_PRICE: F.round(F.col(S.UNIT_PRICE), 4).try_cast(S.PRICE_TYPE),
        S.INVOICE_DATE: F.col(S.INVOICE_DATE).cast("timestamp_ntz"),
    }
    places = [
        (normalize_columns(lines), F.array(F.lit("export"))),
        (uploads, F.array(F.lit("upload"), F.col(S.SOURCE_FILE))),
        (cleaned.withColumns(typed), F.array(F.lit("cleaned"))),
    ]
    parsed = None
    for rows, place in places:
        part = parse_lines(rows.select(*S.RAW_TEXT_COLUMNS, place.alias("place"))).fillna("", subset=[S.INVOICE, S.DESCRIPTION, S.COUNTRY])
        parsed = part if parsed is None else parsed.unionByName(part)
    gathered = gather_months(parsed, parse_lines(normalize_columns(lines).select(S.INVOICE_DATE)), S.RAW_TEXT_COLUMNS)
    return derive_columns(gathered.groupBy(MONTH_PART, *S.RAW_TEXT_COLUMNS).agg(F.countDistinct("place").alias("Sources")).drop(MONTH_PART))


def sales_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged history, partitioned by month, to ``out_dir`` or as a versioned table; a rerun replaces it."""
    merged = merge_sources(read_invoice_lines(spark, data_dir), union_sources(spark, data_dir), read_cleaned_uploads(spark, data_dir))
    target = publish_output(spark, "sales-history", data_dir, out_dir, lambda path: write_months(merged, path))
    return spark.read.parquet(target).select(*S.CLEAN_COLUMNS, "Sources")
