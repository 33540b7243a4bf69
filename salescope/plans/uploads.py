"""The upload job: decode uploaded files, validate each source, clean accepted ones and publish.

Sources are CSV files (``source = path``), workbook sheets
(``source = path#sheet``) and any other file (rejected as an unsupported
type).  A CSV file is accepted when it has no error; a sheet when every sheet
of its workbook has none.  Earlier cleaned exports (CSV with ``Revenue``,
``CustomerID`` and ``IsReturn``) are passed through without re-cleaning.
One bad file never stops the others: decoding errors become findings.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.functions import month_key, parse_decimal, parse_local_timestamp
from salescope.operators.cleaning import clean_transactions, derive_columns, normalize_stock_code, parse_lines, product_flag
from salescope.operators.customers import customer_lifetime_value
from salescope.operators.returns import return_summary, top_returning_customers
from salescope.operators.summary import dataset_profile, kpi_summary
from salescope.operators.validation import FINDING_COLUMNS, validation_findings
from salescope.plans.publish import publish_output, write_clean_table, write_table
from salescope.session import fresh_output_dir
from salescope.sources import uploads as U
from salescope.sources.tables import read_clean_table, read_upload_files


def _source_id() -> F.Column:
    return F.when(F.col("kind") == "xlsx", F.concat(F.col("path"), F.lit("#"), F.col("sheet"))).otherwise(F.col("path"))


def source_findings(decoded: DataFrame) -> DataFrame:
    """Findings per source with ``valid`` and ``accepted`` flags."""
    headers = decoded.filter(F.col("record") == 0).withColumn("source", _source_id())
    readable = headers.filter(F.col("kind").isin("csv", "xlsx") & F.col("error").isNull())
    sources = readable.select(
        "source", F.col("header").alias("columns"), (F.col("kind") == "xlsx").alias("strict")
    )
    rows = decoded.filter((F.col("record") > 0) & F.col("error").isNull())
    found = validation_findings(
        rows,
        source=_source_id(),
        columns=F.lit(None).cast("array<string>"),
        data_columns=list(U.CSV_COLUMNS),
        strict_dates=F.col("kind") == "xlsx",
        sources=sources,
    )
    rejected = headers.filter(~F.col("kind").isin("csv", "xlsx") | F.col("error").isNotNull()).select(
        "source",
        F.when(F.col("kind") == "other", F.lit("unsupported_type")).otherwise(F.lit("unreadable")).alias("check"),
        F.lit("error").alias("severity"),
        F.lit(None).cast("string").alias("column"),
        F.lit(1).cast("long").alias("n"),
        F.lit(None).cast("double").alias("pct"),
        F.col("error").alias("detail"),
        F.lit(False).alias("valid"),
    )
    # Validity over all findings of a source: a decoding failure part-way through a
    # file invalidates the findings of the rows read before it.
    findings = found.unionByName(rejected).withColumn(
        "valid", ~F.max(F.col("severity") == "error").over(Window.partitionBy("source"))
    )
    meta = headers.select("source", "path", "kind").distinct()
    with_meta = findings.join(meta, "source")
    # A workbook is accepted only when all of its sheets are valid; its findings are few.
    workbook_ok = F.min(F.col("valid").cast("int")).over(Window.partitionBy("path")) == 1
    accepted = (
        F.when(F.col("kind") == "csv", F.col("valid"))
        .when(F.col("kind") == "xlsx", workbook_ok)
        .otherwise(F.lit(False))
    )
    return with_meta.withColumn("accepted", accepted).select(*FINDING_COLUMNS, "accepted").orderBy("source", "check", "column")


def accepted_sources(findings: DataFrame) -> DataFrame:
    """One row per accepted source."""
    return findings.filter(F.col("accepted")).select("source").distinct()


def union_rows(decoded: DataFrame, findings: DataFrame | None, keep_flag: bool = False) -> DataFrame:
    """Raw text rows of accepted sources (of all, without ``findings``) stacked by column name, with provenance; repeats kept."""
    kept = decoded.filter((F.col("record") > 0) & F.col("error").isNull()).withColumn("source", _source_id())
    if findings is not None:
        kept = kept.join(accepted_sources(findings), "source", "left_semi")
    cols = [
        F.col("path").alias(S.SOURCE_FILE),
        F.col("sheet").alias(S.SOURCE_SHEET),
        F.col("record"),
        *[F.col(c) for c in U.CSV_COLUMNS],
    ]
    if keep_flag:
        cols.append(F.col("precleaned"))
    return kept.select(*cols)


def _fill_text(df: DataFrame) -> DataFrame:
    """Null Invoice, StockCode, Description, CustomerID and Country become ''."""
    return df.fillna("", subset=[S.INVOICE, S.STOCK_CODE, S.DESCRIPTION, S.CUSTOMER_ID, S.COUNTRY])


def clean_union(union: DataFrame, numbered: bool = False) -> DataFrame:
    """Clean the stacked rows: earlier cleaned exports pass through, everything else is cleaned.

    Provenance columns take part in the whole-row de-duplication, so copies
    in different files or sheets survive.  ``numbered`` rows keep ``record``,
    the smallest one of the equal rows that became one.
    """
    filled = _fill_text(union)
    pre = filled.filter(F.col("precleaned"))
    fresh = filled.filter(~F.col("precleaned")).drop("precleaned", S.IS_RETURN, S.REVENUE)
    if numbered:
        lines = parse_lines(fresh)
        cleaned = derive_columns(lines.groupBy(*(c for c in lines.columns if c != "record")).agg(F.min("record").alias("record")))
    else:
        cleaned = clean_transactions(fresh.drop("record"))
    code = normalize_stock_code(F.col(S.STOCK_CODE))
    passed = pre.select(
        S.SOURCE_FILE,
        S.SOURCE_SHEET,
        S.INVOICE,
        code.alias(S.STOCK_CODE),
        S.DESCRIPTION,
        parse_decimal(F.col(S.QUANTITY), 12, 3).alias(S.QUANTITY),
        parse_local_timestamp(F.col(S.INVOICE_DATE)).alias(S.INVOICE_DATE),
        parse_decimal(F.col(S.UNIT_PRICE), 14, 4).alias(S.UNIT_PRICE),
        F.coalesce(F.nullif(F.col(S.CUSTOMER_ID), F.lit("")), F.lit(S.GUEST)).alias(S.CUSTOMER_ID),
        S.COUNTRY,
        product_flag(code).alias(S.IS_PRODUCT),
        F.coalesce(F.lower(F.col(S.IS_RETURN)) == "true", F.lit(False)).alias(S.IS_RETURN),
        parse_decimal(F.col(S.REVENUE), 27, 7).alias(S.REVENUE),
        *(["record"] if numbered else []),
    )
    return cleaned.unionByName(passed)


def _line_source() -> F.Column:
    """The source of a cleaned line, from its provenance columns."""
    return F.when(F.col(S.SOURCE_SHEET).isNull(), F.col(S.SOURCE_FILE)).otherwise(F.concat(S.SOURCE_FILE, F.lit("#"), S.SOURCE_SHEET))


def _headers(decoded: DataFrame) -> DataFrame:
    """``source`` and ``_header``, the columns it has, for every CSV file and sheet; none for an unreadable one."""
    found = decoded.filter((F.col("record") == 0) & F.col("kind").isin("csv", "xlsx"))
    return found.groupBy(_source_id().alias("source")).agg(F.flatten(F.collect_list("header")).alias("_header"))


#: Text that passes the cleaning rule of a column, for sources without that column.
NEUTRAL_TEXT = {S.QUANTITY: "1", S.UNIT_PRICE: "1", S.INVOICE_DATE: "2000-01-01 00:00:00"}


def _has(*columns: str) -> F.Column:
    """Whether a source has all these columns, by its ``_header``."""
    return F.forall(F.array(*map(F.lit, columns)), lambda c: F.array_contains("_header", c))


def _brings_amounts() -> F.Column:
    """Earlier cleaned exports bring their own revenue and return flag."""
    return _has(S.REVENUE, S.CUSTOMER_ID, S.IS_RETURN)


def _rows_of_sources(decoded: DataFrame) -> DataFrame:
    return decoded.filter((F.col("record") > 0) & F.col("error").isNull()).withColumn("source", _source_id())


def _lines_of_sources(decoded: DataFrame, headers: DataFrame) -> DataFrame:
    """Clean lines of every source on its own, accepted or not; a rule whose column it lacks drops none of its rows."""
    filled = _rows_of_sources(decoded).join(headers, "source").withColumns(
        {c: F.when(_has(c), F.col(c)).otherwise(F.lit(text)) for c, text in NEUTRAL_TEXT.items()}
    )
    return clean_union(union_rows(filled, None, keep_flag=True)).withColumn("source", _line_source())


def preview_sources(decoded: DataFrame, findings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headline figures and customer values of every source on its own, accepted or not.

    A rule whose column a source lacks drops none of its rows, and figures that
    need the column are null.  A source with the columns but no clean rows has
    zero revenue and counts.
    """
    headers, rows = _headers(decoded), _rows_of_sources(decoded)
    lines = _lines_of_sources(decoded, headers)
    has, own_amounts = _has, _brings_amounts()
    amounts = own_amounts | has(S.QUANTITY, S.UNIT_PRICE)

    def figure(name: str, needs: F.Column, empty: int | None = None) -> F.Column:
        value = F.col(name) if empty is None else F.coalesce(F.col(name), F.lit(empty))
        return F.when(needs, value).alias(name)

    previews = (
        headers.join(findings.groupBy("source").agg(F.max("accepted").alias("accepted")), "source", "left")
        .join(rows.groupBy("source").agg(F.count("*").alias("rows")), "source", "left")
        .join(kpi_summary(lines, by=["source"]), "source", "left")
        .select(
            "source",
            F.coalesce("accepted", F.lit(False)).alias("accepted"),
            F.coalesce("rows", F.lit(0)).alias("rows"),
            figure("total_revenue", amounts, 0),
            figure("total_orders", has(S.INVOICE), 0),
            figure("avg_order_value", amounts & has(S.INVOICE)),
            figure("unique_customers", has(S.CUSTOMER_ID), 0),
            figure("top_country", amounts & has(S.COUNTRY)),
            figure("best_product", amounts & has(S.DESCRIPTION)),
            figure("return_rate_pct", own_amounts | has(S.QUANTITY)),
        )
    )
    values = customer_lifetime_value(lines, by=["source"]).join(headers, "source")
    values = values.select(
        "source",
        S.CUSTOMER_ID,
        figure("TotalRevenue", amounts),
        figure("Orders", has(S.INVOICE)),
        figure("AvgOrderValue", amounts & has(S.INVOICE)),
    )
    return previews, values


def profile_sources(decoded: DataFrame, findings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data-set facts and return figures of every source on its own, and the customers whose returns cost it most.

    Facts whose column a source lacks are ``N/A`` or 0, return figures null, and
    it has no such customers.  A source without any known column keeps all its rows.
    """
    headers = _headers(decoded)
    folder = fresh_output_dir(decoded.sparkSession, "source-lines")
    write_table(_lines_of_sources(decoded, headers), folder)
    lines = decoded.sparkSession.read.parquet(folder)
    amounts = _brings_amounts() | _has(S.QUANTITY, S.UNIT_PRICE)

    def fact(name: str, needs: F.Column, absent) -> F.Column:
        return F.coalesce(F.when(needs, F.col(name)), F.lit(absent)).alias(name)

    profiles = (
        headers.join(findings.groupBy("source").agg(F.max("accepted").alias("accepted")), "source", "left")
        .join(_rows_of_sources(decoded).groupBy("source").agg(F.count("*").alias("_read")), "source", "left")
        .join(dataset_profile(lines, by=["source"]), "source", "left")
        .join(return_summary(lines, by=["source"]).drop("net_revenue"), "source", "left")
        .select(
            "source",
            F.coalesce("accepted", F.lit(False)).alias("accepted"),
            F.coalesce(F.when(F.size("_header") == 0, F.col("_read")).otherwise(F.col("rows")), F.lit(0)).alias("rows"),
            fact("first_month", _has(S.INVOICE_DATE), "N/A"),
            fact("last_month", _has(S.INVOICE_DATE), "N/A"),
            fact("net_revenue", amounts, 0).cast("decimal(37,7)").alias("net_revenue"),
            fact("customers", _has(S.CUSTOMER_ID), 0),
            fact("countries", _has(S.COUNTRY), 0),
            F.when(amounts, F.coalesce("return_transactions", F.lit(0))).alias("return_transactions"),
            F.when(amounts, F.col("return_rate_pct")).alias("return_rate_pct"),
            F.when(amounts, F.coalesce("revenue_lost_from_returns", F.lit(0.0))).alias("revenue_lost"),
        )
    )
    complete = headers.filter(amounts & _has(S.CUSTOMER_ID))
    return profiles, top_returning_customers(lines, by=["source"]).join(complete, "source", "left_semi")


def first_clean_rows(decoded: DataFrame, findings: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` clean rows of every accepted source, in the order of its records.

    Spark cuts each partition to ``n`` rows of a source before it ranks them, so
    a source of any size sends few rows to one task.
    """
    lines = clean_union(union_rows(decoded, findings, keep_flag=True), numbered=True).withColumn("source", _line_source())
    position = F.row_number().over(Window.partitionBy("source").orderBy("record"))
    return lines.withColumn("position", position).filter(F.col("position") <= n).select("source", "position", "record", *S.CLEAN_COLUMNS)


def revenue_by_source(decoded: DataFrame, findings: DataFrame) -> DataFrame:
    """Monthly revenue of every source on its own, accepted or not, to check what a file would add.

    Without an invoice or customer column, a source's rows are counted instead.
    """
    clean = clean_union(union_rows(decoded, None, keep_flag=True)).filter(F.col(S.INVOICE_DATE).isNotNull())
    months = clean.groupBy(_line_source().alias("source"), month_key(F.col(S.INVOICE_DATE)).alias(S.YEAR_MONTH)).agg(
        F.coalesce(F.sum(S.REVENUE), F.lit(0)).cast("decimal(37,7)").alias("Revenue"),
        F.count("*").alias("_rows"),
        F.countDistinct(S.INVOICE).alias("_invoices"),
        F.countDistinct(S.CUSTOMER_ID).alias("_customers"),
    )
    headers = decoded.filter((F.col("record") == 0) & F.col("error").isNull()).groupBy(_source_id().alias("source")).agg(F.first("header").alias("_header"))
    accepted = findings.groupBy("source").agg(F.max("accepted").alias("accepted"))
    previous = F.lag("Revenue").over(Window.partitionBy("source").orderBy(S.YEAR_MONTH)).cast("double")

    def counted(column: str, distinct: str) -> F.Column:
        return F.when(F.array_contains("_header", column), F.col(distinct)).otherwise(F.col("_rows"))

    return (
        months.join(headers, "source")
        .join(accepted, "source")
        .select(
            "source",
            S.YEAR_MONTH,
            "accepted",
            "Revenue",
            counted(S.INVOICE, "_invoices").alias("Orders"),
            counted(S.CUSTOMER_ID, "_customers").alias("Customers"),
            F.when(previous != 0, (F.col("Revenue").cast("double") / previous - 1) * 100).alias("Revenue_Growth_pct"),
        )
        .orderBy("source", S.YEAR_MONTH)
    )


# -- jobs over a data folder ------------------------------------------------------


def _files(spark: SparkSession, data_dir: str, ending: str) -> DataFrame:
    return read_upload_files(spark, data_dir).filter(F.lower("path").endswith(ending))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """All uploads, decoded once and written to the shared folder for the several passes over them."""
    path = fresh_output_dir(spark, "decoded-uploads")
    write_table(U.decode_uploads(read_upload_files(spark, data_dir)), path)
    return spark.read.parquet(path)


def read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.read_csv_uploads(U.decode_uploads(_files(spark, data_dir, ".csv")))


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.read_workbooks(U.decode_uploads(_files(spark, data_dir, ".xlsx")))


def validate_by_source(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the findings of every source to ``out_dir`` or as a versioned table, and return them."""
    findings = source_findings(_decoded(spark, data_dir))
    target = publish_output(spark, "findings", data_dir, out_dir, lambda path: write_table(findings, path))
    return spark.read.parquet(target).orderBy("source", "check", "column")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = _decoded(spark, data_dir)
    return union_rows(decoded, source_findings(decoded))


def monthly_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = _decoded(spark, data_dir)
    return revenue_by_source(decoded, source_findings(decoded))


def preview_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``previews`` and ``customer_values`` of every source below ``out_dir``, or as new
    versions by default, and return the previews."""
    decoded = _decoded(spark, data_dir)
    previews, values = preview_sources(decoded, source_findings(decoded))

    def write(path: str) -> None:
        write_table(values, f"{path}/customer_values")
        write_table(previews, f"{path}/previews")

    target = publish_output(spark, "previews", data_dir, out_dir, write)
    return spark.read.parquet(f"{target.rstrip('/')}/previews").orderBy("source")


def profile_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``profiles`` and ``returning_customers`` of every source below ``out_dir``, or as new
    versions by default, and return the profiles."""
    decoded = _decoded(spark, data_dir)
    profiles, customers = profile_sources(decoded, source_findings(decoded))

    def write(path: str) -> None:
        write_table(customers, f"{path}/returning_customers")
        write_table(profiles, f"{path}/profiles")

    target = publish_output(spark, "profiles", data_dir, out_dir, write)
    return spark.read.parquet(f"{target.rstrip('/')}/profiles").orderBy("source")


def preview_upload_rows(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` clean rows of every accepted upload, to see at a glance what was loaded."""
    decoded = _decoded(spark, data_dir)
    return first_clean_rows(decoded, source_findings(decoded), n).orderBy("source", "position")


def run_upload_ingest(files: DataFrame, out_dir: str) -> dict[str, str]:
    """Decode, validate and clean uploaded files; publish findings and the clean table under ``out_dir``.

    Outputs (each replaced on a rerun): ``findings`` (Parquet) and ``clean``
    (Parquet partitioned by ``YearMonth``).  Files are decoded once; the
    decoded rows are persisted for validation and cleaning.
    """
    decoded = U.decode_uploads(files).persist(StorageLevel.MEMORY_AND_DISK)
    findings_path = f"{out_dir.rstrip('/')}/findings"
    clean_path = f"{out_dir.rstrip('/')}/clean"
    findings = source_findings(decoded)
    write_table(findings, findings_path)
    written = files.sparkSession.read.parquet(findings_path)
    clean = clean_union(union_rows(decoded, written, keep_flag=True))
    write_clean_table(clean, clean_path)
    decoded.unpersist()
    return {"findings": findings_path, "clean": clean_path}


def ingest_uploads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the upload job into ``out_dir`` or as new versions by default, and
    return the published clean table."""
    files = read_upload_files(spark, data_dir)
    target = publish_output(spark, "uploads", data_dir, out_dir, lambda path: run_upload_ingest(files, path))
    return read_clean_table(spark, f"{target.rstrip('/')}/clean")
