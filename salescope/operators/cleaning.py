"""From raw invoice-line text to the clean, typed, de-duplicated line table.

``clean_transactions`` is the single place where rows are parsed, filtered and
de-duplicated; every analysis reads its output.  It is one projection, one
filter and one whole-row ``dropDuplicates`` (the only shuffle).
"""

from __future__ import annotations

import math
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope import schema as S
from salescope.functions import month_key, parse_decimal, parse_local_timestamp, strip_ws
from salescope.sources.tables import spread_small_scan

MONTH_PART = "_month_part"
#: Lines of one month that a task de-duplicates and writes; a larger month is shared out.
PART_LINES = 500_000


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip header white space and map alias headers onto canonical names.

    ``Customer ID`` / ``Customer_ID`` become ``CustomerID`` (coalesced when
    several spellings are present, canonical first); ``Price`` becomes
    ``UnitPrice`` only when ``UnitPrice`` is absent.
    """
    stripped = [c.strip() for c in df.columns]
    if stripped != list(df.columns):
        df = df.toDF(*stripped)
    cols = list(df.columns)

    customer_present = [c for c in S.CUSTOMER_ALIASES if c in cols]
    if customer_present and customer_present != [S.CUSTOMER_ID]:
        merged = F.coalesce(*[F.col(f"`{c}`") for c in customer_present]).alias(S.CUSTOMER_ID)
        keep = [F.col(f"`{c}`") for c in cols if c not in customer_present]
        position = min(cols.index(c) for c in customer_present)
        keep.insert(position, merged)
        df = df.select(*keep)
        cols = list(df.columns)

    if S.UNIT_PRICE not in cols and "Price" in cols:
        df = df.withColumnRenamed("Price", S.UNIT_PRICE)
    return df


def normalize_customer_id(c: Column) -> Column:
    """Null to Guest, strip white space, drop one trailing '.0', empty to Guest."""
    stripped = strip_ws(F.coalesce(c.cast("string"), F.lit(S.GUEST)))
    whole = F.when(F.endswith(stripped, F.lit(".0")), F.left(stripped, F.length(stripped) - 2)).otherwise(stripped)
    return F.when(whole == "", F.lit(S.GUEST)).otherwise(whole)


def normalize_stock_code(c: Column) -> Column:
    """Null to '', strip white space, upper-case."""
    return F.upper(strip_ws(F.coalesce(c.cast("string"), F.lit(""))))


def product_flag(code: Column) -> Column:
    """False exactly for the fee codes; the code must already be normalised."""
    return ~code.isin(*S.FEE_CODES)


def parse_lines(raw: DataFrame) -> DataFrame:
    """The first half of cleaning: columns typed and normalised, unusable rows dropped, repeats kept.

    Numbers and dates that already have their type are taken as they are.
    """
    df = normalize_columns(raw)
    cols = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    projected = []
    for c in cols:
        col = F.col(f"`{c}`")
        if c == S.CUSTOMER_ID:
            col = normalize_customer_id(col)
        elif c == S.STOCK_CODE:
            col = normalize_stock_code(col)
        elif c == S.QUANTITY and types[c] != S.QUANTITY_TYPE:
            col = parse_decimal(col, S.QUANTITY_TYPE.precision, S.QUANTITY_TYPE.scale)
        elif c == S.UNIT_PRICE and types[c] != S.PRICE_TYPE:
            col = parse_decimal(col, S.PRICE_TYPE.precision, S.PRICE_TYPE.scale)
        elif c == S.INVOICE_DATE and types[c] != T.TimestampNTZType():
            col = parse_local_timestamp(col)
        projected.append(col.alias(c))
    # A filter on plain columns would move below the projection and parse its fields
    # again; it cannot pass a generator.
    parsed = df.select(*projected)
    typed = parsed.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))))

    keep = F.lit(True)
    if S.QUANTITY in cols:
        keep = keep & F.col(S.QUANTITY).isNotNull()
    if S.UNIT_PRICE in cols:
        keep = keep & F.col(S.UNIT_PRICE).isNotNull() & (F.col(S.UNIT_PRICE) > 0)
    if S.INVOICE_DATE in cols:
        keep = keep & F.col(S.INVOICE_DATE).isNotNull()
    return typed.filter(keep)


def derive_columns(out: DataFrame) -> DataFrame:
    """The second half, after de-duplication: flags and revenue, which follow from the other columns."""
    cols = out.columns
    if S.STOCK_CODE in cols:
        out = out.withColumn(S.IS_PRODUCT, product_flag(F.col(S.STOCK_CODE)))
    else:
        out = out.withColumn(S.IS_PRODUCT, F.lit(True))
    if S.QUANTITY in cols:
        out = out.withColumn(S.IS_RETURN, F.col(S.QUANTITY) < 0)
    if S.QUANTITY in cols and S.UNIT_PRICE in cols:
        out = out.withColumn(S.REVENUE, (F.col(S.QUANTITY) * F.col(S.UNIT_PRICE)).cast(S.REVENUE_TYPE))
    return _canonical_order(out)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Parse, filter and de-duplicate raw invoice lines.

    * ``CustomerID``: Guest for missing, stripped, one trailing ``.0`` removed.
    * ``StockCode``: stripped and upper-cased; ``IsProduct`` is false for fee codes.
    * ``Quantity`` / ``UnitPrice`` parse as plain decimals; ``InvoiceDate`` from the
      accepted layouts.  Rows with an unparseable or missing quantity or date, or a
      price that is not above zero, are dropped; zero quantities stay.
    * One row per distinct whole row (extra columns, such as provenance, take part).
    * ``IsReturn = Quantity < 0`` and ``Revenue = Quantity * UnitPrice`` (exact).

    A step whose column is absent is skipped.
    """
    return derive_columns(parse_lines(raw).dropDuplicates())


def partition_keys(spark: SparkSession, n: int) -> list[int]:
    """A key for each of ``n`` partitions: rows that are repartitioned by these keys fill every partition evenly.

    Rows go to the partition that the hash of their key names, so that
    consecutive numbers would put several keys in one partition and none in another.
    """
    tried = spark.range(0, math.ceil(n * (math.log(n) + 12)), 1, 1)
    found = {place: key for key, place in tried.select("id", F.pmod(F.hash("id"), F.lit(n))).collect()}
    return [found.get(place, place) for place in range(n)]


def gather_months(lines: DataFrame, dates: DataFrame, keys: list[str], part_lines: int = PART_LINES) -> DataFrame:
    """``lines`` dealt out by month: each month in as many partitions as it needs, lines with equal ``keys`` in the same one.

    Grouping by ``keys`` and the added ``MONTH_PART`` then takes no further
    shuffle, and a table partitioned by month gets no more files than parts.
    ``dates`` are lines by whose invoice dates the months are measured, one
    row per month; other months get one part each.
    """
    # The day number of a month's first day is cheaper than text for every line.
    month = F.unix_date(F.trunc(F.col(S.INVOICE_DATE), "month"))
    sizes = dates.groupBy(month.alias("_month")).count().orderBy("_month").collect()
    parts = [-(-size // part_lines) for _, size in sizes]
    n = max(sum(parts), 1)
    keys_left = iter(partition_keys(lines.sparkSession, n))
    part_keys = [list(islice(keys_left, k)) for k in parts]
    months = pa.table({"_month": pa.array([m for m, _ in sizes], pa.int32()), "_parts": pa.array(part_keys, pa.list_(pa.int64()))})
    share = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.size("_parts"))
    part = F.coalesce(F.get("_parts", share.cast("int")), F.xxhash64(month))
    placed = lines.join(F.broadcast(lines.sparkSession.createDataFrame(months)), month == F.col("_month"), "left")
    return placed.select(*[F.col(f"`{c}`") for c in lines.columns], part.alias(MONTH_PART)).repartition(n, MONTH_PART)


def clean_by_month(raw: DataFrame, spread: bool = False) -> DataFrame:
    """The rows of :func:`clean_transactions`, gathered by month in the same shuffle that brings repeats together.

    With ``spread``, lines of too few files for all cores are dealt out before they are parsed.
    """
    dates = normalize_columns(raw).select(S.INVOICE_DATE)
    if spread:
        raw, dates = spread_small_scan(raw), spread_small_scan(dates)
    lines, dates = parse_lines(raw), parse_lines(dates)
    return derive_columns(gather_months(lines, dates, lines.columns).dropDuplicates().drop(MONTH_PART))


def _canonical_order(df: DataFrame) -> DataFrame:
    """Provenance columns first, then the clean columns in their usual order, then extras."""
    lead = [c for c in (S.SOURCE_FILE, S.SOURCE_SHEET) if c in df.columns]
    core = [c for c in S.CLEAN_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in lead and c not in core]
    return df.select(*[F.col(f"`{c}`") for c in lead + core + rest])


def accept_precleaned(df: DataFrame) -> DataFrame:
    """Bring an earlier cleaned export to the current clean form without re-cleaning it.

    Nothing is filtered, de-duplicated or recomputed.  ``CustomerID``: null or
    '' becomes Guest, other values are kept as they are.  ``StockCode`` is
    normalised and ``IsProduct`` derived from it.
    """
    df = normalize_columns(df)
    S.require_columns(df, S.REVENUE, S.CUSTOMER_ID, S.IS_RETURN)
    out = df.withColumn(
        S.CUSTOMER_ID, F.coalesce(F.nullif(F.col(S.CUSTOMER_ID).cast("string"), F.lit("")), F.lit(S.GUEST))
    )
    if S.STOCK_CODE in out.columns:
        out = out.withColumn(S.STOCK_CODE, normalize_stock_code(F.col(S.STOCK_CODE)))
        out = out.withColumn(S.IS_PRODUCT, product_flag(F.col(S.STOCK_CODE)))
    else:
        out = out.withColumn(S.IS_PRODUCT, F.lit(True))
    return _canonical_order(out)


def with_month(df: DataFrame) -> DataFrame:
    """Add the ``YearMonth`` partition key of the clean table."""
    return df.withColumn(S.YEAR_MONTH, month_key(F.col(S.INVOICE_DATE)))


# Equivalent DuckDB SQL (over a view named invoice_lines): the clean rows as a
# common table expression ``clean``, used to state each analysis independently.
STRIP_SQL = r"regexp_replace({0}, '^[\s\x{{0B}}\x{{1C}}-\x{{1F}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{1C}}-\x{{1F}}\x{{85}}\p{{Z}}]+$', '', 'g')"

CLEAN_ROWS_CTE = rf"""
clean_typed AS (
  SELECT
    Invoice,
    upper({STRIP_SQL.format("coalesce(StockCode, '')")}) AS StockCode,
    Description,
    CASE WHEN regexp_full_match(Quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(Quantity AS DECIMAL(12,3)) END AS Quantity,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?|T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})')
         THEN TRY_CAST(replace(InvoiceDate, 'T', ' ') AS TIMESTAMP)
         WHEN regexp_full_match(InvoiceDate, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
         THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS InvoiceDate,
    CASE WHEN regexp_full_match(Price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(Price AS DECIMAL(14,4)) END AS UnitPrice,
    coalesce(nullif(regexp_replace({STRIP_SQL.format("coalesce(Customer_ID, 'Guest')")}, '\.0$', ''), ''), 'Guest') AS CustomerID,
    Country
  FROM invoice_lines
),
clean AS (
  SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         StockCode NOT IN ('POST', 'DOT', 'M', 'BANK CHARGES') AS IsProduct,
         Quantity < 0 AS IsReturn,
         CAST(Quantity * UnitPrice AS DECIMAL(27,7)) AS Revenue
  FROM (SELECT DISTINCT * FROM clean_typed
        WHERE Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice > 0)
)"""

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEAN_ROWS_CTE}\nSELECT * FROM clean"

NON_PRODUCT_ROWS_SQL = f"WITH {CLEAN_ROWS_CTE}\nSELECT * FROM clean WHERE NOT IsProduct"

LOAD_PRECLEANED_SQL = rf"""
SELECT Invoice,
       upper({STRIP_SQL.format("coalesce(StockCode, '')")}) AS StockCode,
       Description, Quantity, InvoiceDate, UnitPrice,
       coalesce(nullif(CustomerID, ''), 'Guest') AS CustomerID,
       Country,
       upper({STRIP_SQL.format("coalesce(StockCode, '')")}) NOT IN ('POST', 'DOT', 'M', 'BANK CHARGES') AS IsProduct,
       IsReturn, Revenue
FROM cleaned_uploads"""
