"""Headline figures, data-set facts, pick lists and approximate monthly customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.functions import month_key, round_half_even, week_start
from salescope.operators.cleaning import CLEAN_ROWS_CTE
from salescope.operators.rfm import RFM_CTE


def _leader(df: DataFrame, name: str, value: Column, alias: str) -> DataFrame:
    """One row: the non-null ``name`` with the highest summed ``value``, ties to the smallest name."""
    totals = df.filter(F.col(name).isNotNull()).groupBy(name).agg(F.sum(value).alias("_total"))
    return totals.agg(F.min_by(F.col(name), F.struct(-F.col("_total"), F.col(name))).alias(alias))


def kpi_summary(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total revenue, orders, average order value, known customers, top country, best product, return rate.

    One ``GROUPING SETS`` aggregate reads the clean rows once: per invoice,
    per country, per product-sale description, per customer and the grand
    total.  A one-row aggregate over that result picks every figure, so
    distinct counts are group counts and leaders are arg-max picks.  ``by``
    names columns whose values get a row each.  Figures whose columns are
    absent are null; without ``IsProduct`` every line is a product.
    """
    absent = [f for f in S.CLEAN_SCHEMA if f.name not in df.columns]
    lines = df.select("*", *[F.lit(True if f.name == S.IS_PRODUCT else None).cast(f.dataType).alias(f.name) for f in absent])
    sale = F.col(S.IS_PRODUCT) & ~F.col(S.IS_RETURN) & (F.col(S.REVENUE) > 0)
    base = lines.select(
        *by,
        F.col(S.INVOICE),
        F.col(S.COUNTRY),
        F.when(sale, F.col(S.DESCRIPTION)).alias("SaleDescription"),
        F.col(S.CUSTOMER_ID),
        F.col(S.REVENUE),
        F.col(S.IS_RETURN),
    )
    keys = [S.INVOICE, S.COUNTRY, "SaleDescription", S.CUSTOMER_ID]
    sets = [[*by, *key] for key in ([S.INVOICE], [S.COUNTRY], ["SaleDescription"], [S.CUSTOMER_ID], [])]
    grouped = base.groupingSets(sets, *by, *keys).agg(
        F.sum(S.REVENUE).alias("_rev"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col(S.IS_RETURN)).alias("_returns"),
        F.grouping_id(*by, *keys).alias("_gid"),
    )
    # grouping_id has a bit per key not grouped (first key highest).
    by_invoice = (F.col("_gid") == 0b0111) & F.col(S.INVOICE).isNotNull()
    by_country = (F.col("_gid") == 0b1011) & F.col(S.COUNTRY).isNotNull()
    by_product = (F.col("_gid") == 0b1101) & F.col("SaleDescription").isNotNull()
    by_customer = (F.col("_gid") == 0b1110) & (F.col(S.CUSTOMER_ID) != S.GUEST)
    total = F.col("_gid") == 0b1111
    picked = grouped.groupBy(*by).agg(
        F.max(F.when(total, F.col("_rev"))).alias("_revenue"),
        F.count_if(by_invoice).alias("total_orders"),
        F.avg(F.when(by_invoice, F.col("_rev").cast("double"))).alias("_aov"),
        F.count_if(by_customer).alias("unique_customers"),
        F.min_by(F.when(by_country, F.col(S.COUNTRY)), F.when(by_country, F.struct(-F.col("_rev"), F.col(S.COUNTRY)))).alias("top_country"),
        F.min_by(
            F.when(by_product, F.col("SaleDescription")), F.when(by_product, F.struct(-F.col("_rev"), F.col("SaleDescription")))
        ).alias("best_product"),
        F.max(F.when(total, F.col("_rows"))).alias("_n"),
        F.max(F.when(total, F.col("_returns"))).alias("_r"),
    )
    rate = F.when(F.col("_n") > 0, round_half_even(F.col("_r") * 100.0 / F.col("_n"), 2))

    def known(figure: str, column: str) -> Column:
        return (F.col(figure) if column in df.columns else F.lit(None)).cast("long").alias(figure)

    return picked.select(
        *by,
        round_half_even(F.col("_revenue"), 2).alias("total_revenue"),
        known("total_orders", S.INVOICE),
        round_half_even(F.col("_aov"), 2).alias("avg_order_value"),
        known("unique_customers", S.CUSTOMER_ID),
        "top_country",
        "best_product",
        (rate if S.IS_RETURN in df.columns else F.lit(None).cast("double")).alias("return_rate_pct"),
    )


def dataset_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, column count, first and last month (``MMM yyyy``), net revenue, known customers, countries.

    ``by`` names columns whose values get a row each.  Without their column,
    months are ``N/A`` and the other facts 0.
    """

    def column(name: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast(S.CLEAN_SCHEMA[name].dataType)

    ts, customer = column(S.INVOICE_DATE), column(S.CUSTOMER_ID)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns) - len(by)).cast("int").alias("columns"),
        F.coalesce(F.date_format(F.min(ts), "MMM yyyy"), F.lit("N/A")).alias("first_month"),
        F.coalesce(F.date_format(F.max(ts), "MMM yyyy"), F.lit("N/A")).alias("last_month"),
        (F.sum(S.REVENUE) if S.REVENUE in df.columns else F.lit(0).cast("decimal(37,7)")).alias("net_revenue"),
        F.countDistinct(F.when(customer != S.GUEST, customer)).alias("customers"),
        F.countDistinct(column(S.COUNTRY)).alias("countries"),
    )


def dimension_values(df: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Distinct (dimension, value) pick-list entries: country, product, week, day and segment."""

    def dim(name: str, frame: DataFrame, value: Column) -> DataFrame:
        return frame.select(F.lit(name).alias("dimension"), value.alias("value")).filter(F.col("value").isNotNull())

    parts = [
        dim("country", df, F.col(S.COUNTRY)),
        dim("product", df.filter(F.col(S.IS_PRODUCT)), F.col(S.DESCRIPTION)),
        dim("week", df, F.date_format(week_start(F.col(S.INVOICE_DATE)), "yyyy-MM-dd")),
        dim("day", df, F.date_format(F.to_date(S.INVOICE_DATE), "yyyy-MM-dd")),
    ]
    if segments is not None:
        parts.append(dim("segment", segments, F.col("Segment")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().orderBy("dimension", "value")


def approx_monthly_customers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (Guest as one), mergeable across partitions."""
    return (
        df.groupBy(month_key(F.col(S.INVOICE_DATE)).alias(S.YEAR_MONTH))
        .agg(F.approx_count_distinct(S.CUSTOMER_ID, rsd).alias("Customers"))
        .orderBy(S.YEAR_MONTH)
    )


# Equivalent DuckDB SQL for the analyses above, stated over the clean rows.
KPI_SUMMARY_SQL = f"""WITH {CLEAN_ROWS_CTE},
base AS (SELECT sum(Revenue) AS rev, count(DISTINCT Invoice) AS orders,
                count(DISTINCT CustomerID) FILTER (WHERE CustomerID <> 'Guest') AS customers,
                count(*) AS n, count(*) FILTER (WHERE IsReturn) AS r FROM clean),
inv AS (SELECT avg(CAST(s AS DOUBLE)) AS aov FROM (SELECT sum(Revenue) AS s FROM clean WHERE Invoice IS NOT NULL GROUP BY Invoice)),
ctry AS (SELECT Country FROM clean WHERE Country IS NOT NULL GROUP BY Country ORDER BY sum(Revenue) DESC, Country LIMIT 1),
prod AS (SELECT Description FROM clean WHERE IsProduct AND NOT IsReturn AND Revenue > 0 AND Description IS NOT NULL
         GROUP BY Description ORDER BY sum(Revenue) DESC, Description LIMIT 1)
SELECT round_even(CAST(rev AS DOUBLE) * 100, 0) / 100 AS total_revenue, orders AS total_orders,
       round_even(aov * 100, 0) / 100 AS avg_order_value, customers AS unique_customers,
       (SELECT Country FROM ctry) AS top_country, (SELECT Description FROM prod) AS best_product,
       CASE WHEN n > 0 THEN round_even(CAST(r AS DOUBLE) * 100 / n * 100, 0) / 100 END AS return_rate_pct
FROM base, inv"""

DATASET_PROFILE_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT count(*) AS rows, 11 AS columns,
       coalesce(strftime(min(InvoiceDate), '%b %Y'), 'N/A') AS first_month,
       coalesce(strftime(max(InvoiceDate), '%b %Y'), 'N/A') AS last_month,
       sum(Revenue) AS net_revenue,
       count(DISTINCT CustomerID) FILTER (WHERE CustomerID <> 'Guest') AS customers,
       count(DISTINCT Country) AS countries
FROM clean"""

DIMENSION_VALUES_SQL = f"""WITH {RFM_CTE}
SELECT DISTINCT dimension, value FROM (
  SELECT 'country' AS dimension, Country AS value FROM clean WHERE Country IS NOT NULL
  UNION ALL SELECT 'product', Description FROM clean WHERE IsProduct AND Description IS NOT NULL
  UNION ALL SELECT 'week', strftime(date_trunc('week', InvoiceDate), '%Y-%m-%d') FROM clean
  UNION ALL SELECT 'day', strftime(InvoiceDate, '%Y-%m-%d') FROM clean
  UNION ALL SELECT 'segment', Segment FROM rfm)
ORDER BY dimension, value"""
