"""How lines that arrive late change the revenue of months already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.functions import month_key
from salescope.operators.cleaning import CLEAN_ROWS_CTE, derive_columns, parse_lines


def first_arrivals(feed: DataFrame, arrival: str = "arrived_at") -> DataFrame:
    """Clean rows of delivered export lines, each once, with the time it first arrived."""
    lines = parse_lines(feed.select(*(c for c in feed.columns if c not in ("line_id", "batch_no"))))
    keys = [c for c in lines.columns if c != arrival]
    return derive_columns(lines.groupBy(*keys).agg(F.min(arrival).alias(arrival)))


def revenue_restatements(feed: DataFrame) -> DataFrame:
    """Per month of sale and month of arrival: rows, revenue, and the revenue known by then."""
    months = (
        first_arrivals(feed)
        .groupBy(month_key(F.col(S.INVOICE_DATE)).alias(S.YEAR_MONTH), month_key(F.col("arrived_at")).alias("ArrivalMonth"))
        .agg(F.count("*").alias("Rows"), F.sum(S.REVENUE).alias("Revenue"))
    )
    so_far = Window.partitionBy(S.YEAR_MONTH).orderBy("ArrivalMonth")
    return months.withColumn("RevenueToDate", F.sum("Revenue").over(so_far).cast("decimal(38,7)")).orderBy(S.YEAR_MONTH, "ArrivalMonth")


_FEED_CTE = CLEAN_ROWS_CTE.split("clean AS (")[0].replace("Country\n  FROM invoice_lines", "Country, arrived_at\n  FROM export_feed")

REVENUE_RESTATEMENTS_SQL = f"""WITH {_FEED_CTE}
first AS (SELECT Quantity * UnitPrice AS r, InvoiceDate, min(arrived_at) AS arrived FROM clean_typed
          WHERE Quantity IS NOT NULL AND InvoiceDate IS NOT NULL AND UnitPrice > 0
          GROUP BY Invoice, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country),
m AS (SELECT strftime(InvoiceDate, '%Y-%m') AS YearMonth, strftime(arrived, '%Y-%m') AS ArrivalMonth, count(*) AS Rows, sum(r) AS Revenue
      FROM first GROUP BY 1, 2)
SELECT *, sum(Revenue) OVER (PARTITION BY YearMonth ORDER BY ArrivalMonth) AS RevenueToDate FROM m ORDER BY 1, 2"""
