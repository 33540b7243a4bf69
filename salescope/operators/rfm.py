"""RFM (recency, frequency, monetary) scoring and segments.

Scores are quantile buckets of exact ranks.  With ``n`` customers, rank ``r``
(1..n, ties broken by the customer ID as text) and ``k = min(4, n)``::

    bucket  = max(1, ceil((r - 1) * k / (n - 1)))
    R_Score = k + 1 - bucket        F_Score = M_Score = bucket + 4 - k

which equals pandas' ``qcut`` on first-come ranks; ``ntile`` gives different
bucket sizes.  Only the customers at the bucket limits are looked up by exact
rank; all others are scored by comparison with them.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.functions import elapsed_whole_days, round_half_even
from salescope.operators.cleaning import CLEAN_ROWS_CTE
from salescope.operators.filters import known_customer_rows, product_sales
from salescope.operators.ranking import select_ranks
from salescope.session import fresh_output_dir


def rfm_metrics(df: DataFrame, reference_date=None) -> DataFrame:
    """Recency (whole days, floored), Frequency (distinct invoices) and Monetary per known customer.

    Rows are product sales of known customers.  The reference time is the
    latest such ``InvoiceDate`` plus one day unless ``reference_date`` is
    given; a given date filters nothing.
    """
    rows = known_customer_rows(product_sales(df))
    freq = F.countDistinct(S.INVOICE) if S.INVOICE in rows.columns else F.count(F.lit(1))
    per_customer = rows.groupBy(S.CUSTOMER_ID).agg(
        F.max(S.INVOICE_DATE).alias("_last"), freq.alias("Frequency"), F.sum(S.REVENUE).alias("Monetary")
    )
    if reference_date is None:
        ref = per_customer.agg((F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_ref"))
        with_ref = per_customer.crossJoin(F.broadcast(ref))
    else:
        if isinstance(reference_date, str):
            reference_date = dt.datetime.fromisoformat(reference_date)
        with_ref = per_customer.withColumn("_ref", F.lit(reference_date).cast("timestamp_ntz"))
    return with_ref.select(
        S.CUSTOMER_ID,
        elapsed_whole_days(F.col("_last"), F.col("_ref")).alias("Recency"),
        F.col("Frequency").cast("long"),
        "Monetary",
    )


def cut_ranks(n: int, k: int) -> list[int]:
    """Rank of the last of ``n`` customers in each of ``k`` quantile buckets but the highest."""
    return [1 + b * (n - 1) // k for b in range(1, k)]


def _cuts(metrics: DataFrame, metric: str, n: int, k: int) -> list[tuple]:
    """The last ``(metric, CustomerID)`` of each quantile bucket but the highest: at most three rows."""
    wanted = cut_ranks(n, k)
    if not wanted:
        return []
    return sorted(select_ranks(metrics, [metric, S.CUSTOMER_ID], wanted, count=n).values())


def _bucket(metrics: DataFrame, metric: str, cuts: list[tuple]) -> Column:
    """Quantile bucket from 1: one more than the cuts that a customer lies above."""
    value, customer = F.col(metric), F.col(S.CUSTOMER_ID)
    above = F.lit(1)
    for cut, last in cuts:
        edge = F.lit(cut).cast(metrics.schema[metric].dataType)
        above += ((value > edge) | ((value == edge) & (customer > F.lit(last)))).cast("int")
    return above


def segment_of(r: Column, f: Column, m: Column, frequency: Column) -> Column:
    """The first matching segment rule."""
    return (
        F.when(frequency == 1, "One-Time Buyers")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r >= 3) & (m >= 3), "High Spenders")
        .when((r >= 3) & (f <= 2), "Recent Customers")
        .when((r <= 2) & (f >= 3) & (m >= 3), "At Risk")
        .when((r <= 2) & (f >= 3), "Needs Attention")
        .when((r == 1) & (f == 1) & (m == 1), "Lost")
        .otherwise("Potential Loyalists")
    )


def score_rfm(metrics: DataFrame, path: str | None = None) -> DataFrame:
    """Score customers 1-4 on each metric and assign a segment; sorted by RFM_Score descending.

    The metrics are persisted while the cuts are found; the scored table is
    written once to the shared folder for the rules, scenarios and reports
    that read it.
    """
    metrics = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    n = metrics.count()
    k = min(4, n)
    recency, frequency, monetary = (_bucket(metrics, m, _cuts(metrics, m, n, k)) for m in ("Recency", "Frequency", "Monetary"))
    lift = 4 - k if n > 1 else 0
    scored = metrics.select(
        S.CUSTOMER_ID,
        "Recency",
        "Frequency",
        "Monetary",
        (F.lit(k + 1 if n > 1 else 2) - recency).cast("int").alias("R_Score"),
        (frequency + lift).cast("int").alias("F_Score"),
        (monetary + lift).cast("int").alias("M_Score"),
    )
    scored = scored.withColumn("RFM_Score", F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).withColumn(
        "Segment", segment_of(F.col("R_Score"), F.col("F_Score"), F.col("M_Score"), F.col("Frequency"))
    )
    # Written once as a table in the shared folder: the rules, scenarios and
    # report read a plain scan of it, and a lost executor cannot change any score.
    spark = scored.sparkSession
    path = path or fresh_output_dir(spark, "rfm-scores")
    scored.write.mode("overwrite").parquet(path)
    metrics.unpersist()
    return best_first(read_scores(spark, path))


def read_scores(spark, path: str) -> DataFrame:
    """A written scored-customer table, in no order."""
    return spark.read.parquet(path)


def best_first(scored: DataFrame) -> DataFrame:
    """Scored customers by RFM_Score descending, then CustomerID."""
    return scored.orderBy(F.col("RFM_Score").desc(), F.col(S.CUSTOMER_ID).asc())


def rfm(df: DataFrame, reference_date=None, path: str | None = None) -> DataFrame:
    """Scored customer table from clean rows: metrics, exact quantile cuts, scores and segment.

    The table is written to ``path`` (a fresh folder in the shared folder by
    default) and read back.
    """
    return score_rfm(rfm_metrics(df, reference_date), path)


def segment_summary(scored: DataFrame) -> DataFrame:
    """Per segment: customers, mean recency, frequency and revenue, and total revenue (2 places)."""
    return (
        scored.groupBy("Segment")
        .agg(
            F.count(F.lit(1)).alias("Customers"),
            round_half_even(F.avg(F.col("Recency").cast("double")), 2).alias("Avg_Recency_Days"),
            round_half_even(F.avg(F.col("Frequency").cast("double")), 2).alias("Avg_Frequency"),
            round_half_even(F.sum("Monetary").cast("double") / F.count(F.lit(1)), 2).alias("Avg_Revenue"),
            round_half_even(F.sum("Monetary"), 2).alias("Total_Revenue"),
        )
        .orderBy(F.col("Total_Revenue").desc(), F.col("Segment").asc())
    )


def segment_shares(scored: DataFrame, segments=S.SEGMENTS) -> DataFrame:
    """Each selected segment's share of the selected customers and of their revenue (1 place)."""
    per = (
        scored.filter(F.col("Segment").isin(list(segments)))
        .groupBy("Segment")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("Monetary").alias("_m"))
    )
    # At most nine rows: the totals window is over the segment rows only.
    everything = Window.partitionBy()
    total_n = F.sum("_n").over(everything)
    total_m = F.sum("_m").over(everything).cast("double")
    revenue_pct = F.when(total_m == 0, F.lit(0.0)).otherwise(F.col("_m").cast("double") * 100.0 / total_m)
    return per.select(
        "Segment",
        round_half_even(F.col("_n") * 100.0 / total_n, 1).alias("Customer_pct"),
        round_half_even(revenue_pct, 1).alias("Revenue_pct"),
    ).orderBy("Segment")


def one_time_buyers(metrics: DataFrame) -> DataFrame:
    """Customers, customers with one invoice, and their share (unrounded)."""
    agg = metrics.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("Frequency") == 1).alias("one_time_customers")
    )
    return agg.withColumn(
        "share_pct",
        F.when(F.col("customers") > 0, F.col("one_time_customers") * 100.0 / F.col("customers")),
    )


def segment_drilldown(scored: DataFrame, segments=("At Risk", "Champions")) -> DataFrame:
    """Scored customers of the chosen segments; scores stay those of the whole population."""
    return scored.filter(F.col("Segment").isin(list(segments)))


# Equivalent DuckDB SQL for the scores above, stated over the clean rows.
RFM_METRICS_CTE = f"""{CLEAN_ROWS_CTE},
per_customer AS (SELECT CustomerID, max(InvoiceDate) AS last, count(DISTINCT Invoice) AS Frequency, sum(Revenue) AS Monetary
                 FROM clean WHERE IsProduct AND NOT IsReturn AND Revenue > 0 AND CustomerID <> 'Guest'
                 GROUP BY CustomerID),
ref AS (SELECT max(last) + INTERVAL 1 DAY AS r FROM per_customer),
metrics AS (SELECT CustomerID, CAST(floor((epoch_us(r) - epoch_us(last)) / 86400000000.0) AS BIGINT) AS Recency,
                   Frequency, Monetary FROM per_customer, ref)"""

RFM_CTE = f"""{RFM_METRICS_CTE},
sizes AS (SELECT count(*) AS n, least(4, count(*)) AS k FROM metrics),
ranked AS (SELECT metrics.*, n, k,
                  row_number() OVER (ORDER BY Recency, CustomerID) AS rr,
                  row_number() OVER (ORDER BY Frequency, CustomerID) AS rf,
                  row_number() OVER (ORDER BY Monetary, CustomerID) AS rm
           FROM metrics, sizes),
scored AS (SELECT CustomerID, Recency, Frequency, Monetary,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE k + 1 - greatest(1, ((rr - 1) * k + n - 2) // (n - 1)) END AS INTEGER) AS R_Score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rf - 1) * k + n - 2) // (n - 1)) + 4 - k END AS INTEGER) AS F_Score,
                  CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rm - 1) * k + n - 2) // (n - 1)) + 4 - k END AS INTEGER) AS M_Score
           FROM ranked),
rfm AS (SELECT *, R_Score + F_Score + M_Score AS RFM_Score,
               CASE WHEN Frequency = 1 THEN 'One-Time Buyers'
                    WHEN R_Score >= 3 AND F_Score >= 3 AND M_Score >= 3 THEN 'Champions'
                    WHEN R_Score >= 3 AND F_Score >= 3 THEN 'Loyal Customers'
                    WHEN R_Score >= 3 AND M_Score >= 3 THEN 'High Spenders'
                    WHEN R_Score >= 3 AND F_Score <= 2 THEN 'Recent Customers'
                    WHEN R_Score <= 2 AND F_Score >= 3 AND M_Score >= 3 THEN 'At Risk'
                    WHEN R_Score <= 2 AND F_Score >= 3 THEN 'Needs Attention'
                    WHEN R_Score = 1 AND F_Score = 1 AND M_Score = 1 THEN 'Lost'
                    ELSE 'Potential Loyalists' END AS Segment
        FROM scored)"""

RFM_METRICS_SQL = f"WITH {RFM_METRICS_CTE}\nSELECT * FROM metrics"

RFM_SQL = f"WITH {RFM_CTE}\nSELECT * FROM rfm ORDER BY RFM_Score DESC, CustomerID"

SEGMENT_SUMMARY_SQL = f"""WITH {RFM_CTE}
SELECT Segment, count(*) AS Customers,
       round_even(avg(CAST(Recency AS DOUBLE)) * 100, 0) / 100 AS Avg_Recency_Days,
       round_even(avg(CAST(Frequency AS DOUBLE)) * 100, 0) / 100 AS Avg_Frequency,
       round_even(CAST(sum(Monetary) AS DOUBLE) / count(*) * 100, 0) / 100 AS Avg_Revenue,
       round_even(CAST(sum(Monetary) AS DOUBLE) * 100, 0) / 100 AS Total_Revenue
FROM rfm GROUP BY Segment ORDER BY Total_Revenue DESC, Segment"""

SEGMENT_SHARES_SQL = f"""WITH {RFM_CTE},
per AS (SELECT Segment, count(*) AS c, sum(Monetary) AS m FROM rfm GROUP BY Segment)
SELECT Segment,
       round_even(CAST(c AS DOUBLE) * 100 / sum(c) OVER () * 10, 0) / 10 AS Customer_pct,
       round_even(CASE WHEN sum(m) OVER () = 0 THEN 0.0
                       ELSE CAST(m AS DOUBLE) * 100 / CAST(sum(m) OVER () AS DOUBLE) END * 10, 0) / 10 AS Revenue_pct
FROM per ORDER BY Segment"""

ONE_TIME_BUYERS_SQL = f"""WITH {RFM_METRICS_CTE}
SELECT count(*) AS customers, count(*) FILTER (WHERE Frequency = 1) AS one_time_customers,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE Frequency = 1) AS DOUBLE) * 100 / count(*) END AS share_pct
FROM metrics"""

SEGMENT_DRILLDOWN_SQL = f"""WITH {RFM_CTE}
SELECT * FROM rfm WHERE Segment IN ('At Risk', 'Champions') ORDER BY RFM_Score DESC, CustomerID"""
