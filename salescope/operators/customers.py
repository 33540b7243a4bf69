"""Countries and customers: performance, lifetime value, churn, cohorts and concentration.

Customer tables grow with the data and are never collected.  The ``Guest``
pool is a hot key, so customer-level shuffles run on known customers only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope import schema as S
from salescope.functions import elapsed_whole_days, month_key, round_half_even
from salescope.operators.cleaning import CLEAN_ROWS_CTE
from salescope.operators.filters import known_customer_rows
from salescope.operators.ranking import exact_percentiles, select_ranks

DEFAULT = object()


def country_performance(df: DataFrame) -> DataFrame:
    """Revenue, distinct customers (Guest as one) and distinct invoices per exact country name."""
    aggs = [F.sum(S.REVENUE).alias("Revenue")]
    if S.CUSTOMER_ID in df.columns:
        aggs.append(F.countDistinct(S.CUSTOMER_ID).alias("UniqueCustomers"))
    if S.INVOICE in df.columns:
        aggs.append(F.countDistinct(S.INVOICE).alias("Orders"))
    return (
        df.filter(F.col(S.COUNTRY).isNotNull())
        .groupBy(S.COUNTRY)
        .agg(*aggs)
        .orderBy(F.col("Revenue").desc(), F.col(S.COUNTRY).asc())
    )


def top_countries(df: DataFrame, n: int = 10, excluded=DEFAULT) -> DataFrame:
    """The ``n`` best countries after leaving one out.

    By default the leader (highest revenue, ties to the smallest name) is left
    out; ``excluded=None`` keeps every country.
    """
    perf = country_performance(df)
    order = (F.col("Revenue").desc(), F.col(S.COUNTRY).asc())
    if excluded is DEFAULT:
        leader = perf.orderBy(*order).limit(1).select(S.COUNTRY)
        kept = perf.join(F.broadcast(leader), S.COUNTRY, "left_anti")
    elif excluded is None:
        kept = perf
    else:
        kept = perf.filter(F.col(S.COUNTRY) != F.lit(excluded))
    return kept.orderBy(*order).limit(n)


def customer_lifetime_value(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Net revenue, distinct invoices and average order value per known customer.

    Without an invoice column both order figures are null.  ``by`` names
    columns whose values are analysed each on their own.
    """
    known = known_customer_rows(df)
    orders = F.countDistinct(S.INVOICE) if S.INVOICE in df.columns else F.max(F.lit(None).cast("long"))
    return (
        known.groupBy(*by, S.CUSTOMER_ID)
        .agg(F.sum(S.REVENUE).alias("TotalRevenue"), orders.alias("Orders"))
        .withColumn(
            "AvgOrderValue",
            F.when(
                F.col("Orders") > 0,
                round_half_even(F.col("TotalRevenue").cast("double") / F.col("Orders").cast("double"), 2),
            ),
        )
        .orderBy(F.col("TotalRevenue").desc(), F.col(S.CUSTOMER_ID).asc())
    )


def churned_customers(df: DataFrame, days_threshold: int = 90) -> DataFrame:
    """Known customers whose last activity is at least ``days_threshold`` whole days before the latest one."""
    last = known_customer_rows(df).groupBy(S.CUSTOMER_ID).agg(F.max(S.INVOICE_DATE).alias("LastPurchaseDate"))
    reference = last.agg(F.max("LastPurchaseDate").alias("_ref"))
    days = elapsed_whole_days(F.col("LastPurchaseDate"), F.col("_ref"))
    return (
        last.crossJoin(F.broadcast(reference))
        .select(S.CUSTOMER_ID, "LastPurchaseDate", days.alias("DaysSinceLastPurchase"))
        .filter(F.col("DaysSinceLastPurchase") >= days_threshold)
        .orderBy(F.col("DaysSinceLastPurchase").desc(), F.col(S.CUSTOMER_ID).asc())
    )


def new_vs_returning(df: DataFrame) -> DataFrame:
    """Active known customers per month, split into New (first month) and Returning."""
    active = known_customer_rows(df).select(S.CUSTOMER_ID, month_key(F.col(S.INVOICE_DATE)).alias(S.YEAR_MONTH)).distinct()
    # One row per (customer, active month): a customer's partition is bounded by the calendar.
    first = F.min(S.YEAR_MONTH).over(Window.partitionBy(S.CUSTOMER_ID))
    kind = F.when(F.col(S.YEAR_MONTH) == first, "New").otherwise("Returning")
    return (
        active.withColumn("CustomerType", kind)
        .groupBy(S.YEAR_MONTH, "CustomerType")
        .agg(F.count(F.lit(1)).alias("Customers"))
        .orderBy(S.YEAR_MONTH, "CustomerType")
    )


def revenue_concentration(clv: DataFrame, share: float = 0.1, rows_per_bucket: int | None = None) -> DataFrame:
    """Share of net customer revenue earned by the top ``floor(share * n)`` customers.

    ``clv`` is the output of :func:`customer_lifetime_value`.  The top group is
    summed up to its last customer, who is selected without ranking the others.
    """
    values = clv.select(S.CUSTOMER_ID, F.col("TotalRevenue"), (-F.col("TotalRevenue")).alias("_neg"))
    n = values.count()
    top = int(share * n) if n else 0
    kwargs = {"few": rows_per_bucket} if rows_per_bucket else {}
    last = select_ranks(values, ["_neg", S.CUSTOMER_ID], [top], n, **kwargs).get(top)
    in_top = F.lit(False)
    if last is not None:
        neg, edge = F.col("_neg"), F.lit(last[0]).cast(values.schema["_neg"].dataType)
        in_top = (neg < edge) | ((neg == edge) & (F.col(S.CUSTOMER_ID) <= F.lit(last[1])))
    dec = T.DecimalType(38, 7)
    agg = values.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(F.when(in_top, F.col("TotalRevenue"))), F.lit(0).cast(dec)).cast(dec).alias("top_revenue"),
        F.sum("TotalRevenue").cast(dec).alias("total_revenue"),
    )
    share_pct = (
        F.when(F.lit(top) == 0, F.lit(0.0))
        .when(F.col("total_revenue") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("top_revenue").cast("double") * 100.0 / F.col("total_revenue").cast("double"))
    )
    return agg.select(
        F.col("customers").cast("long"),
        F.lit(top).cast("long").alias("top_customers"),
        "top_revenue",
        "total_revenue",
        share_pct.alias("share_pct"),
    )


CLV_PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.95)


def clv_statistics(clv: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, extremes and exact interpolated percentiles of lifetime revenue."""
    v = F.col("TotalRevenue").cast("double")
    n = clv.count()
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    moments = clv.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    pct = exact_percentiles(clv, "TotalRevenue", S.CUSTOMER_ID, CLV_PERCENTILES, count=n, **kwargs)
    names = ["p25", "p50", "p75", "p90", "p95"]
    pct = pct.select(*[F.col(f"p{i}").alias(name) for i, name in enumerate(names)])
    return moments.crossJoin(F.broadcast(pct)).select("count", "mean", "std", "min", *names, "max")


def clv_histogram(clv: DataFrame, bins: int = 50, cut: float = 0.99, rows_per_bucket: int | None = None) -> DataFrame:
    """Equal-width histogram of lifetime revenue after dropping values above the ``cut`` percentile.

    Bin ``b`` covers ``[lo + (b-1)w, lo + bw)``; the last bin also holds the
    maximum.  Empty bins are listed with 0; no rows at all without customers.
    """
    n = clv.count()
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    spark = clv.sparkSession
    schema = "bin int, lower double, upper double, customers bigint"
    if n == 0:
        return spark.createDataFrame([], schema)
    limit = exact_percentiles(clv, "TotalRevenue", S.CUSTOMER_ID, [cut], count=n, **kwargs)
    values = clv.select(F.col("TotalRevenue").cast("double").alias("v")).crossJoin(F.broadcast(limit)).filter(
        F.col("v") <= F.col("p0")
    )
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    )
    lo, w = F.col("lo"), F.col("w")
    guess = F.floor((F.col("v") - lo) / w).cast("int") + 1
    # Correct the float guess so the bin agrees with the stated edges.
    fixed = (
        F.when(F.col("v") < lo + (F.col("g") - 1) * w, F.col("g") - 1)
        .when(F.col("v") >= lo + F.col("g") * w, F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    binned = (
        values.crossJoin(F.broadcast(bounds))
        .withColumn("g", F.when(w == 0, F.lit(1)).otherwise(guess))
        .withColumn("bin", F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    return (
        spine.join(F.broadcast(binned), "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * w).alias("lower"),
            (lo + F.col("bin") * w).alias("upper"),
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        )
        .orderBy("bin")
    )


APPROX_PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def approx_clv_percentiles(clv: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of lifetime revenue from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so the rank error is at most ``n / accuracy`` (0.01% of the
    customers by default) however many customers there are.
    """
    probs = list(APPROX_PERCENTILES)
    est = clv.agg(F.percentile_approx(F.col("TotalRevenue").cast("double"), probs, accuracy).alias("vals"))
    return est.select(
        F.posexplode(F.col("vals")).alias("i", "value")
    ).select(F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("percentile"), "value")


# Equivalent DuckDB SQL for the analyses above, stated over the clean rows.
COUNTRY_PERFORMANCE_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT Country, sum(Revenue) AS Revenue, count(DISTINCT CustomerID) AS UniqueCustomers, count(DISTINCT Invoice) AS Orders
FROM clean WHERE Country IS NOT NULL GROUP BY Country ORDER BY Revenue DESC, Country"""

TOP_COUNTRIES_SQL = f"""WITH perf AS ({COUNTRY_PERFORMANCE_SQL})
SELECT * FROM perf WHERE Country <> (SELECT Country FROM perf ORDER BY Revenue DESC, Country LIMIT 1)
ORDER BY Revenue DESC, Country LIMIT 10"""

_CLV_CTE = f"""{CLEAN_ROWS_CTE},
clv AS (SELECT CustomerID, sum(Revenue) AS TotalRevenue, count(DISTINCT Invoice) AS Orders
        FROM clean WHERE CustomerID <> 'Guest' GROUP BY CustomerID)"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {_CLV_CTE}
SELECT CustomerID, TotalRevenue, Orders,
       CASE WHEN Orders > 0 THEN round_even(CAST(TotalRevenue AS DOUBLE) / Orders * 100, 0) / 100 END AS AvgOrderValue
FROM clv ORDER BY TotalRevenue DESC, CustomerID"""

CHURNED_CUSTOMERS_SQL = f"""WITH {CLEAN_ROWS_CTE},
last AS (SELECT CustomerID, max(InvoiceDate) AS LastPurchaseDate FROM clean WHERE CustomerID <> 'Guest' GROUP BY CustomerID),
ref AS (SELECT max(LastPurchaseDate) AS r FROM last),
d AS (SELECT CustomerID, LastPurchaseDate,
             CAST(floor((epoch_us(r) - epoch_us(LastPurchaseDate)) / 86400000000.0) AS BIGINT) AS DaysSinceLastPurchase
      FROM last, ref)
SELECT * FROM d WHERE DaysSinceLastPurchase >= 90 ORDER BY DaysSinceLastPurchase DESC, CustomerID"""

NEW_VS_RETURNING_SQL = f"""WITH {CLEAN_ROWS_CTE},
active AS (SELECT DISTINCT CustomerID, strftime(InvoiceDate, '%Y-%m') AS YearMonth FROM clean WHERE CustomerID <> 'Guest'),
typed AS (SELECT YearMonth, CASE WHEN YearMonth = min(YearMonth) OVER (PARTITION BY CustomerID) THEN 'New' ELSE 'Returning' END AS CustomerType
          FROM active)
SELECT YearMonth, CustomerType, count(*) AS Customers FROM typed GROUP BY 1, 2 ORDER BY 1, 2"""

REVENUE_CONCENTRATION_SQL = f"""WITH {_CLV_CTE},
ranked AS (SELECT TotalRevenue, row_number() OVER (ORDER BY TotalRevenue DESC, CustomerID) AS r FROM clv),
n AS (SELECT count(*) AS customers, CAST(floor(0.1 * count(*)) AS BIGINT) AS top FROM clv),
a AS (SELECT n.customers, n.top AS top_customers,
             coalesce(sum(TotalRevenue) FILTER (WHERE r <= n.top), 0) AS top_revenue,
             sum(TotalRevenue) AS total_revenue
      FROM ranked, n GROUP BY n.customers, n.top)
SELECT customers, top_customers, top_revenue, total_revenue,
       CASE WHEN top_customers = 0 THEN 0.0 WHEN total_revenue = 0 THEN NULL
            ELSE CAST(top_revenue AS DOUBLE) * 100 / CAST(total_revenue AS DOUBLE) END AS share_pct
FROM a"""

CLV_STATISTICS_SQL = f"""WITH {_CLV_CTE},
v AS (SELECT CAST(TotalRevenue AS DOUBLE) AS x FROM clv)
SELECT count(*) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95, max(x) AS max
FROM v"""

CLV_HISTOGRAM_SQL = f"""WITH {_CLV_CTE},
v AS (SELECT CAST(TotalRevenue AS DOUBLE) AS x FROM clv),
cut AS (SELECT quantile_cont(x, 0.99) AS p99 FROM v),
kept AS (SELECT x FROM v, cut WHERE x <= p99),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0 AS w FROM kept),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)),
edges AS (SELECT bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, hi, w FROM bins, b WHERE lo IS NOT NULL)
SELECT e.bin, e.lower, e.upper,
       (SELECT count(*) FROM kept WHERE (e.w = 0 AND e.bin = 1)
          OR (e.w > 0 AND kept.x >= e.lower AND (kept.x < e.upper OR (e.bin = 50 AND kept.x = e.hi)))) AS customers
FROM edges e ORDER BY e.bin"""
