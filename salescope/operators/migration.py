"""Customers moving between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.functions import elapsed_whole_days, month_key
from salescope.operators.filters import known_customer_rows, product_sales
from salescope.operators.ranking import exact_rank
from salescope.operators.rfm import segment_of
from salescope.session import fresh_output_dir

METRICS = ("Recency", "Frequency", "Monetary")


def monthly_metrics(df: DataFrame) -> DataFrame:
    """RFM metrics of every customer at the end of each month since its first purchase."""
    rows = known_customer_rows(product_sales(df))
    month = F.trunc(F.to_date(S.INVOICE_DATE), "month").alias("month")
    bought = rows.groupBy(S.CUSTOMER_ID, S.INVOICE, month).agg(F.max(S.INVOICE_DATE).alias("last"), F.sum(S.REVENUE).alias("revenue"))
    # An invoice with lines in several months counts from the first of them.
    new = F.col(S.INVOICE).isNotNull() & (F.col("month") == F.min("month").over(Window.partitionBy(S.CUSTOMER_ID, S.INVOICE)))
    active = bought.withColumn("new", new.cast("long")).groupBy(S.CUSTOMER_ID, "month").agg(F.max("last").alias("last"), F.sum("new").alias("new"), F.sum("revenue").alias("revenue"))
    final = rows.agg(F.trunc(F.to_date(F.max(S.INVOICE_DATE)), "month").alias("final"))
    by_month = Window.partitionBy(S.CUSTOMER_ID).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("final"))
    running = active.crossJoin(F.broadcast(final)).select(
        S.CUSTOMER_ID,
        F.max("last").over(by_month).alias("last"),
        F.sum("new").over(by_month).alias("Frequency"),
        F.sum("revenue").over(by_month).cast("decimal(38,7)").alias("Monetary"),
        "month",
        until.alias("until"),
    )
    months = running.withColumn("month", F.explode(F.expr("sequence(month, until, INTERVAL 1 MONTH)")))
    recency = elapsed_whole_days(F.col("last"), F.add_months("month", 1).cast("timestamp_ntz"))
    return months.select("month", S.CUSTOMER_ID, recency.alias("Recency"), "Frequency", "Monetary")


def _with_cuts(metrics: DataFrame, sizes: DataFrame, count: int) -> DataFrame:
    """``sizes`` plus, for each metric, the last customer of every quantile bucket but the highest."""
    rank = F.explode(F.expr("transform(filter(array(1, 2, 3), b -> b < k), b -> before + 1 + (b * (n - 1)) div k)"))
    wanted = sizes.select("month", rank.alias("rank"))
    for metric in METRICS:
        ranked = exact_rank(metrics.select("month", metric, S.CUSTOMER_ID), ["month", metric, S.CUSTOMER_ID], "rank", count=count)
        # At most three rows for each calendar month.
        cuts = ranked.join(F.broadcast(wanted.select("rank")), "rank").groupBy("month").agg(F.collect_list(F.struct(metric, S.CUSTOMER_ID)).alias(f"{metric}_cuts"))
        sizes = sizes.join(cuts, "month", "left")
    return sizes


def _bucket(metric: str) -> Column:
    mine = F.struct(metric, S.CUSTOMER_ID)
    return F.coalesce(F.size(F.filter(f"{metric}_cuts", lambda cut: mine > cut)), F.lit(0)) + 1


def segment_migration(df: DataFrame) -> DataFrame:
    """Per month: customers and their money by the segment they came from (``New`` at first) and the one they are in.

    Each month is scored as ``rfm`` scores the lines up to its end, all months
    in one pass: customers are ranked within their month by one distributed sort.
    """
    spark = df.sparkSession
    path = fresh_output_dir(spark, "monthly-metrics")
    monthly_metrics(df).write.parquet(path)
    metrics = spark.read.parquet(path)
    before = F.coalesce(F.sum("n").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = metrics.groupBy("month").agg(F.count("*").alias("n")).withColumn("before", before).withColumn("k", F.least(F.lit(4), "n"))
    scored = metrics.join(F.broadcast(_with_cuts(metrics, sizes, metrics.count())), "month")
    recency, frequency, monetary = (_bucket(m) for m in METRICS)
    several = F.col("n") > 1
    lift = F.when(several, 4 - F.col("k")).otherwise(0)
    r = F.when(several, F.col("k") + 1).otherwise(2) - recency
    segments = scored.select("month", S.CUSTOMER_ID, "Monetary", segment_of(r, frequency + lift, monetary + lift, F.col("Frequency")).alias("ToSegment"))
    came_from = F.lag("ToSegment", 1, "New").over(Window.partitionBy(S.CUSTOMER_ID).orderBy("month"))
    return (
        segments.withColumn("FromSegment", came_from)
        .groupBy(month_key(F.col("month")).alias(S.YEAR_MONTH), "FromSegment", "ToSegment")
        .agg(F.count("*").alias("Customers"), F.sum("Monetary").cast("decimal(38,7)").alias("Monetary"))
        .orderBy(S.YEAR_MONTH, "FromSegment", "ToSegment")
    )
