"""What-if revenue projections.

``scenario_bases`` reduces the line and customer tables to one row of revenue
pools; ``scenario_projection`` scores any number of scenarios against it with a
broadcast of that single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import round_half_even
from salescope.operators.returns import return_summary
from salescope.operators.rfm import RFM_CTE

# Default uplift percentages and their allowed ranges: VIP retention, win-back,
# fewer returns, new customers.
DEFAULT_PCTS = {"vip_pct": 10.0, "winback_pct": 20.0, "returns_pct": 15.0, "new_pct": 5.0}
PCT_RANGES = {"vip_pct": (0.0, 30.0), "winback_pct": (0.0, 50.0), "returns_pct": (0.0, 50.0), "new_pct": (0.0, 30.0)}

# Segments whose revenue each pool takes.
VIP_SEGMENTS = ("Champions", "Loyal Customers")
RISK_SEGMENTS = ("At Risk",)
NEW_SEGMENTS = ("Recent Customers",)

# Share of base revenue used when a pool is empty: VIP, at-risk, new.
FALLBACK_SHARES = {"vip_pool": 0.30, "risk_pool": 0.10, "new_pool": 0.05}


def scenario_bases(
    df: DataFrame,
    scored: DataFrame,
    vip_segments=VIP_SEGMENTS,
    risk_segments=RISK_SEGMENTS,
    new_segments=NEW_SEGMENTS,
) -> DataFrame:
    """One row: base revenue, VIP, at-risk and new-customer pools, and revenue lost to returns."""
    base = df.agg(round_half_even(F.sum("Revenue"), 2).alias("base_revenue"))
    lost = return_summary(df).select(F.col("revenue_lost_from_returns").alias("lost_revenue"))

    def pool(segments) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("Segment").isin(list(segments)), F.col("Monetary"))).cast("double"), F.lit(0.0)
        )

    pools = scored.agg(
        pool(vip_segments).alias("vip_pool"), pool(risk_segments).alias("risk_pool"), pool(new_segments).alias("new_pool")
    )
    row = base.crossJoin(pools).crossJoin(lost)
    b = F.col("base_revenue")

    def filled(name: str) -> Column:
        return F.when((b > 0) & (F.col(name) == 0), b * F.lit(FALLBACK_SHARES[name])).otherwise(F.col(name)).alias(name)

    return row.select(
        b.cast("double").alias("base_revenue"),
        filled("vip_pool"),
        filled("risk_pool"),
        filled("new_pool"),
        F.col("lost_revenue").cast("double"),
    )


def effective_pct(name: str) -> Column:
    """The scenario's percentage with its default for null, clamped to the allowed range."""
    lo, hi = PCT_RANGES[name]
    value = F.coalesce(F.col(name).cast("double"), F.lit(DEFAULT_PCTS[name]))
    return F.least(F.greatest(value, F.lit(lo)), F.lit(hi))


def scenario_projection(scenarios: DataFrame, bases: DataFrame) -> DataFrame:
    """Uplift per lever, total uplift, projected revenue and uplift share for every scenario."""
    pct = scenarios.select(
        "scenario_id", "name", *[effective_pct(c).alias(c) for c in ("vip_pct", "winback_pct", "returns_pct", "new_pct")]
    )
    joined = pct.crossJoin(F.broadcast(bases))
    vip = F.col("vip_pool") * F.col("vip_pct") / 100.0
    winback = F.col("risk_pool") * F.col("winback_pct") / 100.0
    returns = F.col("lost_revenue") * F.col("returns_pct") / 100.0
    new = F.col("new_pool") * F.col("new_pct") / 100.0
    out = joined.select(
        "scenario_id",
        "name",
        "vip_pct",
        "winback_pct",
        "returns_pct",
        "new_pct",
        "base_revenue",
        vip.alias("revenue_from_vip"),
        winback.alias("revenue_from_winback"),
        returns.alias("revenue_from_returns"),
        new.alias("revenue_from_new"),
    )
    total = (
        F.col("revenue_from_vip") + F.col("revenue_from_winback") + F.col("revenue_from_returns") + F.col("revenue_from_new")
    )
    return (
        out.withColumn("total_uplift", total)
        .withColumn("projected_revenue", F.col("base_revenue") + F.col("total_uplift"))
        .withColumn(
            "uplift_pct",
            F.when(F.col("base_revenue") > 0, F.col("total_uplift") * 100.0 / F.col("base_revenue")),
        )
        .orderBy("scenario_id")
    )


def default_scenario(spark: SparkSession) -> DataFrame:
    """A single scenario with the default percentages."""
    return spark.createDataFrame(
        [(0, "Default assumptions", *DEFAULT_PCTS.values())],
        "scenario_id long, name string, vip_pct double, winback_pct double, returns_pct double, new_pct double",
    )


# Equivalent DuckDB SQL for the pools and projections above.
SCENARIO_BASES_CTE = f"""{RFM_CTE},
raw_bases AS (
  SELECT (SELECT round_even(CAST(sum(Revenue) AS DOUBLE) * 100, 0) / 100 FROM clean) AS base_revenue,
         (SELECT coalesce(CAST(sum(Monetary) FILTER (WHERE Segment IN ('Champions', 'Loyal Customers')) AS DOUBLE), 0) FROM rfm) AS vip_pool,
         (SELECT coalesce(CAST(sum(Monetary) FILTER (WHERE Segment = 'At Risk') AS DOUBLE), 0) FROM rfm) AS risk_pool,
         (SELECT coalesce(CAST(sum(Monetary) FILTER (WHERE Segment = 'Recent Customers') AS DOUBLE), 0) FROM rfm) AS new_pool,
         (SELECT round_even(abs(CAST(coalesce(sum(Revenue) FILTER (WHERE IsReturn), 0) AS DOUBLE)) * 100, 0) / 100 FROM clean) AS lost_revenue),
bases AS (
  SELECT base_revenue,
         CASE WHEN base_revenue > 0 AND vip_pool = 0 THEN base_revenue * 0.30 ELSE vip_pool END AS vip_pool,
         CASE WHEN base_revenue > 0 AND risk_pool = 0 THEN base_revenue * 0.10 ELSE risk_pool END AS risk_pool,
         CASE WHEN base_revenue > 0 AND new_pool = 0 THEN base_revenue * 0.05 ELSE new_pool END AS new_pool,
         lost_revenue
  FROM raw_bases)"""

SCENARIO_BASES_SQL = f"WITH {SCENARIO_BASES_CTE}\nSELECT * FROM bases"

SCENARIO_PROJECTION_SQL = f"""WITH {SCENARIO_BASES_CTE},
pct AS (SELECT scenario_id, name,
               least(greatest(coalesce(vip_pct, 10.0), 0.0), 30.0) AS vip_pct,
               least(greatest(coalesce(winback_pct, 20.0), 0.0), 50.0) AS winback_pct,
               least(greatest(coalesce(returns_pct, 15.0), 0.0), 50.0) AS returns_pct,
               least(greatest(coalesce(new_pct, 5.0), 0.0), 30.0) AS new_pct
        FROM scenarios),
u AS (SELECT pct.*, base_revenue,
             vip_pool * vip_pct / 100 AS revenue_from_vip, risk_pool * winback_pct / 100 AS revenue_from_winback,
             lost_revenue * returns_pct / 100 AS revenue_from_returns, new_pool * new_pct / 100 AS revenue_from_new
      FROM pct, bases)
SELECT *, revenue_from_vip + revenue_from_winback + revenue_from_returns + revenue_from_new AS total_uplift,
       base_revenue + (revenue_from_vip + revenue_from_winback + revenue_from_returns + revenue_from_new) AS projected_revenue,
       CASE WHEN base_revenue > 0
            THEN (revenue_from_vip + revenue_from_winback + revenue_from_returns + revenue_from_new) * 100 / base_revenue END AS uplift_pct
FROM u ORDER BY scenario_id"""
