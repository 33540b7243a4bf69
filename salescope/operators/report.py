"""The business report: executive summary, segment summary and recommendations.

The report is three tables published side by side; they share one persisted
scored-customer table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.rules import COMMON_COLUMNS
from salescope.operators.scenarios import DEFAULT_PCTS, SCENARIO_BASES_CTE
from salescope.operators.summary import KPI_SUMMARY_SQL


def _num(section: str, metric: str, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
        F.lit(None).cast("string").alias("text_value"),
    )


def _text(section: str, metric: str, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(metric).alias("metric"),
        F.lit(None).cast("double").alias("value"),
        F.coalesce(value, F.lit("N/A")).alias("text_value"),
    )


def executive_summary(kpis: DataFrame, projection: DataFrame) -> DataFrame:
    """Eighteen label/value lines: seven KPIs, four assumptions and seven projected amounts.

    ``kpis`` is ``kpi_summary``; ``projection`` is ``scenario_projection`` of
    the single default scenario.  Percentages become fractions; a missing KPI
    is 0 (or ``N/A`` for text).
    """

    def k(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double"), F.lit(0.0))

    lines = [
        _num("KPI", "Total Net Revenue", k("total_revenue")),
        _num("KPI", "Total Orders", k("total_orders")),
        _num("KPI", "Average Order Value", k("avg_order_value")),
        _num("KPI", "Unique Customers", k("unique_customers")),
        _text("KPI", "Top Country", F.col("top_country")),
        _text("KPI", "Best Selling Product", F.col("best_product")),
        _num("KPI", "Return Rate", k("return_rate_pct") / 100.0),
        _num("Assumptions", "VIP Retention Increase Rate", F.lit(DEFAULT_PCTS["vip_pct"] / 100.0)),
        _num("Assumptions", "Win-Back Engagement Rate", F.lit(DEFAULT_PCTS["winback_pct"] / 100.0)),
        _num("Assumptions", "Product Returns Reduction Rate", F.lit(DEFAULT_PCTS["returns_pct"] / 100.0)),
        _num("Assumptions", "New Customer Acquisition Growth", F.lit(DEFAULT_PCTS["new_pct"] / 100.0)),
        _num("Projection", "Base Revenue", F.col("base_revenue")),
        _num("Projection", "VIP Retention Uplift", F.col("revenue_from_vip")),
        _num("Projection", "Win-Back Revenue", F.col("revenue_from_winback")),
        _num("Projection", "Returns Savings", F.col("revenue_from_returns")),
        _num("Projection", "New Customer Revenue Uplift", F.col("revenue_from_new")),
        _num("Projection", "Total Projected Uplift", F.col("total_uplift")),
        _num("Projection", "Projected Total Revenue", F.col("projected_revenue")),
    ]
    numbered = [F.struct(F.lit(i + 1).alias("line"), *[line.getField(f).alias(f) for f in ("section", "metric", "value", "text_value")]) for i, line in enumerate(lines)]
    return (
        kpis.crossJoin(projection.select(
            "base_revenue", "revenue_from_vip", "revenue_from_winback", "revenue_from_returns",
            "revenue_from_new", "total_uplift", "projected_revenue",
        ))
        .select(F.inline(F.array(*numbered)))
        .select(F.col("line").cast("int"), "section", "metric", "value", "text_value")
        .orderBy("line")
    )


def recommendations_for_report(recs: DataFrame) -> DataFrame:
    """Recommendations with the impact as a fraction (``impact_pct / 100``) for the report."""
    return recs.select(
        "position",
        *[c for c in COMMON_COLUMNS if c != "impact_pct"],
        (F.col("impact_pct") / 100.0).alias("impact"),
    ).orderBy("position")


# Equivalent DuckDB SQL for the executive summary, over the raw tables.
def _line(n: int, section: str, metric: str, value: str, text: str = "NULL") -> str:
    return f"SELECT {n} AS line, '{section}' AS section, '{metric}' AS metric, CAST({value} AS DOUBLE) AS value, {text} AS text_value FROM k, p"


EXECUTIVE_SUMMARY_SQL = f"""WITH {SCENARIO_BASES_CTE},
k AS ({KPI_SUMMARY_SQL}),
p AS (SELECT base_revenue, vip_pool * 10.0 / 100 AS vip, risk_pool * 20.0 / 100 AS winback,
             lost_revenue * 15.0 / 100 AS ret, new_pool * 5.0 / 100 AS new FROM bases)
""" + "\nUNION ALL ".join(
    [
        _line(1, "KPI", "Total Net Revenue", "coalesce(total_revenue, 0)"),
        _line(2, "KPI", "Total Orders", "coalesce(total_orders, 0)"),
        _line(3, "KPI", "Average Order Value", "coalesce(avg_order_value, 0)"),
        _line(4, "KPI", "Unique Customers", "coalesce(unique_customers, 0)"),
        _line(5, "KPI", "Top Country", "NULL", "coalesce(top_country, 'N/A')"),
        _line(6, "KPI", "Best Selling Product", "NULL", "coalesce(best_product, 'N/A')"),
        _line(7, "KPI", "Return Rate", "coalesce(return_rate_pct, 0) / 100"),
        _line(8, "Assumptions", "VIP Retention Increase Rate", "0.10"),
        _line(9, "Assumptions", "Win-Back Engagement Rate", "0.20"),
        _line(10, "Assumptions", "Product Returns Reduction Rate", "0.15"),
        _line(11, "Assumptions", "New Customer Acquisition Growth", "0.05"),
        _line(12, "Projection", "Base Revenue", "base_revenue"),
        _line(13, "Projection", "VIP Retention Uplift", "vip"),
        _line(14, "Projection", "Win-Back Revenue", "winback"),
        _line(15, "Projection", "Returns Savings", "ret"),
        _line(16, "Projection", "New Customer Revenue Uplift", "new"),
        _line(17, "Projection", "Total Projected Uplift", "vip + winback + ret + new"),
        _line(18, "Projection", "Projected Total Revenue", "base_revenue + (vip + winback + ret + new)"),
    ]
) + "\nORDER BY line"
