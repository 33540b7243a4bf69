"""Rule-based recommendations.

Each rule is a one-row aggregate over a large table (scored customers, return
rates, hourly revenue...) plus a predicate, so it yields zero or one row.  All
rules share the columns ``rule, type, segment, title, message, impact_pct,
priority, impact_type`` and add their evidence as typed columns.  No rule
fires when the scored customer table is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope import schema as S
from salescope.functions import hour_of_day, month_key, round_half_even, weekday_index, weekday_name

IMPACT_TYPE = "Heuristic estimate"
COMMON_COLUMNS = ("rule", "type", "segment", "title", "message", "impact_pct", "priority", "impact_type")


def _num(c: Column, places: int = 1) -> Column:
    return F.format_number(c.cast("double"), places)


def _rule(
    evidence: DataFrame,
    fires: Column,
    rule: int,
    kind: str,
    segment: str,
    priority: str,
    title: Column,
    message: Column,
    impact: Column,
    extra: list[Column],
) -> DataFrame:
    return evidence.filter(fires).select(
        F.lit(rule).cast("int").alias("rule"),
        F.lit(kind).alias("type"),
        F.lit(segment).alias("segment"),
        title.alias("title"),
        message.alias("message"),
        impact.cast("double").alias("impact_pct"),
        F.lit(priority).alias("priority"),
        F.lit(IMPACT_TYPE).alias("impact_type"),
        *extra,
    )


def scored_totals(scored: DataFrame) -> DataFrame:
    """One row of RFM facts every rule needs: customer count, total Monetary, per-segment figures."""

    def seg(name: str) -> Column:
        return F.col("Segment") == F.lit(name)

    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("Monetary").cast("double").alias("total"),
        F.count_if(seg("Champions")).alias("champ_n"),
        F.sum(F.when(seg("Champions"), F.col("Monetary"))).cast("double").alias("champ_m"),
        F.count_if(seg("At Risk")).alias("risk_n"),
        F.sum(F.when(seg("At Risk"), F.col("Monetary"))).cast("double").alias("risk_m"),
        F.count_if(seg("Potential Loyalists")).alias("pl_n"),
        F.count_if(F.col("Frequency") == 1).alias("one_n"),
        F.sum(F.when(F.col("Frequency") == 1, F.col("Monetary"))).cast("double").alias("one_m"),
        F.avg(F.when(F.col("Frequency") == 1, F.col("Monetary").cast("double"))).alias("one_avg"),
        F.avg(F.when(F.col("Frequency") > 2, F.col("Monetary").cast("double"))).alias("repeat_avg"),
    )


def line_evidence(clean: DataFrame) -> DataFrame:
    """One pass over the clean lines for every line-level rule input.

    A single ``GROUPING SETS`` aggregate yields revenue per hour of day, per
    weekday, return counts and losses per month, and sales revenue per product
    description; each row carries the ``set`` it belongs to.  One scan and one
    exchange replace four, and the result is small (bounded by the calendar
    and the number of descriptions).
    """
    ts = F.col(S.INVOICE_DATE)
    sale = F.col(S.IS_PRODUCT) & ~F.col(S.IS_RETURN) & (F.col(S.REVENUE) > 0)
    base = clean.select(
        hour_of_day(ts).alias("Hour"),
        weekday_index(ts).alias("DayIndex"),
        month_key(ts).alias(S.YEAR_MONTH),
        F.when(sale, F.col(S.DESCRIPTION)).alias("SaleDescription"),
        F.col(S.REVENUE),
        F.col(S.IS_RETURN),
    )
    sets = [["Hour"], ["DayIndex"], [S.YEAR_MONTH], ["SaleDescription"]]
    agg = base.groupingSets(sets, "Hour", "DayIndex", S.YEAR_MONTH, "SaleDescription").agg(
        F.sum(S.REVENUE).alias("Revenue"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(S.IS_RETURN)).alias("return_rows"),
        F.sum(F.when(F.col(S.IS_RETURN), F.col(S.REVENUE))).alias("returned"),
        F.grouping_id("Hour", "DayIndex", S.YEAR_MONTH, "SaleDescription").alias("_gid"),
    )
    # grouping_id sets a bit for every column not grouped: the four sets differ in one bit each.
    kind = (
        F.when(F.col("_gid") == 0b0111, "hour")
        .when(F.col("_gid") == 0b1011, "weekday")
        .when(F.col("_gid") == 0b1101, "month")
        .otherwise("product")
    )
    return agg.withColumn("set", kind).drop("_gid")


def hours_from(evidence: DataFrame) -> DataFrame:
    """``Hour, Revenue`` per hour of day that has rows."""
    return evidence.filter(F.col("set") == "hour").select("Hour", "Revenue")


def weekdays_from(evidence: DataFrame) -> DataFrame:
    """``DayOfWeek, DayIndex, Revenue`` per weekday that has rows."""
    return evidence.filter(F.col("set") == "weekday").select(
        weekday_name(F.col("DayIndex")).alias("DayOfWeek"), "DayIndex", "Revenue"
    )


def monthly_returns_from(evidence: DataFrame) -> DataFrame:
    """The monthly return table (as ``return_rate_over_time``) from the evidence."""
    zero = F.lit(0).cast(T.DecimalType(37, 7))
    return evidence.filter(F.col("set") == "month").select(
        S.YEAR_MONTH,
        F.col("rows").alias("TotalRows"),
        F.col("return_rows").alias("ReturnRows"),
        F.abs(F.coalesce(F.col("returned"), zero)).alias("RevenueLost"),
        round_half_even(F.col("return_rows") * 100.0 / F.col("rows"), 2).alias("ReturnRate_pct"),
    )


def weakest_products_from(evidence: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` descriptions with the lowest positive sales revenue (as ``worst_products``)."""
    return (
        evidence.filter((F.col("set") == "product") & F.col("SaleDescription").isNotNull() & (F.col("Revenue") > 0))
        .select(F.col("SaleDescription").alias(S.DESCRIPTION), "Revenue")
        .orderBy(F.col("Revenue").asc(), F.col(S.DESCRIPTION).asc())
        .limit(n)
    )


def rule_champions(totals: DataFrame) -> DataFrame:
    share = round_half_even(F.col("champ_m") * 100.0 / F.col("total"), 1)
    ev = totals.withColumn("share_pct", share)
    return _rule(
        ev,
        (F.col("n") > 0) & (F.col("champ_n") > 0),
        1,
        "Retention",
        "Champions",
        "High",
        F.lit("Reward and retain your Champions"),
        F.format_string(
            "%s Champions bring %s%% of RFM revenue. Offer loyalty rewards, early access and personal thanks to keep them.",
            F.col("champ_n").cast("string"),
            _num(F.col("share_pct")),
        ),
        round_half_even(F.lit(0.05) * F.col("share_pct"), 1),
        [F.col("champ_n").cast("long").alias("customers"), F.col("share_pct")],
    )


def rule_at_risk(totals: DataFrame) -> DataFrame:
    share = round_half_even(F.col("risk_m") * 100.0 / F.col("total"), 1)
    ev = totals.withColumn("share_pct", share)
    return _rule(
        ev,
        (F.col("n") > 0) & (F.col("risk_n") > 0),
        2,
        "Win-Back",
        "At Risk",
        "High",
        F.lit("Win back valuable customers who are drifting away"),
        F.format_string(
            "%s once-frequent, high-spending customers have not bought recently; they hold %s%% of RFM revenue. "
            "Send a personal win-back offer.",
            F.col("risk_n").cast("string"),
            _num(F.col("share_pct")),
        ),
        round_half_even(F.lit(0.20) * F.col("share_pct"), 1),
        [F.col("risk_n").cast("long").alias("customers"), F.col("share_pct")],
    )


def rule_potential_loyalists(totals: DataFrame) -> DataFrame:
    return _rule(
        totals,
        (F.col("n") > 0) & (F.col("pl_n") > 0),
        3,
        "Upsell",
        "Potential Loyalists",
        "Medium",
        F.lit("Grow Potential Loyalists with bundles and upsells"),
        F.format_string(
            "%s customers show promise. Recommend related products and bundles to lift their order frequency.",
            F.col("pl_n").cast("string"),
        ),
        F.lit(3.5),
        [F.col("pl_n").cast("long").alias("customers")],
    )


def rule_high_returns(rates: DataFrame, totals: DataFrame) -> DataFrame:
    """``rates`` is the output of ``product_return_rate`` with its defaults (key column included)."""
    high = rates.filter(F.col("ReturnRate_pct") > 20)
    ranked = high.select(
        S.DESCRIPTION,
        "ReturnRate_pct",
        F.struct(
            (-F.col("ReturnRate_pct")).alias("a"),
            (-F.col("SalesTransactions")).alias("b"),
            (-F.col("SalesUnits")).alias("c"),
            F.col("product_key").alias("d"),
        ).alias("_order"),
    )
    ev = ranked.agg(
        F.count(F.lit(1)).alias("products"),
        F.min_by(F.col(S.DESCRIPTION), F.col("_order")).alias("top_product"),
        F.min_by(F.col("ReturnRate_pct"), F.col("_order")).alias("top_rate_pct"),
    ).crossJoin(totals.select("n"))
    return _rule(
        ev,
        (F.col("n") > 0) & (F.col("products") > 0),
        4,
        "Quality",
        "All",
        "Medium",
        F.lit("Investigate products that come back too often"),
        F.format_string(
            "%s products are returned at more than 20%%. Worst: %s at %s%%. Review quality, descriptions and packaging.",
            F.col("products").cast("string"),
            F.coalesce(F.col("top_product"), F.lit("(unnamed)")),
            _num(F.col("top_rate_pct"), 2),
        ),
        F.lit(2.5),
        [F.col("products").cast("long"), "top_product", F.col("top_rate_pct").cast("double")],
    )


def rule_low_revenue(worst: DataFrame, totals: DataFrame) -> DataFrame:
    """``worst`` is ``worst_products`` with ``n = 20``."""
    ev = worst.agg(
        F.count(F.lit(1)).alias("products"), F.max("Revenue").cast("double").alias("max_revenue")
    ).crossJoin(totals.select("n"))
    return _rule(
        ev,
        (F.col("n") > 0) & (F.col("products") > 0),
        5,
        "Pricing / Catalogue",
        "All",
        "Low",
        F.lit("Review the weakest products in the catalogue"),
        F.format_string(
            "%s products earned at most %s in sales. Consider repricing, bundling or retiring them.",
            F.col("products").cast("string"),
            _num(F.col("max_revenue"), 2),
        ),
        F.lit(1.5),
        [F.col("products").cast("long"), "max_revenue"],
    )


def rule_peak_hours(hours: DataFrame, weekdays: DataFrame, totals: DataFrame) -> DataFrame:
    """Two hours carrying at least 40% of net revenue.

    ``hours`` has ``Hour, Revenue`` per hour with rows (as ``revenue_by_hour``);
    ``weekdays`` has ``DayOfWeek, DayIndex, Revenue`` (as ``revenue_by_weekday``).
    """
    # At most 24 hour rows: the ordering window is over the hour table only.
    top2 = hours.withColumn(
        "_pos", F.row_number().over(Window.orderBy(F.col("Revenue").desc(), F.col("Hour").asc()))
    )
    hour_ev = top2.agg(
        F.sum("Revenue").cast("double").alias("hours_total"),
        F.sum(F.when(F.col("_pos") <= 2, F.col("Revenue"))).cast("double").alias("top2"),
        F.min(F.when(F.col("_pos") <= 2, F.col("Hour"))).alias("hour_1"),
        F.max(F.when(F.col("_pos") <= 2, F.col("Hour"))).alias("hour_2_raw"),
        F.count_if(F.col("_pos") <= 2).alias("_k"),
    ).withColumn("hour_2", F.when(F.col("_k") >= 2, F.col("hour_2_raw")))
    days = weekdays.filter(F.col("Revenue").isNotNull())
    day_ev = days.agg(F.min_by("DayOfWeek", F.struct(-F.col("Revenue"), F.col("DayIndex"))).alias("peak_day"))
    share = round_half_even(F.col("top2") * 100.0 / F.col("hours_total"), 1)
    ev = hour_ev.crossJoin(day_ev).crossJoin(totals.select("n")).withColumn("share_pct", share)
    return _rule(
        ev,
        (F.col("n") > 0) & (F.col("hours_total") > 0) & (F.col("share_pct") >= 40),
        6,
        "Marketing",
        "All",
        "Medium",
        F.lit("Time campaigns to the peak trading hours"),
        F.format_string(
            "Hours %s:00 and %s:00 carry %s%% of net revenue, and %s is the strongest day. "
            "Schedule emails and promotions just before these peaks.",
            F.col("hour_1").cast("string"),
            F.coalesce(F.col("hour_2").cast("string"), F.lit("-")),
            _num(F.col("share_pct")),
            F.coalesce(F.col("peak_day"), F.lit("-")),
        ),
        round_half_even(F.lit(0.04) * F.col("share_pct"), 1),
        [F.col("share_pct"), F.col("hour_1").cast("int"), F.col("hour_2").cast("int"), "peak_day"],
    )


def rule_one_time_buyers(totals: DataFrame) -> DataFrame:
    pct = round_half_even(F.col("one_n") * 100.0 / F.col("n"), 1)
    gap = F.greatest(F.coalesce(F.col("repeat_avg"), F.lit(0.0)) - F.col("one_avg"), F.lit(0.0))
    ev = totals.withColumn("customer_pct", pct).withColumn("uplift", F.lit(0.15) * F.col("one_n") * gap)
    return _rule(
        ev,
        (F.col("n") > 0) & (F.col("one_n") > 0),
        7,
        "Cross-Sell",
        "One-Time Buyers",
        "High",
        F.lit("Turn one-time buyers into repeat customers"),
        F.format_string(
            "%s customers (%s%%) bought only once, for %s in total. A follow-up offer with related products "
            "could add about %s.",
            F.col("one_n").cast("string"),
            _num(F.col("customer_pct")),
            _num(F.col("one_m"), 2),
            _num(F.col("uplift"), 2),
        ),
        round_half_even(F.lit(0.10) * F.col("customer_pct"), 1),
        [
            F.col("one_n").cast("long").alias("customers"),
            F.col("customer_pct"),
            F.col("one_m").alias("revenue"),
            F.col("uplift").cast("double"),
        ],
    )


def rule_return_spike(monthly_returns: DataFrame, totals: DataFrame) -> DataFrame:
    """``monthly_returns`` is ``return_rate_over_time`` (one row per month)."""
    ev = monthly_returns.agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("ReturnRate_pct").alias("mean_rate"),
        F.min_by(
            F.struct(F.col(S.YEAR_MONTH).alias("month"), F.col("ReturnRate_pct").alias("rate"), F.col("RevenueLost").alias("lost")),
            F.struct(-F.col("ReturnRate_pct"), F.col(S.YEAR_MONTH)),
        ).alias("_spike"),
    ).crossJoin(totals.select("n", "total"))
    ev = ev.select(
        "*",
        F.col("_spike.month").alias("month"),
        F.col("_spike.rate").alias("month_rate"),
        F.col("_spike.lost").cast("double").alias("revenue_lost"),
    )
    return _rule(
        ev,
        (F.col("n") > 0) & (F.col("months") >= 3) & (F.col("month_rate") - F.col("mean_rate") >= 5),
        8,
        "Quality / Operations",
        "All",
        "High",
        F.format_string("Find the cause of the return spike in %s", F.col("month")),
        F.format_string(
            "Returns reached %s%% of lines in %s against a monthly average of %s%%, costing %s. "
            "Check that month's batches, carriers and listings.",
            _num(F.col("month_rate"), 2),
            F.col("month"),
            _num(F.col("mean_rate"), 2),
            _num(F.col("revenue_lost"), 2),
        ),
        round_half_even(F.col("revenue_lost") * 100.0 / F.col("total"), 1),
        ["month", F.col("month_rate").cast("double"), F.col("mean_rate").cast("double"), "revenue_lost"],
    )


def recommendations(rules: list[DataFrame]) -> DataFrame:
    """Fired rules, most impactful first (ties by rule number), numbered from 1.

    At most eight rows, so the numbering window runs on the rule rows only.
    """
    common = [r.select(*COMMON_COLUMNS) for r in rules]
    out = common[0]
    for r in common[1:]:
        out = out.unionByName(r)
    pos = F.row_number().over(Window.orderBy(F.col("impact_pct").desc_nulls_last(), F.col("rule").asc()))
    return out.select(pos.cast("int").alias("position"), *COMMON_COLUMNS).orderBy("position")


def recommendation_counts(recs: DataFrame) -> DataFrame:
    """Total fired recommendations and the count per priority (zeros when none fired)."""
    return recs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("priority") == "High").alias("high"),
        F.count_if(F.col("priority") == "Medium").alias("medium"),
        F.count_if(F.col("priority") == "Low").alias("low"),
    )


def recommendations_by_priority(recs: DataFrame, priorities=("High",)) -> DataFrame:
    """Recommendations of the chosen priorities; positions are not renumbered."""
    return recs.filter(F.col("priority").isin(list(priorities))).orderBy("position")


# Equivalent DuckDB SQL: which rules fire and with which priority, from the raw
# tables (stated independently of the Spark code above), and their counts.
def _fired_rules_sql() -> str:
    from salescope.operators.cleaning import STRIP_SQL
    from salescope.operators.products import _RETURN_RATE
    from salescope.operators.rfm import RFM_CTE

    rates = _RETURN_RATE.format(
        extra="",
        strip_code=STRIP_SQL.format("StockCode"),
        strip_desc=STRIP_SQL.format("Description"),
        strip_inv=STRIP_SQL.format("Invoice"),
    )
    return f"""WITH {RFM_CTE}{rates},
tot AS (SELECT count(*) AS n,
               count(*) FILTER (WHERE Segment = 'Champions') AS champ_n,
               count(*) FILTER (WHERE Segment = 'At Risk') AS risk_n,
               count(*) FILTER (WHERE Segment = 'Potential Loyalists') AS pl_n,
               count(*) FILTER (WHERE Frequency = 1) AS one_n FROM rfm),
hours AS (SELECT hour(InvoiceDate) AS h, sum(Revenue) AS rev FROM clean GROUP BY 1),
htot AS (SELECT CAST(sum(rev) AS DOUBLE) AS total,
                (SELECT CAST(sum(rev) AS DOUBLE) FROM (SELECT rev FROM hours ORDER BY rev DESC, h LIMIT 2)) AS top2
         FROM hours),
months AS (SELECT strftime(InvoiceDate, '%Y-%m') AS ym,
                  round_even(CAST(count(*) FILTER (WHERE IsReturn) AS DOUBLE) * 100 / count(*) * 100, 0) / 100 AS rate
           FROM clean GROUP BY 1),
spike AS (SELECT (SELECT count(*) FROM months) AS m, (SELECT avg(rate) FROM months) AS mean_rate,
                 (SELECT rate FROM months ORDER BY rate DESC, ym LIMIT 1) AS top_rate),
worst AS (SELECT count(*) AS c FROM (
            SELECT Description FROM clean WHERE IsProduct AND NOT IsReturn AND Revenue > 0 AND Description IS NOT NULL
            GROUP BY Description HAVING sum(Revenue) > 0)),
fired AS (
  SELECT 1 AS rule, 'High' AS priority FROM tot WHERE n > 0 AND champ_n > 0
  UNION ALL SELECT 2, 'High' FROM tot WHERE n > 0 AND risk_n > 0
  UNION ALL SELECT 3, 'Medium' FROM tot WHERE n > 0 AND pl_n > 0
  UNION ALL SELECT 4, 'Medium' FROM tot WHERE n > 0 AND (SELECT count(*) FROM rates WHERE ReturnRate_pct > 20) > 0
  UNION ALL SELECT 5, 'Low' FROM tot, worst WHERE n > 0 AND c > 0
  UNION ALL SELECT 6, 'Medium' FROM tot, htot
            WHERE n > 0 AND total > 0 AND round_even(top2 * 100 / total * 10, 0) / 10 >= 40
  UNION ALL SELECT 7, 'High' FROM tot WHERE n > 0 AND one_n > 0
  UNION ALL SELECT 8, 'High' FROM tot, spike WHERE n > 0 AND m >= 3 AND top_rate - mean_rate >= 5
)"""


FIRED_RULES_SQL = _fired_rules_sql() + "\nSELECT rule, priority FROM fired ORDER BY rule"

RECOMMENDATION_COUNTS_SQL = (
    _fired_rules_sql()
    + """
SELECT count(*) AS total, count(*) FILTER (WHERE priority = 'High') AS high,
       count(*) FILTER (WHERE priority = 'Medium') AS medium, count(*) FILTER (WHERE priority = 'Low') AS low
FROM fired"""
)
