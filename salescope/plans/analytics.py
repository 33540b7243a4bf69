"""Analytics jobs over a data folder: each reads the raw export, cleans it and runs one analysis.

Every function takes ``(spark, data_dir)`` plus keyword parameters and returns
a DataFrame.  The clean rows are published once per session and input
version (:mod:`salescope.plans.store`), so analyses scan a month-partitioned
Parquet table instead of re-parsing the export; the operators in
:mod:`salescope.operators` work the same on any clean DataFrame.
"""

from __future__ import annotations

import datetime as dt

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import baskets, cleaning, cohorts, customers, dashboard, filters, migration, products, quarantine, restatements, returns, revenue, reversals, rfm, rules, scenarios, summary, validation
from salescope.operators import report as report_ops
from salescope.plans.publish import publish_output, write_table
from salescope.plans.store import published_clean_lines, published_scores
from salescope.session import fresh_output_dir
from salescope.sources.tables import gather_copies, read_cleaned_uploads, read_invoice_lines, read_scenarios, read_table, spread_small_scan


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table of the export in ``data_dir``, published once and read back (see ``store``)."""
    return published_clean_lines(spark, data_dir)


def clean_lines_between(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    """The clean lines of the dates ``start`` to ``end``, both inclusive; other months are not read."""
    first, last = filters.as_date(start), filters.as_date(end)
    rows = published_clean_lines(spark, data_dir, (f"{first:%Y-%m}", f"{last:%Y-%m}"))
    return filters.filter_date_range(rows, first, last)


# -- cleaning and loading ---------------------------------------------------


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(spark, data_dir)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_invoice_lines(spark, data_dir)
    return validation.validation_report(gather_copies(raw, raw.count()))


def non_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.non_product_rows(clean_lines(spark, data_dir))


def load_precleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.accept_precleaned(read_cleaned_uploads(spark, data_dir))


def quarantined_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the export lines that cleaning drops for an unusable value to a quarantine table, and return them.

    A rerun replaces the table, at ``out_dir`` or, by default, as a new version.
    """
    faulty = quarantine.quarantined_lines(spread_small_scan(read_invoice_lines(spark, data_dir)))
    return spark.read.parquet(publish_output(spark, "quarantine", data_dir, out_dir, lambda path: write_table(faulty, path)))


# -- revenue over time ------------------------------------------------------


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.monthly_revenue(clean_lines(spark, data_dir))


def monthly_revenue_filtered(
    spark: SparkSession, data_dir: str, start="2024-01-01", end="2025-06-30", country: str | None = "Germany"
) -> DataFrame:
    rows = filters.filter_country(clean_lines_between(spark, data_dir, start, end), country)
    return revenue.monthly_revenue(rows)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue(clean_lines(spark, data_dir))


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_hour(clean_lines(spark, data_dir))


def hourly_revenue_for_day(spark: SparkSession, data_dir: str, day="2024-11-14") -> DataFrame:
    return revenue.revenue_by_hour(clean_lines_between(spark, data_dir, day, day))


def revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_weekday(clean_lines(spark, data_dir))


def weekday_revenue_for_week(spark: SparkSession, data_dir: str, monday="2024-11-11") -> DataFrame:
    return revenue.revenue_by_weekday(clean_lines_between(spark, data_dir, monday, filters.as_date(monday) + dt.timedelta(days=6)))


def avg_revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.avg_revenue_by_weekday(clean_lines(spark, data_dir))


def avg_activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.avg_activity_by_hour(clean_lines(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements.revenue_restatements(spread_small_scan(read_table(spark, data_dir, "export_feed")))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_cohorts(clean_lines(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.segment_migration(clean_lines(spark, data_dir))


# -- products ---------------------------------------------------------------


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    return baskets.product_pairs(clean_lines(spark, data_dir), min_orders)


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return products.top_products(clean_lines(spark, data_dir), n)


def worst_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return products.worst_products(clean_lines(spark, data_dir), n)


def top_net_products(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return products.top_net_products(clean_lines(spark, data_dir), n)


def monthly_product_revenue(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return products.monthly_product_revenue(clean_lines(spark, data_dir), n)


def product_trend_selected(spark: SparkSession, data_dir: str, descriptions: list[str] | None = None) -> DataFrame:
    return products.product_trend_selected(clean_lines(spark, data_dir), descriptions)


def product_trend_peaks(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return products.product_trend_peaks(clean_lines(spark, data_dir), n)


def product_return_rate(spark: SparkSession, data_dir: str, min_sales: int = 3) -> DataFrame:
    return products.public_return_rates(products.product_return_rate(clean_lines(spark, data_dir), min_sales))


def product_return_rate_by_country(
    spark: SparkSession, data_dir: str, country: str = "Germany", min_sales: int = 3
) -> DataFrame:
    rows = filters.filter_country(clean_lines(spark, data_dir), country)
    return products.public_return_rates(products.product_return_rate(rows, min_sales))


def return_risk_bands(spark: SparkSession, data_dir: str, n: int = 15, min_sales: int = 3) -> DataFrame:
    return products.return_risk_bands(products.product_return_rate(clean_lines(spark, data_dir), min_sales), n)


# -- countries and customers ------------------------------------------------


def country_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.country_performance(clean_lines(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str, n: int = 10, excluded=customers.DEFAULT) -> DataFrame:
    return customers.top_countries(clean_lines(spark, data_dir), n, excluded)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(clean_lines(spark, data_dir))


def _stored(df: DataFrame, label: str) -> DataFrame:
    """A result that is read several times, written to the shared folder and read back."""
    path = fresh_output_dir(df.sparkSession, label)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def _stored_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(customers.customer_lifetime_value(clean_lines(spark, data_dir)), "customer-values")


def churned_customers(spark: SparkSession, data_dir: str, days_threshold: int = 90) -> DataFrame:
    return customers.churned_customers(clean_lines(spark, data_dir), days_threshold)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning(clean_lines(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.revenue_concentration(_stored_clv(spark, data_dir))


def clv_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.clv_statistics(_stored_clv(spark, data_dir))


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.clv_histogram(_stored_clv(spark, data_dir))


def approx_clv_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.approx_clv_percentiles(customers.customer_lifetime_value(clean_lines(spark, data_dir)))


# -- returns and summaries --------------------------------------------------


def return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_summary(clean_lines(spark, data_dir))


def return_rate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_rate_over_time(clean_lines(spark, data_dir))


def top_returning_customers(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    return returns.top_returning_customers(clean_lines(spark, data_dir), n)


def returns_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.returns_revenue_impact(clean_lines(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.kpi_summary(clean_lines(spark, data_dir))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.dataset_profile(clean_lines(spark, data_dir))


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.dimension_values(clean_lines(spark, data_dir), published_scores(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.approx_monthly_customers(clean_lines(spark, data_dir))


def publish_dashboard(spark: SparkSession, data_dir: str, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Write every dashboard panel for all countries and for each one, sorted by selection, and return the table.

    ``start`` and ``end`` are dates, both inclusive; without them the whole
    history counts.  A rerun replaces the table, at ``out_dir`` or, by default,
    as a new version.  Sorted files let a reader skip other selections.
    """
    if start is None and end is None:
        lines = clean_lines(spark, data_dir)
    else:
        lines = clean_lines_between(spark, data_dir, start or dt.date(1000, 1, 1), end or dt.date(9998, 12, 31))
    panels = dashboard.dashboard_panels(lines).orderBy(dashboard.SELECTION, "panel", "item", "measure")
    target = publish_output(spark, "dashboard", data_dir, out_dir, lambda path: write_table(panels, path))
    return spark.read.parquet(target)


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reversals.match_returns(clean_lines(spark, data_dir))


# -- RFM --------------------------------------------------------------------


def rfm_metrics(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    return rfm.rfm_metrics(clean_lines(spark, data_dir), reference_date)


def rfm_scores(spark: SparkSession, data_dir: str, reference_date=None) -> DataFrame:
    return rfm.best_first(published_scores(spark, data_dir, reference_date))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_summary(published_scores(spark, data_dir))


def segment_shares(spark: SparkSession, data_dir: str, segments=None) -> DataFrame:
    scored = published_scores(spark, data_dir)
    return rfm.segment_shares(scored) if segments is None else rfm.segment_shares(scored, segments)


def one_time_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.one_time_buyers(rfm.rfm_metrics(clean_lines(spark, data_dir)))


def segment_drilldown(spark: SparkSession, data_dir: str, segments=("At Risk", "Champions")) -> DataFrame:
    return rfm.best_first(rfm.segment_drilldown(published_scores(spark, data_dir), segments))


# -- recommendations ----------------------------------------------------------


class RuleInputs:
    """Inputs the eight rules share: clean lines and scored customers.

    What several rules read is written to the shared folder when the first rule
    asks for it, so it is computed once and nothing stays in executor memory.
    """

    def __init__(self, clean: DataFrame, reference_date=None, scored: DataFrame | None = None):
        self.clean = clean
        self.scored = scored if scored is not None else rfm.rfm(clean, reference_date)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "RuleInputs":
        return cls(clean_lines(spark, data_dir), scored=published_scores(spark, data_dir))

    @cached_property
    def totals(self) -> DataFrame:
        """RFM totals, one row."""
        return _stored(rules.scored_totals(self.scored), "rfm-totals")

    @cached_property
    def evidence(self) -> DataFrame:
        """Hours, weekdays, monthly returns and product sales, from one pass over the lines."""
        return _stored(rules.line_evidence(self.clean), "rule-evidence")

    def champions(self) -> DataFrame:
        return rules.rule_champions(self.totals)

    def at_risk(self) -> DataFrame:
        return rules.rule_at_risk(self.totals)

    def potential_loyalists(self) -> DataFrame:
        return rules.rule_potential_loyalists(self.totals)

    def high_returns(self) -> DataFrame:
        return rules.rule_high_returns(products.product_return_rate(self.clean), self.totals)

    def low_revenue(self) -> DataFrame:
        return rules.rule_low_revenue(rules.weakest_products_from(self.evidence, 20), self.totals)

    def peak_hours(self) -> DataFrame:
        return rules.rule_peak_hours(rules.hours_from(self.evidence), rules.weekdays_from(self.evidence), self.totals)

    def one_time_buyers(self) -> DataFrame:
        return rules.rule_one_time_buyers(self.totals)

    def return_spike(self) -> DataFrame:
        return rules.rule_return_spike(rules.monthly_returns_from(self.evidence), self.totals)

    def recommendations(self) -> DataFrame:
        fired = [
            self.champions(),
            self.at_risk(),
            self.potential_loyalists(),
            self.high_returns(),
            self.low_revenue(),
            self.peak_hours(),
            self.one_time_buyers(),
            self.return_spike(),
        ]
        return rules.recommendations(fired)


def rule_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleInputs.from_dir(spark, data_dir).champions()


def rule_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleInputs.from_dir(spark, data_dir).at_risk()


def rule_potential_loyalists(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleInputs.from_dir(spark, data_dir).potential_loyalists()


def rule_high_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleInputs.from_dir(spark, data_dir).high_returns()


def rule_low_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleInputs.from_dir(spark, data_dir).low_revenue()


def rule_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleInputs.from_dir(spark, data_dir).peak_hours()


def rule_one_time_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleInputs.from_dir(spark, data_dir).one_time_buyers()


def rule_return_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleInputs.from_dir(spark, data_dir).return_spike()


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return RuleInputs.from_dir(spark, data_dir).recommendations()


def recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.recommendation_counts(RuleInputs.from_dir(spark, data_dir).recommendations())


def recommendations_by_priority(spark: SparkSession, data_dir: str, priorities=("High",)) -> DataFrame:
    return rules.recommendations_by_priority(RuleInputs.from_dir(spark, data_dir).recommendations(), priorities)


# -- scenarios and report -----------------------------------------------------


def scenario_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.scenario_bases(clean_lines(spark, data_dir), published_scores(spark, data_dir))


def scenario_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenarios.scenario_projection(read_scenarios(spark, data_dir), scenario_bases(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_lines(spark, data_dir)
    bases = scenarios.scenario_bases(clean, published_scores(spark, data_dir))
    projection = scenarios.scenario_projection(scenarios.default_scenario(spark), bases)
    return report_ops.executive_summary(summary.kpi_summary(clean), projection)
