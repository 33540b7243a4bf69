"""Publishing jobs: the recommendation export and the three-part business report.

Both derive everything from one persisted clean table and one persisted
scored-customer table, and replace their earlier output on a rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators import report as report_ops
from salescope.operators import rfm, scenarios, summary
from salescope.plans.analytics import RuleInputs
from salescope.plans.publish import publish_output, read_csv, write_csv, write_table

RECOMMENDATION_SCHEMA = (
    "position int, rule int, type string, segment string, title string, message string, "
    "impact_pct double, priority string, impact_type string"
)


def export_recommendations(recs: DataFrame, path: str) -> None:
    """One CSV file with a header row, every recommendation in position order, fields quoted as needed.

    At most eight rows, so a single output file costs nothing.
    """
    write_csv(recs.orderBy("position"), path, single_file=True)


def write_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export all recommendations (whatever priority filter a viewer uses) and read the file back."""
    found = RuleInputs.from_dir(spark, data_dir).recommendations()
    target = publish_output(spark, "recommendations", data_dir, out_dir, lambda path: export_recommendations(found, path))
    return read_csv(spark, target, RECOMMENDATION_SCHEMA).orderBy("position")


def report_tables(inputs: RuleInputs) -> dict[str, DataFrame]:
    """The three report parts: executive summary, segment summary, recommendations with impact as a fraction."""
    spark = inputs.clean.sparkSession
    bases = scenarios.scenario_bases(inputs.clean, inputs.scored)
    projection = scenarios.scenario_projection(scenarios.default_scenario(spark), bases)
    return {
        "executive_summary": report_ops.executive_summary(summary.kpi_summary(inputs.clean), projection),
        "segment_summary": rfm.segment_summary(inputs.scored),
        "recommendations": report_ops.recommendations_for_report(inputs.recommendations()),
    }


def publish_report(tables: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each part as Parquet and as a one-file CSV under ``out_dir``; returns the Parquet paths."""
    paths = {}
    for name, df in tables.items():
        base = f"{out_dir.rstrip('/')}/{name}"
        write_table(df, base)
        write_csv(df, f"{base}_csv", single_file=True)
        paths[name] = base
    return paths


def write_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the report and return a listing of its parts: ``part, line, label, value, text``.

    The listing stacks the three parts in one long table so a caller can see
    the whole published report at once.  The segment part has at most nine
    rows, so numbering it with an unpartitioned window is cheap.
    """
    tables = report_tables(RuleInputs.from_dir(spark, data_dir))
    target = publish_output(spark, "report", data_dir, out_dir, lambda path: publish_report(tables, path)).rstrip("/")
    paths = {name: f"{target}/{name}" for name in tables}
    exec_part = spark.read.parquet(paths["executive_summary"]).select(
        F.lit("executive_summary").alias("part"),
        "line",
        F.concat_ws(" / ", "section", "metric").alias("label"),
        "value",
        F.col("text_value").alias("text"),
    )
    seg_part = spark.read.parquet(paths["segment_summary"]).select(
        F.lit("segment_summary").alias("part"),
        F.row_number().over(Window.orderBy(F.col("Total_Revenue").desc(), "Segment")).cast("int").alias("line"),
        F.col("Segment").alias("label"),
        F.col("Total_Revenue").alias("value"),
        F.format_string("%d customers", F.col("Customers")).alias("text"),
    )
    rec_part = spark.read.parquet(paths["recommendations"]).select(
        F.lit("recommendations").alias("part"),
        F.col("position").alias("line"),
        F.col("title").alias("label"),
        F.col("impact").alias("value"),
        F.col("priority").alias("text"),
    )
    return exec_part.unionByName(seg_part).unionByName(rec_part).orderBy("part", "line")
