"""Each month's new customers followed through the months after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.functions import month_key
from salescope.operators.cleaning import CLEAN_ROWS_CTE
from salescope.operators.filters import known_customer_rows


def customer_cohorts(df: DataFrame) -> DataFrame:
    """Per first month and month since: cohort size, active customers, retention and net revenue.

    Months without activity are included, up to the latest month of any known
    customer.  The lines are aggregated once; all later steps work on at most
    one row for each customer and month.
    """
    month = F.trunc(F.to_date(S.INVOICE_DATE), "month").alias("_month")
    active = known_customer_rows(df).groupBy(S.CUSTOMER_ID, month).agg(F.sum(S.REVENUE).alias("_revenue"))
    first = F.min("_month").over(Window.partitionBy(S.CUSTOMER_ID))
    cells = active.withColumn("_first", first).groupBy("_first", "_month").agg(F.count("*").alias("Customers"), F.sum("_revenue").alias("Revenue"))
    # From here on there is one row for each pair of calendar months.
    latest = F.max("_month").over(Window.partitionBy())
    sizes = cells.withColumn("_latest", latest).filter("_first = _month").select("_first", F.col("Customers").alias("CohortSize"), "_latest")
    grid = sizes.withColumn("_month", F.explode(F.expr("sequence(_first, _latest, INTERVAL 1 MONTH)")))
    customers = F.coalesce("Customers", F.lit(0))
    return (
        grid.join(cells, ["_first", "_month"], "left")
        .select(
            month_key(F.col("_first")).alias("Cohort"),
            F.months_between("_month", "_first").cast("int").alias("MonthsSince"),
            "CohortSize",
            customers.cast("long").alias("Customers"),
            (customers.cast("double") * 100 / F.col("CohortSize")).alias("Retention_pct"),
            F.coalesce("Revenue", F.lit(0)).cast("decimal(37,7)").alias("Revenue"),
        )
        .orderBy("Cohort", "MonthsSince")
    )


CUSTOMER_COHORTS_SQL = f"""WITH {CLEAN_ROWS_CTE},
k AS (SELECT CustomerID, date_trunc('month', InvoiceDate) AS m, Revenue FROM clean WHERE CustomerID <> 'Guest'),
f AS (SELECT CustomerID, min(m) AS c FROM k GROUP BY 1),
s AS (SELECT c, count(*) AS size FROM f GROUP BY 1),
g AS (SELECT c, size, unnest(generate_series(c, (SELECT max(m) FROM k), INTERVAL 1 MONTH)) AS m FROM s),
a AS (SELECT f.c, k.m, count(DISTINCT k.CustomerID) AS customers, sum(Revenue) AS revenue FROM k JOIN f USING (CustomerID) GROUP BY 1, 2)
SELECT strftime(g.c, '%Y-%m') AS Cohort, CAST(date_diff('month', g.c, g.m) AS INTEGER) AS MonthsSince, size AS CohortSize,
       coalesce(customers, 0) AS Customers, 100.0 * coalesce(customers, 0) / size AS Retention_pct, coalesce(revenue, 0) AS Revenue
FROM g LEFT JOIN a ON a.c = g.c AND a.m = g.m ORDER BY 1, 2"""
