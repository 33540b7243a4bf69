"""Product performance: best and weakest sellers, monthly trends and return rates.

Top-k results use ``orderBy(...).limit(n)``, which Spark plans as a per-partition
top-n followed by a merge of at most ``n`` rows per partition.  Where a top-k
list filters the line table again it is broadcast: its size is bounded by ``n``.
``by`` names columns whose values are analysed each on their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope import schema as S
from salescope.functions import casefold, round_half_even, strip_ws
from salescope.operators.cleaning import CLEAN_ROWS_CTE, STRIP_SQL
from salescope.operators.filters import filter_descriptions, first_rows, product_rows, product_sales
from salescope.sources.tables import gather_copies


def _grouped_sales(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return product_sales(df).filter(F.col(S.DESCRIPTION).isNotNull()).groupBy(*by, S.DESCRIPTION)


def top_products(df: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Best sellers by sales revenue, grouped by the description as written."""
    sales = _grouped_sales(df, by).agg(
        F.sum(S.REVENUE).alias("Revenue"), F.sum(S.QUANTITY).alias("Quantity"), F.count(F.lit(1)).alias("Transactions")
    )
    return first_rows(sales, n, [F.col("Revenue").desc(), F.col(S.DESCRIPTION).asc()], by)


def worst_products(df: DataFrame, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Lowest positive sales revenue, grouped by the description as written."""
    sales = _grouped_sales(df, by).agg(F.sum(S.REVENUE).alias("Revenue"), F.sum(S.QUANTITY).alias("Quantity"))
    return first_rows(sales.filter(F.col("Revenue") > 0), n, [F.col("Revenue").asc(), F.col(S.DESCRIPTION).asc()], by)


def top_net_products(df: DataFrame, n: int = 3) -> DataFrame:
    """Descriptions with the highest net revenue, fees and returns counted against them."""
    return (
        df.filter(F.col(S.DESCRIPTION).isNotNull())
        .groupBy(S.DESCRIPTION)
        .agg(F.sum(S.REVENUE).alias("Revenue"))
        .orderBy(F.col("Revenue").desc(), F.col(S.DESCRIPTION).asc())
        .limit(n)
    )


def monthly_product_revenue(df: DataFrame, n: int = 5, by: Sequence[str] = ()) -> DataFrame:
    """Monthly revenue of the top ``n`` products on a dense month grid, zero where a product did not sell.

    Product sales with stripped, non-blank descriptions are ranked by total
    revenue (ties to the smallest name).  The grid spans every calendar month
    from the first to the last month in which any of them sold.  Its size is
    ``n`` times the number of months.
    """
    sales = product_sales(df).select(
        *by, strip_ws(F.col(S.DESCRIPTION)).alias(S.DESCRIPTION), S.INVOICE_DATE, S.REVENUE
    )
    sales = sales.filter(F.col(S.DESCRIPTION).isNotNull() & (F.col(S.DESCRIPTION) != ""))
    if n < 1:
        return _empty_trend(df)
    best = [F.col("total").desc(), F.col(S.DESCRIPTION).asc()]
    totals = sales.groupBy(*by, S.DESCRIPTION).agg(F.sum(S.REVENUE).alias("total"))
    top = first_rows(totals, n, best, by).select(
        *by, S.DESCRIPTION, F.row_number().over(Window.partitionBy(*by).orderBy(*best)).alias("rank")
    )
    names = top.select(*by, S.DESCRIPTION)
    monthly = (
        sales.join(names if by else F.broadcast(names), [*by, S.DESCRIPTION], "left_semi")
        .groupBy(*by, F.trunc(F.to_date(S.INVOICE_DATE), "month").alias("month"), S.DESCRIPTION)
        .agg(F.sum(S.REVENUE).alias("Revenue"))
    )
    return dense_month_grid(monthly, top, by)


def dense_month_grid(monthly: DataFrame, products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fill (month, product) cells between the first and last month of ``monthly`` with zeros.

    ``products`` holds at most a parameter-bounded number of rows
    (``Description``, ``rank``); every product gets every month of the span.
    """
    bounds = monthly.groupBy(*by).agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spans = products.join(bounds, list(by)) if by else products.crossJoin(F.broadcast(bounds))
    grid = spans.filter(F.col("lo").isNotNull()).select(
        *by,
        S.DESCRIPTION,
        "rank",
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    zero = F.lit(0).cast(T.DecimalType(37, 7))
    return (
        grid.join(monthly, [*by, "month", S.DESCRIPTION], "left")
        .select(
            *by,
            F.date_format("month", "yyyy-MM").alias(S.YEAR_MONTH),
            S.DESCRIPTION,
            F.coalesce(F.col("Revenue"), zero).alias("Revenue"),
            "rank",
        )
        .orderBy(S.YEAR_MONTH, "rank")
        .drop("rank")
    )


def _empty_trend(df: DataFrame) -> DataFrame:
    schema = "YearMonth string, Description string, Revenue decimal(37,7)"
    return df.sparkSession.createDataFrame([], schema)


def top_descriptions_by_sales_rows(df: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` descriptions with the most product-sale rows, ties to the smallest (one column)."""
    return (
        _grouped_sales(df)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(S.DESCRIPTION).asc())
        .limit(n)
        .select(S.DESCRIPTION)
    )


def product_trend_selected(df: DataFrame, descriptions: list[str] | None = None) -> DataFrame:
    """Trend of chosen products: rows whose unstripped description is listed, then the dense grid.

    By default the two descriptions with the most product-sale rows are chosen.
    """
    if descriptions is None:
        chosen = top_descriptions_by_sales_rows(df, 2)
        return monthly_product_revenue(filter_descriptions(df, F.broadcast(chosen)), 2)
    return monthly_product_revenue(filter_descriptions(df, descriptions), len(descriptions))


def product_trend_peaks(df: DataFrame, n: int = 5) -> DataFrame:
    """Monthly top-product grid with each product's total and a flag on its peak month(s)."""
    grid = monthly_product_revenue(df, n)
    w = Window.partitionBy(S.DESCRIPTION)
    return grid.select(
        S.YEAR_MONTH,
        S.DESCRIPTION,
        "Revenue",
        F.sum("Revenue").over(w).alias("Total"),
        (F.col("Revenue") == F.max("Revenue").over(w)).alias("IsPeak"),
    ).orderBy(S.YEAR_MONTH, S.DESCRIPTION)


def _truthy(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    return F.coalesce(F.lower(strip_ws(c.cast("string"))).isin("true", "1", "yes"), F.lit(False))


def product_return_rate(df: DataFrame, min_sales: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Returned units over sold units per product, for products with enough sales.

    Units and labels (most common sales description, ties to the smallest) come
    from one row per product and description.  Transactions are distinct
    invoices, nearly as many as lines: these are dealt out before they are
    counted, so that no task holds more of them than fit in memory.  Rows come
    in no order; :func:`risk_order` puts the worst first.
    """
    threshold = max(1, int(min_sales))
    rows = product_rows(df)
    is_ret = F.col(S.QUANTITY) < 0
    if S.IS_RETURN in rows.columns:
        is_ret = _truthy(F.col(S.IS_RETURN), rows.schema[S.IS_RETURN].dataType) | is_ret
    code = F.col(S.STOCK_CODE).cast("string") if S.STOCK_CODE in rows.columns else F.lit(None).cast("string")
    inv = strip_ws(F.col(S.INVOICE).cast("string")) if S.INVOICE in rows.columns else F.lit(None).cast("string")
    # Strip each text column once, then filter on the stripped values.
    stripped = rows.select(
        *by,
        F.col(S.QUANTITY).alias("qty"),
        is_ret.alias("is_ret"),
        strip_ws(F.col(S.DESCRIPTION)).alias("desc"),
        strip_ws(code).alias("code_s"),
        code.alias("code"),
        F.nullif(inv, F.lit("")).alias("inv"),
    ).filter(F.col("qty").isNotNull() & (F.col("qty") != 0) & F.col("desc").isNotNull() & (F.col("desc") != ""))
    # The product key: the case-folded code, or the case-folded description when the code is
    # blank; the flag keeps the two kinds of key apart.
    by_code = F.col("code_s").isNotNull() & (F.col("code_s") != "")
    base = stripped.select(
        *by,
        by_code.alias("key_is_code"),
        casefold(F.when(by_code, F.col("code")).otherwise(F.col("desc"))).alias("key"),
        "is_ret",
        F.abs(F.col("qty")).alias("units"),
        "desc",
        "inv",
        "code",
    )
    product = [*by, "key_is_code", "key"]
    # Rows without an invoice each count as their own transaction.
    per_name = base.groupBy(*product, "is_ret", "desc", "code").agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("lines"), F.count_if(F.col("inv").isNull()).alias("tx")
    )
    invoices = gather_copies(base.filter(F.col("inv").isNotNull()).select(*product, "is_ret", "inv"), df.count()).distinct()
    per_invoice = invoices.groupBy(*product, "is_ret").agg(F.count(F.lit(1)).alias("tx"))
    groups = per_name.unionByName(per_invoice, allowMissingColumns=True)
    sale, ret = ~F.col("is_ret"), F.col("is_ret")
    sums = {
        "SalesUnits": F.when(sale, F.col("units")),
        "ReturnedUnits": F.when(ret, F.col("units")),
        "SalesTransactions": F.when(sale, F.col("tx")),
        "ReturnTransactions": F.when(ret, F.col("tx")),
        "_named": F.when(sale, F.col("lines")),
    }
    per_code = groups.groupBy(*product, "desc", "code").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    per_description = per_code.groupBy(*product, "desc").agg(F.min("code").alias("code"), *[F.sum(n).alias(n) for n in sums])
    named = F.col("_named").isNotNull()
    per_product = per_description.groupBy(*product).agg(
        F.min_by(F.when(named, F.col("desc")), F.when(named, F.struct(-F.col("_named"), F.col("desc")))).alias(S.DESCRIPTION),
        F.min("code").alias(S.STOCK_CODE),
        *[F.sum(n).cast(T.DecimalType(22, 3)).alias(n) for n in ("SalesUnits", "ReturnedUnits")],
        *[F.sum(n).cast("long").alias(n) for n in ("SalesTransactions", "ReturnTransactions")],
    )
    # Products without a sale or without a return have a null on one side and drop out here.
    kept = per_product.filter((F.col("ReturnedUnits") <= F.col("SalesUnits")) & (F.col("SalesTransactions") >= threshold))
    rate = round_half_even(F.col("ReturnedUnits").cast("double") * 100.0 / F.col("SalesUnits").cast("double"), 2)
    return kept.select(
        *by,
        S.DESCRIPTION,
        S.STOCK_CODE,
        "SalesUnits",
        "ReturnedUnits",
        "SalesTransactions",
        "ReturnTransactions",
        rate.alias("ReturnRate_pct"),
        F.concat(F.when(F.col("key_is_code"), "code:").otherwise("desc:"), F.col("key")).alias("product_key"),
    )


def risk_order() -> list[Column]:
    """Worst return rates first; the product key makes the order total."""
    return [
        F.col("ReturnRate_pct").desc(),
        F.col("SalesTransactions").desc(),
        F.col("SalesUnits").desc(),
        F.col("product_key").asc(),
    ]

RETURN_RATE_COLUMNS = (
    S.DESCRIPTION,
    S.STOCK_CODE,
    "SalesUnits",
    "ReturnedUnits",
    "SalesTransactions",
    "ReturnTransactions",
    "ReturnRate_pct",
)


def return_risk_bands(rates: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` worst return rates with a band: Critical >= 35, High >= 25, Elevated >= 15, else Normal.

    ``rates`` is the output of :func:`product_return_rate` (with its key column).
    """
    r = F.col("ReturnRate_pct")
    band = (
        F.when(r >= 35, "Critical").when(r >= 25, "High").when(r >= 15, "Elevated").otherwise("Normal")
    )
    return rates.orderBy(*risk_order()).limit(n).select(*RETURN_RATE_COLUMNS, band.alias("RiskBand"))


def public_return_rates(rates: DataFrame) -> DataFrame:
    """The rates of :func:`product_return_rate`, worst first, without the internal product key."""
    return rates.orderBy(*risk_order()).select(*RETURN_RATE_COLUMNS)


# Equivalent DuckDB SQL for the analyses above, stated over the clean rows.
_SALES = "clean WHERE IsProduct AND NOT IsReturn AND Revenue > 0"

TOP_PRODUCTS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT Description, sum(Revenue) AS Revenue, sum(Quantity) AS Quantity, count(*) AS Transactions
FROM {_SALES} AND Description IS NOT NULL
GROUP BY Description ORDER BY Revenue DESC, Description LIMIT 10"""

WORST_PRODUCTS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT Description, sum(Revenue) AS Revenue, sum(Quantity) AS Quantity
FROM {_SALES} AND Description IS NOT NULL
GROUP BY Description HAVING sum(Revenue) > 0 ORDER BY Revenue, Description LIMIT 10"""

TOP_NET_PRODUCTS_SQL = f"""WITH {CLEAN_ROWS_CTE}
SELECT Description, sum(Revenue) AS Revenue FROM clean WHERE Description IS NOT NULL
GROUP BY Description ORDER BY Revenue DESC, Description LIMIT 3"""

_TREND = """,
s2 AS (SELECT * FROM (SELECT {strip} AS Description, InvoiceDate, Revenue FROM sales)
       WHERE Description IS NOT NULL AND Description <> ''),
top AS (SELECT Description, row_number() OVER (ORDER BY sum(Revenue) DESC, Description) AS rk
        FROM s2 GROUP BY Description ORDER BY rk LIMIT {n}),
mon AS (SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, Description, sum(Revenue) AS Revenue
        FROM s2 WHERE Description IN (SELECT Description FROM top) GROUP BY 1, 2),
b AS (SELECT min(month) AS lo, max(month) AS hi FROM mon),
months AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM b WHERE lo IS NOT NULL),
grid AS (SELECT top.Description, top.rk, months.month FROM top CROSS JOIN months)
SELECT strftime(grid.month, '%Y-%m') AS YearMonth, grid.Description, coalesce(mon.Revenue, 0) AS Revenue
FROM grid LEFT JOIN mon USING (month, Description) ORDER BY YearMonth, grid.rk"""

MONTHLY_PRODUCT_REVENUE_SQL = f"WITH {CLEAN_ROWS_CTE},\nsales AS (SELECT * FROM {_SALES})" + _TREND.format(
    strip=STRIP_SQL.format("Description"), n=5
)

PRODUCT_TREND_SELECTED_SQL = f"""WITH {CLEAN_ROWS_CTE},
chosen AS (SELECT Description FROM {_SALES} AND Description IS NOT NULL
           GROUP BY Description ORDER BY count(*) DESC, Description LIMIT 2),
sales AS (SELECT * FROM {_SALES} AND Description IN (SELECT Description FROM chosen))""" + _TREND.format(
    strip=STRIP_SQL.format("Description"), n=2
)

PRODUCT_TREND_PEAKS_SQL = f"""WITH t AS ({MONTHLY_PRODUCT_REVENUE_SQL})
SELECT YearMonth, Description, Revenue, sum(Revenue) OVER (PARTITION BY Description) AS Total,
       Revenue = max(Revenue) OVER (PARTITION BY Description) AS IsPeak
FROM t ORDER BY YearMonth, Description"""

_RETURN_RATE = """,
r AS (SELECT CASE WHEN StockCode IS NOT NULL AND {strip_code} <> '' THEN 'code:' || lower(upper(StockCode))
                  ELSE 'desc:' || lower(upper({strip_desc})) END AS product_key,
             coalesce(IsReturn, false) OR Quantity < 0 AS is_ret, abs(Quantity) AS units,
             {strip_desc} AS descr, nullif({strip_inv}, '') AS inv, StockCode AS code
      FROM clean WHERE IsProduct AND Quantity IS NOT NULL AND Quantity <> 0
           AND Description IS NOT NULL AND {strip_desc} <> '' {extra}),
p AS (SELECT product_key, min(code) AS StockCode,
             coalesce(sum(units) FILTER (WHERE NOT is_ret), 0) AS SalesUnits,
             coalesce(sum(units) FILTER (WHERE is_ret), 0) AS ReturnedUnits,
             count(DISTINCT inv) FILTER (WHERE NOT is_ret) + count(*) FILTER (WHERE NOT is_ret AND inv IS NULL) AS SalesTransactions,
             count(DISTINCT inv) FILTER (WHERE is_ret) + count(*) FILTER (WHERE is_ret AND inv IS NULL) AS ReturnTransactions,
             count(*) FILTER (WHERE NOT is_ret) AS ns, count(*) FILTER (WHERE is_ret) AS nr
      FROM r GROUP BY product_key),
lab AS (SELECT product_key, descr FROM (
          SELECT product_key, descr, row_number() OVER (PARTITION BY product_key ORDER BY count(*) DESC, descr) AS rn
          FROM r WHERE NOT is_ret GROUP BY product_key, descr) WHERE rn = 1),
rates AS (SELECT lab.descr AS Description, p.StockCode, p.SalesUnits, p.ReturnedUnits, p.SalesTransactions,
                 p.ReturnTransactions,
                 round_even(CAST(p.ReturnedUnits AS DOUBLE) * 100 / CAST(p.SalesUnits AS DOUBLE) * 100, 0) / 100 AS ReturnRate_pct,
                 p.product_key
          FROM p LEFT JOIN lab USING (product_key)
          WHERE ns > 0 AND nr > 0 AND ReturnedUnits <= SalesUnits AND SalesTransactions >= 3)"""

_RR_ARGS = dict(
    strip_code=STRIP_SQL.format("StockCode"), strip_desc=STRIP_SQL.format("Description"), strip_inv=STRIP_SQL.format("Invoice")
)
_RR_ORDER = "ORDER BY ReturnRate_pct DESC, SalesTransactions DESC, SalesUnits DESC, product_key"
_RR_COLS = "Description, StockCode, SalesUnits, ReturnedUnits, SalesTransactions, ReturnTransactions, ReturnRate_pct"

PRODUCT_RETURN_RATE_SQL = f"WITH {CLEAN_ROWS_CTE}" + _RETURN_RATE.format(extra="", **_RR_ARGS) + f"\nSELECT {_RR_COLS} FROM rates {_RR_ORDER}"

PRODUCT_RETURN_RATE_BY_COUNTRY_SQL = (
    f"WITH {CLEAN_ROWS_CTE}" + _RETURN_RATE.format(extra="AND Country = 'Germany'", **_RR_ARGS)
    + f"\nSELECT {_RR_COLS} FROM rates {_RR_ORDER}"
)

RETURN_RISK_BANDS_SQL = f"WITH {CLEAN_ROWS_CTE}" + _RETURN_RATE.format(extra="", **_RR_ARGS) + f"""
SELECT {_RR_COLS},
       CASE WHEN ReturnRate_pct >= 35 THEN 'Critical' WHEN ReturnRate_pct >= 25 THEN 'High'
            WHEN ReturnRate_pct >= 15 THEN 'Elevated' ELSE 'Normal' END AS RiskBand
FROM rates {_RR_ORDER} LIMIT 15"""
