"""Products bought together, to suggest bundles and cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.functions import strip_ws
from salescope.operators.cleaning import CLEAN_ROWS_CTE, STRIP_SQL
from salescope.operators.filters import product_sales


def product_pairs(df: DataFrame, min_orders: int = 3) -> DataFrame:
    """Pairs of stock codes that at least ``min_orders`` invoices hold together, with support and lift.

    A pair is no more frequent than either of its codes, so codes in fewer
    invoices are left out before invoices are joined with themselves.
    """
    sales = product_sales(df).filter((F.col(S.STOCK_CODE) != "") & (strip_ws(F.col(S.INVOICE)) != ""))
    baskets = sales.select(S.INVOICE, S.STOCK_CODE).distinct()
    total = baskets.agg(F.countDistinct(S.INVOICE).alias("_baskets"))
    codes = baskets.groupBy(S.STOCK_CODE).agg(F.count("*").alias("_orders")).filter(F.col("_orders") >= min_orders)
    frequent = baskets.join(codes, S.STOCK_CODE)

    def side(name: str) -> DataFrame:
        return frequent.select(S.INVOICE, F.col(S.STOCK_CODE).alias(f"StockCode{name}"), F.col("_orders").alias(f"Orders{name}"))

    pairs = side("A").join(side("B"), S.INVOICE).filter("StockCodeA < StockCodeB")
    counted = pairs.groupBy("StockCodeA", "StockCodeB", "OrdersA", "OrdersB").agg(F.count("*").alias("Orders"))
    both, baskets_ = F.col("Orders").cast("double"), F.col("_baskets")
    return (
        counted.filter(F.col("Orders") >= min_orders)
        .crossJoin(F.broadcast(total))
        .select(
            "StockCodeA",
            "StockCodeB",
            "Orders",
            "OrdersA",
            "OrdersB",
            (both * 100 / baskets_).alias("Support_pct"),
            (both * baskets_ / (F.col("OrdersA").cast("double") * F.col("OrdersB"))).alias("Lift"),
        )
    )


PRODUCT_PAIRS_SQL = f"""WITH {CLEAN_ROWS_CTE},
b AS (SELECT DISTINCT Invoice, StockCode FROM clean
      WHERE IsProduct AND NOT IsReturn AND Revenue > 0 AND StockCode <> '' AND {STRIP_SQL.format("Invoice")} <> ''),
n AS (SELECT count(DISTINCT Invoice) AS n FROM b),
o AS (SELECT StockCode, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.StockCode AS a, y.StockCode AS b, count(*) AS orders
      FROM b x JOIN b y ON x.Invoice = y.Invoice AND x.StockCode < y.StockCode GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.a AS StockCodeA, p.b AS StockCodeB, p.orders AS Orders, oa.orders AS OrdersA, ob.orders AS OrdersB,
       100.0 * p.orders / n AS Support_pct, CAST(p.orders AS DOUBLE) * n / (oa.orders * ob.orders) AS Lift
FROM p JOIN o oa ON oa.StockCode = p.a JOIN o ob ON ob.StockCode = p.b, n"""
