"""Which purchase each return reverses, and how long the customer kept the goods.

Per customer and product, a return takes back units from the latest purchase
that still has some, then from the one before: the purchases form a stack.
Lines are first summed by time; Spark then brings each customer's product
together in order of time, and every task runs through its rows once.  What it
holds is the stack of one customer and product, at most one entry for each time
of purchase, so a partition may hold any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.operators.cleaning import CLEAN_ROWS_CTE
from salescope.operators.filters import known_customer_rows, product_rows
from salescope.session import ship_package

MATCHED_SCHEMA = "CustomerID string, StockCode string, ReturnedAt timestamp_ntz, BoughtAt timestamp_ntz, Units decimal(22,3), DaysKept bigint"
BATCH_ROWS = 20_000


def _reversed_purchases(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Matches of ``(customer, product, time, sold, returned)`` rows, sorted by the first three."""
    owner, stack = None, []
    for customer, product, time, sold, returned in rows:
        if owner != (customer, product):
            owner, stack = (customer, product), []
        # Goods may come back at the minute they were bought.
        if sold:
            stack.append([time, sold])
        while returned and stack:
            bought, left = stack[-1]
            units = min(left, returned)
            returned -= units
            if units == left:
                stack.pop()
            else:
                stack[-1][1] = left - units
            yield customer, product, time, bought, units, (time - bought).days
        if returned:
            yield customer, product, time, None, returned, None


def _match_batches(batches: Iterator) -> Iterator:
    import itertools

    import pyarrow as pa

    schema = pa.schema([
        ("CustomerID", pa.string()), ("StockCode", pa.string()), ("ReturnedAt", pa.timestamp("us")),
        ("BoughtAt", pa.timestamp("us")), ("Units", pa.decimal128(22, 3)), ("DaysKept", pa.int64()),
    ])
    matches = _reversed_purchases(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    while chunk := list(itertools.islice(matches, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)], schema=schema)


def match_returns(df: DataFrame) -> DataFrame:
    """One row per return and purchase that share units; ``BoughtAt`` is null for units that no purchase covers.

    Guests, fees and lines without a product code are left out.  Price,
    invoice and description play no part.  Products a customer never sent back
    are dropped before any row reaches Python.
    """
    ship_package(df.sparkSession)
    quantity = F.col(S.QUANTITY)
    # One shuffle for everything below.  Hardly any two lines share customer, product and
    # time, so summing them before it would fill memory and save nothing.
    times = (
        product_rows(known_customer_rows(df))
        .filter((F.col(S.STOCK_CODE) != "") & (quantity != 0))
        .select(S.CUSTOMER_ID, S.STOCK_CODE, S.INVOICE_DATE, S.QUANTITY)
        .repartition(S.CUSTOMER_ID, S.STOCK_CODE)
        .groupBy(S.CUSTOMER_ID, S.STOCK_CODE, S.INVOICE_DATE)
        .agg(
            F.coalesce(F.sum(F.when(quantity > 0, quantity)), F.lit(0)).cast("decimal(22,3)").alias("sold"),
            F.coalesce(F.sum(F.when(quantity < 0, -quantity)), F.lit(0)).cast("decimal(22,3)").alias("returned"),
        )
    )
    # Counted from the last row back: purchases after a product's last return are not needed either.
    later = Window.partitionBy(S.CUSTOMER_ID, S.STOCK_CODE).orderBy(F.col(S.INVOICE_DATE).desc())
    needed = times.withColumn("later", F.max("returned").over(later)).filter("later > 0").drop("later")
    return needed.sortWithinPartitions(S.CUSTOMER_ID, S.STOCK_CODE, S.INVOICE_DATE).mapInArrow(_match_batches, MATCHED_SCHEMA)


# The same by balances instead of a stack: a return reverses the part of a purchase
# that lies above every balance between the two and above the balance it leaves.
MATCH_RETURNS_SQL = f"""WITH {CLEAN_ROWS_CTE},
events AS (SELECT CustomerID, StockCode, InvoiceDate AS t, Quantity < 0 AS back, sum(Quantity) AS u FROM clean
           WHERE IsProduct AND CustomerID <> 'Guest' AND StockCode <> '' AND Quantity <> 0 GROUP BY ALL),
b AS (SELECT *, sum(u) OVER w AS after, row_number() OVER w AS n FROM events
      WINDOW w AS (PARTITION BY CustomerID, StockCode ORDER BY t, back ROWS UNBOUNDED PRECEDING)),
pairs AS (SELECT r.CustomerID, r.StockCode, r.t AS ReturnedAt, p.t AS BoughtAt,
                 min(k.after) - greatest(any_value(p.after - p.u), any_value(r.after)) AS Units
          FROM b r JOIN b p ON p.CustomerID = r.CustomerID AND p.StockCode = r.StockCode AND p.n < r.n AND NOT p.back
          JOIN b k ON k.CustomerID = r.CustomerID AND k.StockCode = r.StockCode AND k.n >= p.n AND k.n < r.n
          WHERE r.back GROUP BY 1, 2, 3, 4 HAVING Units > 0),
covered AS (SELECT CustomerID, StockCode, ReturnedAt, sum(Units) AS c FROM pairs GROUP BY ALL)
SELECT *, CAST(floor((epoch(ReturnedAt) - epoch(BoughtAt)) / 86400) AS BIGINT) AS DaysKept FROM pairs
UNION ALL
SELECT b.CustomerID, b.StockCode, b.t, NULL, -b.u - coalesce(c, 0), NULL
FROM b LEFT JOIN covered ON covered.CustomerID = b.CustomerID AND covered.StockCode = b.StockCode AND ReturnedAt = b.t
WHERE back AND -b.u > coalesce(c, 0)"""
