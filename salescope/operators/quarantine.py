"""Export lines that cleaning drops for an unusable value, with the reason, to be corrected at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope import schema as S
from salescope.functions import parse_decimal, parse_local_timestamp
from salescope.operators.cleaning import CLEAN_ROWS_CTE


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines whose quantity, price or date is unusable, with their count and every reason.

    Lines are compared as exported, nulls equal.  Good lines are filtered out
    before the grouping, so only faulty ones are shuffled.  A column that the
    export lacks is never a reason.
    """
    price = next((c for c in S.PRICE_ALIASES if c in raw.columns), None)
    amount = parse_decimal(F.col(price), S.PRICE_TYPE.precision, S.PRICE_TYPE.scale) if price else F.lit(1)
    quantity = parse_decimal(F.col(S.QUANTITY), S.QUANTITY_TYPE.precision, S.QUANTITY_TYPE.scale) if S.QUANTITY in raw.columns else F.lit(1)
    date = parse_local_timestamp(F.col(S.INVOICE_DATE)) if S.INVOICE_DATE in raw.columns else F.lit(1)
    reasons = {
        "BadQuantity": quantity.isNull(),
        "BadPrice": ~F.coalesce(amount > 0, F.lit(False)),
        "BadInvoiceDate": date.isNull(),
    }
    faulty = raw.withColumns(reasons).filter(" OR ".join(reasons))
    return faulty.groupBy(*(f"`{c}`" for c in raw.columns), *reasons).agg(F.count("*").alias("Lines")).select(*(f"`{c}`" for c in raw.columns), "Lines", *reasons)


QUARANTINED_LINES_SQL = f"""WITH {CLEAN_ROWS_CTE.split("clean AS (")[0].replace("SELECT", "SELECT invoice_lines AS raw,", 1)}
reasons AS (SELECT raw, Quantity IS NULL AS q, NOT coalesce(UnitPrice > 0, false) AS p, InvoiceDate IS NULL AS d FROM clean_typed)
SELECT raw.Invoice, raw.StockCode, raw.Description, raw.Quantity, raw.InvoiceDate, raw.Price, raw.Customer_ID, raw.Country,
       count(*) AS Lines, q AS BadQuantity, p AS BadPrice, d AS BadInvoiceDate
FROM reasons WHERE q OR p OR d GROUP BY ALL"""
