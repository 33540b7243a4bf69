"""Column names, types and fixed value lists of the invoice-line data model.

The clean line table is the input of every analysis.  Money and units are
decimals so that sums and rankings do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical column names of raw and clean invoice lines.
INVOICE = "Invoice"
STOCK_CODE = "StockCode"
DESCRIPTION = "Description"
QUANTITY = "Quantity"
INVOICE_DATE = "InvoiceDate"
UNIT_PRICE = "UnitPrice"
CUSTOMER_ID = "CustomerID"
COUNTRY = "Country"
IS_PRODUCT = "IsProduct"
IS_RETURN = "IsReturn"
REVENUE = "Revenue"
YEAR_MONTH = "YearMonth"
SOURCE_FILE = "SourceFile"
SOURCE_SHEET = "SourceSheet"

# Accepted header spellings for the two columns that have aliases.
PRICE_ALIASES = ("UnitPrice", "Price")
CUSTOMER_ALIASES = ("CustomerID", "Customer ID", "Customer_ID")

# Customers without an identifier are pooled under this sentinel.
GUEST = "Guest"

# Stock codes of postage, manual and bank-charge lines; every other code is a product.
FEE_CODES = ("POST", "DOT", "M", "BANK CHARGES")

# Text read as missing in uploaded files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A", "<NA>")

QUANTITY_TYPE = T.DecimalType(12, 3)
PRICE_TYPE = T.DecimalType(14, 4)
REVENUE_TYPE = T.DecimalType(27, 7)

RAW_TEXT_COLUMNS = (INVOICE, STOCK_CODE, DESCRIPTION, QUANTITY, INVOICE_DATE, UNIT_PRICE, CUSTOMER_ID, COUNTRY)

CLEAN_COLUMNS = (
    INVOICE,
    STOCK_CODE,
    DESCRIPTION,
    QUANTITY,
    INVOICE_DATE,
    UNIT_PRICE,
    CUSTOMER_ID,
    COUNTRY,
    IS_PRODUCT,
    IS_RETURN,
    REVENUE,
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(INVOICE, T.StringType()),
        T.StructField(STOCK_CODE, T.StringType()),
        T.StructField(DESCRIPTION, T.StringType()),
        T.StructField(QUANTITY, QUANTITY_TYPE),
        T.StructField(INVOICE_DATE, T.TimestampNTZType()),
        T.StructField(UNIT_PRICE, PRICE_TYPE),
        T.StructField(CUSTOMER_ID, T.StringType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(IS_PRODUCT, T.BooleanType()),
        T.StructField(IS_RETURN, T.BooleanType()),
        T.StructField(REVENUE, REVENUE_TYPE),
    ]
)

# English weekday names, Monday first; the position is the weekday index.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# The nine RFM segments in the order the assignment rules try them.
SEGMENTS = (
    "One-Time Buyers",
    "Champions",
    "Loyal Customers",
    "High Spenders",
    "Recent Customers",
    "At Risk",
    "Needs Attention",
    "Lost",
    "Potential Loyalists",
)


class MissingColumnError(ValueError):
    """Raised when an operator needs a column its input does not have."""


def rows_with(df, *names: str):
    """``df`` if it has these clean columns; otherwise no rows, with the absent ones added, so that analyses come out empty."""
    missing = {n: F.lit(None).cast(CLEAN_SCHEMA[n].dataType) for n in names if n not in df.columns}
    return df.limit(0).withColumns(missing) if missing else df


def require_columns(df, *names: str) -> None:
    """Fail at plan-building time, naming every required column that is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnError(f"missing required column(s): {', '.join(missing)}")
