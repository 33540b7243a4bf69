"""Row filters over the clean line table.

All are plain ``filter`` calls on columns the scan can see, so Catalyst pushes
them into the Parquet reader.  Whole months of a published clean table are left
out where it is read (``read_clean_table``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope import schema as S


def product_rows(df: DataFrame) -> DataFrame:
    """Product lines; all rows when the product flag is absent."""
    if S.IS_PRODUCT not in df.columns:
        return df
    return df.filter(F.col(S.IS_PRODUCT))


def non_product_rows(df: DataFrame) -> DataFrame:
    """Fee and adjustment lines (postage, manual, bank charges); none when the flag is absent."""
    if S.IS_PRODUCT not in df.columns:
        return df.limit(0)
    return df.filter(~F.col(S.IS_PRODUCT))


def product_sales(df: DataFrame) -> DataFrame:
    """Product lines that are not returns and earned revenue above zero."""
    out = product_rows(df)
    if S.IS_RETURN in out.columns:
        out = out.filter(~F.col(S.IS_RETURN))
    if S.REVENUE in out.columns:
        out = out.filter(F.col(S.REVENUE) > 0)
    return out


def product_returns(df: DataFrame) -> DataFrame:
    """Product lines flagged as returns; none when the return flag is absent."""
    if S.IS_RETURN not in df.columns:
        return df.limit(0)
    return product_rows(df).filter(F.col(S.IS_RETURN))


def known_customer_rows(df: DataFrame) -> DataFrame:
    """Rows of identified customers (``CustomerID`` other than Guest, case-sensitive)."""
    return df.filter(F.col(S.CUSTOMER_ID) != F.lit(S.GUEST))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _ts(d: dt.date) -> F.Column:
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def filter_date_range(df: DataFrame, start, end) -> DataFrame:
    """Rows on calendar dates ``start`` to ``end``, both inclusive, as a half-open time range."""
    s, e = as_date(start), as_date(end) + dt.timedelta(days=1)
    return df.filter((F.col(S.INVOICE_DATE) >= _ts(s)) & (F.col(S.INVOICE_DATE) < _ts(e)))


def filter_day(df: DataFrame, day) -> DataFrame:
    """Rows of one calendar date, midnight to next midnight."""
    return filter_date_range(df, day, day)


def filter_week(df: DataFrame, monday) -> DataFrame:
    """Rows of the Monday-start week beginning on ``monday``."""
    m = as_date(monday)
    return filter_date_range(df, m, m + dt.timedelta(days=6))


def first_rows(df: DataFrame, n: int, order: list[F.Column], by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in an order; with ``by``, the first ``n`` of each group."""
    if not by:
        return df.orderBy(*order).limit(n)
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("_place", place).filter(F.col("_place") <= n).drop("_place")


def filter_country(df: DataFrame, country: str | None) -> DataFrame:
    """Rows of one country, compared exactly; ``None`` keeps everything."""
    if country is None:
        return df
    return df.filter(F.col(S.COUNTRY) == F.lit(country))


def filter_descriptions(df: DataFrame, descriptions: Iterable[str] | DataFrame) -> DataFrame:
    """Rows whose unstripped description is in a list (or in a one-column table of names)."""
    if isinstance(descriptions, DataFrame):
        names = descriptions.select(F.col(descriptions.columns[0]).alias(S.DESCRIPTION))
        return df.join(names, on=S.DESCRIPTION, how="left_semi")
    return df.filter(F.col(S.DESCRIPTION).isin(list(descriptions)))