"""Invariants that must hold on any data: partitions of the table, totals that add up, independence of layout."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.operators import cleaning, filters
from salescope.sources.tables import read_invoice_lines
from tests.conftest import assert_rows_equal, data_root


@pytest.fixture(scope="module")
def raw(spark):
    return read_invoice_lines(spark, os.path.join(data_root(), "odd"))


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_transactions(raw).cache()


def test_product_and_fee_rows_partition_the_table(clean):
    products = filters.product_rows(clean).count()
    fees = filters.non_product_rows(clean).count()
    assert products + fees == clean.count()
    assert filters.product_rows(clean).join(filters.non_product_rows(clean), list(clean.columns), "inner").count() == 0


def test_results_do_not_depend_on_partitioning(raw):
    a = cleaning.clean_transactions(raw.repartition(3)).collect()
    b = cleaning.clean_transactions(raw.repartition(11, "Invoice")).collect()
    assert_rows_equal(a, b)


def test_cleaning_is_idempotent(clean):
    as_text = clean.select(
        *[F.col(c).cast("string").alias(c) for c in ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country")]
    )
    again = cleaning.clean_transactions(as_text)
    assert_rows_equal(again.collect(), clean.collect())


def _customer_rule(value: str | None) -> str:
    """The customer-ID rule stated in plain Python."""
    text = "Guest" if value is None else value
    text = text.strip()
    if text.endswith(".0"):
        text = text[:-2]
    return text or "Guest"


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"[ \t]{0,2}[0-9]{0,6}(\.0|\.00|\.5)?[ \t]{0,2}", fullmatch=True)), min_size=1, max_size=20))
def test_customer_ids_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(cleaning.normalize_customer_id(F.col("c"))).collect()]
    assert got == [_customer_rule(v) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.from_regex(r"-?[0-9]{1,6}(\.[0-9]{1,3})?|[a-z]{1,3}|[0-9],[0-9]{3}", fullmatch=True)), min_size=1, max_size=20))
def test_quantities_parse_like_plain_decimals(spark, values):
    from salescope.functions import parse_decimal

    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r[0] for r in df.select(parse_decimal(F.col("q"), 12, 3)).collect()]

    def rule(v):
        try:
            return Decimal(v) if v is not None and "," not in v and v.lstrip("-").replace(".", "", 1).isdigit() else None
        except Exception:
            return None

    assert got == [rule(v) for v in values]
