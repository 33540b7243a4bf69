"""Rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals (banker's rounding, as pandas does).

    Scaling then ``rint`` matches the usual float behaviour; ``round`` in Spark
    rounds half up.
    """
    scale = float(10**places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)