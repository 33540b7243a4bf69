"""Column expressions shared by the operators: text clean-up, parsing, calendar keys and rounding.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from salescope.functions.calendar import (
    elapsed_whole_days,
    hour_of_day,
    month_key,
    week_start,
    weekday_index,
    weekday_name,
)
from salescope.functions.numeric import round_half_even
from salescope.functions.parse import parse_decimal, parse_local_timestamp
from salescope.functions.text import casefold, strip_ws

__all__ = [
    "casefold",
    "elapsed_whole_days",
    "hour_of_day",
    "month_key",
    "parse_decimal",
    "parse_local_timestamp",
    "round_half_even",
    "strip_ws",
    "week_start",
    "weekday_index",
    "weekday_name",
]
