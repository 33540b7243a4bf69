"""Calendar keys derived from ``TIMESTAMP_NTZ`` invoice times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.schema import WEEKDAYS

_DAY_MICROS = 86_400_000_000


def month_key(ts: Column) -> Column:
    """Calendar month as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def weekday_index(ts: Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(F.to_date(ts)).cast("int")


def weekday_name(index: Column) -> Column:
    """English weekday name for an index from :func:`weekday_index`."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), index + F.lit(1))


def week_start(ts: Column) -> Column:
    """The Monday that starts the week of ``ts``, as a date."""
    d = F.to_date(ts)
    return F.date_sub(d, F.weekday(d))


def elapsed_whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour days from ``start`` to ``end``, rounded down (also for negative spans)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    day = F.lit(_DAY_MICROS)
    return ((micros - F.pmod(micros, day)) / day).cast("long")
