"""Strict parsing of the text columns of an export.

Parsing never raises under ANSI mode: a value that does not match the accepted
forms becomes null, and the cleaning step drops the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain signed decimal: digits with an optional point; no exponent, separators or symbols.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Accepted timestamp layouts, local time without zone:
#   yyyy-MM-dd HH:mm:ss, yyyy-MM-dd HH:mm, yyyy-MM-ddTHH:mm:ss, M/d/yyyy H:mm
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})\z"
US_TIMESTAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Text to ``DECIMAL(precision, scale)``; null unless it is a plain signed decimal that fits."""
    text = c.cast("string")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(DecimalType(precision, scale)))


def parse_local_timestamp(c: Column) -> Column:
    """Text to ``TIMESTAMP_NTZ`` from the accepted layouts; impossible dates give null.

    The regular expressions decide the layout strictly; the conversion itself is
    Spark's native text-to-``TIMESTAMP_NTZ`` cast, which checks the calendar and
    never passes through the session time zone (no daylight-saving gaps).
    Month-first text is rewritten to year-first before the cast.
    """
    text = c.cast("string")
    us = F.regexp_replace(text, US_TIMESTAMP, "$3-$1-$2 $4:$5")
    return F.when(text.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz")).when(
        text.rlike(US_TIMESTAMP), us.try_cast("timestamp_ntz")
    )
