"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the characters Python's str.strip() removes.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends; ``trim`` only removes spaces.

    ``btrim`` with an explicit character set avoids a regular expression per
    row.  It still looks up characters, so text that starts and ends with a
    visible ASCII character, as most does, is taken as it is.
    """
    last = F.right(c, F.lit(1))
    bare = (c >= "!") & (c < "\x7f") & (last >= "!") & (last < "\x7f")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def casefold(c: Column) -> Column:
    """Case-insensitive key: upper then lower folds more letters than ``lower`` alone."""
    return F.lower(F.upper(c))