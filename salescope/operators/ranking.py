"""Exact global ranks and percentiles without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row to one task.
Instead the rows are cut into ordered buckets by boundaries taken from a
bounded sample; each bucket is numbered by a partitioned window, and the
sizes of earlier buckets (one row per bucket) are added as an offset.

The boundaries are collected once and put into the plan as literals, so a
recomputation after a lost executor puts every row into the same bucket again
and the ranks cannot change between branches of a plan.

A few order statistics, such as percentiles and quantile limits, need no
ranking at all: :func:`select_ranks` narrows them down by counting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import islice
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
SAMPLES_PER_BUCKET = 64
#: Selection: keys between which rows are counted in one pass, and rows that are few enough to collect.
PIVOTS = 31
SORTED_ROWS = 10_000


def _bucket_expr(keys: Sequence[str], types: Sequence, boundaries: list[tuple]) -> Column:
    """Index of the first boundary not below the key (binary search as nested ``when``)."""
    key = F.struct(*[F.col(k) for k in keys])

    def bound(i: int) -> Column:
        return F.struct(*[F.lit(v).cast(t).alias(k) for v, t, k in zip(boundaries[i], types, keys)])

    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= bound(mid), node(lo, mid)).otherwise(node(mid + 1, hi))

    return node(0, len(boundaries))


def exact_rank(
    df: DataFrame,
    keys: Sequence[str],
    rank_col: str = "rank",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    count: int | None = None,
) -> DataFrame:
    """Add a 1-based rank in ascending order of ``keys``.

    ``keys`` must be non-null and unique together (add an identifier as the
    last key to break ties).  ``df`` is read several times (count, sample,
    ranking), so callers should persist it when it is expensive.
    """
    n = df.count() if count is None else count
    # As many buckets as shuffle partitions, or more where those would grow too large.
    buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(n / rows_per_bucket))
    if n == 0:
        bucket = F.lit(0)
    else:
        fraction = min(1.0, SAMPLES_PER_BUCKET * buckets / n)
        sample = sorted(tuple(r) for r in df.select(*keys).sample(False, fraction, seed=7).collect())
        picks = sorted({sample[(i * len(sample)) // buckets] for i in range(1, buckets)}) if sample else []
        types = [df.schema[k].dataType for k in keys]
        bucket = _bucket_expr(keys, types, picks) if picks else F.lit(0)
    bucketed = df.withColumn("_bucket", bucket)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per bucket: the running total is over the buckets alone.
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(k) for k in keys]))
    return (
        bucketed.withColumn("_within", within)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(rank_col, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_bucket", "_within", "_offset")
    )


def _within(key: Column, low: Column | None, high: Column | None) -> Column:
    above = F.lit(True) if low is None else key > low
    return above if high is None else above & (key <= high)


def select_ranks(df: DataFrame, keys: Sequence[str], ranks: Sequence[int], count: int | None = None, few: int = SORTED_ROWS) -> dict[int, tuple]:
    """The keys at the given 1-based ranks in ascending order, without ranking the other rows.

    Rows are counted between a few sampled pivots, and only the spans that hold
    a wanted rank are looked at again, until each has at most ``few`` rows.
    Those are collected and sorted.  Each pass leaves about a thirtieth of the
    rows, so a billion rows take four.  ``keys`` must be non-null and unique
    together; ``df`` is read several times, so callers persist it when it is
    expensive.
    """
    n = df.count() if count is None else count
    wanted = sorted({r for r in ranks if 1 <= r <= n})
    types = [df.schema[k].dataType for k in keys]
    rows, key = df.select(*keys), F.struct(*keys)
    edge = lambda values: None if values is None else F.struct(*[F.lit(v).cast(t).alias(k) for v, t, k in zip(values, types, keys)])
    # Each span: the last key before it, its last key (None: no bound), rows before it, rows in it.
    spans, found, seed = [(None, None, 0, n)], {}, 0
    while wanted:
        spans = [s for s in spans if any(s[2] < r <= s[2] + s[3] for r in wanted)]
        small = [s for s in spans if s[3] <= few]
        looked_at = small or spans
        inside = rows.filter(reduce(or_, [_within(key, edge(low), edge(high)) for low, high, _, _ in looked_at]))
        if small:
            ordered = iter(sorted(tuple(r) for r in inside.collect()))
            for _, _, before, size in small:
                part = list(islice(ordered, size))
                found |= {r: part[r - before - 1] for r in wanted if before < r <= before + size}
            wanted = [r for r in wanted if r not in found]
            continue
        seed += 1
        sample = sorted(tuple(r) for r in inside.sample(False, min(1.0, 16 * PIVOTS / sum(s[3] for s in spans)), seed=seed).collect())
        edges = sorted({sample[i * len(sample) // (PIVOTS + 1)] for i in range(1, PIVOTS + 1)} if sample else set())
        edges = sorted({*edges, *(s[1] for s in spans if s[1] is not None)})
        sizes = {r[0]: r[1] for r in inside.groupBy(_bucket_expr(keys, types, edges)).count().collect()}
        narrower = []
        for low, high, before, _ in spans:
            for at, upper in enumerate([*edges, None]):
                if (low is None or upper is None or upper > low) and (high is None or (upper is not None and upper <= high)):
                    narrower.append((low, upper, before, sizes.get(at, 0)))
                    low, before = upper, before + sizes.get(at, 0)
        spans = narrower
    return found


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    tiebreak_col: str,
    probabilities: Sequence[float],
    rows_per_bucket: int = SORTED_ROWS,
    count: int | None = None,
) -> DataFrame:
    """One row with ``p<i>`` columns: linear-interpolated percentiles of ``value_col``.

    The p-th percentile is the value at 0-based position ``p * (n - 1)`` of the
    ascending values, interpolated between neighbours.  The neighbours are
    selected, which sorts at most ``rows_per_bucket`` rows for each.
    """
    n = df.count() if count is None else count
    schema = ", ".join(f"p{i} double" for i in range(len(probabilities)))
    if n == 0:
        return df.sparkSession.createDataFrame([tuple([None] * len(probabilities))], schema)
    values = df.select(F.col(value_col).cast("double").alias("_v"), F.col(tiebreak_col).alias("_t"))
    places = [p * (n - 1) for p in probabilities]
    at = select_ranks(values, ["_v", "_t"], [r + 1 for p in places for r in (math.floor(p), math.ceil(p))], n, rows_per_bucket)
    between = []
    for place in places:
        low, high = at[math.floor(place) + 1][0], at[math.ceil(place) + 1][0]
        between.append(low + (high - low) * (place - math.floor(place)))
    return df.sparkSession.createDataFrame([tuple(between)], schema)
