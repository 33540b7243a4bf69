"""Links between the texts of areas, which are sets of overlapping regions.

An area that fits in a task is linked there: a text serves as pivot and is
compared with all others, and the triangle inequality rules out pairs whose
distances to it differ by more than the allowed distance.

A larger area is divided first.  Every text goes to the cell of its nearest
pivot (its home), or to the far cell if no pivot is near, and as a guest to each
cell that may hold a text linked with it.  Texts that pivots have already joined
into the area's largest group need no home, only their guest places.  Cells are
cut into tiles of bounded size, so that each home text meets each guest once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components

PIVOTS = 32


def link_area(sets: np.ndarray, sizes: np.ndarray, members: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """Smallest linked set, directly or by way of others, for every set of an area.

    ``members`` holds each set's shared shingles, ``sizes`` the number of all its
    shingles, and ``known`` a group number for sets already known to be linked.
    """
    n = len(sets)
    shingles = np.concatenate(members)
    owner = np.repeat(np.arange(n), [len(m) for m in members])
    order = np.argsort(shingles, kind="stable")
    ranked, owner = shingles[order], owner[order]
    label = np.arange(n) if known is None else np.unique(known, return_inverse=True)[1]
    open_ = np.ones(n, bool)
    reach = 1 - percent / 100 + 1e-9
    distances: list[np.ndarray] = []
    while True:
        count = np.bincount(label[open_], minlength=n)
        largest = int(np.argmax(count))
        outside = np.flatnonzero(open_ & (label != largest))
        inside = np.flatnonzero(open_ & (label == largest))
        if not len(outside):
            least = np.full(n, np.iinfo(np.int64).max)
            np.minimum.at(least, label, sets)
            return least[label]
        # Comparing a text with all others settles its pairs, so the smaller side is compared.
        pivot = int(outside[0] if len(distances) and len(outside) <= len(inside) else inside[0])
        open_[pivot] = False
        others = open_ & (label != label[pivot])
        for distance in distances:
            others &= np.abs(distance - distance[pivot]) <= reach
        if not others.any():
            continue
        low, high = np.searchsorted(ranked, members[pivot]), np.searchsorted(ranked, members[pivot], "right")
        span = high - low
        at = np.arange(span.sum()) - np.repeat(np.cumsum(span) - span, span) + np.repeat(low, span)
        common = np.bincount(owner[at], minlength=n)
        union = sizes + sizes[pivot] - common
        if len(distances) < 16:
            distances.append(1 - common / union)
        linked = np.unique(label[100 * common >= percent * union])
        label[np.isin(label, linked)] = label[pivot]


def _members(near: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(b, "<u8") for b in near.to_pylist()]


def _link_whole_areas(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        area = rows["area"].to_numpy()
        order = np.argsort(area, kind="stable")
        cuts = np.flatnonzero(np.r_[True, np.diff(area[order]) != 0])
        sets, sizes = rows["set"].to_numpy(), rows["n_shingles"].to_numpy()
        out = np.empty(len(sets), np.int64)
        for low, high in zip(cuts, [*cuts[1:], len(order)]):
            mine = order[low:high]
            out[mine] = link_area(sets[mine], sizes[mine], _members(rows["near"].take(pa.array(mine))), percent)
        return pa.table({"set": sets, "group": out})

    return run


_PLACED = "set long, n_shingles long, near binary, area long, home int, cells array<int>, linked array<long>"


def _place_in_cells(percent: int):
    """Home cell, guest cells and linked pivots of some texts of an area."""
    reach = 1 - percent / 100 + 1e-9
    far = max(0.0, 1 - 2 * reach)

    def run(texts: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("set")
        n, sizes, members = len(texts), texts["n_shingles"].to_numpy(), _members(texts["near"])
        shingles = np.concatenate([np.zeros(0, np.uint64), *members])
        owner = np.repeat(np.arange(n), [len(m) for m in members])
        distance, linked = np.empty((n, len(pivots))), np.empty((n, len(pivots)), bool)
        for k, (size, pivot) in enumerate(zip(pivots["n_shingles"].to_pylist(), _members(pivots["near"]))):
            at = np.minimum(np.searchsorted(pivot, shingles), len(pivot) - 1)
            common = np.bincount(owner[pivot[at] == shingles], minlength=n)
            union = sizes + size - common
            distance[:, k], linked[:, k] = 1 - common / union, 100 * common >= percent * union
        nearest = distance.min(axis=1)
        home = np.where(nearest <= far, distance.argmin(axis=1), len(pivots))
        # A text linked with a home text is at most ``reach`` farther from or nearer to any pivot than that text.
        guest = np.c_[distance <= np.minimum(nearest + 2 * reach, far + reach)[:, None], nearest >= far - reach]
        ids = pivots["set"].to_numpy()
        cells, ties = [np.flatnonzero(g).astype(np.int32) for g in guest], [ids[t] for t in linked]
        columns = [texts[c].combine_chunks() for c in ("set", "n_shingles", "near", "area")]
        columns += [pa.array(home, pa.int32()), pa.array(cells, pa.list_(pa.int32())), pa.array(ties, pa.list_(pa.int64()))]
        return pa.table(columns, names=["set", "n_shingles", "near", "area", "home", "cells", "linked"])

    return run


def _link_tile(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        sets, at = np.unique(rows["set"].to_numpy(), return_index=True)
        rows = rows.take(pa.array(at))
        group = link_area(sets, rows["n_shingles"].to_numpy(), _members(rows["near"]), percent, rows["label"].to_numpy())
        return pa.table({"a": sets, "b": group})

    return run


def _link_divided_areas(texts: DataFrame, percent: int, task_shingles: int, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    def pieces(column: str = "n_shingles"):
        return F.ceil(F.sum(column) / task_shingles)

    def piece(count: str):
        return F.pmod(F.xxhash64("set"), F.col(count))

    def each(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    drawn = F.array_distinct(F.array(*(F.min_by("set", F.xxhash64("set", F.lit(i))) for i in range(PIVOTS))))
    areas = stored(texts.groupBy("area").agg(pieces().alias("slices"), drawn.alias("pivots")))
    chosen = areas.select("slices", F.explode("pivots").alias("set")).join(texts, "set")
    pivots = chosen.select(*(F.col(c).alias(c) for c in ("area", "set", "n_shingles", "near")), each("slices").alias("slice"))
    sliced = texts.join(areas.select("area", "slices"), "area").select("area", "set", "n_shingles", "near", piece("slices").alias("slice"))
    placed = stored(sliced.groupBy("area", "slice").cogroup(pivots.groupBy("area", "slice")).applyInArrow(_place_in_cells(percent), _PLACED))

    ties = placed.select(F.col("set").alias("a"), F.explode("linked").alias("b"))
    labels = connected_components(ties).toDF("set", "component")
    placed = placed.join(labels, "set", "left").withColumn("label", F.coalesce("component", "set"))
    counts = placed.groupBy("area", "label").agg(F.count("*").alias("n"))
    main = counts.groupBy("area").agg(F.max(F.struct("n", "label")).getField("label").alias("main"))
    kept = ["area", "cell", "set", "n_shingles", "near", "label"]
    homes = placed.join(main, "area").filter("label <> main").withColumn("cell", F.col("home")).select(kept)
    guests = placed.withColumn("cell", F.explode("cells")).select(kept)
    cells = homes.groupBy("area", "cell").agg(pieces().alias("home_parts"))
    cells = stored(cells.join(guests.groupBy("area", "cell").agg(pieces().alias("guest_parts")), ["area", "cell"]))
    tiles = homes.join(cells, ["area", "cell"]).select(*kept, piece("home_parts").alias("x"), each("guest_parts").alias("y"))
    tiles = tiles.union(guests.join(cells, ["area", "cell"]).select(*kept, each("home_parts").alias("x"), piece("guest_parts").alias("y")))
    found = tiles.groupBy("area", "cell", "x", "y").applyInArrow(_link_tile(percent), "a long, b long")
    return connected_components(ties.union(found)).toDF("set", "group")


def link_areas(texts: DataFrame, areas: DataFrame, percent: int, task_shingles: int, parts: int, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``set, group`` for the sets that have links: the smallest set that links lead to.

    ``texts`` has one row for each set (``set, n_shingles, near``), ``areas`` each set's area.
    """
    sizes = texts.select("set", "n_shingles").join(areas, "set").groupBy("area").agg(F.sum("n_shingles").alias("total"))
    large = stored(sizes.filter(F.col("total") > task_shingles).select("area"))
    texts = texts.join(areas, "set")
    if large.isEmpty():
        divided = None
    else:
        divided = _link_divided_areas(stored(texts.join(large, "area", "left_semi")), percent, task_shingles, stored)
        texts = texts.join(large, "area", "left_anti")
    whole = texts.groupBy(F.pmod(F.xxhash64("area"), F.lit(parts))).applyInArrow(_link_whole_areas(percent), "set long, group long")
    return whole if divided is None else whole.union(divided)
