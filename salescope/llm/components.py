"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import fresh_output_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of longs): the smallest node it can reach.

    Every round links the neighbours of a node to the smallest of them, first
    the larger ones, then the smaller ones, until only stars are left; that
    takes few rounds even for long chains.  Minima are taken before the
    links meet them, and Spark splits a hot node's links in that join.  Each
    round is written to the shared folder.
    """
    spark = links.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        folder = fresh_output_dir(spark, "links")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    def summary(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # A link always runs from the larger node a to the smaller node b.
    down = lambda a, b: (F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = stored(links.toDF("a", "b").select(*down("a", "b")).filter("a > b").distinct())
    before = summary(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(*down("b", "m")).union(least.select("a", "m")).filter("a > b").distinct()
        links = stored(small)
        after = summary(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
