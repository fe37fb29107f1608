"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.llm.storage import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    return (both.where("b > a").join(least, F.col("a") == F.col("n"))
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).where("a != b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them; every link has ``a > b``."""
    least = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    tied = links.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return tied.where("a != b").union(least.select("n", "m")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: (node, component).

    ``links`` has two columns of one orderable type. Alternating star steps keep
    every intermediate table at most as large as the links and end once each
    component is one star, after a number of steps that grows with the logarithm
    of its size. Loops and rows with nulls are ignored; nodes without a link are
    not returned.
    """
    scratch = Scratch(links.sparkSession)
    a, b = links.columns
    now = scratch.store(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        after = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == state or not after[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        state = after
        following = scratch.store(_small_star(_large_star(now)))
        scratch.drop(now)
        now = following
