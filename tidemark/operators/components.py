"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least(links: DataFrame) -> DataFrame:
    """The smallest id among each ``a`` and its neighbours."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _from_above(down: DataFrame) -> DataFrame:
    """Point the greater neighbours of each id at the smallest id around it."""
    both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_least(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _from_below(down: DataFrame) -> DataFrame:
    """Point each id and its smaller neighbours at the smallest of them."""
    least = _least(down)
    others = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group) for every id in ``links`` (a, b), where the group is its smallest id.

    Links are redirected to ever smaller ids, alternately from above and from below each id,
    until all lead straight to the smallest one. No step holds more links than it was given, a
    popular id is only ever joined with its minimum, and the steps grow with the logarithm of the
    longest chain. Each is checkpointed, so a lost executor repeats one step at most.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    while True:
        chained = down.join(down.select(F.col("b").alias("a")), "a", "left_semi").isEmpty()
        forked = down.groupBy("a").count().filter("count > 1").isEmpty()
        if chained and forked:
            break
        down = _from_below(_from_above(down)).checkpoint()
    groups = down.select(F.col("a").alias("id"), F.col("b").alias("group"))
    return groups.unionByName(down.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct())
