"""Connected components of a stored graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest of them: those above each node (large star) or the others (small star)."""
    u, v = F.col("u"), F.col("v")
    if large:
        around = edges.unionByName(edges.select(v.alias("u"), u.alias("v")))
    else:
        around = edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
    least = around.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = around.join(least, "u")
    if large:
        return linked.filter(v > u).select(v.alias("u"), F.col("m").alias("v")).distinct()
    others = linked.select(v.alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return others.filter(u != v).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Each step writes the contracted edges, so the lineage stays short, and keeps at most as many
    as it read. The steps end when every edge leads straight to a component's smallest node;
    their number grows with the logarithm of the longest path. No edges give no rows.
    """
    current = staged(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u != v").distinct(), "edges"
    )
    while True:
        # In a forest of stars no node is both above one and below another.
        inner = current.select("u").join(current.select(F.col("v").alias("u")), "u", "left_semi")
        many = current.groupBy("u").count().filter("count > 1")
        if inner.isEmpty() and many.isEmpty():
            return current.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                current.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        current = staged(_star(_star(current, large=True), large=False), "edges")
