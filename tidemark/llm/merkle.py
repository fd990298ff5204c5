"""Merkle manifest of a data set: one hash for all rows, and a proof for each of them.

The rows of a source, in order of doc_id, are the leaves of a tree; the roots of the sources, in
order of the source's name, are the leaves of a second one. Runs of ``FANOUT`` neighbours have a
parent, whose hash is that of theirs in a row. Conditional aggregates spread the children of a
parent into one column for each slot: all columns in a row give the parent's hash, all but a
child's own give the siblings that prove it. A copy of the data is checked row by row against
the stored manifest, without the original.

Hashes are lowercase hex SHA-256. A null value and an empty one differ. Rows that share source and
doc_id are ordered by their hash. A table without rows has an empty manifest and no root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.warehouse import dense_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 3


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its value, or as ``-`` if null."""

    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(name) for name in fields]), 256)


def _group() -> Column:
    """The source as a key that is never null and sorts null first, then by bytes."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _place(rows: DataFrame) -> DataFrame:
    """``place`` of each row in its ``grp``, from 0, by ``key`` and hash. No task holds a whole group."""
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())
    order = [F.col("grp").asc(), F.col("key").asc_nulls_first(), F.col("hash").asc(), F.col("_tie").asc()]
    numbered = dense_number(tied, order, partitions=_tasks(rows))
    first = numbered.groupBy(F.col("grp").alias("_grp")).agg(F.min("_n").alias("_first"))
    return numbered.join(first, F.col("grp") == F.col("_grp")).withColumn("place", F.col("_n") - F.col("_first")).drop(
        "_tie", "_n", "_grp", "_first"
    )


def _tasks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _slots() -> list[Column]:
    return [F.col(f"c{slot}") for slot in range(FANOUT)]


def _lone() -> Column:
    """A group's only node has no parent: it stands for itself in the levels above."""
    return (F.col("place") == 0) & F.col("c1").isNull()


def _parents(nodes: DataFrame) -> DataFrame:
    slot = F.pmod(F.col("place"), F.lit(FANOUT))
    pivot = [F.max(F.when(slot == k, F.col("hash"))).alias(f"c{k}") for k in range(FANOUT)]
    spread = nodes.groupBy("grp", F.expr(f"place div {FANOUT}").alias("place")).agg(*pivot)
    return spread.withColumn("hash", F.when(_lone(), F.col("c0")).otherwise(F.sha2(F.concat_ws("", *_slots()), 256)))


def _write_tree(leaves: DataFrame, path: str) -> DataFrame | None:
    """Write all levels above ``leaves`` and return the last, which has one node for each group."""
    most = leaves.agg(F.max("place")).first()[0]
    level, reach, nodes = 0, 1, leaves
    while most is not None and (level == 0 or reach <= most):
        _parents(nodes).write.parquet(f"{path}/level={level}")
        nodes = leaves.sparkSession.read.parquet(f"{path}/level={level}")
        level, reach = level + 1, reach * FANOUT
    return nodes if level else None


def write_manifest(docs: DataFrame, path: str, fields: Sequence[str] = FIELDS) -> str | None:
    """Write the manifest of ``docs`` under ``path`` and return its root.

    ``docs`` needs source, doc_id and the ``fields``; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(_group().alias("grp"), F.col("doc_id").alias("key"), leaf_hash(fields).alias("hash"))
    _place(rows).write.parquet(f"{path}/leaves")
    tops = _write_tree(spark.read.parquet(f"{path}/leaves"), f"{path}/rows")
    if tops is None:
        return None
    sources = tops.select(F.lit("").alias("grp"), F.col("grp").alias("key"), "hash")
    _place(sources).write.parquet(f"{path}/sources")
    return _write_tree(spark.read.parquet(f"{path}/sources"), f"{path}/top").first().hash


def _levels(spark: SparkSession, path: str) -> list[DataFrame]:
    """The levels of a stored tree, root first."""
    stored = spark.read.parquet(path)
    count = stored.agg(F.max("level")).first()[0] + 1
    return [stored.filter(F.col("level") == k).drop("level") for k in reversed(range(count))]


def _below(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """``nodes`` with what their parents carry, and with their own siblings before the parents' path."""
    carried = [c for c in parents.columns if c not in ("grp", "place", "hash", *[f"c{k}" for k in range(FANOUT)], "path")]
    above = parents.select(
        F.col("grp").alias("_grp"), F.col("place").alias("_parent"), *[F.col(f"c{k}").alias(f"_c{k}") for k in range(FANOUT)],
        F.col("path").alias("_path"), _lone().alias("_lone"), *carried,
    )
    on = (F.col("grp") == F.col("_grp")) & (F.expr(f"place div {FANOUT}") == F.col("_parent"))
    slot = F.pmod(F.col("place"), F.lit(FANOUT))
    siblings = F.struct(
        F.concat_ws("", *[F.when(slot > k, F.col(f"_c{k}")) for k in range(FANOUT)]).alias("before"),
        F.concat_ws("", *[F.when(slot < k, F.col(f"_c{k}")) for k in range(FANOUT)]).alias("after"),
    )
    path = F.when(F.col("_lone"), F.col("_path")).otherwise(F.concat(F.array(siblings), F.col("_path")))
    joined = nodes.join(above, on).withColumn("path", path)
    return joined.drop("_grp", "_parent", "_path", "_lone", *[f"_c{k}" for k in range(FANOUT)])


def _descend(leaves: DataFrame, levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Carry the paths from ``top``, the first level with its path, down to the leaves."""
    for nodes in [*levels[1:], leaves]:
        top = _below(nodes, top)
    return top


def with_proofs(leaves: DataFrame, path: str) -> DataFrame:
    """Leaves of a stored manifest with subroot, root and ``path``: the siblings on the way to the root.

    Paths are built from the root down, so the many rows join only their own parents.
    """
    spark = leaves.sparkSession
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    top = _levels(spark, f"{path}/top")
    root = top[0].withColumn("root", F.col("hash")).withColumn("path", no_path)
    sources = _descend(spark.read.parquet(f"{path}/sources"), top, root)
    rows = _levels(spark, f"{path}/rows")
    above = sources.select(F.col("key").alias("_key"), F.col("hash").alias("subroot"), "root", "path")
    subroots = rows[0].join(above, F.col("grp") == F.col("_key")).drop("_key")
    return _descend(leaves, rows, subroots)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def proof_hash(path: Column) -> Column:
    """Hash of all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def checked_copy(copy: DataFrame, path: str, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Every row of a stored manifest, and whether ``copy`` still holds it unchanged.

    Returns doc_id, leaf, subroot, root, path, folded_root (from the copy's row and the stored
    siblings; null if the copy lacks the row) and verified. Rows are matched by source and doc_id;
    of copies that share both, the one with the smallest hash counts. Rows that only the copy has
    aren't returned. An empty manifest gives no rows.
    """
    found = copy.groupBy(_group().alias("_grp"), F.col("doc_id").alias("_key")).agg(F.min(leaf_hash(fields)).alias("found"))
    leaves = copy.sparkSession.read.parquet(f"{path}/leaves")
    same = (F.col("grp") == F.col("_grp")) & F.col("key").eqNullSafe(F.col("_key"))
    matched = leaves.join(found, same, "left").drop("_grp", "_key")
    if leaves.isEmpty():
        proven = matched.withColumns({"subroot": F.lit(""), "root": F.lit(""), "path": F.lit(None).cast("array<struct<before:string,after:string>>")})
    else:
        proven = with_proofs(matched, path)
    root = F.when(F.col("found").isNotNull(), folded(F.col("found"), F.col("path")))
    return proven.select(
        F.col("key").alias("doc_id"), F.col("hash").alias("leaf"), "subroot", "root", "path", root.alias("folded_root"),
        F.coalesce(root == F.col("root"), F.lit(False)).alias("verified"),
    )
