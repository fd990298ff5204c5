"""Keys and consolidation of the stored tables: ids, most-frequent values, quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.components import linked_groups
from tidemark.sources.tables import GEOCODE_COLUMNS, UPDATE_COLUMNS

# Columns the property table must have.
REQUIRED_PROPERTY_COLUMNS = [
    "prop_id", "last_update", "address", "loc_bin", "postal", "mls_no", "pid", "url", "type",
    "list_date", "sqft_mla", "sqft_tla", "description",
]
REQUIRED_COLUMNS = {
    "property_records": REQUIRED_PROPERTY_COLUMNS,
    "listing_updates": UPDATE_COLUMNS,
    "geocodes": GEOCODE_COLUMNS,
}

# Columns consolidated per listing from repeated observations.
CONSOLIDATED_COLUMNS = [
    "pid", "type", "style", "sqft_mla", "sqft_tla", "bedrooms", "bathrooms", "building_age",
    "list_date", "assessment", "description",
]


def dense_number(keys: DataFrame, order: Sequence[Column], start: Column | int = 0, partitions: int | None = None) -> DataFrame:
    """Number distinct rows 1, 2, ... in ``order`` (plus ``start``) without a single-task sort.

    Rows are range-partitioned on the order, numbered within each partition, and shifted
    by the row counts of the partitions before it (one small aggregate of one row per
    partition). The result is checkpointed so a lost executor cannot renumber it.
    """
    n = partitions or keys.sparkSession.sparkContext.defaultParallelism
    ranged = keys.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    start_c = start if isinstance(start, Column) else F.lit(start)
    numbered = local.join(F.broadcast(offsets), "_part").withColumn(
        "_n", (F.col("_offset") + F.col("_local") + start_c).cast("long")
    )
    return numbered.drop("_part", "_local", "_offset").checkpoint()


def assign_property_ids(observations: DataFrame, properties: DataFrame) -> DataFrame:
    """Stored or new dense prop_id of each (address, mls_no) key of the observations.

    Matching is NULL-safe on both columns; a key stored several times takes its smallest
    id. New keys are numbered after the stored maximum in (address, mls_no) order, NULLs
    last.
    """
    keys = observations.select("address", "mls_no").distinct()
    stored = (
        properties.filter(F.col("prop_id").isNotNull())
        .groupBy("address", "mls_no")
        .agg(F.min("prop_id").alias("stored_id"))
    )
    matched = keys.join(
        stored,
        keys["address"].eqNullSafe(stored["address"]) & keys["mls_no"].eqNullSafe(stored["mls_no"]),
        "left",
    ).select(keys["address"], keys["mls_no"], "stored_id")
    # The stored maximum is one scalar; it is the only value that reaches the driver.
    max_id = properties.agg(F.max("prop_id")).first()[0] or 0
    new = matched.filter(F.col("stored_id").isNull()).select("address", "mls_no")
    order = [F.col("address").asc_nulls_last(), F.col("mls_no").asc_nulls_last()]
    numbered = dense_number(new, order, start=int(max_id))
    new_ids = numbered.select("address", "mls_no", F.col("_n").alias("prop_id"), F.lit(True).alias("is_new"))
    old_ids = matched.filter(F.col("stored_id").isNotNull()).select(
        "address", "mls_no", F.col("stored_id").alias("prop_id"), F.lit(False).alias("is_new")
    )
    return old_ids.unionByName(new_ids)


def split_listings(properties: DataFrame) -> DataFrame:
    """Groups of prop_ids that share listing numbers, directly or through others: prop_id, merged_id, group_size.

    ``merged_id`` is the smallest prop_id of the group. A number that very many ids share links
    each of them to one id only.
    """
    stored = properties.filter(F.col("prop_id").isNotNull()).select("prop_id", "mls_no").distinct()
    hubs = stored.filter(F.col("mls_no").isNotNull()).groupBy("mls_no").agg(F.min("prop_id").alias("b"))
    groups = linked_groups(stored.join(hubs, "mls_no").select(F.col("prop_id").alias("a"), "b"))
    merged = stored.select("prop_id").distinct().join(groups, F.col("prop_id") == F.col("id"), "left").select(
        "prop_id", F.coalesce("group", "prop_id").alias("merged_id")
    )
    sizes = merged.groupBy("merged_id").agg(F.count(F.lit(1)).alias("group_size"))
    return merged.join(sizes, "merged_id").select("prop_id", "merged_id", "group_size")


# Largest number of observations of one key consolidated by a single aggregation buffer.
MAX_KEY_ROWS = 2_000_000


def consolidate(
    obs: DataFrame, keys: Sequence[str], columns: Sequence[str], max_key_rows: int = MAX_KEY_ROWS
) -> DataFrame:
    """Per key: each column's most frequent non-NULL value (ties to the smallest), the latest
    observation time and the number of observations.

    The built-in ``mode`` keeps a key's distinct values in one buffer; when some key has more
    than ``max_key_rows`` observations (checked by one partial aggregation) each column is
    instead counted per (key, value), which spreads a hot key over the value hash, and the
    winner is picked per key from those counts.
    """
    base = obs.groupBy(*keys).agg(F.max("datetime").alias("last_update"), F.count(F.lit(1)).alias("n_obs"))
    largest = base.agg(F.max("n_obs")).first()[0] or 0
    if largest <= max_key_rows:
        aggs = [F.mode(c, True).alias(c) for c in columns]
        return obs.groupBy(*keys).agg(
            *aggs, F.max("datetime").alias("last_update"), F.count(F.lit(1)).alias("n_obs")
        )
    out = base
    for c in columns:
        counted = obs.filter(F.col(c).isNotNull()).groupBy(*keys, c).agg(F.count(F.lit(1)).alias("_cnt"))
        best = counted.groupBy(*keys).agg(F.min_by(F.col(c), F.struct(-F.col("_cnt"), F.col(c))).alias(c))
        renamed = best.select(*[F.col(k).alias(f"_k_{k}") for k in keys], c)
        on = None
        for k in keys:
            cond = out[k].eqNullSafe(renamed[f"_k_{k}"])
            on = cond if on is None else on & cond
        out = out.join(renamed, on, "left").drop(*[f"_k_{k}" for k in keys])
    return out.select(*keys, *columns, "last_update", "n_obs")


def consolidate_properties(legacy: DataFrame) -> DataFrame:
    """One property row per (address, mls_no) of the legacy history, of most frequent values."""
    return consolidate(legacy, ["address", "mls_no"], CONSOLIDATED_COLUMNS).select(
        "address", "mls_no", *CONSOLIDATED_COLUMNS, "last_update", "n_obs"
    )


def check_stored_tables(tables: dict[str, DataFrame], keys: dict[str, str], stored: dict[str, list[str]]) -> DataFrame:
    """NULL keys, repeated keys, row count and missing required columns of each table.

    ``stored`` lists the columns in each table's files, which a scan with a declared schema hides.
    """
    parts = []
    for name, df in tables.items():
        key = keys[name]
        stats = df.groupBy().agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.count_distinct(key).alias("_distinct"),
        )
        missing = len([c for c in REQUIRED_COLUMNS[name] if c not in stored[name]])
        checks = stats.select(
            F.explode(F.array(
                F.struct(F.lit("null_keys").alias("check_name"), F.col("null_keys").alias("value")),
                F.struct(
                    F.lit("duplicate_keys").alias("check_name"),
                    (F.col("row_count") - F.col("_distinct") - F.col("null_keys")).alias("value"),
                ),
                F.struct(F.lit("row_count").alias("check_name"), F.col("row_count").alias("value")),
                F.struct(F.lit("missing_columns").alias("check_name"), F.lit(missing).cast("long").alias("value")),
            )).alias("c")
        ).select(F.lit(name).alias("table_name"), "c.check_name", "c.value")
        parts.append(checks)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    passed = F.when(F.col("check_name") == "row_count", F.col("value") > 0).otherwise(F.col("value") == 0)
    return out.withColumn("passed", passed)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Stack parsed batches by column name; a column missing from a batch is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
