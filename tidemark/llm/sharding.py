"""Shards of near-equal size through a fixed set of virtual slots.

A record's slot is a hash of its id and never changes. A small table maps each slot to a shard.
Rebalancing edits that table and stores it as a new version; the records themselves are only
read for their sizes, and just the slots that moved have to be copied.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import shared_folder

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int, bytes long"


def virtual_slot(doc_id: Column, slots: int = SLOTS) -> Column:
    """The slot of a record; records without an id share one."""
    return F.pmod(F.xxhash64(doc_id), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(slot, bytes) of records (doc_id, size): at most ``slots`` rows."""
    return records.groupBy(virtual_slot(F.col("doc_id"), slots).alias("slot")).agg(F.sum("size").alias("bytes"))


def rebalanced(current: dict[int, int], sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A slot map whose shards are near equal in bytes, with few slots moved from ``current``.

    Slots without a shard, and the largest that overfull shards can spare, go to the emptiest
    shard, largest first. Ties fall to the lower number, so equal input gives an equal map.
    """
    aim = sum(sizes.values()) / shards
    load, out, loose = [0] * shards, {}, []
    for slot in sorted(sizes, key=lambda s: (-sizes[s], s)):
        shard = current.get(slot, shards)
        if shard < shards and load[shard] + sizes[slot] <= aim:
            out[slot] = shard
            load[shard] += sizes[slot]
        else:
            loose.append(slot)
    heap = [(n, shard) for shard, n in enumerate(load)]
    heapq.heapify(heap)
    for slot in loose:
        n, shard = heap[0]
        out[slot] = shard
        heapq.heapreplace(heap, (n + sizes[slot], shard))
    return out


def latest_map(spark: SparkSession, path: str) -> tuple[int, dict[int, int]]:
    """The newest version of a stored map and its slots."""
    rows = spark.read.schema(MAP_SCHEMA).parquet(path)
    version = rows.agg(F.max("version")).first()[0]
    return version, {r.slot: r.shard for r in rows.filter(F.col("version") == version).collect()}


def store_map(records: DataFrame, path: str, shards: int, current: tuple[int, dict[int, int]] = (0, {}), slots: int = SLOTS) -> int:
    """Rebalance the map for these records and append it to ``path`` as the next version, which is returned."""
    sizes = dict.fromkeys(range(slots), 0) | {r.slot: r.bytes for r in slot_sizes(records, slots).collect()}
    version = current[0] + 1
    rows = [(version, slot, shard, sizes[slot]) for slot, shard in rebalanced(current[1], sizes, shards).items()]
    records.sparkSession.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return version


def assigned(records: DataFrame, path: str, version: int, slots: int = SLOTS) -> DataFrame:
    """The records with their virtual_slot, shard, and gapless place in the shard (from 0).

    Places are counted within each slot and shifted by the slots before it, so no task sorts a shard.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    rows = records.withColumn("virtual_slot", virtual_slot(F.col("doc_id"), slots))
    stored = records.sparkSession.read.schema(MAP_SCHEMA).parquet(path).filter(F.col("version") == version)
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("n"))
    shards = stored.select(F.col("slot").alias("virtual_slot"), "shard").join(F.broadcast(counts), "virtual_slot")
    shifts = shards.withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("place", place).join(F.broadcast(shifts), "virtual_slot").withColumn(
        "place", F.col("place") + F.col("shift")
    ).drop("shift")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, size (bytes of the text and one for its end) and text_crc32; a null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal ``documents`` into eight shards of near-equal bytes."""
    records, path = measured(spark.read.parquet(f"{sf_dir}/documents.parquet")), shared_folder(spark, "slot-map")
    version = store_map(records, path, shards=8)
    return assigned(records, path, version).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
