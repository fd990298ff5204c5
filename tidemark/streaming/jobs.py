"""Structured Streaming jobs: incremental batch loading and continuously updated report tables.

All three run with ``trigger(availableNow=True)`` by default (process what has arrived,
then stop), which suits a twice-daily schedule; the same code runs continuously with a
processing-time trigger. Progress lives in the checkpoint folder, so a restarted job
resumes where it stopped. None uses a watermark: a late row is applied however old it is,
because the results are defined over all history.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import config
from tidemark.functions.time import flow_of
from tidemark.operators.history import best_geocodes, latest_properties, report_cohort
from tidemark.plans import warehouse as WH
from tidemark.session import prepare
from tidemark.sources.tables import SCHEMAS, UPDATE_COLUMNS


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """Numbers of the completely written versions of a table, in ascending order."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_table_version(
    spark: SparkSession, folder: str, schema: T.StructType | str, before: int | None = None
) -> DataFrame:
    """The newest complete version of a table written by these jobs (empty when there is none).

    ``before`` leaves out the versions from that number on: a replayed micro-batch starts from
    what the one before it left.
    """
    versions = [v for v in _versions(spark, folder) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/v={versions[-1]:012d}")


def _slot(spark: SparkSession, folder: str, version: int) -> str:
    return spark.read.schema("slot string").json(f"{folder}/_current/v={version:012d}").first()["slot"]


def _replace_table(spark: SparkSession, df: DataFrame, folder: str, batch_id: int) -> None:
    """Write the next state of a table into a free slot, then add a numbered pointer to it.

    Storage stays at three copies. The slots of the two newest pointers are never written, so a
    stop at any moment, also while a micro-batch is replayed, leaves a whole state to read.
    """
    used = [_slot(spark, folder, v) for v in _versions(spark, f"{folder}/_current")[-2:]]
    slot = next(s for s in ("slot=a", "slot=b", "slot=c") if s not in used)
    df.write.mode("overwrite").parquet(f"{folder}/{slot}")
    pointer = spark.createDataFrame([(slot,)], "slot string").coalesce(1)
    pointer.write.mode("overwrite").json(f"{folder}/_current/v={batch_id:012d}")


def read_current_state(
    spark: SparkSession, folder: str, schema: T.StructType | str, before: int | None = None
) -> DataFrame:
    """The state the newest pointer names, of those ``before`` a micro-batch if given (empty without one)."""
    versions = [v for v in _versions(spark, f"{folder}/_current") if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{_slot(spark, folder, versions[-1])}")


def _batch_lines(files: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), r"\r?\n", -1)
    parts = F.when(F.get(parts, F.size(parts) - 1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(
        "source_file", F.posexplode(parts).alias("pos", "value")
    ).select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def ingest_stream(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    checkpoint: str,
    postal_codes: DataFrame,
    gazetteer: DataFrame,
    glob: str = "listings_*.csv",
    files_per_batch: int = 50,
    trigger: dict | None = None,
):
    """Load every new batch file of ``inbox`` once, surviving restarts (see ``ingest_line_stream``).

    Returns the started query (already finished for the default trigger).
    """
    prepare(spark)
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(inbox)
        # File names are kept relative to the inbox, as the scraper wrote them.
        .select(
            F.regexp_replace(
                F.col("_metadata.file_path"), "^.*?" + re.escape(inbox.rstrip("/")) + "/", ""
            ).alias("source_file"),
            "value",
        )
    )
    return ingest_line_stream(spark, _batch_lines(files), warehouse, checkpoint, postal_codes, gazetteer, trigger)


def ingest_line_stream(
    spark: SparkSession,
    lines: DataFrame,
    warehouse: str,
    checkpoint: str,
    postal_codes: DataFrame,
    gazetteer: DataFrame,
    trigger: dict | None = None,
):
    """Load a stream of batch lines (source_file, line_no, value), surviving restarts.

    Micro-batches only parse their lines and keep the observations under ``checkpoint``. When all
    input has been read, ``load_arrivals`` adds them to the warehouse in one load, so ids don't
    depend on how files fell into micro-batches. A trigger that never ends loads after each of them.
    Returns the started query (already finished for the default trigger).
    """
    prepare(spark)
    endless = trigger is not None and not trigger.keys() & {"availableNow", "once"}

    def keep(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        WH.parse_lines(lines, postal_codes).write.mode("overwrite").parquet(f"{checkpoint}/{ARRIVALS}/records/v={batch_id:012d}")
        lines.select("source_file").distinct().write.mode("overwrite").parquet(f"{checkpoint}/{ARRIVALS}/files/v={batch_id:012d}")
        lines.unpersist()
        if endless:
            load_arrivals(batch.sparkSession, warehouse, checkpoint, gazetteer)

    q = (
        lines.writeStream.foreachBatch(keep)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    q.awaitTermination()
    load_arrivals(spark, warehouse, checkpoint, gazetteer)
    return q


ARRIVALS, LOADS = "arrivals", "loads"


def load_arrivals(spark: SparkSession, warehouse: str, checkpoint: str, gazetteer: DataFrame) -> None:
    """Add the observations kept since the last load to the warehouse.

    It can stop anywhere and be repeated: the rows to append are kept before the first of them is,
    and the append skips keys already stored. A load that stopped is finished first.
    """
    names = ["property_records", "listing_updates", "geocodes", WH.LOADED_FILES]
    kept = f"{checkpoint}/{LOADS}"
    while True:
        planned, applied = (max(_versions(spark, f"{kept}/{step}"), default=-1) for step in ("planned", "applied"))
        if planned == applied:
            fresh = [v for v in _versions(spark, f"{checkpoint}/{ARRIVALS}/files") if v > applied]
            if not fresh:
                return
            planned = fresh[-1]
            records, files = (
                spark.read.parquet(*[f"{checkpoint}/{ARRIVALS}/{part}/v={v:012d}" for v in fresh]) for part in ("records", "files")
            )
            for name, rows in WH.plan_records(spark, warehouse, records, files, gazetteer).items():
                rows.write.mode("overwrite").parquet(f"{kept}/{name}/v={planned:012d}")
            _mark(spark, f"{kept}/planned", planned)
        WH.apply_delta(spark, warehouse, {n: spark.read.parquet(f"{kept}/{n}/v={planned:012d}") for n in names})
        _mark(spark, f"{kept}/applied", planned)


def _mark(spark: SparkSession, folder: str, version: int) -> None:
    spark.createDataFrame([(version,)], "version long").coalesce(1).write.mode("overwrite").json(f"{folder}/v={version:012d}")


def streamed_updates(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Update rows appended by all loads of the stream with this checkpoint so far."""
    path = f"{checkpoint}/{LOADS}/listing_updates/*"
    return spark.read.schema(SCHEMAS["listing_updates"]).parquet(path).select(*UPDATE_COLUMNS).distinct()


def stream_latest_status(
    spark: SparkSession,
    updates_inbox: str,
    state_table: str,
    checkpoint: str,
    files_per_batch: int = 10,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep a current-state table: each listing's latest (datetime, update_id) row and row count.

    A streaming aggregation keyed by prop_id holds, per listing, the greatest row seen and
    the count; each micro-batch upserts the listings it changed into the state table.
    """
    prepare(spark)
    stream = (
        spark.readStream.schema(SCHEMAS["listing_updates"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(updates_inbox)
    )
    latest = (
        stream.filter(F.col("prop_id").isNotNull())
        .groupBy("prop_id")
        .agg(
            F.max_by(F.struct("update_id", "datetime", "status", "price"), F.struct("datetime", "update_id")).alias("r"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select("prop_id", "r.update_id", "r.datetime", "r.status", "r.price", "n_rows")
    )
    schema = "prop_id bigint, update_id bigint, datetime timestamp, status string, price bigint, n_rows bigint"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        current = read_current_state(s, state_table, schema, before=batch_id)
        changed = batch.select("prop_id", "update_id", "datetime", "status", "price", "n_rows")
        merged = current.join(changed.select("prop_id"), "prop_id", "left_anti").unionByName(changed)
        _replace_table(s, merged, state_table, batch_id)

    q = (
        latest.writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    q.awaitTermination()
    return read_current_state(spark, state_table, schema)


FIRST_SCHEMA = "prop_id bigint, status string, price bigint, day date"
DAILY_SCHEMA = "day date, status string, n bigint"


def stream_daily_flow(
    spark: SparkSession,
    updates_inbox: str,
    properties: DataFrame,
    geocodes: DataFrame,
    result_table: str,
    checkpoint: str,
    files_per_batch: int = 10,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep the daily inventory-flow table current while update events stream in.

    Events are joined to the static property and geocode tables; a streaming aggregation keyed
    by (prop_id, status, price) keeps each key's first observation. A table beside the result
    holds the day on which each key is counted. Each micro-batch compares it with the keys it
    changed, turns the moves between days into +1/-1 adjustments and writes the next
    version of the daily table from the previous one. A replayed batch rebuilds its version from the version before
    it, so nothing is counted twice. Late rows of any age move counts between days.
    """
    prepare(spark)
    props = latest_properties(properties).select("prop_id", "address", "loc_bin", "type", "mls_no")
    geo = best_geocodes(geocodes).select("address")
    stream = (
        spark.readStream.schema(SCHEMAS["listing_updates"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(updates_inbox)
    )
    hist = stream.join(props, "prop_id", "left").join(geo, "address", "left")
    flows = report_cohort(hist).filter(flow_of(F.col("status")).isNotNull())
    keys = ["prop_id", "status", "price"]
    # The earliest row by (datetime, update_id) is dated by its datetime alone.
    firsts = flows.groupBy(*keys).agg(F.min("datetime").alias("datetime")).select(*keys, F.to_date("datetime").alias("day"))
    daily_dir, counted_dir = f"{result_table}/daily", f"{result_table}/counted"

    def apply_moves(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        base = read_table_version(s, daily_dir, DAILY_SCHEMA, before=batch_id)
        counted = read_current_state(s, counted_dir, FIRST_SCHEMA, before=batch_id).withColumnRenamed("day", "old_day")
        days = counted.unionByName(batch.withColumnRenamed("day", "new_day"), allowMissingColumns=True)
        days = days.groupBy(*keys).agg(F.max("old_day").alias("old_day"), F.max("new_day").alias("new_day")).persist()
        _replace_table(s, days.select(*keys, F.coalesce("new_day", "old_day").alias("day")), counted_dir, batch_id)
        moved = days.filter(F.col("new_day").isNotNull() & ~F.col("new_day").eqNullSafe(F.col("old_day")))
        adjust = moved.select(
            "status",
            F.explode(F.array(
                F.struct(F.col("new_day").alias("day"), F.lit(1).alias("d")),
                F.struct(F.col("old_day").alias("day"), F.lit(-1).alias("d")),
            )).alias("m"),
        ).filter(F.col("m.day").isNotNull()).select(F.col("m.day").alias("day"), "status", F.col("m.d").alias("n"))
        nxt = (
            base.unionByName(adjust.select("day", "status", F.col("n").cast("long")))
            .groupBy("day", "status").agg(F.sum("n").alias("n"))
            .filter(F.col("n") != 0)
        )
        nxt.write.mode("overwrite").parquet(f"{daily_dir}/v={batch_id:012d}")
        days.unpersist()

    q = (
        firsts.writeStream.outputMode("update").foreachBatch(apply_moves)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    q.awaitTermination()
    return read_daily_flow(spark, result_table)


def read_daily_flow(spark: SparkSession, result_table: str) -> DataFrame:
    """The latest version of a daily-flow table, with exits signed negative."""
    daily = read_table_version(spark, f"{result_table}/daily", DAILY_SCHEMA)
    signed = F.when(F.col("status").isin(*config.ENTRY_STATUSES), F.col("n")).otherwise(-F.col("n"))
    return daily.select("day", "status", "n", signed.alias("signed_n"))
