"""Streaming jobs: results after a stop and restart equal the batch results over all rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.plans import report
from tidemark.sources.tables import Tables
from tidemark.streaming import jobs as SJ


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_flow_survives_a_restart_and_any_arrival_order(spark, sf0001):
    t = Tables(spark, sf0001)
    inbox = tempfile.mkdtemp(prefix="updates-")
    result = tempfile.mkdtemp(prefix="daily-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    ups = t.listing_updates.withColumn("_half", F.xxhash64("update_id", "datetime") % 2 == 0)
    # The later half arrives first, so some rows are older than rows already loaded.
    ups.filter("_half").drop("_half").repartition(3).write.mode("append").parquet(inbox)
    SJ.stream_daily_flow(spark, inbox, t.property_records, t.geocodes, result, ckpt)
    ups.filter("NOT _half").drop("_half").repartition(3).write.mode("append").parquet(inbox)
    got = SJ.stream_daily_flow(spark, inbox, t.property_records, t.geocodes, result, ckpt)
    assert _rows(got) == _rows(report.daily_status_volume(spark, sf0001))


def test_latest_status_survives_a_restart(spark, sf0001):
    t = Tables(spark, sf0001)
    inbox = tempfile.mkdtemp(prefix="updates-")
    state = tempfile.mkdtemp(prefix="latest-")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    ups = t.listing_updates.withColumn("_half", F.xxhash64("update_id") % 2 == 0)
    ups.filter("_half").drop("_half").write.mode("append").parquet(inbox)
    SJ.stream_latest_status(spark, inbox, state, ckpt)
    ups.filter("NOT _half").drop("_half").write.mode("append").parquet(inbox)
    got = SJ.stream_latest_status(spark, inbox, state, ckpt)
    rows = t.listing_updates.filter(F.col("prop_id").isNotNull())
    want = rows.groupBy("prop_id").agg(
        F.max_by(F.struct("update_id", "datetime", "status", "price"), F.struct("datetime", "update_id")).alias("r"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("prop_id", "r.update_id", "r.datetime", "r.status", "r.price", "n_rows")
    assert _rows(got) == _rows(want)


def test_a_state_stays_readable_when_its_replacement_stops_half_way(spark):
    folder, schema = tempfile.mkdtemp(prefix="state-"), "id long"
    for batch in range(5):
        earlier = SJ.read_current_state(spark, folder, schema, before=batch)
        SJ._replace_table(spark, earlier.unionByName(spark.range(batch, batch + 1)), folder, batch)
    # The last micro-batch again, from the state before it.
    earlier = SJ.read_current_state(spark, folder, schema, before=4)
    SJ._replace_table(spark, earlier.unionByName(spark.range(4, 5)), folder, 4)
    assert _rows(SJ.read_current_state(spark, folder, schema)) == [(n,) for n in range(5)]
    # A pointer whose writing stopped has no success marker and doesn't count.
    os.makedirs(f"{folder}/_current/v={5:012d}")
    assert _rows(SJ.read_current_state(spark, folder, schema)) == [(n,) for n in range(5)]
    assert len([x for x in os.listdir(folder) if x.startswith("slot=")]) == 3


def test_daily_flow_keeps_the_day_each_listing_event_is_counted_on(spark, sf0001):
    t = Tables(spark, sf0001)
    inbox, result, ckpt = (tempfile.mkdtemp(prefix=p) for p in ("updates-", "daily-", "ckpt-"))
    t.listing_updates.repartition(2).write.mode("append").parquet(inbox)
    got = SJ.stream_daily_flow(spark, inbox, t.property_records, t.geocodes, result, ckpt, files_per_batch=1)
    counted = SJ.read_current_state(spark, f"{result}/counted", SJ.FIRST_SCHEMA)
    assert counted.count() == counted.select("prop_id", "status", "price").distinct().count() > 0
    assert _rows(got.select("day", "status", "n")) == _rows(counted.groupBy("day", "status").count())
