"""Rows on disk: each value is moved once, and stored steps are read by column."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tidemark.operators import valuation as V
from tidemark.operators.dedup import keep_first
from tidemark.operators.history import history
from tidemark.operators.valuation import value_scores
from tidemark.plans import display, valuation
from tidemark.session import stored
from tidemark.sources.tables import SCHEMAS, Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_rows_are_joined_on_their_key_without_another_shuffle(spark):
    rows = spark.range(100).select((F.col("id") % 7).alias("k"), "id", F.col("id").cast("string").alias("name"))
    first, last = keep_first(rows, ["k"], ["id"]), keep_first(rows, ["k"], ["id"], descending=True)
    both = first.join(last.withColumnRenamed("id", "last").drop("name").hint("merge"), "k")
    assert _plan(both).count("Exchange hashpartitioning") == 2
    assert sorted((r.k, r.id, r.name, r["last"]) for r in both.collect()) == [(k, k, str(k), 98 + k if k < 2 else 91 + k) for k in range(7)]


def test_the_update_log_is_moved_without_property_columns(spark, sf0001):
    t = Tables(spark, sf0001)
    joined = history(t.listing_updates, t.property_records, t.geocodes)
    top = joined._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Join LeftOuter, (prop_id" in line for line in top[:3]) == 1


def test_scores_are_read_by_column(spark):
    rows = spark.createDataFrame([(1, 100, 90.0), (2, 100, 100.0), (3, 100, 110.0)], "pid long, price long, pred double")
    scored = value_scores(rows)
    assert "ReadSchema: struct<pid:bigint>" in _plan(scored.select("pid"))
    assert [round(r.xsv_z, 4) for r in scored.orderBy("pid").collect()] == [-0.6745, 0.0, 0.6745]


def test_a_stored_step_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {f for f in disk.getAllFiles().mkString("\n").splitlines() if "/shuffle_" in f}

    before = shuffles()
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.time() + 10
    while shuffles() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert sorted(r["count"] for r in rows.collect()) == [142] + [143] * 6


def test_the_log_is_joined_to_the_chosen_properties_only(spark):
    def table(name, **known):
        return spark.range(2).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])

    number = F.col("id")
    updates = table("listing_updates", update_id=number, prop_id=number)
    homes = table(
        "property_records", prop_id=number, address=F.concat(number, F.lit(" Elm St")), loc_bin=F.lit("Dartmouth"),
        type=F.when(number == 0, "Condominium").otherwise("Vacant Land"), sqft_mla=F.lit(900),
    )
    places = table("geocodes", address=F.concat(number, F.lit(" Elm St")), lat=number + 44.5)
    found = history(updates, homes, places, only=V.known_homes).orderBy("update_id").collect()
    assert [(r.update_id, r.address, r.lat) for r in found] == [(0, "0 Elm St", 44.5), (1, None, None)]


@pytest.mark.parametrize("table, shown", [
    (valuation.latest_in_area, {"address", "peninsula", "list_date"}),
    (valuation.listing_table, {"address", "unit", "city", "peninsula", "list_date"}),
    (display.listing_table_display, {"address", "unit", "city", "peninsula", "list_date"}),
    (valuation.most_overpriced, {"address", "list_date"}),
    (valuation.most_underpriced, {"address", "list_date"}),
    (valuation.search_street, {"address"}),
])
def test_ranked_tables_carry_only_the_display_columns_they_read(spark, monkeypatch, table, shown):
    known = {"prop_id": 1, "update_id": 1, "address": "1 Elm St, Halifax", "loc_bin": "Halifax", "type": "Condominium", "price": 1, "sqft_mla": 1}
    tables = [
        spark.range(1).select(*[F.lit(known.get(f.name)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
        for name in ("listing_updates", "property_records", "geocodes")
    ]
    monkeypatch.setattr(valuation, "load_history", lambda spark, folder, **chosen: history(*tables, **chosen))
    carried = []
    monkeypatch.setattr(V, "predict_sale_price", lambda cohort, k=None: carried.extend(cohort.columns) or cohort.withColumn("pred", F.lit(1.0)))
    monkeypatch.setattr(V, "value_scores", lambda predicted: predicted.withColumn("xsv_z", F.lit(0.0)))
    table(spark, "")
    assert {"mls_no", "address", "unit", "city", "peninsula", "list_date"} & set(carried) == shown
