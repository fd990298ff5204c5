"""Scheduled composite jobs: the market report, the valuation run and the twice-daily refresh."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import config
from tidemark.operators import crawl as C
from tidemark.operators import history as H
from tidemark.operators import market as M
from tidemark.operators import smoothing as SM
from tidemark.operators import valuation as V
from tidemark.plans import warehouse as WH
from tidemark.plans.report import REPORT_EVENT_COLUMNS
from tidemark.session import prepare, stored
from tidemark.sources.tables import Tables

RANKINGS = ["latest_in_area", "most_overpriced", "most_underpriced"]


def value_active_listings(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF, n: int = 15
) -> DataFrame:
    """The whole valuation: cohort, rates, regression, scores, and the three ranked tables.

    Returns the ranked rows of all three tables, tagged with the table name and rank.
    """
    prepare(spark)
    t = Tables(spark, data_dir)
    hist = H.history(t.listing_updates, t.property_records, t.geocodes)
    cohort = stored(V.valuation_cohort(hist))
    scored = V.value_scores(V.predict_sale_price(cohort))
    tables = {
        "latest_in_area": V.latest_in_area(scored, n),
        "most_overpriced": V.most_overpriced(scored, as_of, n),
        "most_underpriced": V.most_underpriced(scored, as_of, n),
    }
    parts = [df.withColumn("ranking", F.lit(name)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_market_report(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Build every table of the report for one as-of time from one materialised history.

    With ``out_dir`` each table is written there (overwriting the previous report);
    the result lists the tables and their row counts.
    """
    prepare(spark)
    t = Tables(spark, data_dir)
    hist = stored(H.history(t.listing_updates, t.property_records, t.geocodes))
    events = stored(H.listing_events(t.listing_updates, t.property_records, REPORT_EVENT_COLUMNS))
    changes = M.price_changes(events)
    cohort = stored(V.valuation_cohort(hist))
    scored = V.value_scores(V.predict_sale_price(cohort))
    tables = {
        "market_summary": M.market_summary(t.listing_updates, t.property_records, events, as_of),
        "daily_status_volume": M.daily_status_volume(events),
        "rolling_status_volume": M.rolling_status_volume(M.daily_status_volume(events)),
        "weekly_status_volume": M.weekly_status_volume(events),
        "weekly_net_inventory": M.weekly_net_inventory(events, as_of),
        "time_on_market_boxes": M.time_on_market_boxes(events),
        "price_area_fit": M.price_area_fit(events),
        "recent_price_change": M.recent_price_change(changes, as_of),
        "assessment_vs_sale": M.assessment_vs_sale(events),
        "recent_sale_histories": M.recent_sale_histories(M.sold_with_history(events), events),
        "price_surface": SM.price_surface(hist),
        "latest_in_area": V.latest_in_area(scored),
        "most_overpriced": V.most_overpriced(scored, as_of),
        "most_underpriced": V.most_underpriced(scored, as_of),
        "listing_table": V.listing_table(scored),
    }
    rows = []
    for name, df in tables.items():
        if out_dir:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
            rows.append((name, spark.read.parquet(f"{out_dir}/{name}").count()))
        else:
            rows.append((name, df.count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def twice_daily_refresh(
    spark: SparkSession,
    warehouse: str,
    lines: DataFrame,
    pages: DataFrame,
    failures: DataFrame,
    postal_codes: DataFrame,
    gazetteer: DataFrame,
    day: _dt.date = config.DEFAULT_DAY,
    as_of: _dt.datetime = config.DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """One scheduled run: the retry queue, the batch load, incremental geocoding, then the report.

    Returns one row per step with the number of rows it produced.
    """
    prepare(spark)
    queue = C.retry_queue(failures, pages, day).checkpoint()
    appended, counts = WH.ingest_lines(spark, warehouse, lines, postal_codes, gazetteer)
    geo = WH.geocode_new_addresses(spark, warehouse, gazetteer)
    report = publish_market_report(spark, warehouse, as_of, out_dir)
    steps = [
        ("retry_queue", queue.count()),
        ("properties_appended", counts["property_records"]),
        ("updates_appended", counts["listing_updates"]),
        ("geocodes_appended", counts["geocodes"] + geo.count()),
        ("report_tables", report.count()),
    ]
    return spark.createDataFrame(steps, "step string, row_count bigint")
