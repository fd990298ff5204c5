"""Extraction and loading jobs: raw lines, pages and lookups of a data folder.

Each job takes the Spark session and the folder holding the tables; jobs that write take
the folders they write to as arguments.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import config
from tidemark.operators import crawl as C
from tidemark.operators import geo as G
from tidemark.operators import parsing as P
from tidemark.operators import warehouse as W
from tidemark.session import prepare
from tidemark.sources import pages as PG
from tidemark.sources.batches import write_raw_batch
from tidemark.sources.tables import TABLE_KEYS, Tables, stored_columns


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(prepare(spark), data_dir)


def repair_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records of the scraper's batch files as field arrays, after delimiter repair."""
    return P.repair_split_lines(_t(spark, data_dir).scrape_lines)


def batch_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch file: lines, valid records, rejects and distinct records."""
    return P.batch_file_quality(_t(spark, data_dir).scrape_lines)


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation records (address, postal code, status, price, listing numbers, dates, area) of valid lines."""
    return P.parse_observations(_t(spark, data_dir).scrape_lines)


def assign_property_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored or newly assigned dense prop_id of each (address, mls_no) seen in the batch lines."""
    t = _t(spark, data_dir)
    return W.assign_property_ids(P.parse_observations(t.scrape_lines), t.property_records)


def consolidate_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """One property row per legacy listing, each column its most frequent value."""
    return W.consolidate_properties(_t(spark, data_dir).legacy_history)


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality report: NULL keys, repeated keys, row counts and missing required columns."""
    t = _t(spark, data_dir)
    tables = {n: getattr(t, n) for n in ("property_records", "listing_updates", "geocodes")}
    stored = {n: stored_columns(spark, data_dir, n) for n in tables}
    return W.check_stored_tables(tables, TABLE_KEYS, stored)


def build_postal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-province postal codes, spaced, with province abbreviation and coordinates."""
    return G.build_postal_lookup(_t(spark, data_dir).postal_codes)


def classify_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location bin and peninsula neighbourhood of each stored property from its postal code."""
    t = _t(spark, data_dir)
    return G.classify_locations(t.property_records, t.postal_codes)


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored addresses never looked up, with the query text for the gazetteer."""
    t = _t(spark, data_dir)
    return G.geocode_backlog(t.property_records, t.geocodes)


def resolve_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gazetteer's chosen answer for every stored address, failures as NULL results."""
    t = _t(spark, data_dir)
    return G.resolve_geocodes(t.property_records, t.gazetteer)


def route_fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known URL with how it is fetched: printable sheet, detail page or unsupported."""
    t = _t(spark, data_dir)
    return C.route_fetch_urls(t.fetch_failures, t.listing_pages)


def retry_failed_fetches(
    spark: SparkSession, data_dir: str, day: _dt.date = config.DEFAULT_DAY, processed_dir: str | None = None
) -> DataFrame:
    """The day's retry queue. With ``processed_dir``, the failure list of the day before is
    recorded there as processed (one folder per day, rewritten when the job is re-run)."""
    t = _t(spark, data_dir)
    queue = C.retry_queue(t.fetch_failures, t.listing_pages, day)
    if processed_dir:
        yesterday = day - _dt.timedelta(days=1)
        done = t.fetch_failures.filter(F.col("failed_on") == F.lit(yesterday)).select("url", "failed_on").distinct()
        done.write.mode("overwrite").parquet(f"{processed_dir}/failed_on={yesterday.isoformat()}")
    return queue


def quarantine_pages(spark: SparkSession, data_dir: str, failure_log: str | None = None) -> DataFrame:
    """Rejected stored pages; with ``failure_log``, their URLs are appended to that log."""
    out = PG.quarantine_pages(_t(spark, data_dir).listing_pages)
    if failure_log:
        out.select("url", F.to_date("fetched_at").alias("failed_on"), "reason").write.mode("append").parquet(failure_log)
    return out


def extract_listing_pages(
    spark: SparkSession,
    data_dir: str,
    batch_dir: str | None = None,
    failure_log: str | None = None,
    run: str | None = None,
) -> DataFrame:
    """Raw records of the accepted stored pages.

    With ``batch_dir`` they are written there as the raw batch files of ``run``; with
    ``failure_log`` the rejected pages' URLs are appended to the failure log.
    """
    sheets = PG.parsed_sheets(_t(spark, data_dir).listing_pages)
    if batch_dir or failure_log:
        # Both outputs come from one parse of the pages.
        sheets = sheets.checkpoint()
    records = PG.sheet_records(sheets)
    if batch_dir:
        write_raw_batch(records, batch_dir, run or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M"))
    if failure_log:
        rejected = PG.rejected_sheets(sheets)
        rejected.select("url", F.to_date("fetched_at").alias("failed_on"), "reason").write.mode("append").parquet(failure_log)
    return records


def crawl_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing links, their count and the next-page flag of each stored search-result page."""
    return PG.crawl_index_pages(_t(spark, data_dir).index_pages)


def locate_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """A map location of every stored address, from its geocode or else its postal code."""
    t = _t(spark, data_dir)
    return G.locate_properties(t.property_records, t.geocodes, t.postal_codes)


def scrape_coverage_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved search and day: listings shown, loaded, failed and missing."""
    t = _t(spark, data_dir)
    return C.search_coverage(PG.crawl_index_pages(t.index_pages), P.parse_observations(t.scrape_lines), t.fetch_failures)
