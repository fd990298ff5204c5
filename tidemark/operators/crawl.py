"""Crawl bookkeeping: how each URL is fetched and which failures to retry."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark import config
from tidemark.functions.text import route_url


def route_fetch_urls(failures: DataFrame, pages: DataFrame) -> DataFrame:
    """Every distinct known URL with its fetch route."""
    urls = failures.select("url").unionByName(pages.select("url")).filter(F.col("url").isNotNull()).distinct()
    return urls.withColumn("route", route_url(F.col("url")))


def retry_queue(failures: DataFrame, pages: DataFrame, day: _dt.date = config.DEFAULT_DAY) -> DataFrame:
    """URLs that failed the day before ``day`` and were neither fetched nor failed again on ``day``."""
    yesterday = day - _dt.timedelta(days=1)
    cands = failures.filter(F.col("failed_on") == F.lit(yesterday)).select("url").distinct()
    failed_today = failures.filter(F.col("failed_on") == F.lit(day)).select("url")
    fetched_today = pages.filter(F.to_date("fetched_at") == F.lit(day)).select("url")
    left = cands.join(failed_today, "url", "left_anti").join(fetched_today, "url", "left_anti")
    return left.withColumn("route", route_url(F.col("url"))).filter(F.col("route") != "unsupported")


def search_coverage(links: DataFrame, observations: DataFrame, failures: DataFrame) -> DataFrame:
    """Per saved search and day: listings shown, and how many of them were loaded, failed to load or are missing.

    ``links`` are parsed search-result pages. A listing counts as loaded if any batch file of the same
    search holds it, else as failed if fetching it ever did.
    """
    def number(url: Column, kinds: str) -> Column:
        return F.regexp_extract(url, rf"/(?:{kinds})/([0-9]+)", 1).try_cast("long")

    search = F.regexp_extract("url", r"/search/([^/?#]+)", 1)
    shown = links.select(search.alias("search"), F.to_date("fetched_at").alias("day"), F.explode_outer("links").alias("link"))
    shown = shown.filter("search != ''").select("search", "day", number(F.col("link"), "property").alias("mls_no")).distinct()
    loaded = observations.select(
        F.regexp_extract("source_file", r"(?:^|/)data/([^/]+)/", 1).alias("search"), "mls_no", F.lit(True).alias("loaded")
    ).distinct()
    failed = failures.select(number(F.col("url"), "property|cutsheet").alias("mls_no"), F.lit(True).alias("failed")).distinct()
    counts = shown.join(loaded, ["search", "mls_no"], "left").join(failed, "mls_no", "left").groupBy("search", "day").agg(
        F.count("mls_no").alias("shown"),
        F.count("loaded").alias("loaded"),
        F.count_if(F.col("loaded").isNull() & F.col("failed")).alias("failed"),
    )
    return counts.withColumn("missing", F.col("shown") - F.col("loaded") - F.col("failed"))
