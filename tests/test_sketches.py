"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidemark.functions.time import week_start
from tidemark.plans import report
from tidemark.sources.tables import Tables


def test_weekly_distinct_listings_within_five_percent(spark, sf001):
    got = {r.week: r.approx_listings for r in report.approx_weekly_distinct_listings(spark, sf001).collect()}
    ups = Tables(spark, sf001).listing_updates
    exact = {
        r.week: r.n
        for r in ups.groupBy(week_start(F.col("datetime")).alias("week")).agg(F.count_distinct("prop_id").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for week, n in exact.items():
        if n < 100:
            assert got[week] == n
        else:
            assert abs(got[week] - n) <= 0.05 * n


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol


def test_rate_quartiles_are_data_values_near_the_rank(spark, sf001):
    events = report.load_events(spark, sf001)
    sold = events.filter((F.col("status") == "Sold") & F.col("price").isNotNull() & (F.col("sqft_mla") > 0))
    rates: dict = {}
    for r in sold.select("loc_bin", (F.col("price") / F.col("sqft_mla")).alias("rate")).collect():
        rates.setdefault(r.loc_bin, []).append(r.rate)
    for row in report.approx_rate_quantiles(spark, sf001).collect():
        assert row.n == len(rates[row.loc_bin])
        for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(rates[row.loc_bin], v, q)


def test_days_on_market_quantiles(spark, sf001):
    events = report.load_events(spark, sf001)
    sold = events.filter((F.col("status") == "Sold") & F.col("days_on_market").isNotNull())
    days: dict = {}
    for r in sold.select("loc_bin", "type", "days_on_market").collect():
        days.setdefault((r.loc_bin, r.type), []).append(r.days_on_market)
    for row in report.approx_days_on_market_quantiles(spark, sf001).collect():
        vals = days[(row.loc_bin, row.type)]
        assert row.n == len(vals)
        assert _rank_ok(vals, row.p50, 0.5) and _rank_ok(vals, row.p90, 0.9)
