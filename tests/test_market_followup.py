"""Price index, scores of the hedonic model, linked tables and scrape coverage, against direct calculations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators.crawl import search_coverage
from tidemark.operators.price_index import sale_price_index
from tidemark.operators.valuation import linked_listing_tables
from tidemark.plans import valuation


@pytest.fixture(scope="module")
def cohort(spark, sf001):
    return valuation.cohort(spark, sf001, materialise=True)


def direct_index(rows: pd.DataFrame) -> pd.Series:
    rows = rows[(rows.status == "Sold") & (rows.price >= 100000) & (rows.sqft > 0)].copy()
    rows["building_age"] = rows.building_age.fillna(rows.building_age.mean())
    rows = rows.dropna(subset=["style", "bathrooms", "model_loc"])
    month = rows.datetime.dt.to_period("M")
    parts = [pd.get_dummies(c, drop_first=first) for c, first in ((month, False), (rows["style"], True), (rows.model_loc, True))]
    x = np.column_stack([*parts, np.log(rows.sqft), rows.bathrooms, rows.building_age]).astype(float)
    effects = np.linalg.lstsq(x, np.log(rows.price.astype(float)), rcond=None)[0][: parts[0].shape[1]]
    return pd.Series(100 * np.exp(effects - effects[0]), index=[p.to_timestamp().date() for p in parts[0].columns])


def test_price_index_equals_one_regression_on_all_sales(cohort):
    want = direct_index(cohort.toPandas())
    got = {r.month: r.price_index for r in sale_price_index(cohort).collect()}
    assert list(got) == list(want.index)
    np.testing.assert_allclose(list(got.values()), want.values, rtol=1e-6)


def test_dearer_month_raises_only_its_own_index(cohort):
    before = {r.month: r for r in sale_price_index(cohort).collect()}
    month = sorted(before)[2]
    # Prices are made up: those of one month rise by a tenth.
    dearer = F.trunc(F.to_date("datetime"), "month") == F.lit(month)
    raised = cohort.withColumn("price", F.when(dearer, F.col("price") * 1.1).otherwise(F.col("price")))
    raised = raised.filter("price >= 100000")
    cheap = cohort.filter(dearer & (F.col("status") == "Sold") & F.col("price").between(90000, 99999)).count()
    assert cheap == 0
    for r in sale_price_index(raised).collect():
        factor = 1.1 if r.month == month else 1.0
        assert r.price_index == pytest.approx(before[r.month].price_index * factor, rel=1e-6)
        assert r.unadjusted_index == pytest.approx(before[r.month].unadjusted_index * factor, rel=1e-6)


def test_month_whose_effect_is_not_determined_has_no_index(spark):
    sale = lambda month, price, style: (dt.datetime(2020, month, 3), "Sold", price, 1000.0, 1, 10, style, "Dartmouth")
    rows = [sale(1, 200000, "A"), sale(1, 210000, "A"), sale(2, 300000, "B"), sale(3, 220000, "A")]
    schema = "datetime timestamp, status string, price long, sqft double, bathrooms int, building_age int, style string, model_loc string"
    found = sale_price_index(spark.createDataFrame(rows, schema)).collect()
    assert [r.price_index is None for r in found] == [False, True, False] and [r.n for r in found] == [2, 1, 1]
    assert sale_price_index(spark.createDataFrame([], schema)).count() == 0


def test_linked_tables_number_each_parcel_once(spark):
    day = dt.datetime(2020, 9, 1)
    rows = [
        (i, pid, f"{i} Alder St, Halifax", None, "Halifax", area, day + dt.timedelta(hours=i), day.date(), 100, 90.0, 1000, z, f"u{i}")
        for i, (pid, area, z) in enumerate([(1, "South End", 0.5), (1, "South End", -1.0), (2, None, 2.0), (None, None, None), (None, None, 0.1)])
    ]
    schema = (
        "update_id long, pid long, address string, unit string, city string, peninsula string, datetime timestamp, list_date date, "
        "price long, pred double, sqft_mla int, xsv_z double, url string"
    )
    got = linked_listing_tables(spark.createDataFrame(rows, schema)).orderBy("section", "position").collect()
    urls = {s: [r.url for r in got if r.section == s] for s in {r.section for r in got}}
    assert urls == {
        "peninsula": ["u1"], "street": ["u4", "u2", "u1"], "lowest scores": ["u1", "u4", "u2"], "highest scores": ["u2", "u0", "u4"],
    }
    assert [r.position for r in got if r.section == "street"] == [1, 2, 3]
    assert got[0].street_display == "2 Alder St" and got[0].score == 200


def test_coverage_counts_each_listing_once(spark):
    at, site = dt.datetime(2020, 5, 1, 6), "https://listings.example"
    shown = [f"{site}/property/{n}/" for n in (1, 2, 3, 4, 4)] + [f"{site}/about"]
    pages = [(f"{site}/search/r1?page=1", at, shown), (f"{site}/search/r1?page=2", at, shown[:1]), (f"{site}/search/r2?page=1", at, []), (site, at, shown)]
    links = spark.createDataFrame(pages, "url string, fetched_at timestamp, links array<string>")
    loaded = spark.createDataFrame([("data/r1/a.csv", 1), ("data/r1/b.csv", 1), ("data/r2/a.csv", 2), ("data/r1/a.csv", None)], "source_file string, mls_no long")
    failed = spark.createDataFrame([(f"{site}/cutsheet/1/?p",), (f"{site}/cutsheet/2/?p",), (f"{site}/property/2/",)], "url string")
    got = search_coverage(links, loaded, failed).orderBy("search").select("search", "shown", "loaded", "failed", "missing").collect()
    assert [tuple(r) for r in got] == [("r1", 4, 1, 1, 2), ("r2", 0, 0, 0, 0)]
