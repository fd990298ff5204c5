"""Valuation jobs: cohort, neighbourhood rates, sale-price model, scores and ranked tables."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark import config
from tidemark.operators import backtest as B
from tidemark.operators import comparables as C
from tidemark.operators import valuation as V
from tidemark.operators.price_index import sale_price_index as sale_index
from tidemark.plans.report import load_history
from tidemark.session import stored


def cohort(
    spark: SparkSession, data_dir: str, materialise: bool = False, display: Sequence[str] = V.DISPLAY_COLUMNS
) -> DataFrame:
    """The valuation cohort with the columns the models read and the named display columns.

    Model jobs read the cohort several times (counts, scales, sums); ``materialise``
    stores it once below the shared checkpoint folder so those passes do not repeat
    the history join, and a lost executor does not recompute it. The homes are stored before
    the update log is joined, so the shuffles of both steps never lie on disk together.
    """
    only = (lambda places: stored(V.known_homes(places))) if materialise else None
    out = V.valuation_cohort(load_history(spark, data_dir, columns=V.model_columns(display), only=only), display=display)
    return stored(out) if materialise else out


def valuation_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the valuation trains and scores on: Halifax-area homes under $1M with an area."""
    return cohort(spark, data_dir).select(*V.COHORT_COLUMNS)


def unsold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-sale cohort rows of parcels without a sale: the listings the price model scores."""
    return V.unsold_listings(cohort(spark, data_dir)).select(
        "update_id", "prop_id", "pid", "datetime", "price", "sqft", "rate"
    )


def area_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sold price per square foot by postal prefix and by location: the fallback rates."""
    return V.area_rates(cohort(spark, data_dir))


def knn_rate(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Inverse-distance-weighted mean rate of the nearest sales at each cohort location."""
    return V.knn_rate(cohort(spark, data_dir, True), k)


def local_rate(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Each cohort row's location rate: nearest sales, else postal-prefix mean, else location mean."""
    return V.local_rate(cohort(spark, data_dir, True), k).select(
        "update_id", "pid", "status", "price", "local_rate", "source"
    )


def predicted(
    spark: SparkSession, data_dir: str, k: int | None = None, display: Sequence[str] = V.DISPLAY_COLUMNS
) -> DataFrame:
    """Predictions for unsold listings, with the named display columns."""
    return V.predict_sale_price(cohort(spark, data_dir, True, display), k)


def predict_sale_price(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    """Predicted sale price of each unsold for-sale listing from the sale-price regression."""
    return predicted(spark, data_dir, k).select("update_id", "pid", "price", "pred")


def scored(
    spark: SparkSession, data_dir: str, k: int | None = None, display: Sequence[str] = V.DISPLAY_COLUMNS
) -> DataFrame:
    """Value scores with the named display columns (the input of the ranked tables)."""
    return V.value_scores(predicted(spark, data_dir, k, display))


def value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excess value of each prediction over the asking price and its robust z-score."""
    return scored(spark, data_dir).select("update_id", "pid", "price", "pred", "xsv", "xsv_pct", "xsv_z")


def latest_in_area(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """The most recently scraped scored listings on the Halifax peninsula."""
    return V.latest_in_area(scored(spark, data_dir, display=["address", "peninsula", "list_date"]), n)


def most_overpriced(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF, n: int = 15) -> DataFrame:
    """Recently listed homes asking most above the model's price."""
    return V.most_overpriced(scored(spark, data_dir, display=["address", "list_date"]), as_of, n)


def most_underpriced(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF, n: int = 15) -> DataFrame:
    """Recently listed homes asking most below the model's price."""
    return V.most_underpriced(scored(spark, data_dir, display=["address", "list_date"]), as_of, n)


def search_street(spark: SparkSession, data_dir: str, pattern: str = "Alder") -> DataFrame:
    """Scored listings whose address matches a pattern, newest first."""
    return V.search_street(scored(spark, data_dir, display=["address"]), pattern)


def listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display rows of scored listings: date, street with unit, area, prices, size and score."""
    return V.listing_table(scored(spark, data_dir, display=["address", "unit", "city", "peninsula", "list_date"]))


def tune_knn_neighbours(spark: SparkSession, data_dir: str, fractions: Sequence[float] = V.KNN_FRACTIONS) -> DataFrame:
    """Leave-one-out error of the neighbourhood rate for several numbers of nearby sales."""
    return V.tune_knn_neighbours(cohort(spark, data_dir, True), fractions)


def comparable_sales(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The most similar sales in the neighbourhood of each unsold listing."""
    rows = V.valuation_cohort(load_history(spark, data_dir, more=["bedrooms"]), ["bedrooms"])
    return C.comparable_sales(stored(rows), n)


def backtest_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the valuation on each month's sales when it knows earlier sales only."""
    return B.backtest_valuation(cohort(spark, data_dir, True))


def linked_listing_tables(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The report's four ranked tables of active listings in one relation, with links to their pages."""
    rows = V.valuation_cohort(load_history(spark, data_dir, more=["url"]), ["url"])
    return V.linked_listing_tables(V.value_scores(V.predict_sale_price(stored(rows))), as_of)


def sale_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly index of sale prices, adjusted for which homes were sold."""
    return sale_index(cohort(spark, data_dir, True))
