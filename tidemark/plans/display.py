"""Report tables with their display columns, as the published report shows them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import config
from tidemark.functions import display as D
from tidemark.plans import report, valuation


def listing_table_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored-listing table with dollar strings, a 16-character location and the score."""
    t = valuation.listing_table(spark, data_dir)
    return t.select(
        "pid", "list_date", "street_display",
        D.truncate(F.col("area")).alias("location"),
        D.dollars(F.col("pred")).alias("predicted_price"),
        D.dollars(F.col("price")).alias("listing_price"),
        "sqft_mla", "score",
    )


def price_area_fit_labels(spark: SparkSession, data_dir: str, since: _dt.date | None = None) -> DataFrame:
    """Each (loc_bin, type) line of the price spread chart with its 'Base' and 'Per Sq. ft.' label."""
    fit = report.price_area_fit(spark, data_dir, since)
    base = F.concat(F.lit("Base: "), D.dollars(D.significant(F.col("intercept"))))
    per = F.concat(F.lit("\nPer Sq. ft.: "), D.dollars(D.significant(F.col("slope"))))
    label = F.when(F.col("slope").isNull(), base).otherwise(F.concat(base, per))
    return fit.select("loc_bin", "type", "n", "slope", "intercept", label.alias("label"))


def recent_price_change_labels(
    spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """The recent mean price change per status with its percentage label."""
    rpc = report.recent_price_change(spark, data_dir, as_of)
    return rpc.select("status", "mean_change", "n", D.percent(F.col("mean_change")).alias("label"))


def weekly_status_volume_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly status counts with the date-range label of each week."""
    w = report.weekly_status_volume(spark, data_dir)
    return w.select("week", "status", "n", "signed_n", D.week_range(F.col("week")).alias("dates"))
