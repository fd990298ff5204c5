"""Market report jobs: each reads the warehouse folder and returns one table of the report."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark import config
from tidemark.operators import history as H
from tidemark.operators import market as M
from tidemark.operators import quantiles as Q
from tidemark.session import prepare
from tidemark.sources.tables import Tables

# Columns the market measures read from a listing event.
REPORT_EVENT_COLUMNS = [
    *H.LISTING_EVENT_COLUMNS, "days_on_market", "sqft_mla", "sqft_tla", "assessment", "assessment_year",
]


def load_history(
    spark: SparkSession, data_dir: str, with_description: bool = False, more: Sequence[str] = (),
    columns: Sequence[str] = H.HISTORY_PROPERTY_COLUMNS, only: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The wide event-property-geocode relation of a warehouse folder."""
    prepare(spark)
    t = Tables(spark, data_dir)
    return H.history(t.listing_updates, t.property_records, t.geocodes, with_description, more, columns, only)


def load_events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The report's listing events of a warehouse folder."""
    t = Tables(prepare(spark), data_dir)
    return H.listing_events(t.listing_updates, t.property_records, columns or REPORT_EVENT_COLUMNS)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update event with its property and geocode columns: the base relation of the report and models."""
    t = Tables(prepare(spark), data_dir)
    return H.listing_history(t.listing_updates, t.property_records, t.geocodes)


def listing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appearance of each (listing, status, price) in the Halifax-area report cohort."""
    return load_events(spark, data_dir, H.LISTING_EVENT_COLUMNS).select(*H.LISTING_EVENT_COLUMNS)


def table_counts(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Row count of each stored table, repeated and NULL-keyed rows included."""
    t = Tables(prepare(spark), data_dir)
    names = tables or ["property_records", "listing_updates", "geocodes", "postal_codes"]
    return M.table_counts({n: getattr(t, n) for n in names})


def market_summary(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Headline figures: all events, all properties, and listing events since the start of the day before ``as_of``."""
    t = Tables(prepare(spark), data_dir)
    return M.market_summary(t.listing_updates, t.property_records, load_events(spark, data_dir), as_of)


def daily_status_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing events per day and status, exits counted negative, for the inventory-flow chart."""
    return M.daily_status_volume(load_events(spark, data_dir))


def daily_net_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, exits and net change of the inventory per day."""
    return M.daily_net_inventory(load_events(spark, data_dir))


def rolling_status_volume(spark: SparkSession, data_dir: str, width: int = 14) -> DataFrame:
    """Trailing mean of each status's daily count over the last ``width`` recorded days."""
    return M.rolling_status_volume(M.daily_status_volume(load_events(spark, data_dir)), width)


def weekly_status_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing events per Monday-start week and status, one per (datetime, listing number)."""
    return M.weekly_status_volume(load_events(spark, data_dir))


def weekly_net_inventory(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Weekly entries, exits and net change; the net of the unfinished week of ``as_of`` is left blank."""
    return M.weekly_net_inventory(load_events(spark, data_dir), as_of)


def weekly_flow_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly entries, exits and net change per location bin."""
    return M.weekly_flow_by_area(load_events(spark, data_dir))


def time_on_market_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly box statistics of days from listing to sale, on a log scale, reported in days."""
    return M.time_on_market_boxes(load_events(spark, data_dir))


def sale_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per sale with its days to sale and price: the points behind the weekly boxes."""
    return M.sale_durations(load_events(spark, data_dir))


def time_to_sale_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of the days from list date to first sale per location bin and month."""
    return M.time_to_sale_by_area(load_events(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's sequence of status and price events, with the change from its first asking price."""
    return M.listing_price_history(load_events(spark, data_dir))


def price_area_fit(spark: SparkSession, data_dir: str, since: _dt.date | None = None) -> DataFrame:
    """Least-squares line of price on main living area per location bin and property type."""
    return M.price_area_fit(load_events(spark, data_dir), since)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative change of each listing event's price from the parcel's previous event."""
    return M.price_changes(load_events(spark, data_dir))


def recent_price_change(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Mean price change of sold and for-sale events over the week before ``as_of``."""
    return M.recent_price_change(M.price_changes(load_events(spark, data_dir)), as_of)


def price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price per square foot of each listing event on the main, total and blended area."""
    return M.price_per_area(load_events(spark, data_dir))


def property_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parcel: the address of its first event, its last event time and its event count."""
    return M.property_labels(load_events(spark, data_dir))


def still_for_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-sale listings of parcels whose latest event is still For Sale, one per listing number."""
    return M.still_for_sale(load_events(spark, data_dir))


def sold_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of parcels that showed another non-Pending status before."""
    return M.sold_with_history(load_events(spark, data_dir))


def dense_groups(spark: SparkSession, data_dir: str, min_rows: int = 21) -> DataFrame:
    """Status, type and location groups of the price-trend cohort with at least ``min_rows`` rows."""
    return M.dense_groups(load_events(spark, data_dir), min_rows)


def recent_sale_histories(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Event histories of the ``n`` most recently listed parcels that sold after another status."""
    events = load_events(spark, data_dir)
    return M.recent_sale_histories(M.sold_with_history(events), events, n)


def assessment_vs_sale(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Sale price over tax assessment for the year's sales, with the multiple band reached."""
    return M.assessment_vs_sale(load_events(spark, data_dir), year)


def active_inventory_by_area(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Listings on the market at ``as_of`` (latest status For Sale or Pending) per location and type."""
    return M.active_inventory_by_area(load_history(spark, data_dir), as_of)


def months_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings on the market at each month's end against the month's sales, per location bin."""
    t = Tables(prepare(spark), data_dir)
    return M.months_of_supply(t.listing_updates, t.property_records)


def relisted_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels listed under two or more listing numbers, with their first and last list dates."""
    t = Tables(prepare(spark), data_dir)
    return M.relisted_properties(t.property_records)


def daypart_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A readable time-of-day and date label for each scrape time."""
    t = Tables(prepare(spark), data_dir)
    return M.daypart_labels(t.listing_updates)


def approx_weekly_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listings observed per week (mergeable HLL sketch)."""
    t = Tables(prepare(spark), data_dir)
    return Q.approx_weekly_distinct_listings(t.listing_updates)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of sold price per square foot per location bin."""
    return Q.approx_rate_quantiles(load_events(spark, data_dir))


def approx_days_on_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days on market of sales per location and type."""
    return Q.approx_days_on_market_quantiles(load_events(spark, data_dir))


def daily_changes_digest(spark: SparkSession, data_dir: str, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Listings that are new, repriced, sold, withdrawn or back on sale since the day before ``as_of``."""
    t = Tables(prepare(spark), data_dir)
    return M.daily_changes_digest(t.listing_updates, t.property_records, as_of)


def unsold_share_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a listing is still unsold after a number of days, per location bin."""
    t = Tables(prepare(spark), data_dir)
    return M.unsold_share_by_days(t.listing_updates, t.property_records)
