"""The event-property-geocode join every analysis starts from, and the report's event relation.

``history`` is the update log left-joined to one row per property, which has its address's
geocode by then, so the log itself is moved once and without property columns. AQE turns a join into a broadcast when a dimension turns out small at
run time and splits the partition of a hot listing when it is skewed. Report events need no
such join of the whole log: they are reduced to first appearances first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import config
from tidemark.operators.dedup import keep_first

# Property columns carried into the history relation. The free-text description is
# carried only when asked for: it is by far the widest column of the property table.
HISTORY_PROPERTY_COLUMNS = [
    "mls_no", "pid", "address", "unit", "street", "city", "postal", "postal_first",
    "postal_city", "peninsula", "loc_bin", "type", "style", "list_date", "sqft_mla",
    "sqft_tla", "bathrooms", "building_age", "garage", "waterfront", "parcel_size",
    "assessment", "assessment_year",
]
# Columns that break ties between differing property rows with the same last_update,
# in this order, whichever other columns a job reads.
PROPERTY_TIE_COLUMNS = ["address", "mls_no", "pid", "loc_bin", "type", "postal", "list_date"]
HISTORY_GEOCODE_COLUMNS = ["lat", "lon", "osm_id"]

# Columns of the update log that an event can carry beside its key.
UPDATE_EVENT_COLUMNS = ["datetime", "update_id", "days_on_market", "source_file"]

LISTING_HISTORY_COLUMNS = [
    "update_id", "prop_id", "datetime", "status", "price", "days_on_market", "mls_no", "pid",
    "address", "unit", "loc_bin", "type", "list_date", "sqft_mla", "sqft_tla", "lat", "lon",
]

LISTING_EVENT_COLUMNS = [
    "prop_id", "status", "price", "update_id", "datetime", "mls_no", "pid", "address",
    "loc_bin", "type", "list_date",
]


def latest_properties(properties: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per non-NULL ``prop_id``: the greatest ``last_update``; exact repeats collapse.

    Only ``columns`` (default: all) are carried, so the Parquet scan reads just those.
    """
    cols = list(dict.fromkeys([*PROPERTY_TIE_COLUMNS, *(columns or properties.columns)]))
    cols = [c for c in cols if c not in ("prop_id", "last_update")]
    props = properties.filter(F.col("prop_id").isNotNull()).select("prop_id", "last_update", *cols)
    return keep_first(props, ["prop_id"], ["last_update", *PROPERTY_TIE_COLUMNS], descending=True)


def best_geocodes(geocodes: DataFrame) -> DataFrame:
    """One row per non-NULL address: a found location first, then the greatest importance."""
    geo = geocodes.filter(F.col("address").isNotNull())
    return keep_first(
        geo, ["address"], [F.col("osm_id").isNotNull(), F.col("osm_importance")], descending=True
    )


def history(
    updates: DataFrame, properties: DataFrame, geocodes: DataFrame, with_description: bool = False,
    more: Sequence[str] = (), columns: Sequence[str] = HISTORY_PROPERTY_COLUMNS,
    only: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every update event with its property and geocode columns (NULL when unmatched).

    ``columns`` names the property columns to carry beside the address, ``more`` further ones. A
    property's row is moved whole, so a job that names only what it reads moves less. ``only`` gets the
    located properties and returns those to join; events of the others count as unmatched.
    """
    cols = [*[c for c in HISTORY_PROPERTY_COLUMNS if c in columns or c == "address"], *(["description"] if with_description else []), *more]
    props = latest_properties(properties, cols).select("prop_id", *cols)
    geo = best_geocodes(geocodes.select("address", *HISTORY_GEOCODE_COLUMNS, "osm_importance"))
    places = props.join(geo.drop("osm_importance"), "address", "left")
    if only:
        places = only(places)
    ev = updates.select(
        "update_id", "prop_id", "datetime", "status", "price", "days_on_market", "source_file"
    )
    return ev.join(places, "prop_id", "left")


def listing_history(updates: DataFrame, properties: DataFrame, geocodes: DataFrame) -> DataFrame:
    """The base relation in its published column set: one row per update row."""
    return history(updates, properties, geocodes).select(*LISTING_HISTORY_COLUMNS)


def in_region(df: DataFrame) -> DataFrame:
    """Rows of the Halifax area: a known location bin other than the rest of the province."""
    return df.filter(F.col("loc_bin").isNotNull() & (F.col("loc_bin") != config.REST_OF_PROVINCE))


def report_cohort(hist: DataFrame) -> DataFrame:
    """History rows the report counts: Halifax area, with a type and a status."""
    return in_region(hist).filter(F.col("type").isNotNull() & F.col("status").isNotNull())


def listing_events(updates: DataFrame, properties: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """First appearance of each (prop_id, status, price) in the report cohort.

    A return to an earlier price is therefore not a new event. ``columns`` chooses the
    carried columns (default: the published set).

    Whether a row is in the cohort depends on its listing and status alone, so the update log
    is reduced to first appearances before the join: a listing seen at every scrape reaches
    the shuffle as a few rows per task.
    """
    cols = list(dict.fromkeys([*(columns or LISTING_EVENT_COLUMNS), "prop_id", "status", "price", "datetime", "update_id"]))
    seen = updates.filter(F.col("prop_id").isNotNull() & F.col("status").isNotNull())
    seen = seen.select("prop_id", "status", "price", *[c for c in UPDATE_EVENT_COLUMNS if c in cols])
    first = keep_first(seen, ["prop_id", "status", "price"], ["datetime", "update_id"])
    carried = [c for c in cols if c not in first.columns]
    props = latest_properties(properties, list(dict.fromkeys([*carried, "loc_bin", "type"])))
    return report_cohort(first.join(props.drop("last_update"), "prop_id")).select(*cols)


def add_model_loc(df: DataFrame) -> DataFrame:
    """``model_loc``: the neighbourhood of the postal prefix for peninsula rows, else ``loc_bin``."""
    names = F.create_map(*[F.lit(x) for kv in config.PENINSULA_NAMES.items() for x in kv])
    return df.withColumn(
        "model_loc",
        F.when(
            F.col("loc_bin") == config.LOC_BINS[0], F.try_element_at(names, F.col("postal_first"))
        ).otherwise(F.col("loc_bin")),
    )
