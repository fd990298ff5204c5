"""Market measures over listing events: inventory flow, time on market, price changes.

Inputs are the report's listing events (``history.listing_events``) unless stated.
All grouping is by low-cardinality keys (day, week, status, area), so each measure is a
partial aggregation followed by a small final aggregation; windows run only over
per-day or per-week aggregates, or are partitioned by a listing key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import config
from tidemark.functions.time import flow_of, week_start
from tidemark.operators.dedup import keep_first
from tidemark.operators.history import in_region, latest_properties
from tidemark.operators.warehouse import dense_number


def _is_entry(c: Column) -> Column:
    return c.isin(config.ENTRY_STATUSES)


def _is_exit(c: Column) -> Column:
    return c.isin(config.EXIT_STATUSES)


def _flow_rows(events: DataFrame) -> DataFrame:
    return events.filter(flow_of(F.col("status")).isNotNull())


def _signed(n: Column, status: Column) -> Column:
    return F.when(_is_entry(status), n).otherwise(-n)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, repeated and NULL-keyed rows included."""
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def market_summary(
    updates: DataFrame, properties: DataFrame, events: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF
) -> DataFrame:
    """Headline figures: all events, all properties, and listing events since the start of yesterday."""
    since = _dt.datetime.combine(as_of.date() - _dt.timedelta(days=1), _dt.time())
    none = F.lit(None).cast("long")
    a = updates.select(F.lit(1).alias("e"), none.alias("p"), none.alias("r"))
    b = properties.select(none.alias("e"), F.lit(1).alias("p"), none.alias("r"))
    c = events.select(
        none.alias("e"), none.alias("p"), F.when(F.col("datetime") >= F.lit(since), 1).otherwise(0).alias("r")
    )
    # One pass over the union; each part only feeds its own counter.
    return a.unionByName(b).unionByName(c).groupBy().agg(
        F.count("e").alias("total_events"),
        F.count("p").alias("total_properties"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("recent_events"),
    )


def daily_status_volume(events: DataFrame) -> DataFrame:
    """Events per (day, status) of the statuses with a flow; exits signed negative."""
    return (
        _flow_rows(events)
        .groupBy(F.to_date("datetime").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("signed_n", _signed(F.col("n"), F.col("status")))
    )


def daily_net_inventory(events: DataFrame) -> DataFrame:
    """Entries, exits and their difference per day."""
    return (
        _flow_rows(events)
        .groupBy(F.to_date("datetime").alias("day"))
        .agg(
            F.count_if(_is_entry(F.col("status"))).alias("enter"),
            F.count_if(_is_exit(F.col("status"))).alias("exit"),
        )
        .withColumn("net", F.col("enter") - F.col("exit"))
    )


def rolling_status_volume(daily: DataFrame, width: int = 14) -> DataFrame:
    """Trailing mean of each status's daily count over ``width`` recorded days (rows).

    The input is already one row per (day, status), so each status window holds one
    row per recorded day.
    """
    w = Window.partitionBy("status").orderBy("day").rowsBetween(-(width - 1), 0)
    return daily.select(
        "day", "status", "n",
        F.when(F.count(F.lit(1)).over(w) >= width, F.avg("n").over(w)).alias("rolling_n"),
    )


def weekly_events(events: DataFrame) -> DataFrame:
    """Listing events reduced to one per (datetime, mls_no), the smallest update_id, with a flow."""
    one = keep_first(events, ["datetime", "mls_no"], ["update_id", "prop_id"])
    return _flow_rows(one).withColumn("week", week_start(F.col("datetime")))


def weekly_status_volume(events: DataFrame) -> DataFrame:
    """Events per (week, status); exits signed negative."""
    return (
        weekly_events(events)
        .groupBy("week", "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("signed_n", _signed(F.col("n"), F.col("status")))
    )


def _enter_exit(df: DataFrame, keys: list) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(
            F.count_if(_is_entry(F.col("status"))).alias("enter"),
            F.count_if(_is_exit(F.col("status"))).alias("exit"),
        )
        .withColumn("net", F.col("enter") - F.col("exit"))
    )


def weekly_net_inventory(events: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Weekly entries and exits; the net is left NULL for the unfinished week of ``as_of``."""
    current = as_of.date() - _dt.timedelta(days=as_of.weekday())
    out = _enter_exit(weekly_events(events), ["week"])
    return out.withColumn("net", F.when(F.col("week") != F.lit(current), F.col("net")))


def weekly_flow_by_area(events: DataFrame) -> DataFrame:
    """Weekly entries, exits and net change per location bin."""
    return _enter_exit(weekly_events(events), ["week", "loc_bin"])


MARKET_START = _dt.datetime(2020, 4, 6)


def _timed(sales: DataFrame, since: _dt.datetime) -> DataFrame:
    """Usual sales since ``since`` with their ``days`` from listing to sale, one at least."""
    days = F.datediff(F.to_date("datetime"), F.col("list_date"))
    usual = F.col("price").between(100000, 1000000) & F.col("list_date").isNotNull()
    return sales.filter((F.col("datetime") >= F.lit(since)) & usual).withColumn("days", F.when(days < 1, F.lit(1)).otherwise(days))


def sale_durations(events: DataFrame, since: _dt.datetime = MARKET_START) -> DataFrame:
    """One row per sale with its days on the market and price; a listing number counts once at a time."""
    one = keep_first(events, ["datetime", "mls_no"], ["update_id", "prop_id", "status", F.col("price").isNull(), "price"])
    return _timed(one.filter(F.col("status") == "Sold"), since).select(
        "datetime", "mls_no", "prop_id", "update_id", week_start(F.col("datetime")).alias("week"), "loc_bin", "list_date", "days", "price"
    )


def time_to_sale_by_area(events: DataFrame, since: _dt.datetime = MARKET_START) -> DataFrame:
    """Exact quartiles of the days to a listing's first sale, per location bin and month of the sale."""
    from tidemark.operators.quantiles import order_statistics

    order = F.struct("datetime", "update_id", F.col("price").isNull(), "price")
    row = F.struct("loc_bin", "datetime", "price", "list_date")
    first = events.filter(F.col("status") == "Sold").groupBy("prop_id").agg(F.min_by(row, order).alias("r")).select("r.*")
    rows = _timed(first, since).select("loc_bin", F.trunc(F.to_date("datetime"), "month").alias("month"), "days")
    shares = {"q1_days": 0.25, "median_days": 0.5, "q3_days": 0.75}

    def around(n: Column) -> list[Column]:
        return [end((n - 1) * share) + 1 for share in shares.values() for end in (F.floor, F.ceil)]

    found = order_statistics(rows, ["loc_bin", "month"], "days", around)
    quartiles = []
    for k, (name, share) in enumerate(shares.items()):
        low, high, place = F.col("values")[2 * k], F.col("values")[2 * k + 1], (F.col("n") - 1) * share
        quartiles.append((low + (high - low) * (place - F.floor(place))).alias(name))
    return found.select("loc_bin", "month", "n", *quartiles)


def listing_price_history(events: DataFrame) -> DataFrame:
    """Each parcel's events in order, with the change so far from its first asking price.

    Relistings continue the sequence. Events are numbered over all parcels at once and each parcel's
    first number is subtracted, so no task orders a whole parcel.
    """
    rows = events.filter(F.col("pid").isNotNull()).select("pid", "prop_id", "update_id", "datetime", "status", "price")
    numbered = dense_number(rows, [F.col(c).asc_nulls_last() for c in ("pid", "datetime", "update_id", "prop_id", "status", "price")])
    asked = F.when((F.col("status") == "For Sale") & F.col("price").isNotNull(), F.struct("_n", "price"))
    parcels = numbered.groupBy("pid").agg(F.min("_n").alias("_first"), F.min(asked).alias("_asked"))
    ask = F.col("_asked.price").cast("double")
    change = F.when(F.col("_n") >= F.col("_asked._n"), F.try_divide(F.col("price") - ask, ask))
    return numbered.join(parcels, "pid").select(
        "pid", (F.col("_n") - F.col("_first") + 1).alias("step"), "prop_id", "update_id", "datetime", "status", "price", change.alias("change")
    )


def time_on_market_boxes(events: DataFrame, since: _dt.datetime = MARKET_START) -> DataFrame:
    """Weekly box statistics of days from listing to sale, taken on a log scale.

    The quartiles are exact (linear interpolation); they are computed per week from an
    aggregate whose memory grows with the distinct day counts, not with the rows, and
    are joined back to find the whiskers.
    """
    v = sale_durations(events, since).select("week", F.log10(F.col("days").cast("double")).alias("v"))
    stats = v.groupBy("week").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", [0.25, 0.5, 0.75]).alias("q"),
    ).select("week", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("med"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    whiskers = (
        v.join(stats.select("week", "q1", "q3"), "week")
        .groupBy("week")
        .agg(
            F.min(F.when(F.col("v") >= F.col("q1") - 1.5 * iqr, F.col("v"))).alias("lo"),
            F.max(F.when(F.col("v") <= F.col("q3") + 1.5 * iqr, F.col("v"))).alias("hi"),
        )
    )
    ten = F.lit(10.0)
    return stats.join(whiskers, "week").select(
        "week", "n",
        F.pow(ten, "lo").alias("lower_days"),
        F.pow(ten, "q1").alias("q1_days"),
        F.pow(ten, "med").alias("median_days"),
        F.pow(ten, "q3").alias("q3_days"),
        F.pow(ten, "hi").alias("upper_days"),
    )


def price_area_fit(events: DataFrame, since: _dt.date | None = None) -> DataFrame:
    """Least-squares line of price on main living area per (loc_bin, type)."""
    rows = events.filter(
        F.col("type").isin(config.HOME_TYPES)
        & (F.col("price") < 1000000)
        & F.col("sqft_mla").between(450, 4000)
    )
    if since is not None:
        rows = rows.filter(F.col("list_date") >= F.lit(since))
    y, x = F.col("price").cast("double"), F.col("sqft_mla").cast("double")
    fit = rows.groupBy("loc_bin", "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        (F.min("sqft_mla") < F.max("sqft_mla")).alias("_varies"),
    )
    return fit.select(
        "loc_bin", "type", "n",
        F.when(F.col("_varies"), F.col("slope")).alias("slope"),
        F.when(F.col("_varies"), F.col("intercept")).alias("intercept"),
    )


def price_changes(events: DataFrame) -> DataFrame:
    """Relative price change of each event from the same parcel's previous event.

    The previous event is found by sequence number rather than a window per parcel, so a
    parcel with very many events does not land in one task.
    """
    from tidemark.operators.sequence import with_previous

    rows = events.filter(F.col("pid").isNotNull()).select("pid", "update_id", "prop_id", "datetime", "status", "price")
    out = with_previous(rows, "pid", ["datetime", "update_id"], "price", "prev_price", ["prop_id", "status", "price"])
    change = F.try_divide((F.col("price") - F.col("prev_price")).cast("double"), F.col("prev_price").cast("double"))
    return out.withColumn("change", change).filter(F.col("change").isNotNull() & (F.abs("change") < 0.5))


def recent_price_change(changes: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Mean price change of sold and for-sale events in the week before ``as_of`` (no upper bound)."""
    since = as_of - _dt.timedelta(days=7)
    return (
        changes.filter(F.col("status").isin("Sold", "For Sale") & (F.col("datetime") >= F.lit(since)))
        .groupBy("status")
        .agg(F.avg("change").alias("mean_change"), F.count(F.lit(1)).alias("n"))
    )


def blended_sqft(mla: Column, tla: Column) -> Column:
    """Mean of the two areas, or whichever is present."""
    return F.coalesce((mla + tla) / F.lit(2.0), mla.cast("double"), tla.cast("double"))


def _rate(price: Column, area: Column) -> Column:
    return F.try_divide(price.cast("double"), F.nullif(area.cast("double"), F.lit(0.0)))


def price_per_area(events: DataFrame) -> DataFrame:
    """Price per square foot under the main, total and blended area bases."""
    return events.select(
        "prop_id", "status", "price", "update_id",
        _rate(F.col("price"), F.col("sqft_mla")).alias("rate_mla"),
        _rate(F.col("price"), F.col("sqft_tla")).alias("rate_tla"),
        _rate(F.col("price"), blended_sqft(F.col("sqft_mla"), F.col("sqft_tla"))).alias("rate_blend"),
    )


def property_labels(events: DataFrame) -> DataFrame:
    """Per parcel: the address of its earliest event, its latest event time and event count."""
    first = F.struct("datetime", "update_id")
    return (
        events.filter(F.col("pid").isNotNull())
        .groupBy("pid")
        .agg(
            F.min_by("address", first).alias("address"),
            F.max("datetime").alias("last_datetime"),
            F.count(F.lit(1)).alias("n_events"),
        )
    )


def still_for_sale(events: DataFrame) -> DataFrame:
    """For-sale listings of parcels whose latest event is still For Sale, one per (mls_no, pid)."""
    ev = events.filter(F.col("pid").isNotNull())
    latest = (
        ev.groupBy("pid")
        .agg(F.max_by("status", F.struct("datetime", "update_id")).alias("last_status"))
        .filter(F.col("last_status") == "For Sale")
        .select("pid")
    )
    rows = ev.filter(F.col("status") == "For Sale").join(latest, "pid", "left_semi")
    rows = rows.select("pid", "mls_no", "update_id", "prop_id", "datetime", "price")
    return keep_first(rows, ["mls_no", "pid"], ["datetime", "update_id"])


def sold_with_history(events: DataFrame) -> DataFrame:
    """Sales of parcels that show more than one non-Pending status among their events."""
    ev = events.filter(F.col("pid").isNotNull() & (F.col("status") != "Pending"))
    varied = (
        ev.groupBy("pid")
        .agg((F.min("status") < F.max("status")).alias("varied"))
        .filter("varied")
        .select("pid")
    )
    return (
        ev.filter(F.col("status") == "Sold")
        .join(varied, "pid", "left_semi")
        .select("pid", "prop_id", "update_id", "datetime", "price", "list_date")
    )


def trend_cohort(events: DataFrame) -> DataFrame:
    """Homes for sale or sold with a plausible price per main living area (1 to 1000)."""
    rate = _rate(F.col("price"), F.col("sqft_mla"))
    return (
        events.withColumn("rate", rate)
        .filter(
            F.col("type").isin(config.HOME_TYPES)
            & F.col("status").isin("For Sale", "Sold")
            & F.col("rate").between(1, 1000)
        )
    )


def dense_groups(events: DataFrame, min_rows: int = 21) -> DataFrame:
    """(status, type, loc_bin) groups of the trend cohort with at least ``min_rows`` rows."""
    return (
        trend_cohort(events)
        .groupBy("status", "type", "loc_bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_rows)
    )


def recent_sale_histories(sold_hist: DataFrame, events: DataFrame, n: int = 20) -> DataFrame:
    """Event histories of the ``n`` most recently listed parcels that sold after another status.

    The chosen parcels are at most ``n`` rows, so joining them back is a broadcast of a
    bounded side.
    """
    last_sale = sold_hist.groupBy("pid").agg(
        F.max_by("list_date", F.struct("datetime", "update_id")).alias("list_date")
    )
    chosen = last_sale.orderBy(F.col("list_date").desc_nulls_last(), F.col("pid")).limit(n).select("pid")
    rows = (
        events.filter(F.col("price") < 1000000)
        .join(F.broadcast(chosen), "pid", "left_semi")
        .select("pid", "address", "status", "price", "datetime", "update_id")
    )
    return keep_first(rows, ["address", "pid", "status", "price"], ["datetime", "update_id"])


def assessment_vs_sale(events: DataFrame, year: int = 2020) -> DataFrame:
    """Sale price over tax assessment for the year's sales, with the multiple band it reaches."""
    rows = events.filter(
        (F.col("status") == "Sold")
        & (F.col("assessment") < 1000000)
        & (F.col("price") < 2000000)
        & (F.col("assessment_year") == year)
    )
    ratio = F.try_divide(F.col("price").cast("double"), F.nullif(F.col("assessment").cast("double"), F.lit(0.0)))
    band = (
        F.when(ratio.isNull(), F.lit(None).cast("double"))
        .when(ratio >= 10, 10.0)
        .when(ratio >= 3, 3.0)
        .when(ratio >= 2, 2.0)
        .when(ratio >= 1.5, 1.5)
        .when(ratio >= 1, 1.0)
        .otherwise(0.0)
    )
    return rows.select(
        "prop_id", "update_id", "pid", "price", "assessment", ratio.alias("ratio"), band.alias("band")
    )


def active_inventory_by_area(hist: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Listings whose latest status at ``as_of`` is For Sale or Pending, per (loc_bin, type)."""
    rows = hist.filter((F.col("datetime") <= F.lit(as_of)) & F.col("status").isNotNull())
    latest = rows.groupBy("prop_id").agg(
        F.max_by(F.struct("status", "price", "loc_bin", "type"), F.struct("datetime", "update_id")).alias("r")
    ).select("r.*")
    from tidemark.operators.quantiles import grouped_median

    active = latest.filter(F.col("status").isin("For Sale", "Pending"))
    counts = active.groupBy("loc_bin", "type").agg(F.count(F.lit(1)).alias("n_active"))
    medians = grouped_median(active, ["loc_bin", "type"], "price").select(
        F.col("loc_bin").alias("_lb"), F.col("type").alias("_ty"), F.col("median").alias("median_price")
    )
    on = counts["loc_bin"].eqNullSafe(medians["_lb"]) & counts["type"].eqNullSafe(medians["_ty"])
    return counts.join(medians, on, "left").select("loc_bin", "type", "n_active", "median_price")


def months_of_supply(updates: DataFrame, properties: DataFrame) -> DataFrame:
    """Listings on the market at each month's end against the month's sales, per location bin.

    A listing is on the market while its latest status is For Sale or Pending, and sold in the month
    of its first Sold row. The log is reduced to each listing's last status of a month; only changes
    of state are then counted and summed up over the months, so a listing that stays as it is adds
    no rows to later months.
    """
    rows = updates.filter(F.col("prop_id").isNotNull() & F.col("status").isNotNull())
    month = F.trunc(F.to_date("datetime"), "month")
    monthly = rows.groupBy("prop_id", month.alias("month")).agg(
        F.max_by(F.col("status").isin("For Sale", "Pending"), F.struct("datetime", "update_id", "status")).alias("on_market"),
        F.max(F.col("status") == "Sold").alias("has_sale"),
    )
    listing = Window.partitionBy("prop_id").orderBy("month")
    so_far = listing.rowsBetween(Window.unboundedPreceding, -1)
    changes = monthly.select(
        "prop_id", "month",
        (F.col("on_market").cast("int") - F.coalesce(F.lag("on_market").over(listing).cast("int"), F.lit(0))).alias("change"),
        (F.col("has_sale") & ~F.coalesce(F.max("has_sale").over(so_far), F.lit(False))).cast("int").alias("sale"),
    ).filter("change != 0 OR sale != 0")
    bins = latest_properties(properties, ["loc_bin"]).select("prop_id", "loc_bin")
    by_bin = changes.join(bins, "prop_id", "left").groupBy("loc_bin", "month").agg(
        F.sum("change").alias("change"), F.sum("sale").alias("sold")
    )
    first, last = rows.agg(F.min(month), F.max(month)).first()
    if first is None:
        calendar = by_bin.select("loc_bin", "month")
    else:
        months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
        calendar = by_bin.select("loc_bin").distinct().select("loc_bin", months)
    every = by_bin.unionByName(calendar.select("loc_bin", "month", F.lit(0).alias("change"), F.lit(0).alias("sold")))
    totals = every.groupBy("loc_bin", "month").agg(F.sum("change").alias("change"), F.sum("sold").alias("sold"))
    # One row per month and location bin is left, so these running sums are short.
    active = F.sum("change").over(Window.partitionBy("loc_bin").orderBy("month"))
    return totals.withColumn("active", active).filter("active > 0 OR sold > 0").select(
        "month", "loc_bin", "active", "sold", F.try_divide(F.col("active").cast("double"), F.col("sold")).alias("supply")
    )


def relisted_properties(properties: DataFrame) -> DataFrame:
    """Parcels listed under two or more listing numbers, with their date span."""
    rows = properties.filter(F.col("pid").isNotNull() & F.col("mls_no").isNotNull()).select(
        "pid", "mls_no", "address", "list_date"
    )
    return (
        rows.groupBy("pid")
        .agg(
            F.count_distinct("mls_no").alias("n_listings"),
            F.count_distinct("address").alias("n_addresses"),
            F.min("list_date").alias("first_list_date"),
            F.max("list_date").alias("last_list_date"),
        )
        .filter(F.col("n_listings") >= 2)
    )


def daypart_labels(updates: DataFrame) -> DataFrame:
    """A readable time-of-day and date label for each distinct scrape time."""
    from tidemark.functions.time import daypart_label

    return updates.select("datetime").distinct().select("datetime", daypart_label(F.col("datetime")).alias("label"))


def daily_changes_digest(updates: DataFrame, properties: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """Halifax-area listings that are new or whose status or price changed since the start of the day before ``as_of``.

    Status and price are each the latest known one, now and before that time, so a change that was
    undone since isn't one. The log is reduced to one row per listing before the join.
    """
    since = _dt.datetime.combine(as_of.date() - _dt.timedelta(days=1), _dt.time())
    before = F.col("datetime") < F.lit(since)

    def latest(column: str, rows: Column) -> Column:
        value = F.when(rows & F.col(column).isNotNull(), F.struct("datetime", "update_id", column))
        return F.max(value)[column]

    seen = updates.filter(F.col("prop_id").isNotNull() & (F.col("datetime") <= F.lit(as_of)))
    state = seen.groupBy("prop_id").agg(
        (F.count_if(before) == 0).alias("is_new"),
        latest("status", before).alias("old_status"),
        latest("status", F.lit(True)).alias("status"),
        latest("price", before).alias("old_price"),
        latest("price", F.lit(True)).alias("price"),
    )
    same = F.col("status").eqNullSafe(F.col("old_status")) & F.col("price").eqNullSafe(F.col("old_price"))
    listings = latest_properties(properties, ["loc_bin", "address", "url"]).select("prop_id", "loc_bin", "address", "url")
    old = F.nullif(F.col("old_price").cast("double"), F.lit(0.0))
    return in_region(state.filter(F.col("is_new") | ~same).join(listings, "prop_id")).select(
        "prop_id", "is_new", "address", "url", "old_status", "status", "old_price", "price",
        F.try_divide(F.col("price") - F.col("old_price"), old).alias("price_change"),
    )


def unsold_share_by_days(
    updates: DataFrame, properties: DataFrame, since: _dt.date = config.COLLECTION_START
) -> DataFrame:
    """Chance that a listing is still unsold after a number of days, per location bin.

    Listings that never sold count for as long as they were watched: until they left the market, or
    until the log ends. ``since`` leaves out listings from before the log began, as their earlier
    sales were never seen.
    """
    last_day = updates.agg(F.max(F.to_date("datetime"))).first()[0]
    rows = updates.filter(F.col("prop_id").isNotNull() & F.col("status").isNotNull())
    ends = rows.groupBy("prop_id").agg(
        F.min(F.when(F.col("status") == "Sold", F.to_date("datetime"))).alias("sale"),
        F.max(F.struct("datetime", "update_id", "status")).alias("last"),
    )
    listed = latest_properties(properties, ["loc_bin", "type", "list_date"]).filter(F.col("list_date") >= F.lit(since))
    listed = in_region(listed).filter(F.col("type").isNotNull()).select("prop_id", "loc_bin", "list_date")
    left = F.when(F.col("last.status").isin("For Sale", "Pending"), F.lit(last_day)).otherwise(F.to_date("last.datetime"))
    days = F.greatest(F.datediff(F.coalesce("sale", left), "list_date"), F.lit(1))
    counts = ends.join(listed, "prop_id").groupBy("loc_bin", days.alias("days")).agg(
        F.count("*").alias("n"), F.count("sale").alias("sold")
    )
    # One row per location bin and day count is left, so these running sums are short.
    by_days = Window.partitionBy("loc_bin").orderBy("days")
    at_risk = F.sum("n").over(Window.partitionBy("loc_bin").orderBy(F.col("days").desc()))
    sales = counts.withColumn("at_risk", at_risk).filter("sold > 0")
    # If all that are left sell at once, the share is 0, and no later row follows.
    stay = F.when(F.col("sold") < F.col("at_risk"), F.log1p(-F.col("sold") / F.col("at_risk")))
    share = F.when(F.col("sold") == F.col("at_risk"), 0.0).otherwise(F.exp(F.sum(stay).over(by_days)))
    return sales.select("loc_bin", "days", "at_risk", "sold", share.alias("unsold_share"))
