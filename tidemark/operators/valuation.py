"""Valuation of active listings: neighbourhood rates, a sale-price regression, value scores
and the ranked tables built on them."""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark import config
from tidemark.operators.dedup import keep_first
from tidemark.operators.history import add_model_loc, in_region
from tidemark.operators.linear import LinearFit, complete_rows, fit_ols, indicator_design, known_level
from tidemark.operators.market import _rate, blended_sqft
from tidemark.operators.nearby import Plane, near_chunks, rank_distance, solve_nearby
from tidemark.operators.quantiles import exact_median
from tidemark.operators.warehouse import dense_number
from tidemark.session import stored

COHORT_COLUMNS = [
    "update_id", "pid", "status", "price", "sqft", "rate", "postal_first", "loc_bin", "model_loc", "lat", "lon",
]
# History columns a cohort row carries for the models and the display tables.
CARRIED = [
    "update_id", "prop_id", "datetime", "status", "price", "mls_no", "pid", "address", "unit", "city",
    "postal_first", "peninsula", "loc_bin", "type", "style", "list_date", "sqft_mla", "sqft_tla",
    "bathrooms", "building_age", "garage", "waterfront", "lat", "lon",
]
# Those that only the display tables read.
DISPLAY_COLUMNS = ["mls_no", "address", "unit", "city", "peninsula", "list_date"]
KNN_SHARE = 0.03
KNN_FRACTIONS = (0.01, 0.02, 0.03, 0.05, 0.1)
MAX_PRED = 1500000


def model_columns(display: Sequence[str] = DISPLAY_COLUMNS) -> list[str]:
    """The columns the models read and the named ones of ``DISPLAY_COLUMNS``, in the order of ``CARRIED``."""
    return [c for c in CARRIED if c not in DISPLAY_COLUMNS or c in display]


def known_homes(rows: DataFrame) -> DataFrame:
    """The Halifax area's homes with an area, of properties or of rows that carry their columns."""
    return in_region(rows).filter(
        F.col("type").isin(config.HOME_TYPES) & (F.col("sqft_mla").isNotNull() | F.col("sqft_tla").isNotNull())
    )


def valuation_cohort(hist: DataFrame, more: Sequence[str] = (), display: Sequence[str] = DISPLAY_COLUMNS) -> DataFrame:
    """Halifax-area homes under a million with an area: first row per (pid, status, price).

    ``display`` names the display columns to carry, ``more`` further columns of ``hist``.
    """
    rows = known_homes(hist).filter(F.col("price") < 1000000).select(*model_columns(display), *more)
    first = keep_first(rows, ["pid", "status", "price"], ["datetime", "update_id"])
    sqft = blended_sqft(F.col("sqft_mla"), F.col("sqft_tla"))
    return add_model_loc(first.withColumn("sqft", sqft).withColumn("rate", _rate(F.col("price"), F.col("sqft"))))


def unsold_listings(cohort: DataFrame) -> DataFrame:
    """For-sale cohort rows whose parcel has no sale in the cohort (NULL parcels match)."""
    sold = cohort.filter(F.col("status") == "Sold").select(F.col("pid").alias("_spid")).distinct()
    fs = cohort.filter(F.col("status") == "For Sale")
    return fs.join(sold, fs["pid"].eqNullSafe(sold["_spid"]), "left_anti")


def area_rates(cohort: DataFrame) -> DataFrame:
    """Mean sold price per square foot by postal prefix and by location (peninsula split)."""
    sold = cohort.filter((F.col("status") == "Sold") & F.col("rate").isNotNull())
    by_postal = sold.groupBy(F.col("postal_first").alias("area_key")).agg(
        F.avg("rate").alias("mean_rate"), F.count(F.lit(1)).alias("n")
    ).select(F.lit("postal_first").alias("level"), "area_key", "mean_rate", "n")
    by_loc = sold.groupBy(F.col("model_loc").alias("area_key")).agg(
        F.avg("rate").alias("mean_rate"), F.count(F.lit(1)).alias("n")
    ).select(F.lit("loc_bin").alias("level"), "area_key", "mean_rate", "n")
    return by_postal.unionByName(by_loc)


def placed_sales(sold: DataFrame, first: Column, most: int) -> DataFrame:
    """The sales that can be among anyone's ``most`` nearest, in the form ``solve_nearby`` reads.

    Of the sales at one spot (known from the same moment on) only the first ``most`` by update_id can be.
    """
    spot = Window.partitionBy("lat", "lon", "first").orderBy("update_id", "rate")
    rows = sold.select("lat", "lon", first.cast("int").alias("first"), "update_id", "rate", F.lit(1).alias("weight"))
    return rows.withColumn("_r", F.row_number().over(spot)).filter(F.col("_r") <= most).drop("_r").checkpoint()


def mean_rate(d: np.ndarray, rates: np.ndarray, unit: float) -> float:
    """Mean by inverse distance, in units of the next sale's distance; if that is 0, all weigh the same."""
    if not unit:
        return float(rates.mean())
    weight = 1 / np.clip(d / unit, 1e-6, 1 - 1e-6)
    return float(weight @ rates / weight.sum())


def nearest_rates(places: DataFrame, sales: DataFrame, planes: list[Plane]) -> DataFrame:
    """Mean rate of the ``need - 1`` nearest sales by inverse distance: lat, lon, plane, knn_rate.

    ``places`` has lat, lon and ``first``, the first plane that asks for it; ``sales`` is made by ``placed_sales``.
    """

    def solve(places: pd.DataFrame, sales: pd.DataFrame) -> pd.DataFrame:
        sales = sales.sort_values(["update_id", "rate"], na_position="first")
        found = []
        for i, plane in enumerate(planes):
            known, asked = sales[sales["first"] <= i], places[places["first"] <= i]
            if known.empty or asked.empty:
                continue
            x, y, px, py = (rows[c].to_numpy() / s for rows in (asked, known) for c, s in (("lat", plane.lat), ("lon", plane.lon)))
            rates, k, means = known["rate"].to_numpy(), plane.need - 1, np.empty(len(asked))
            for chunk, near in near_chunks(x, y, px, py, None, plane.need):
                nx, ny, near_rates = px[near], py[near], rates[near]
                for t in chunk:
                    d = np.sqrt((nx - x[t]) ** 2 + (ny - y[t]) ** 2)
                    if len(d) <= k:
                        means[t] = mean_rate(d, near_rates, d.max())
                        continue
                    edges = np.partition(d, (k - 1, k))
                    inner, tied = np.flatnonzero(d < edges[k - 1]), np.flatnonzero(d == edges[k - 1])
                    first = np.concatenate([inner, tied[:k - len(inner)]])
                    means[t] = mean_rate(d[first], near_rates[first], edges[k])
            found.append(pd.DataFrame({"lat": asked["lat"], "lon": asked["lon"], "plane": i, "knn_rate": means}))
        return pd.concat(found) if found else pd.DataFrame({"lat": [], "lon": [], "plane": [], "knn_rate": []})

    return solve_nearby(places, sales, planes, solve, "lat double, lon double, plane int, knn_rate double")


def _placed() -> Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def _scales(cohort: DataFrame) -> tuple[int, float, float]:
    """The number of sales, and the sample deviations of the coordinates of those with a rate and a place."""
    is_train = (F.col("status") == "Sold") & F.col("rate").isNotNull() & _placed()
    found = cohort.agg(
        F.count_if(F.col("status") == "Sold"), *[F.stddev_samp(F.when(is_train, F.col(c))) for c in ("lat", "lon")]
    ).first()
    return found[0], found[1] or 1.0, found[2] or 1.0


def knn_rate(cohort: DataFrame, k: int | None = None) -> DataFrame:
    """Inverse-distance-weighted mean rate of the ``k`` nearest sales at each cohort location.

    Coordinates are scaled by the sales' sample deviations.
    """
    n_sold, slat, slon = _scales(cohort)
    k = k or max(1, int(math.floor(KNN_SHARE * n_sold)))
    train = cohort.filter((F.col("status") == "Sold") & F.col("rate").isNotNull() & _placed())
    places = cohort.filter(_placed()).select("lat", "lon", F.lit(0).alias("first")).distinct().checkpoint()
    rates = nearest_rates(places, placed_sales(train, F.lit(0), k + 1), [Plane(k + 1, slat, slon)])
    return rates.select("lat", "lon", "knn_rate")


def local_rate(cohort: DataFrame, k: int | None = None) -> DataFrame:
    """Cohort rows with the rate of their location: KNN, else postal-prefix mean, else location mean."""
    knn = stored(knn_rate(cohort, k))
    sold = cohort.filter((F.col("status") == "Sold") & F.col("rate").isNotNull())
    by_postal = sold.groupBy(F.col("postal_first").alias("_pf")).agg(F.avg("rate").alias("_postal_rate"))
    by_loc = sold.groupBy(F.col("model_loc").alias("_ml")).agg(F.avg("rate").alias("_loc_rate"))
    out = (
        cohort.join(knn, ["lat", "lon"], "left")
        .join(by_postal, cohort["postal_first"].eqNullSafe(by_postal["_pf"]), "left")
        .join(by_loc, cohort["model_loc"].eqNullSafe(by_loc["_ml"]), "left")
    )
    rate = F.coalesce("knn_rate", "_postal_rate", "_loc_rate")
    source = (
        F.when(F.col("knn_rate").isNotNull(), "knn")
        .when(F.col("_postal_rate").isNotNull(), "postal")
        .when(F.col("_loc_rate").isNotNull(), "loc")
    )
    return out.withColumn("local_rate", rate).withColumn("source", source).drop("_pf", "_ml", "_postal_rate", "_loc_rate", "knn_rate")


def tune_knn_neighbours(cohort: DataFrame, fractions: Sequence[float] = KNN_FRACTIONS) -> DataFrame:
    """Leave-one-out error of the nearest-sales rate for several numbers of neighbours, given as shares of the sales.

    The sales around a spot are ranked once for all shares and for every sale at that spot. Only the
    sale itself is left out; others at its spot stay neighbours.
    """
    n_sold, slat, slon = _scales(cohort)
    shares = sorted(fractions)
    ks = [max(1, math.floor(share * n_sold)) for share in shares]
    # Besides the k nearest, a sale needs the next one's distance, and itself is among them.
    plane = Plane(max(ks) + 2, slat, slon)
    sold = cohort.filter((F.col("status") == "Sold") & F.col("rate").isNotNull() & _placed())
    order = Window.partitionBy("lat", "lon").orderBy("update_id", "rate")
    sales = sold.select("lat", "lon", "rate", (F.row_number().over(order) - 1).alias("place")).checkpoint()

    def solve(sales: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values(["update_id", "rate"], na_position="first")
        x, y, px, py = (rows[c].to_numpy() / s for rows in (sales, others) for c, s in (("lat", slat), ("lon", slon)))
        rates, own, place = others["rate"].to_numpy(), sales["rate"].to_numpy(), sales["place"].to_numpy()
        errors = np.full((len(sales), len(ks)), np.nan)
        for chunk, near in near_chunks(x, y, px, py, None, plane.need):
            nx, ny, near_rates, spot = px[near], py[near], rates[near], None
            for t in chunk[np.lexsort((y[chunk], x[chunk]))]:
                if spot != (x[t], y[t]):
                    spot = (x[t], y[t])
                    d = np.sqrt((nx - x[t]) ** 2 + (ny - y[t]) ** 2)
                    within = np.flatnonzero(d <= rank_distance(d, None, plane.need))
                    within = within[np.argsort(d[within], kind="stable")][:plane.need]
                    ranked, ranked_rates = d[within], near_rates[within]
                # The spot's own sales come first, in the order of their places.
                d, r = (np.delete(v, place[t]) if place[t] < len(v) else v for v in (ranked, ranked_rates))
                for i, k in enumerate(ks):
                    if len(d):
                        errors[t, i] = mean_rate(d[:k], r[:k], d[min(k, len(d) - 1)]) - own[t]
        return pd.DataFrame(errors, columns=[f"e{i}" for i in range(len(ks))])

    schema = ", ".join(f"e{i} double" for i in range(len(ks)))
    errors = solve_nearby(sales, placed_sales(sold, F.lit(0), plane.need), [plane], solve, schema)
    errors = errors.select(*[F.nanvl(c, F.lit(None)).alias(c) for c in errors.columns])
    sums = [
        m.alias(f"{name}{i}") for i in range(len(ks)) for name, m in (
            ("n", F.count(f"e{i}")), ("rmse", F.sqrt(F.avg(F.pow(f"e{i}", F.lit(2))))), ("mae", F.avg(F.abs(f"e{i}"))),
        )
    ]
    found = errors.agg(*sums).first()
    known = [(found[f"rmse{i}"], i) for i in range(len(ks)) if found[f"rmse{i}"] is not None]
    best = min(known)[1] if known else None
    rows = [(share, k, found[f"n{i}"], found[f"rmse{i}"], found[f"mae{i}"], i == best) for i, (share, k) in enumerate(zip(shares, ks))]
    return cohort.sparkSession.createDataFrame(rows, "fraction double, k long, n long, rmse double, mae double, is_best boolean")


def price_design(style_levels: list, age_mean: float | Column) -> dict:
    """Main effects first, then one local-rate-times-area slope per style level."""
    d = {
        "garage": F.col("garage").cast("double"),
        "bathrooms": F.col("bathrooms").cast("double"),
        "building_age": F.coalesce(F.col("building_age").cast("double"), age_mean if isinstance(age_mean, Column) else F.lit(age_mean)),
        "waterfront_access": F.coalesce(F.col("waterfront").contains("Access:"), F.lit(False)).cast("double"),
    }
    d.update({
        f"rate_sqft[{s}]": F.when(F.col("style") == F.lit(s), F.col("local_rate") * F.col("sqft")).otherwise(F.lit(0.0))
        for s in style_levels
    })
    return d


def fit_sale_price(rated: DataFrame) -> tuple[LinearFit, dict, list]:
    """Fit price on the local rate times area by style, garage, bathrooms, age and waterfront."""
    sold = rated.filter(F.col("status") == "Sold")
    age_mean = sold.agg(F.avg("building_age")).first()[0]
    age_mean = float(age_mean) if age_mean is not None else 0.0
    guard = F.col("style").isNotNull() & F.col("local_rate").isNotNull() & F.col("sqft").isNotNull()
    train = complete_rows(sold.filter(guard), F.col("price"), price_design([], age_mean))
    _, styles = indicator_design(train, "style", "")
    design = price_design(styles, age_mean)
    fit = fit_ols(train, F.col("price"), design)
    return fit, design, styles


def predict_sale_price(cohort: DataFrame, k: int | None = None) -> DataFrame:
    """Predicted sale price of each unsold for-sale listing; predictions of $1.5M or more are dropped."""
    rated = stored(local_rate(cohort, k))
    fit, design, styles = fit_sale_price(rated)
    targets = unsold_listings(rated)
    ok = known_level("style", styles) & F.col("local_rate").isNotNull() & F.col("sqft").isNotNull()
    pred = F.when(ok, fit.predict(design))
    return targets.withColumn("pred", pred).filter(F.col("pred") < MAX_PRED)


def value_scores(predicted: DataFrame) -> DataFrame:
    """Excess value of each prediction and its robust z-score (median and scaled MAD).

    Both medians are exact and found by counting, so no task or driver holds the column.
    """
    rows = stored(predicted.withColumn("xsv", F.col("pred") - F.col("price")).withColumn(
        "xsv_pct", F.try_divide(F.col("xsv"), F.nullif(F.col("price").cast("double"), F.lit(0.0)))
    ))
    med = exact_median(rows, "xsv_pct")
    if med is None:
        return rows.withColumn("xsv_z", F.lit(None).cast("double"))
    mad = exact_median(rows.select(F.abs(F.col("xsv_pct") - F.lit(med)).alias("dev")), "dev")
    scale = config.MAD_SCALE * mad if mad else None
    z = (F.col("xsv_pct") - F.lit(med)) / F.lit(scale) if scale else F.lit(None).cast("double")
    return rows.withColumn("xsv_z", z)


SCORED_COLUMNS = ["update_id", "pid", "address", "datetime", "list_date", "price", "pred", "xsv_z"]


def latest_in_area(scored: DataFrame, n: int = 15, columns: Sequence[str] = SCORED_COLUMNS) -> DataFrame:
    """The ``n`` most recently scraped scored listings on the peninsula."""
    return (
        scored.filter(F.col("peninsula").isNotNull())
        .orderBy(F.col("datetime").desc(), F.col("update_id"))
        .limit(n)
        .select(*columns)
    )


def _recent_extreme(scored: DataFrame, as_of: _dt.datetime, n: int, lowest: bool, columns: Sequence[str]) -> DataFrame:
    since = as_of.date() - _dt.timedelta(days=14)
    z = F.col("xsv_z").asc_nulls_last() if lowest else F.col("xsv_z").desc_nulls_last()
    top = scored.filter(F.col("list_date") > F.lit(since)).orderBy(z, F.col("update_id")).limit(n)
    # At most n rows: one per parcel, the best ranked.
    order = F.struct(F.coalesce(F.col("xsv_z") * (1 if lowest else -1), F.lit(float("inf"))), F.col("update_id"))
    return top.groupBy("pid").agg(F.min_by(F.struct(*columns), order).alias("r")).select("r.*")


def most_overpriced(
    scored: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF, n: int = 15, columns: Sequence[str] = SCORED_COLUMNS
) -> DataFrame:
    """Recently listed homes asking most above the model (lowest scores)."""
    return _recent_extreme(scored, as_of, n, lowest=True, columns=columns)


def most_underpriced(
    scored: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF, n: int = 15, columns: Sequence[str] = SCORED_COLUMNS
) -> DataFrame:
    """Recently listed homes asking most below the model (highest scores)."""
    return _recent_extreme(scored, as_of, n, lowest=False, columns=columns)


STREET_COLUMNS = ["update_id", "pid", "address", "datetime", "price", "pred", "xsv_z"]


def search_street(scored: DataFrame, pattern: str = "Alder", columns: Sequence[str] = STREET_COLUMNS) -> DataFrame:
    """Scored listings whose address matches ``pattern`` (case-sensitive), newest first."""
    return (
        scored.filter(F.col("address").rlike(pattern))
        .orderBy(F.col("datetime").desc(), F.col("update_id"))
        .select(*columns)
    )


def listing_table(scored: DataFrame) -> DataFrame:
    """One display row per parcel: date, street with unit, area, prices, size and score in points."""
    first = keep_first(
        scored.select("pid", "datetime", "update_id", "list_date", "address", "unit", "peninsula", "city",
                      "pred", "price", "sqft_mla", "xsv_z"),
        ["pid"], ["datetime", "update_id"],
    )
    return first.select("pid", "list_date", *_display_columns())


def _display_columns() -> list[Column]:
    street = F.split(F.col("address"), ", ", 2).getItem(0)
    display = F.when(F.col("unit").isNotNull(), F.concat(F.col("unit"), F.lit("-"), street)).otherwise(street)
    return [
        display.alias("street_display"),
        F.coalesce("peninsula", "city").alias("area"),
        F.col("pred"), F.col("price"), F.col("sqft_mla"),
        F.bround(F.col("xsv_z") * 100, 0).cast("long").alias("score"),
    ]


def linked_listing_tables(scored: DataFrame, as_of: _dt.datetime = config.DEFAULT_AS_OF) -> DataFrame:
    """The four ranked tables in one relation, a row per section and position, with the link to each listing's page.

    A parcel stands once in a section, at its first place. ``scored`` must carry ``url``.
    """
    every = scored.columns
    newest, z = -F.unix_micros("datetime").cast("double"), F.col("xsv_z")
    sections = [
        ("peninsula", latest_in_area(scored, columns=every), newest),
        ("lowest scores", most_overpriced(scored, as_of, columns=every), z),
        ("highest scores", most_underpriced(scored, as_of, columns=every), -z),
        ("street", search_street(scored, columns=every), newest),
    ]
    tables = [
        rows.select("*", F.lit(name).alias("section"), F.coalesce(rank, F.lit(float("inf"))).alias("_rank")) for name, rows, rank in sections
    ]
    rows = keep_first(reduce(DataFrame.unionByName, tables), ["section", "pid"], ["_rank", "update_id"])
    numbered = dense_number(rows, [F.col(c) for c in ("section", "_rank", "update_id", "pid")])
    firsts = numbered.groupBy("section").agg(F.min("_n").alias("_first"))
    return numbered.join(F.broadcast(firsts), "section").select(
        "section", (F.col("_n") - F.col("_first") + 1).cast("int").alias("position"), "pid",
        F.to_date("datetime").alias("scrape_date"), "url", *_display_columns(),
    ).select("section", "position", "pid", "scrape_date", "street_display", "url", "area", "pred", "price", "sqft_mla", "score")
