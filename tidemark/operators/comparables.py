"""The most similar sales of each listing, over numbers and categories with missing values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.valuation import unsold_listings

NUMBERS = ["sqft", "bedrooms", "bathrooms", "building_age"]
CATEGORIES = ["style", "garage"]
FEATURES = [*NUMBERS, *CATEGORIES]
#: Distances are compared at this many decimals.
DECIMALS = 9
#: Into about how many tasks the listings are dealt, and how many sales of similar area are compared first.
PARTS = 64
FIRST_LOOK = 64


def _distance(ranges: dict[str, float]) -> Column:
    """Mean difference, from 0 to 1, of the features known on both sides (``x`` and ``p_x``)."""
    parts = []
    for name in FEATURES:
        a, b = F.col(name), F.col(f"p_{name}")
        differs = (a != b).cast("double") if name in CATEGORIES else F.abs(a - b) / ranges[name] if ranges[name] else (a - b) * 0.0
        parts.append(differs.cast("double"))
    known = sum((p.isNotNull().cast("int") for p in parts), F.lit(0))
    return F.round(sum((F.coalesce(p, F.lit(0.0)) for p in parts), F.lit(0.0)) / known, DECIMALS)


def _nearest(places: np.ndarray, sales: np.ndarray, ranges: np.ndarray, n: int) -> Iterator[np.ndarray]:
    """For each listing the sales, sorted by area, that can be among its ``n`` most similar once distances are rounded.

    Columns are ``FEATURES``, categories as numbers, the missing NaN. The area is always known and is one of
    at most six features, so a sale's distance is at least a sixth of its difference in area.
    """
    missing, area = np.isnan(sales), sales[:, 0]

    def distances(row: np.ndarray, lo: int, hi: int) -> np.ndarray:
        unknown = missing[lo:hi] | np.isnan(row)
        apart = np.abs(sales[lo:hi] - row) / ranges
        apart[:, len(NUMBERS):] = apart[:, len(NUMBERS):] > 0
        apart[unknown] = 0.0
        return apart.sum(axis=1) / (len(FEATURES) - unknown.sum(axis=1))

    for row in places:
        lo, hi = 0, len(sales)
        if hi > FIRST_LOOK:
            start = min(max(0, int(np.searchsorted(area, row[0])) - FIRST_LOOK // 2), hi - FIRST_LOOK)
            bound = np.partition(distances(row, start, start + FIRST_LOOK), n - 1)[n - 1] if n <= FIRST_LOOK else np.inf
            reach = len(FEATURES) * (bound + 2 * 10.0**-DECIMALS) * ranges[0]
            lo, hi = np.searchsorted(area, row[0] - reach, "left"), np.searchsorted(area, row[0] + reach, "right")
        d = distances(row, lo, hi)
        last = np.partition(d, n - 1)[n - 1] if n < len(d) else np.inf
        yield lo + np.flatnonzero(d <= last + 2 * 10.0**-DECIMALS)


def comparable_sales(cohort: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` nearest sales of the same type and neighbourhood for every unsold listing.

    The listings of a neighbourhood are dealt to tasks by their share of all listings. Each task gets
    the neighbourhood's sales once and returns only the few that can be among the nearest. Of sales
    with equal features only the first ``n`` can be returned, so only they are compared. ``cohort`` is
    read several times.
    """
    spreads = cohort.agg(*[(F.max(c) - F.min(c)).cast("double").alias(c) for c in NUMBERS]).first().asDict()
    ranges = {c: v or 0.0 for c, v in spreads.items()}
    area = F.concat_ws("\n", "type", "model_loc").alias("area")
    known = F.col("model_loc").isNotNull()
    listings = unsold_listings(cohort).filter(known).select(
        F.monotonically_increasing_id().alias("listing"), area, "update_id", "pid", "price", *FEATURES
    ).checkpoint()
    alike = Window.partitionBy("area", *FEATURES).orderBy("update_id", "pid", "price")
    sales = cohort.filter(known & (F.col("status") == "Sold")).select(area, "update_id", "pid", "price", "datetime", *FEATURES)
    sales = sales.withColumn("_r", F.row_number().over(alike)).filter(F.col("_r") <= n).drop("_r")
    sales = sales.withColumn("sale", F.monotonically_increasing_id()).checkpoint()

    # One row for each type and neighbourhood.
    sizes = listings.groupBy("area").agg(F.count(F.lit(1)).alias("_n"))
    parts = F.greatest(F.ceil(PARTS * F.col("_n") / F.lit(max(listings.count(), 1))), F.lit(1)).cast("int").alias("parts")
    shares = F.broadcast(sizes.select("area", parts))
    numbers = [F.col(c).cast("double").alias(c) for c in NUMBERS]
    dealt = listings.join(shares, "area").select("area", F.pmod("listing", "parts").cast("int").alias("part"), "listing", *numbers, *CATEGORIES)
    offered = sales.join(shares, "area").select(
        "area", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "sale", *numbers, *CATEGORIES
    )
    # A range of 0 leaves no difference to divide.
    widths = np.array([ranges[c] or 1.0 for c in NUMBERS] + [1.0] * len(CATEGORIES))

    def search(listings: pd.DataFrame, sales: pd.DataFrame) -> pd.DataFrame:
        sales = sales.sort_values("sqft")
        both = pd.concat([listings[FEATURES], sales[FEATURES]])
        for c in CATEGORIES:
            codes = pd.factorize(both[c])[0].astype(float)
            both[c] = np.where(codes < 0, np.nan, codes)
        values = both.to_numpy(dtype=float)
        found = list(_nearest(values[:len(listings)], values[len(listings):], widths, n)) if len(sales) else [[] for _ in range(len(listings))]
        near = np.concatenate([*found, []]).astype(int)
        return pd.DataFrame({"listing": np.repeat(listings["listing"].to_numpy(), [len(f) for f in found]), "sale": sales["sale"].to_numpy()[near]})

    sides = [rows.select(*[F.col(c).alias(c) for c in rows.columns]).repartition(PARTS, "area", "part").groupBy("area", "part") for rows in (dealt, offered)]
    near = sides[0].cogroup(sides[1]).applyInPandas(search, "listing long, sale long")
    pairs = near.join(listings, "listing").join(sales.select("sale", *[F.col(c).alias(f"p_{c}") for c in sales.columns if c not in ("area", "sale")]), "sale")
    best = Window.partitionBy("listing").orderBy("distance", "p_update_id", "p_pid", "p_price")
    ranked = pairs.withColumn("distance", _distance(ranges)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    return ranked.select(
        "update_id", "pid", "price", "rank", F.col("p_update_id").alias("sale_update_id"), F.col("p_pid").alias("sale_pid"),
        F.col("p_price").alias("sale_price"), F.to_date("p_datetime").alias("sale_date"), "distance",
    )
