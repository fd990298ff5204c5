"""A monthly index of sale prices that compares like with like.

One least-squares fit explains the logarithm of every sale price by the home's features and an
effect of its month. Only sums per month leave the data: the features' coefficients follow from
the differences within months, and a month's effect is what its mean price leaves over. So the fit
stays small however many months there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of a feature's variation below which it counts as fixed by the others.
TOLERANCE = 1e-9
INDEX_SCHEMA = "month date, n long, price_index double, unadjusted_index double"


def within_month_fit(n: np.ndarray, x: np.ndarray, y: np.ndarray, gram: np.ndarray, xy: np.ndarray) -> np.ndarray:
    """Month effects less the first month's, NaN where the sales don't determine the difference.

    ``x`` and ``y`` hold each month's mean features and mean response, ``gram`` and ``xy`` the sums of
    products over all sales.
    """
    scale = np.sqrt(np.diag(gram))
    used = scale > 0
    x, scale = x[:, used] * np.sqrt(n.sum()) / scale[used], scale[used]
    share = n / n.sum()
    within = gram[np.ix_(used, used)] / np.outer(scale, scale) - (x * share[:, None]).T @ x
    moved = xy[used] / scale * np.sqrt(1 / n.sum()) - (x * share[:, None]).T @ y
    values, vectors = np.linalg.eigh(within)
    free = values <= TOLERANCE
    known = vectors[:, ~free]
    slopes = known @ ((known.T @ moved) / values[~free])
    apart = x - x[:1]
    effects = y - y[0] - apart @ slopes
    return np.where(np.abs(apart @ vectors[:, free]).sum(axis=1) > 1e-6, np.nan, effects)


def sale_price_index(cohort: DataFrame, least_price: int = 100000) -> DataFrame:
    """Per month of sales: their number, the adjusted index and the plain one (100 in the first month).

    The features are the logarithm of the area, bathrooms, building age (its mean where unknown),
    neighbourhood and style. Sales without one of the others are left out. The adjusted index is NULL
    where no sales tell the month's effect from those of the features.
    """
    spark = cohort.sparkSession
    sales = cohort.filter((F.col("status") == "Sold") & (F.col("price") >= least_price) & (F.col("sqft") > 0))
    age = F.coalesce(F.col("building_age").cast("double"), F.lit(sales.agg(F.avg("building_age")).first()[0]), F.lit(0.0))
    rows = sales.filter("style is not null and bathrooms is not null and model_loc is not null").select(
        F.trunc(F.to_date("datetime"), "month").alias("month"), F.log(F.col("price").cast("double")).alias("y"), "style", "model_loc",
        F.log("sqft").alias("area"), F.col("bathrooms").cast("double").alias("bathrooms"), age.alias("age"),
    )
    # Styles and neighbourhoods are short lists by nature.
    seen = rows.agg(
        F.collect_set("style").alias("style"), F.collect_set("model_loc").alias("model_loc"),
        *[F.avg(c).alias(c) for c in ("y", "area", "bathrooms", "age")],
    ).first()
    if seen["y"] is None:
        return spark.createDataFrame([], INDEX_SCHEMA)
    features = [F.col(c) - seen[c] for c in ("area", "bathrooms", "age")]
    features += [(F.col(c) == level).cast("double") for c in ("style", "model_loc") for level in sorted(seen[c])]
    names = [f"x{i}" for i in range(len(features))]
    rows = rows.select("month", (F.col("y") - seen["y"]).alias("y"), *[f.alias(name) for f, name in zip(features, names)])
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in [*names[i:], "y"]]
    months = rows.groupBy("month").agg(
        F.count("*").alias("n"), F.avg("y").alias("y"), F.array(*[F.avg(c) for c in names]).alias("x"), F.array(*products).alias("p")
    ).orderBy("month").collect()
    total = iter(np.sum([m["p"] for m in months], axis=0))
    gram, xy = np.zeros((len(names), len(names))), np.zeros(len(names))
    for i in range(len(names)):
        for j in range(i, len(names)):
            gram[i, j] = gram[j, i] = next(total)
        xy[i] = next(total)
    n, x, y = (np.array([m[c] for m in months], float) for c in ("n", "x", "y"))
    effects = within_month_fit(n, x, y, gram, xy)
    out = [
        (m["month"], m["n"], None if np.isnan(e) else float(100 * np.exp(e)), float(100 * np.exp(m["y"] - y[0])))
        for m, e in zip(months, effects)
    ]
    return spark.createDataFrame(out, INDEX_SCHEMA)
