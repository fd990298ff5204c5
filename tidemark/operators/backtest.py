"""The valuation tested on past sales: each month is priced from the sales before it.

A run is one month's test. Every sale takes part in the run of its own month, as a test row, and
in those of all later months, as a known sale. The whole model is fitted for all runs at once,
grouped by run: neighbourhood rates, their fallbacks and the sums of the regression. Only the
sums of each run reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.linear import solve_normal
from tidemark.operators.nearby import Plane
from tidemark.operators.quantiles import grouped_median
from tidemark.operators.valuation import KNN_SHARE, nearest_rates, placed_sales, price_design

#: A row is priced if it satisfies the known sales' own dependencies to this relative precision.
DETERMINED = 1e-7
#: What the model reads of a sale, which is repeated for each later month.
USED = [
    "update_id", "datetime", "status", "price", "sqft", "rate", "lat", "lon", "postal_first", "model_loc", "style", "garage",
    "bathrooms", "building_age", "waterfront",
]
FIT_SCHEMA = (
    "run date, intercept double, slopes array<double>, styles array<string>, "
    "dependencies array<struct<slopes: array<double>, value: double>>"
)


def _runs(sold: DataFrame) -> DataFrame:
    """Each sale in the run of its month and in those of later months."""
    month = F.trunc(F.to_date("datetime"), "month")
    dated = sold.withColumn("month", month)
    months = sorted(r[0] for r in dated.select("month").distinct().collect())
    every = F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>")
    runs = dated.select("*", F.explode(F.filter(every, lambda m: m >= F.col("month"))).alias("run"))
    return runs.withColumn("known", F.col("month") < F.col("run"))


def _with_rates(runs: DataFrame) -> DataFrame:
    """``local_rate`` of every row from the known sales of its run: nearest sales, else the means of its area."""
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rated = F.col("known") & F.col("rate").isNotNull()

    def scale(c: str) -> Column:
        found = F.stddev_samp(F.when(rated & placed, F.col(c)))
        return F.coalesce(F.nullif(found, F.lit(0.0)), F.lit(1.0)).alias(c)

    # One row for each month of the history.
    stats = runs.groupBy("run").agg(F.greatest(F.floor(KNN_SHARE * F.count_if("known")), F.lit(1)).alias("k"), scale("lat"), scale("lon"))
    stats = stats.orderBy("run").collect()
    planes = [Plane(int(r["k"]) + 1, r["lat"], r["lon"]) for r in stats]
    months = F.array(*[F.lit(r["run"]) for r in stats]) if stats else F.array().cast("array<date>")
    # A place is priced from the month of its first sale on, a sale known from the month after its own.
    own = (F.array_position(months, F.col("month")) - 1).cast("int")
    tests = runs.filter(placed & ~F.col("known"))
    places = tests.groupBy("lat", "lon").agg(F.min(own).alias("first")).checkpoint()
    sales = placed_sales(tests.filter(F.col("rate").isNotNull() & (own < len(stats) - 1)), own + 1, max((p.need for p in planes), default=1))
    knn = nearest_rates(places, sales, planes).select(F.get(months, F.col("plane")).alias("run"), "lat", "lon", "knn_rate")

    out = runs.join(knn, ["run", "lat", "lon"], "left")
    for name in ("postal_first", "model_loc"):
        means = runs.filter(rated).groupBy(F.col("run").alias("_run"), F.col(name).alias("_key")).agg(F.avg("rate").alias(f"_by_{name}"))
        out = out.join(means, (F.col("run") == F.col("_run")) & F.col(name).eqNullSafe(F.col("_key")), "left").drop("_run", "_key")
    return out.withColumn("local_rate", F.coalesce("knn_rate", "_by_postal_first", "_by_model_loc"))


def _fits(rows: DataFrame, size: int) -> DataFrame:
    """The regression of each run, from sums over its known sales with all predictors."""
    known = rows.filter(F.col("known") & F.col("price").isNotNull() & F.forall("x", lambda v: v.isNotNull()))
    columns = [F.get("x", F.lit(i)) for i in range(size)]
    means = known.groupBy("run").agg(
        F.avg("price").alias("_y"), *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(columns)], F.collect_set("style").alias("styles")
    )
    centred = known.join(F.broadcast(means.drop("styles")), "run").select(
        "run", (F.col("price") - F.col("_y")).alias("y"), *[(c - F.col(f"_m{i}")).alias(f"c{i}") for i, c in enumerate(columns)]
    )
    products = [F.sum(F.col(f"c{i}") * F.col(f"c{j}")).alias(f"g{i}_{j}") for i in range(size) for j in range(i, size)]
    sums = centred.groupBy("run").agg(*products, *[F.sum(F.col(f"c{i}") * F.col("y")).alias(f"r{i}") for i in range(size)])
    fits = []
    for r in sums.join(means, "run").collect():
        gram = np.array([[r[f"g{min(i, j)}_{max(i, j)}"] for j in range(size)] for i in range(size)])
        centre = np.array([r[f"_m{i}"] for i in range(size)])
        names = [str(i) for i in range(size)]
        coef, dropped = solve_normal(gram, np.array([r[f"r{i}"] for i in range(size)]), names)
        kept, slopes, dependencies = [int(c) for c in coef], np.zeros(size), []
        slopes[kept] = list(coef.values())
        for j in map(int, dropped):
            # What the column is in terms of the kept ones; a row that breaks this isn't determined.
            row = np.zeros(size)
            if kept:
                row[kept] = -np.linalg.solve(gram[np.ix_(kept, kept)], gram[kept, j])
            row[j] = 1.0
            dependencies.append((row.tolist(), float(row @ centre)))
        fits.append((r["run"], float(r["_y"] - slopes @ centre), slopes.tolist(), sorted(r["styles"]), dependencies))
    return rows.sparkSession.createDataFrame(fits, FIT_SCHEMA)


def _dot(a: Column, b: Column, absolute: bool = False) -> Column:
    product = F.zip_with(a, b, lambda x, y: F.abs(x * y) if absolute else x * y)
    return F.aggregate(product, F.lit(0.0), lambda total, x: total + x)


def predicted_sales(cohort: DataFrame) -> DataFrame:
    """Every sale of the cohort with ``month`` and ``pred``, its price as the sales of earlier months predict it.

    ``pred`` is NULL if a predictor is, if no earlier sale has the style, or if the earlier sales
    leave the value open (a single year of building, say, tells nothing about age).
    """
    rated = _with_rates(_runs(cohort.filter(F.col("status") == "Sold"))).checkpoint()
    ages = rated.groupBy("run").agg(F.avg(F.when(F.col("known"), F.col("building_age"))).alias("_age"))
    styles = sorted(r[0] for r in rated.select("style").distinct().collect() if r[0] is not None)
    design = price_design(styles, F.coalesce("_age", F.lit(0.0)))
    # A missing style, rate or area leaves the design incomplete.
    whole = F.col("style").isNotNull() & F.col("local_rate").isNotNull() & F.col("sqft").isNotNull()
    rows = rated.join(F.broadcast(ages), "run").withColumn(
        "x", F.array(*[F.when(whole, c.cast("double")) for c in design.values()])
    ).drop("_age").checkpoint()
    fits = F.broadcast(_fits(rows, len(design)))
    tests = rows.filter(~F.col("known")).join(fits, "run", "left")

    def holds(d: Column) -> Column:
        size = F.abs(d["value"]) + _dot(d["slopes"], F.col("x"), absolute=True)
        return F.abs(_dot(d["slopes"], F.col("x")) - d["value"]) <= DETERMINED * size

    priced = F.array_contains("styles", F.col("style")) & F.forall("dependencies", holds)
    pred = F.when(priced, F.col("intercept") + _dot(F.col("slopes"), F.col("x")))
    return tests.withColumn("pred", pred).drop("x", "known", "run", "intercept", "slopes", "styles", "dependencies")


def backtest_valuation(cohort: DataFrame) -> DataFrame:
    """Sales, priced sales and median errors per month and neighbourhood. Later sales change no earlier month."""
    error = F.try_divide(F.col("pred") - F.col("price"), F.nullif(F.col("price").cast("double"), F.lit(0.0)))
    rows = predicted_sales(cohort.select(*USED)).select("month", "model_loc", error.alias("error")).withColumn("size", F.abs("error")).checkpoint()
    keys = ["month", "model_loc"]
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sold"), F.count("error").alias("n_scored"))
    for name, c in (("median_error", "error"), ("median_abs_error", "size")):
        medians = grouped_median(rows, keys, c).select(F.col("month").alias("_m"), F.col("model_loc").alias("_l"), F.col("median").alias(name))
        out = out.join(medians, (F.col("month") == F.col("_m")) & F.col("model_loc").eqNullSafe(F.col("_l")), "left").drop("_m", "_l")
    return out
