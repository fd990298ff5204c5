"""Quantiles: approximate monitoring measures built on mergeable sketches, and exact ranks.

Each sketch is a fixed-size aggregation buffer that is combined map-side and merged after
the shuffle, so its cost does not depend on how many rows a group holds. Exact ranks are found
by repeated counting, which keeps that property.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import week_start
from tidemark.operators.market import _rate

# Relative accuracy parameter of the quantile sketch: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000
# log2 of the HLL register count: 2**14 registers give about 0.8% relative error.
HLL_LG_K = 14
# Steps in which a search for an exact rank counts the values of a group.
BINS = 4096


def approx_weekly_distinct_listings(updates: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct listings seen per week (HLL sketch; exact for small weeks)."""
    return (
        updates.select(week_start(F.col("datetime")).alias("week"), "prop_id")
        .groupBy("week")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("prop_id", lg_k)).alias("approx_listings"))
    )


def approx_rate_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of sold price per main living area, per location bin."""
    rows = events.filter((F.col("status") == "Sold") & F.col("price").isNotNull() & (F.col("sqft_mla") > 0))
    rows = rows.withColumn("rate", _rate(F.col("price"), F.col("sqft_mla")))
    q = F.percentile_approx("rate", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("loc_bin")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("loc_bin", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def approx_days_on_market_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of days on market of sales per (loc_bin, type)."""
    rows = events.filter((F.col("status") == "Sold") & F.col("days_on_market").isNotNull())
    q = F.percentile_approx("days_on_market", [0.5, 0.9], accuracy)
    return (
        rows.groupBy("loc_bin", "type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("loc_bin", "type", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def order_statistics(
    df: DataFrame, keys: list[str], col: str, ranks: Callable[[Column], list[Column]], bins: int = BINS
) -> DataFrame:
    """Exact values at 1-based ranks of a numeric column in each group, NULLs and NaN ignored.

    ``ranks`` makes the wanted ranks from the group's count. For all groups at once, the values
    between a group's bounds are counted in ``bins`` equal steps, and the bounds move to the least
    and greatest value of the step that holds the rank, until they meet. However many values a
    group has, only its counts come together. Returns the keys, ``n`` and ``values`` (an array in
    the order of the ranks).
    """
    whole_column = not keys
    if whole_column:
        df, keys = df.select(F.lit(0).alias("_all"), col), ["_all"]
    names = {k: f"_k{i}" for i, k in enumerate(keys)}
    by = [*names.values(), "_n", "_i", "_rank"]
    value = F.col(col).cast("double")
    counted = df.select(*keys, value.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counted = counted.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    whole = counted.groupBy(*[F.col(k).alias(v) for k, v in names.items()]).agg(
        F.sum("_c").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    ).filter("_n > 0")
    rows = whole.select("*", F.posexplode(F.array(*[r.cast("long") for r in ranks(F.col("_n"))])).alias("_i", "_rank")).checkpoint()
    done = rows.filter("_lo = _hi")
    while not (rows := rows.filter("_lo < _hi")).isEmpty():
        same = F.col("_v").between(F.col("_lo"), F.col("_hi"))
        for k, v in names.items():
            same = same & F.col(k).eqNullSafe(F.col(v))
        # For a whole column there is one row for each rank.
        inside = counted.join(F.broadcast(rows) if whole_column else rows, same)
        step = F.least(F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins), F.lit(bins - 1))
        steps = inside.groupBy(*by, step.alias("_step")).agg(F.sum("_c").alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
        below = F.sum("_c").over(Window.partitionBy(*by).orderBy("_step")) - F.col("_c")
        here = steps.withColumn("_below", below).filter("_rank > _below AND _rank <= _below + _c")
        rows = here.withColumn("_rank", F.col("_rank") - F.col("_below")).select(*names.values(), "_n", "_lo", "_hi", "_i", "_rank").checkpoint()
        done = done.unionByName(rows.filter("_lo = _hi"))
    found = done.groupBy(*names.values(), "_n").agg(F.sort_array(F.collect_list(F.struct("_i", "_lo"))).alias("_found"))
    return found.select(*[F.col(v).alias(k) for k, v in names.items()], F.col("_n").alias("n"), F.col("_found._lo").alias("values"))


def _middle(n: Column) -> list[Column]:
    """The two middle ranks, which are one for an odd count."""
    return [F.floor((n + 1) / 2), F.floor(n / 2) + 1]


def exact_median(values: DataFrame, col: str, bins: int = BINS) -> float | None:
    """The median of a whole column (mean of the two middle values for an even count), NULLs and NaN ignored."""
    found = order_statistics(values, [], col, _middle, bins).first()
    return None if found is None else (found["values"][0] + found["values"][1]) / 2


def grouped_median(df: DataFrame, keys: list[str], col: str, bins: int = BINS) -> DataFrame:
    """Exact median of ``col`` per group: the keys, ``n`` (non-NULL values) and ``median``."""
    middle = (F.col("values")[0] + F.col("values")[1]) / 2
    return order_statistics(df, keys, col, _middle, bins).select(*keys, "n", middle.alias("median"))
