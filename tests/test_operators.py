"""Operators checked on small rows built here, against brute-force NumPy or hand-worked values."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.functions import text as TX
from tidemark.operators.dedup import keep_first
from tidemark.operators.linear import fit_ols
from tidemark.operators.valuation import knn_rate, value_scores
from tidemark.operators.warehouse import consolidate, dense_number


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_money_and_number_parsing(spark):
    assert one(spark, TX.parse_money, "$1,000,000.50") == 1000000
    assert one(spark, TX.parse_money, "$1,234,567,890") == 1234567
    assert one(spark, TX.parse_money, "Price N/A") is None
    assert one(spark, TX.parse_number, "Prov. Parcel Size 1.5 acres") == 1.5
    assert one(spark, TX.parse_number, "Bathrooms: 2 / 1") == 2


def test_postal_and_address(spark):
    assert one(spark, TX.title_postal, "80 Bluejay Court, Fall River, b2t-2c4") == "B2T 2C4"
    assert one(spark, TX.title_address, "80 Bluejay Court, Fall River, b2t-2c4") == "80 Bluejay Court, Fall River"
    assert one(spark, TX.title_address, "5 Birch Road, Bedford") == "5 Birch Road, Bedford"
    assert one(spark, TX.unit_of, "Unit 304 12 Alder Street, Halifax") == "304"
    assert one(spark, TX.unit_of, "12-34 Main Street, Halifax") == "12"
    assert one(spark, TX.without_unit, "Unit 304 12 Alder Street, Halifax") == "12 Alder Street, Halifax"
    assert one(spark, TX.city_of, "5 Birch Road, Bedford, NS") == "Bedford, NS"
    assert one(spark, TX.city_of, "5 Birch Road") is None


def test_geocode_query(spark):
    assert one(spark, TX.geocode_query, "Lot 7 Cedar Lane, Chester") == "7 Cedar Lane, Chester, NS, Canada"
    assert one(spark, TX.geocode_query, "Unit 3 9 Elm St, Halifax, NS, Canada") == "9 Elm St, Halifax, NS, Canada"


def test_update_id(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 7, 6, 9, 15, 2, 123456), 202012345)], "ts timestamp, m long")
    assert df.select(TX.make_update_id(F.col("ts"), F.col("m"))).first()[0] == 159402690212345


def test_keep_first_collapses_repeats_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [(1, None, 3, "b"), (1, None, 2, "a"), (1, None, 2, "a"), (2, 5, 1, "c")], "k int, k2 int, o int, v string"
    )
    out = sorted(keep_first(df, ["k", "k2"], ["o"]).collect())
    assert [tuple(r) for r in out] == [(1, None, 2, "a"), (2, 5, 1, "c")]


def test_consolidate_takes_most_frequent_smallest_on_ties(spark):
    df = spark.createDataFrame(
        [("a", 3, dt.datetime(2020, 1, 1)), ("a", 3, dt.datetime(2020, 1, 2)), ("a", 1, dt.datetime(2020, 1, 3)),
         ("a", 1, dt.datetime(2020, 1, 1)), ("a", None, dt.datetime(2020, 1, 1)), ("b", None, dt.datetime(2020, 1, 1))],
        "key string, x int, datetime timestamp",
    )
    out = {r["key"]: r for r in consolidate(df, ["key"], ["x"]).collect()}
    assert out["a"]["x"] == 1 and out["a"]["n_obs"] == 5 and out["b"]["x"] is None


def test_dense_number_is_dense_and_ordered(spark):
    keys = spark.createDataFrame([(f"k{i:03d}",) for i in range(57)] + [(None,)], "k string")
    out = dense_number(keys, [F.col("k").asc_nulls_last()], start=7, partitions=5).collect()
    got = sorted((r["_n"], r["k"]) for r in out)
    assert [n for n, _ in got] == list(range(8, 8 + 58))
    assert got[-1][1] is None and got[0][1] == "k000"


def test_ols_matches_numpy_and_drops_aliased_columns(spark):
    rng = np.random.default_rng(3)
    x1, x2 = rng.normal(size=40), rng.normal(size=40)
    y = 2 + 3 * x1 - x2 + rng.normal(scale=0.1, size=40)
    rows = [(float(a), float(b), float(2 * a), float(c)) for a, b, c in zip(x1, x2, y)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, y double")
    fit = fit_ols(df, F.col("y"), {"x1": F.col("x1"), "x2": F.col("x2"), "x3": F.col("x3")})
    assert fit.dropped == ["x3"] and fit.p == 3
    X = np.column_stack([np.ones(40), x1, x2])
    b = np.linalg.lstsq(X, y, rcond=None)[0]
    assert fit.intercept == pytest.approx(b[0]) and fit.coef["x1"] == pytest.approx(b[1])


def test_knn_rate_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 60
    lat = 44.6 + rng.normal(scale=0.05, size=n)
    lon = -63.6 + rng.normal(scale=0.05, size=n)
    lat[5] = lat[6] = lat[7]  # several sales at one spot
    lon[5] = lon[6] = lon[7]
    rate = rng.uniform(100, 500, size=n)
    rows = [(int(1000 + i), "Sold", float(lat[i]), float(lon[i]), float(rate[i])) for i in range(n)]
    rows.append((2000, "For Sale", 44.61, -63.61, None))
    cohort = spark.createDataFrame(rows, "update_id long, status string, lat double, lon double, rate double")
    k = 4
    got = {(r["lat"], r["lon"]): r["knn_rate"] for r in knn_rate(cohort, k).collect()}
    sl, so = np.std(lat, ddof=1), np.std(lon, ddof=1)
    for (tl, to), value in got.items():
        d = np.sqrt(((lat - tl) / sl) ** 2 + ((lon - to) / so) ** 2)
        order = sorted(range(n), key=lambda i: (d[i], 1000 + i))
        D = d[order[k]]
        w = [1 / min(max(d[i] / D, 1e-6), 1 - 1e-6) for i in order[:k]]
        want = sum(wi * rate[i] for wi, i in zip(w, order[:k])) / sum(w)
        assert value == pytest.approx(want, rel=1e-9)
    assert len(got) == n - 2 + 1


def test_value_scores_example(spark):
    df = spark.createDataFrame([(1, 100, 90.0), (2, 100, 100.0), (3, 100, 110.0)], "update_id long, price long, pred double")
    z = sorted(r["xsv_z"] for r in value_scores(df).collect())
    assert z == pytest.approx([-0.6745, 0.0, 0.6745], abs=1e-4)
    same = spark.createDataFrame([(1, 100, 90.0), (2, 100, 90.0)], "update_id long, price long, pred double")
    assert all(r["xsv_z"] is None for r in value_scores(same).collect())


def test_daypart_label(spark):
    from tidemark.functions.time import daypart_label

    df = spark.createDataFrame([(dt.datetime(2020, 7, 6, 6, 59),), (dt.datetime(2020, 7, 6, 7, 0),)], "ts timestamp")
    labels = [r[0] for r in df.select(daypart_label(F.col("ts"))).collect()]
    assert labels == ["very early in the morning on Monday July 6, 2020", "in the morning on Monday July 6, 2020"]


def test_order_statistics_are_exact(spark):
    from tidemark.operators.quantiles import exact_median, order_statistics

    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.integers(0, 50, size=3001).astype(float), [np.nan]])
    df = spark.createDataFrame([(float(x),) for x in vals], "v double")
    clean = np.sort(vals[~np.isnan(vals)])
    got = order_statistics(df, [], "v", lambda n: [F.lit(1), F.lit(1500), n], bins=3).first()
    assert got.n == 3001 and got["values"] == [clean[0], clean[1499], clean[3000]]
    assert exact_median(df, "v") == float(np.median(clean))
    assert exact_median(df, "v", bins=7) == float(np.median(clean))
    assert exact_median(df.filter("v > 100"), "v") is None
    even = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,), (None,)], "v double")
    assert exact_median(even, "v") == 6.0


def _r_style_fit(X: np.ndarray, y: np.ndarray, tol: float = 1e-7):
    """Least squares keeping columns in order, dropping any within tol of the span of earlier ones."""
    kept: list[int] = []
    for j in range(X.shape[1]):
        col = X[:, j]
        norm = np.linalg.norm(col)
        if norm == 0:
            continue
        if kept:
            resid = col - X[:, kept] @ np.linalg.lstsq(X[:, kept], col, rcond=None)[0]
        else:
            resid = col
        if np.linalg.norm(resid) > tol * norm:
            kept.append(j)
    beta = np.linalg.lstsq(X[:, kept], y, rcond=None)[0]
    return kept, beta


def test_previous_row_of_each_key(spark):
    from tidemark.operators.sequence import with_previous

    rows = [(1 if i % 3 else 2, i, float(100 + i)) for i in range(40)] + [(None, 99, 1.0), (3, 5, 7.0)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    got = {(r.k, r.t): r.prev for r in with_previous(df, "k", ["t"], "v", "prev").collect()}
    want, last = {}, {}
    for k, t, v in sorted(rows, key=lambda r: r[1]):
        want[k, t], last[k] = last.get(k), v
    assert got == want
    assert got[(1, 2)] == 101.0 and got[(3, 5)] is None and got[(None, 99)] is None


def test_display_formats(spark):
    from tidemark.functions import display as D

    df = spark.createDataFrame([(376904.33, -1234.5, 0.025449, 29480.82, "Halifax, Off Peninsula")],
                               "a double, b double, c double, d double, t string")
    r = df.select(
        D.dollars(F.col("a")), D.dollars(F.col("b")), D.thousands(F.col("a")), D.percent(F.col("c")),
        D.significant(F.col("d")), D.truncate(F.col("t")), D.week_range(F.lit(dt.date(2020, 8, 31))),
    ).first()
    assert list(r) == ["$376,904", "-$1,234", "$377k", "2.54%", 29500.0, "Halifax, Off ...", "Dates: 8/31 - 9/6"]


def test_grouped_median_is_exact(spark):
    from tidemark.operators.quantiles import grouped_median

    rng = np.random.default_rng(2)
    rows = [("a", float(x)) for x in rng.integers(0, 40, size=801)] + [("b", 1.0), ("b", 4.0), (None, 3.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for bins in (4096, 2):
        got = {r.g: r.median for r in grouped_median(df, ["g"], "v", bins).collect()}
        a = np.array([x for g, x in rows if g == "a"])
        assert got["a"] == float(np.median(a)) and got["b"] == 2.5 and got[None] == 3.0 and "c" not in got


def test_consolidate_paths_agree(spark, sf0001):
    from tidemark.operators.warehouse import CONSOLIDATED_COLUMNS

    legacy = spark.read.parquet(f"{sf0001}/legacy_history.parquet")
    by_mode = consolidate(legacy, ["address", "mls_no"], CONSOLIDATED_COLUMNS)
    by_counts = consolidate(legacy, ["address", "mls_no"], CONSOLIDATED_COLUMNS, max_key_rows=1)
    cols = ["address", "mls_no", *CONSOLIDATED_COLUMNS, "last_update", "n_obs"]

    def rows(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)

    assert rows(by_mode) == rows(by_counts)


def test_union_batches_fills_missing_columns(spark):
    from tidemark.operators.warehouse import union_batches

    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 5)], "k int, b int")
    rows = sorted(tuple(r) for r in union_batches(a, b).collect())
    assert rows == [(1, "x", None), (2, None, 5)]
