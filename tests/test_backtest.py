"""Tuning, comparable sales and the backtest against direct calculations on the cohort of the test tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tidemark.operators import backtest, comparables
from tidemark.operators import valuation as V
from tidemark.plans.report import load_history


@pytest.fixture(scope="module")
def cohort(spark, sf001):
    return V.valuation_cohort(load_history(spark, sf001, more=["bedrooms"]), ["bedrooms"]).checkpoint()


@pytest.fixture(scope="module")
def rows(cohort):
    return cohort.toPandas()


def rate_near(d: np.ndarray, ids: np.ndarray, rates: np.ndarray, k: int) -> float:
    order = np.lexsort((ids, d))
    unit = d[order[min(k, len(order) - 1)]]
    near = order[:k]
    weight = 1 / np.clip(d[near] / unit, 1e-6, 1 - 1e-6) if unit else np.ones(len(near))
    return float((weight * rates[near]).sum() / weight.sum())


def tuned(rows: pd.DataFrame) -> dict:
    sold = rows[rows.status == "Sold"]
    train = sold.dropna(subset=["rate", "lat", "lon"])
    x, y = (train[c].to_numpy() / (train[c].std(ddof=1) or 1) for c in ("lat", "lon"))
    ids, rates, out = train.update_id.to_numpy(), train.rate.to_numpy(), {}
    for share in V.KNN_FRACTIONS:
        k = max(1, math.floor(share * len(sold)))
        errors = []
        for i in range(len(train)):
            others = np.arange(len(train)) != i
            d = np.hypot(x - x[i], y - y[i])[others]
            errors.append(rate_near(d, ids[others], rates[others], k) - rates[i])
        out[share] = (k, len(errors), float(np.sqrt(np.mean(np.square(errors)))), float(np.mean(np.abs(errors))))
    return out


def check_tuning(df, rows):
    got, want = V.tune_knn_neighbours(df).collect(), tuned(rows)
    assert [r.fraction for r in got] == sorted(want)
    for r in got:
        assert (r.k, r.n) == want[r.fraction][:2]
        assert (r.rmse, r.mae) == pytest.approx(want[r.fraction][2:], rel=1e-9)
    assert [r.fraction for r in got if r.is_best] == [min(want, key=lambda f: (want[f][2], f))]


def test_tuning_on_the_cohort(cohort, rows):
    check_tuning(cohort, rows)


def test_tuning_with_many_sales_at_one_spot(spark):
    # Sales made up for the test: 40 at one spot, more than any k, 20 in pairs, and some without a place.
    made = [(k, "Sold", 100.0 + k % 7, 44.5, -63.5) for k in range(40)]
    made += [(100 + k, "Sold", 200.0 + k, 44.5 + k // 2 / 50, -63.5 + k // 2 % 3 / 10) for k in range(2, 22)]
    made += [(200, "Sold", 90.0, None, None), (201, "For Sale", 90.0, 44.6, -63.6)]
    columns = ["update_id", "status", "rate", "lat", "lon"]
    check_tuning(spark.createDataFrame(made, "update_id long, status string, rate double, lat double, lon double"), pd.DataFrame(made, columns=columns))


def test_comparable_sales_equal_a_search_of_all(cohort, rows):
    ranges = {c: float(rows[c].max() - rows[c].min()) for c in comparables.NUMBERS}
    sold = rows[rows.status == "Sold"]
    gone = set(sold.pid.dropna()), bool(sold.pid.isna().any())
    want = {}
    for a in rows[(rows.status == "For Sale") & rows.model_loc.notna()].itertuples():
        if (gone[1] if pd.isna(a.pid) else a.pid in gone[0]):
            continue
        found = []
        for b in sold[(sold.type == a.type) & (sold.model_loc == a.model_loc)].itertuples():
            parts = []
            for c in comparables.FEATURES:
                x, y = getattr(a, c), getattr(b, c)
                if not (pd.isna(x) or pd.isna(y)):
                    parts.append(float(x != y) if c in comparables.CATEGORIES else abs(x - y) / ranges[c])
            found.append((round(sum(parts) / len(parts), 9), b.update_id, b.pid, b.price))
        for rank, f in enumerate(sorted(found)[:5], 1):
            want[a.pid, a.price, rank] = f
    got = {(r.pid, r.price, r["rank"]): (r.distance, r.sale_update_id, r.sale_pid, r.sale_price) for r in comparables.comparable_sales(cohort).collect()}
    assert got.keys() == want.keys() and len(got) > 1000
    for key, f in want.items():
        assert got[key] == (pytest.approx(f[0], abs=2e-9), *f[1:])


def plain_predictions(rows: pd.DataFrame) -> dict:
    """Refit month by month with a general least-squares solver."""
    sold = rows[rows.status == "Sold"].copy()
    sold["month"] = sold.datetime.dt.to_period("M")
    out = {}
    for month in sorted(sold.month.unique()):
        known, tests = sold[sold.month < month], sold[sold.month == month]
        k = max(1, math.floor(0.03 * len(known)))
        placed = known.dropna(subset=["rate", "lat", "lon"])
        scale = [s if s and not np.isnan(s) else 1.0 for s in (placed.lat.std(ddof=1), placed.lon.std(ddof=1))]
        rated = known.dropna(subset=["rate"])

        def local(r):
            if len(placed) and not (pd.isna(r.lat) or pd.isna(r.lon)):
                d = np.hypot((placed.lat - r.lat) / scale[0], (placed.lon - r.lon) / scale[1]).to_numpy()
                return rate_near(d, placed.update_id.to_numpy(), placed.rate.to_numpy(), k)
            for c in ("postal_first", "model_loc"):
                same = rated[rated[c].isna() if pd.isna(getattr(r, c)) else rated[c] == getattr(r, c)]
                if len(same):
                    return float(same.rate.mean())
            return float("nan")

        age = known.building_age.mean()
        styles = sorted(known.style.dropna().unique())

        def design(r):
            x = [1.0, r.garage, r.bathrooms, age if pd.isna(r.building_age) else r.building_age, "Access:" in (r.waterfront or "")]
            rate = local(r) * r.sqft
            return [float("nan") if pd.isna(v) else float(v) for v in x] + [rate if r.style == s else rate * 0 for s in styles]

        X = np.array([design(r) for r in known.itertuples() if isinstance(r.style, str)]).reshape(-1, 5 + len(styles))
        y = np.array([r.price for r in known.itertuples() if isinstance(r.style, str)], dtype=float)
        whole = ~np.isnan(X).any(axis=1)
        X, y = X[whole], y[whole]
        used = {s for r, w in zip([r for r in known.itertuples() if isinstance(r.style, str)], whole) if w for s in [r.style]}
        for r in tests.itertuples():
            key = (None if pd.isna(r.pid) else r.pid, r.price)
            x = np.array(design(r)) if len(X) and r.style in used else np.array([np.nan])
            if np.isnan(x).any():
                out[key] = None
                continue
            size = np.abs(X).max(axis=0)
            size[size == 0] = 1.0
            _, s, vt = np.linalg.svd(X / size, full_matrices=True)
            rank = int((s > 1e-9 * s[0]).sum())
            free = vt[rank:] @ (x / size)
            coef = np.linalg.lstsq(X / size, y, rcond=1e-9)[0]
            out[key] = float(x / size @ coef) if not len(free) or np.abs(free).max() < 1e-6 else None
    return out


def test_backtest_equals_refitting_each_month(cohort, rows):
    want = plain_predictions(rows)
    got = {(r.pid, r.price): r.pred for r in backtest.predicted_sales(cohort).collect()}
    assert got.keys() == want.keys() and sum(v is not None for v in want.values()) > 20
    for key, pred in want.items():
        assert (got[key] is None) == (pred is None), (key, got[key], pred)
        assert pred is None or got[key] == pytest.approx(pred, rel=1e-5)


def test_later_sales_change_no_earlier_month(cohort):
    every = {(r.month, r.model_loc): r for r in backtest.backtest_valuation(cohort).collect()}
    early = backtest.backtest_valuation(cohort.filter("datetime < '2020-08-01'")).collect()
    assert len(early) > 5
    for r in early:
        whole = every[r.month, r.model_loc]
        assert (r.n_sold, r.n_scored) == (whole.n_sold, whole.n_scored)
        assert r.median_error == (whole.median_error if whole.median_error is None else pytest.approx(whole.median_error, rel=1e-6))
