"""The valuation chain and the smoothers against brute-force NumPy on the test tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.conftest import duck
from tidemark.plans import valuation
from tidemark.plans.reference_sql import reference_sql


@pytest.fixture(scope="module")
def cohort(sf001):
    return duck(sf001).execute(reference_sql("valuation_cohort")).df()


def brute_knn(cohort: pd.DataFrame) -> dict:
    sold = cohort[cohort.status == "Sold"]
    k = max(1, math.floor(0.03 * len(sold)))
    train = sold.dropna(subset=["rate", "lat", "lon"])
    sl, so = train.lat.std(ddof=1), train.lon.std(ddof=1)
    tx, ty = train.lat.to_numpy() / sl, train.lon.to_numpy() / so
    ids, rates = train.update_id.to_numpy(), train.rate.to_numpy()
    out = {}
    for lat, lon in cohort.dropna(subset=["lat", "lon"])[["lat", "lon"]].drop_duplicates().itertuples(index=False):
        d = np.sqrt((tx - lat / sl) ** 2 + (ty - lon / so) ** 2)
        order = np.lexsort((ids, d))
        D = d[order[min(k, len(order) - 1)]]
        near = order[:k]
        w = 1 / np.clip(d[near] / D, 1e-6, 1 - 1e-6)
        out[(lat, lon)] = float((w * rates[near]).sum() / w.sum())
    return out


def test_value_scores_follow_median_and_mad(spark, sf001):
    df = valuation.value_scores(spark, sf001).toPandas()
    pct = df.xsv_pct.dropna().to_numpy()
    m = np.median(pct)
    mad = 1.4826 * np.median(np.abs(pct - m))
    assert np.allclose(df.xsv_z.dropna().to_numpy(), ((df.xsv_pct - m) / mad).dropna().to_numpy())
    assert (df.pred < 1500000).all()


def loess_fit(x: np.ndarray, y: np.ndarray, x0: float, span: float) -> float | None:
    d = np.abs(x - x0)
    n = len(x)
    h = np.sort(d)[int(math.floor(span * n)) - 1] if span < 1 else span * d.max()
    r = d / h
    w = np.where(r < 1, (1 - r ** 3) ** 3, 0.0)
    if len(np.unique(x[w > 0])) < 3:
        return None
    u = (x - x0) / h
    X = np.column_stack([np.ones(n), u, u * u])
    W = np.sqrt(w)
    beta = np.linalg.lstsq(X * W[:, None], y * W, rcond=None)[0]
    return float(beta[0])


def test_sale_price_predictions_match_a_local_fit(spark, sf001):
    from tests.test_operators import _r_style_fit

    c = valuation.cohort(spark, sf001).toPandas()
    knn = brute_knn(c)
    sold_rates = c[(c.status == "Sold") & c.rate.notna()]
    by_postal = sold_rates.groupby("postal_first", dropna=False).rate.mean()
    by_loc = sold_rates.groupby("model_loc", dropna=False).rate.mean()

    def rate_of(r):
        v = knn.get((r.lat, r.lon)) if not (pd.isna(r.lat) or pd.isna(r.lon)) else None
        if v is None or math.isnan(v):
            v = by_postal.get(r.postal_first if isinstance(r.postal_first, str) else np.nan)
        if v is None or (isinstance(v, float) and math.isnan(v)):
            v = by_loc.get(r.model_loc if isinstance(r.model_loc, str) else np.nan)
        return np.nan if v is None else v

    c["local_rate"] = [rate_of(r) for r in c.itertuples(index=False)]
    sold = c[c.status == "Sold"]
    age_mean = sold.building_age.mean()
    train = sold[sold["style"].notna()]
    styles = sorted(train["style"].unique())

    def design(df):
        age = df.building_age.fillna(age_mean).to_numpy(float)
        wf = df.waterfront.fillna("").str.contains("Access:").to_numpy(float)
        cols = [np.ones(len(df)), df.garage.astype(float).to_numpy(), df.bathrooms.to_numpy(float), age, wf]
        cols += [(df["style"] == s).to_numpy(float) * df.local_rate.to_numpy(float) * df.sqft.to_numpy(float) for s in styles]
        return np.column_stack(cols)

    ok_train = train.garage.notna() & train.bathrooms.notna() & train.local_rate.notna() & train.sqft.notna()
    kept, beta = _r_style_fit(design(train[ok_train]), train[ok_train].price.to_numpy(float))
    sold_pids = set(sold.pid.dropna())
    has_null_sold = sold.pid.isna().any()
    fs = c[(c.status == "For Sale") & ~c.pid.isin(sold_pids)]
    if has_null_sold:
        fs = fs[fs.pid.notna()]
    ok = fs["style"].isin(styles) & fs.garage.notna() & fs.bathrooms.notna() & fs.local_rate.notna() & fs.sqft.notna()
    pred = design(fs[ok])[:, kept] @ beta
    want = {(u, p): v for u, p, v in zip(fs[ok].update_id, fs[ok].pid, pred) if v < 1500000}
    got = {(r.update_id, r.pid): r.pred for r in valuation.predict_sale_price(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-6)
