"""Calculations over the nearest points: complete, and without a row for every pair."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tidemark.operators import comparables, nearby
from tidemark.operators.nearby import Plane, solve_nearby


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(7)
    town, land = rng.normal(0, 0.02, (3000, 2)), rng.uniform(-1, 1, (1000, 2))
    xy = np.concatenate([town, land, np.zeros((400, 2))])
    rows = pd.DataFrame({"lat": xy[:, 0], "lon": xy[:, 1], "first": 0, "weight": 1})
    return spark.createDataFrame(rows, "lat double, lon double, first int, weight int").checkpoint()


def test_every_place_gets_its_nearest_points_and_few_are_sent(spark, points):
    need = 130

    def solve(places, near):
        d = np.hypot(places["lat"].to_numpy()[:, None] - near["lat"].to_numpy(), places["lon"].to_numpy()[:, None] - near["lon"].to_numpy())
        return places[["lat", "lon"]].assign(far=np.sort(d, axis=1)[:, need - 1], sent=len(near) / len(places))

    got = solve_nearby(points, points, [Plane(need, 1.0, 1.0)], solve, "lat double, lon double, far double, sent double").toPandas()
    xy = points.select("lat", "lon").toPandas().to_numpy()
    assert len(got) == len(xy)
    want = {(a, b): np.partition(np.hypot(xy[:, 0] - a, xy[:, 1] - b), need - 1)[need - 1] for a, b in xy}
    assert all(r.far == pytest.approx(want[r.lat, r.lon], abs=1e-12) for r in got.itertuples())
    # There are 25 tiles, and each gets a point at most once. Pairs would be 130 rows for each place.
    assert got["sent"].sum() < 25 * len(xy)


def test_points_go_to_few_tiles_however_many_places_there_are(points, monkeypatch):
    monkeypatch.setattr(nearby, "PLACES_PER_TILE", 5)

    def solve(places, near):
        return pd.DataFrame({"places": [len(places)], "sent": [len(near)]})

    got = solve_nearby(points, points, [Plane(130, 1.0, 1.0)], solve, "places long, sent long").toPandas()
    assert got["places"].sum() == 4400 and got["sent"].min() >= 130 and len(got) <= 64


def test_only_sales_that_can_be_the_most_similar_are_ranked():
    rng = np.random.default_rng(3)
    sales = np.column_stack([np.sort(rng.uniform(0, 1, 5000)), *rng.uniform(0, 1, (3, 5000)), *rng.integers(0, 3, (2, 5000))]).astype(float)
    sales[::7, 2] = np.nan
    for row, found in zip(sales[::500], comparables._nearest(sales[::500], sales, np.ones(6), 5), strict=True):
        apart = np.column_stack([np.abs(sales[:, :4] - row[:4]), sales[:, 4:] != row[4:]])
        apart[np.isnan(sales) | np.isnan(row)] = np.nan
        assert set(np.argsort(np.nanmean(apart, axis=1), kind="stable")[:5]) <= set(found) and len(found) < 10
