"""Calculations over each place's nearest points, where those are a share of all points.

A share of the points grows with them, so pairs of places and points are never written out. The
plane is cut into at most 64 tiles with about as many places each, and for the points into at most
1,024 finer ones. The tiles' bounding boxes and counts tell which points can be the nearest of a
tile's places; only those are sent to it, once for all its places. Each tile gets a share of all
points, so few tiles of places mean few copies, and small tiles of points a close fit. Distances
exist only inside the task that sums them up.

One call can serve several planes: a plane scales the axes, asks for its own number of points and
knows the points whose ``first`` is at most its own index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SIDE = 8
MAX_POINT_SIDE = 32
PLACES_PER_TILE = 200
CHUNK = 64
#: Room for rounding where distances are only bounded.
SLACK = 1 + 1e-9


class Plane(NamedTuple):
    """``need`` nearest points are sought after lat and lon are divided by these scales."""

    need: int
    lat: float
    lon: float


def _tile(places: DataFrame, most: int) -> Column:
    """The tile of a (lat, lon): up to ``most`` strips of latitude, each cut by longitude, with about as many places each."""
    side = int(min(most, max(1, round((places.count() / PLACES_PER_TILE) ** 0.5))))
    if side == 1:
        return F.lit(0)
    parts = [i / side for i in range(1, side)]

    def above(value: str, edges: Column) -> Column:
        return F.size(F.filter(edges, lambda e: e <= F.col(value)))

    strip = above("lat", F.array(*[F.lit(e) for e in places.agg(F.percentile_approx("lat", parts)).first()[0]]))
    cuts = {r[0]: r[1] for r in places.groupBy(strip).agg(F.percentile_approx("lon", parts)).collect()}
    edges = F.array(*[F.array(*[F.lit(e) for e in cuts.get(i, [0.0])]) for i in range(side)])
    return strip * side + above("lon", F.get(edges, strip))


def _boxes(rows: DataFrame) -> pd.DataFrame:
    return rows.groupBy("tile").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("lat", "lon") for f in (F.min, F.max)]).toPandas()


def _links(places: DataFrame, points: DataFrame, planes: list[Plane]) -> list[tuple[int, int, int]]:
    """(tile of places, tile of points, last plane that needs it): where the nearest points can be."""
    to, of = _boxes(places), _boxes(points)
    if to.empty or of.empty:
        return []
    counts = np.zeros((len(of), len(planes)))
    row = {t: i for i, t in enumerate(of["tile"])}
    for r in points.groupBy("tile", "first").agg(F.sum("weight").alias("n")).collect():
        counts[row[r["tile"]], r["first"]] += r["n"]
    counts = counts.cumsum(axis=1)
    last = np.full((len(to), len(of)), -1)
    for i, plane in enumerate(planes):
        nearest, farthest = np.zeros(last.shape), np.zeros(last.shape)
        for c, scale in (("lat", plane.lat), ("lon", plane.lon)):
            lo, hi = (to[f"{f}_{c}"].to_numpy()[:, None] / scale for f in ("min", "max"))
            p_lo, p_hi = (of[f"{f}_{c}"].to_numpy()[None, :] / scale for f in ("min", "max"))
            nearest += np.maximum(0, np.maximum(p_lo - hi, lo - p_hi)) ** 2
            farthest += np.maximum(p_hi - lo, hi - p_lo) ** 2
        order = np.argsort(farthest, axis=1)
        enough = counts[order, i].cumsum(axis=1) >= plane.need
        at = np.where(enough.any(axis=1), enough.argmax(axis=1), len(of) - 1)
        reach = np.take_along_axis(farthest, np.take_along_axis(order, at[:, None], axis=1), axis=1)
        last[(nearest <= reach * SLACK) & (counts[:, i] > 0)] = i
    return [(int(to["tile"][b]), int(of["tile"][j]), int(last[b, j])) for b, j in zip(*np.nonzero(last >= 0))]


def solve_nearby(
    places: DataFrame, points: DataFrame, planes: list[Plane], solve: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """``solve(places, points)`` for the places of one tile and all points that can be among their nearest.

    Both have ``lat`` and ``lon``, never NULL; ``points`` also ``first``, an index of ``planes``, and
    ``weight``, how many points a row stands for. Both are read several times.
    """
    places, points = places.withColumn("tile", _tile(places, MAX_SIDE)), points.withColumn("tile", _tile(points, MAX_POINT_SIDE))
    links = _links(places, points, planes)
    spark = places.sparkSession
    # At most 64 x 1,024 rows.
    linked = F.broadcast(spark.createDataFrame(links, "_to int, tile int, _last int"))
    # The points are few before they are sent to many tiles, so they may lie in a single partition.
    # Sorted, they compress better on their way.
    spread = points.repartition(spark.sparkContext.defaultParallelism).sortWithinPartitions("lat", "lon")
    sent = spread.join(linked, "tile").filter(F.col("first") <= F.col("_last")).drop("tile", "_last").withColumnRenamed("_to", "tile")
    tasks = max(1, min(len({b for b, _, _ in links}), 4 * spark.sparkContext.defaultParallelism))
    # Both may stem from the same rows, so their columns are told apart by new aliases.
    sides = [rows.select(*[F.col(c).alias(c) for c in rows.columns]).repartition(tasks, "tile").groupBy("tile") for rows in (places, sent)]
    return sides[0].cogroup(sides[1]).applyInPandas(solve, schema)


def near_chunks(
    x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, weight: np.ndarray | None, need: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Small groups of close places, each with the points (ascending) that hold the ``need`` nearest of all its places."""
    by_x = np.argsort(x, kind="stable")
    strip = int(np.ceil(np.sqrt(len(x) * CHUNK))) or 1
    for s in range(0, len(x), strip):
        column = by_x[s:s + strip]
        column = column[np.argsort(y[column], kind="stable")]
        for c in range(0, len(column), CHUNK):
            chunk = column[c:c + CHUNK]
            cx, cy = x[chunk].mean(), y[chunk].mean()
            wide = np.hypot(x[chunk] - cx, y[chunk] - cy).max()
            d = np.hypot(px - cx, py - cy)
            yield chunk, np.flatnonzero(d <= (rank_distance(d, weight, need) + 2 * wide) * SLACK)


def rank_distance(d: np.ndarray, weight: np.ndarray | None, need: int) -> float:
    """The distance at which the points, nearest first, weigh ``need``; the greatest if they weigh less."""
    if weight is None:
        return np.partition(d, need - 1)[need - 1] if need < len(d) else d.max(initial=0.0)
    far = d.max(initial=0.0)
    if not far:
        return 0.0
    # Only the points of the bin that holds the rank are sorted.
    bins = (d * (1023 / far)).astype(np.int32)
    total = np.cumsum(np.bincount(bins, weights=weight))
    at = np.searchsorted(total, need)
    if at == len(total):
        return far
    inside = np.flatnonzero(bins == at)
    inside = inside[np.argsort(d[inside])]
    before = total[at - 1] if at else 0.0
    return d[inside[min(np.searchsorted(before + np.cumsum(weight[inside]), need), len(inside) - 1)]]
