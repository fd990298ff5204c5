"""Ordinary least squares fitted from distributed sums.

The data pass is one aggregation of column means and one of centred cross-products, so
any number of rows reduces to a p x p matrix before anything reaches the driver. The
driver solves the small system, dropping design columns that are linear combinations of
earlier ones (as R's ``lm`` does), and prediction is a column expression. Training
residuals are summed in a further pass, from the rows themselves, not from the matrix.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALIAS_TOLERANCE = 1e-9


@dataclass
class LinearFit:
    """A fitted model: intercept, kept coefficients and the design it was fitted on."""

    names: list[str]
    coef: dict[str, float]
    intercept: float
    n: int
    dropped: list[str] = field(default_factory=list)

    @property
    def p(self) -> int:
        """Number of estimated coefficients, intercept included."""
        return len(self.coef) + 1

    def predict(self, design: dict[str, Column]) -> Column:
        """The fitted value as a column: NULL when any used predictor is NULL."""
        out = F.lit(self.intercept)
        for name, b in self.coef.items():
            out = out + F.lit(b) * design[name].cast("double")
        return out


def solve_normal(gram: np.ndarray, xty: np.ndarray, names: list[str]) -> tuple[dict[str, float], list[str]]:
    """Coefficients of the kept columns, and the columns dropped as combinations of earlier ones."""
    kept: list[int] = []
    dropped: list[str] = []
    for j in range(len(names)):
        gjj = gram[j, j]
        if gjj <= 0:
            dropped.append(names[j])
            continue
        if kept:
            gk = gram[np.ix_(kept, kept)]
            gj = gram[kept, j]
            resid = gjj - gj @ np.linalg.solve(gk, gj)
        else:
            resid = gjj
        if resid <= ALIAS_TOLERANCE * gjj:
            dropped.append(names[j])
        else:
            kept.append(j)
    coef: dict[str, float] = {}
    if kept:
        b = np.linalg.solve(gram[np.ix_(kept, kept)], xty[kept])
        coef = {names[j]: float(v) for j, v in zip(kept, b)}
    return coef, dropped


def complete_rows(df: DataFrame, y: Column, design: dict[str, Column]) -> DataFrame:
    """The rows that enter a fit: response and predictors known. List category levels from these only."""
    known = y.isNotNull()
    for predictor in design.values():
        known = known & predictor.isNotNull()
    return df.filter(known)


def fit_ols(df: DataFrame, y: Column, design: dict[str, Column]) -> LinearFit:
    """Least squares of ``y`` on an intercept and the ``design`` columns.

    Rows with a NULL response or predictor are left out of the fit.
    """
    names = list(design)
    rows = df.select(y.cast("double").alias("_y"), *[design[n].cast("double").alias(f"_x{i}") for i, n in enumerate(names)])
    rows = rows.dropna()
    xs = [F.col(f"_x{i}") for i in range(len(names))]
    first = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("my"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]).first()
    n = int(first["n"])
    if n == 0:
        return LinearFit(names, {}, float("nan"), 0, names)
    my = float(first["my"])
    mx = [float(first[f"m{i}"]) for i in range(len(names))]
    cx = [x - F.lit(m) for x, m in zip(xs, mx)]
    cy = F.col("_y") - F.lit(my)
    sums = []
    for i in range(len(names)):
        for j in range(i, len(names)):
            sums.append(F.sum(cx[i] * cx[j]).alias(f"g{i}_{j}"))
        sums.append(F.sum(cx[i] * cy).alias(f"r{i}"))
    gram = np.zeros((len(names), len(names)))
    xty = np.zeros(len(names))
    if names:
        row = rows.agg(*sums).first()
        for i in range(len(names)):
            for j in range(i, len(names)):
                gram[i, j] = gram[j, i] = float(row[f"g{i}_{j}"])
            xty[i] = float(row[f"r{i}"])
    coef, dropped = solve_normal(gram, xty, names)
    intercept = my - sum(coef[k] * mx[names.index(k)] for k in coef)
    return LinearFit(names, coef, intercept, n, dropped)


def training_rss(df: DataFrame, y: Column, design: dict[str, Column], fit: LinearFit) -> float:
    """Residual sum of squares over the rows the model was fitted on."""
    needed = [y, *design.values()]
    rows = df.filter(F.greatest(*[c.isNull().cast("int") for c in needed]) == 0) if len(needed) > 1 else df.filter(y.isNotNull())
    r = rows.agg(F.sum(F.pow(y.cast("double") - fit.predict(design), 2)).alias("rss")).first()
    return float(r["rss"] or 0.0)


def indicator_design(df: DataFrame, col: str, prefix: str) -> tuple[dict[str, Column], list]:
    """One 0/1 column per level of ``col`` seen in ``df`` (levels sorted), and the levels.

    The level list is small by nature (a category), so it is fetched to build the design.
    """
    levels = sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())
    return {f"{prefix}{lv}": (F.col(col) == F.lit(lv)).cast("double") for lv in levels}, levels


def known_level(col: str, levels: list) -> Column:
    """True when the category was seen in training (NULL for a NULL category)."""
    return F.col(col).isin(levels) if levels else F.lit(False)
