"""Linear fits: ordinary least squares through MLlib, ridge with an exact
unpenalised intercept from one aggregation of the normal equations, and a
successive-halving (Hyperband) search of the ridge penalty."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ols(df: DataFrame, features: str = "features", label: str = "label", intercept: bool = True) -> LinearRegressionModel:
    """Ordinary least squares (no penalty) with the normal-equation solver:
    MLlib aggregates the Gram matrix in one pass over the data."""
    lr = LinearRegression(featuresCol=features, labelCol=label, solver="normal", regParam=0.0,
                          fitIntercept=intercept, standardization=False)
    return lr.fit(df)


def grouped_gram_sums(df: DataFrame, group: Column, xs: Sequence[Column], y: Column) -> dict:
    """Sufficient statistics of a linear fit for each value of ``group``, in
    one aggregation: n, sums of x, y, x x', x y and y^2. One short row per
    group comes back, so groups and features must be few."""
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs += [F.sum(xs[i]).alias(f"sx{i}") for i in range(k)]
    aggs += [F.sum(xs[i] * y).alias(f"sxy{i}") for i in range(k)]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"sxx{i}_{j}") for i in range(k) for j in range(i, k)]
    found = {}
    for r in df.groupBy(group.alias("g")).agg(*aggs).collect():
        sums = {name: r[name] or 0.0 for name in ("n", "sy", "syy")}
        sums["sx"] = np.array([r[f"sx{i}"] or 0.0 for i in range(k)])
        sums["sxy"] = np.array([r[f"sxy{i}"] or 0.0 for i in range(k)])
        sums["sxx"] = np.array([[r[f"sxx{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(k)] for i in range(k)])
        found[r.g] = sums
    return found


def gram_sums(df: DataFrame, xs: Sequence[Column], y: Column) -> dict:
    """The statistics of :func:`grouped_gram_sums` over all rows."""
    return add_sums(grouped_gram_sums(df, F.lit(0), xs, y).values(), len(xs))


def add_sums(parts: Iterable[dict], k: int) -> dict:
    """The statistics of several row sets together, for ``k`` features."""
    total = {"n": 0, "sy": 0.0, "syy": 0.0, "sx": np.zeros(k), "sxy": np.zeros(k), "sxx": np.zeros((k, k))}
    for part in parts:
        total = {name: value + part[name] for name, value in total.items()}
    return total


def ridge_from_sums(s: dict, alpha: float, intercept: bool = True) -> tuple[float, np.ndarray] | None:
    """Minimise sum (y - b - x.w)^2 + alpha |w|^2 with ``b`` unpenalised.
    Centring the sums removes the intercept; None when underdetermined."""
    n = s["n"]
    if n == 0:
        return None
    if intercept:
        mx, my = s["sx"] / n, s["sy"] / n
        cxx = s["sxx"] - n * np.outer(mx, mx)
        cxy = s["sxy"] - n * mx * my
    else:
        cxx, cxy = s["sxx"], s["sxy"]
    a = cxx + alpha * np.eye(len(cxy))
    if abs(np.linalg.det(a)) < 1e-12 * max(1.0, float(np.abs(a).max())):
        return None
    w = np.linalg.solve(a, cxy)
    b = float(s["sy"] / n - (s["sx"] / n) @ w) if intercept else 0.0
    return b, w


def predict_linear(df: DataFrame, xs: Sequence[Column], b: float, w: Sequence[float]) -> Column:
    expr = F.lit(float(b))
    for x, wi in zip(xs, w):
        expr = expr + x * F.lit(float(wi))
    return expr


def mean_squared_error(s: dict, b: float, w: np.ndarray) -> float:
    """Error of the fit ``b + x.w`` on the rows that ``s`` sums up."""
    squares = s["syy"] + w @ s["sxx"] @ w + s["n"] * b * b
    return float(max(squares - 2 * (w @ s["sxy"] + b * s["sy"] - b * (w @ s["sx"])), 0.0) / s["n"])


def hyperband(parts: Sequence[dict], val: dict, reg_low: float, reg_high: float, eta: int = 3, seed: int = 7) -> dict | None:
    """Hyperband over the ridge penalty in [reg_low, reg_high], on the scale of
    ``sum (y - b - x.w)^2 + reg |w|^2``.

    The budget is the number of ``parts``, disjoint shares of the training rows
    given by their sums. Each bracket draws candidates from a seeded generator,
    solves each exactly on the parts it may use, scores it on ``val``, and lets
    the best 1/eta use eta times as many parts. All of it works on the sums, so
    the data is read once for any number of candidates. None when no fit is
    determined."""
    rng = np.random.default_rng(seed)
    k = len(val["sx"])
    top = int(math.floor(math.log(len(parts)) / math.log(eta) + 1e-9))
    best, tried = None, 0
    for s in range(top, -1, -1):
        candidates = list(rng.uniform(reg_low, reg_high, math.ceil((top + 1) / (s + 1) * eta ** s)))
        for rung in range(s, -1, -1):
            budget = max(1, len(parts) // eta ** rung)
            train = add_sums(parts[:budget], k)
            scored = []
            for reg in candidates:
                tried += 1
                if fit := ridge_from_sums(train, reg):
                    scored.append((mean_squared_error(val, *fit), float(reg), fit))
            scored.sort(key=lambda row: row[:2])
            if scored and budget == len(parts) and (best is None or scored[0][0] < best["val_rmse"] ** 2):
                error, reg, (b, w) = scored[0]
                best = {"reg": reg, "val_rmse": math.sqrt(error), "budget": budget, "weights": w.tolist(), "intercept": b}
            candidates = [reg for _, reg, _ in scored[: max(1, len(candidates) // eta)]]
    return best and {**best, "tried": tried}
