"""Linear fits on a hundred or more features, solved from one pass over the rows.

All that a linear fit needs is the matrix of sums of products of the features and
the target. Each task adds it up for its rows with one matrix product per Arrow
batch; Spark then adds the cells of all tasks, so neither the rows nor a matrix
per task reach the driver. Ridge and elastic-net fits of any penalty follow from
the sums without reading the data again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSES = 10_000
TOLERANCE = 1e-12


def product_sums(df: DataFrame, features: str, target: str, group: Column | None = None) -> dict[int, dict]:
    """For each value of the integer column ``group`` (one group 0 without it): the
    number of rows ``n`` and the sums ``sy``, ``syy``, ``sx``, ``sxy`` and ``sxx`` of
    the target y, the features x and their products.

    ``features`` is an array of numbers, equally long in all rows. Rows with a NULL
    target, array or item are left out. No rows give no groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            rows = np.column_stack([np.ones(len(x)), batch.column("y").to_numpy(), x])
            of = batch.column("g").to_numpy()
            for g in np.unique(of).tolist():
                part = rows[of == g]
                total[g] = total.get(g, 0) + part.T @ part
        for g, cells in total.items():
            n = cells.size
            yield pa.RecordBatch.from_pydict({"g": np.full(n, g), "cell": np.arange(n), "total": cells.ravel()})

    rows = df.select((F.lit(0) if group is None else group).cast("long").alias("g"), F.col(target).cast("double").alias("y"), F.col(features).cast("array<double>").alias("x"))
    rows = rows.where("g IS NOT NULL AND y IS NOT NULL AND x IS NOT NULL AND NOT exists(x, v -> v IS NULL)")
    cells = rows.mapInArrow(run, "g long, cell long, total double").groupBy("g", "cell").agg(F.sum("total").alias("total"))
    found: dict[int, list] = {}
    for r in cells.orderBy("g", "cell").toLocalIterator():
        found.setdefault(r.g, []).append(r.total)
    out = {}
    for g, values in found.items():
        m = np.array(values).reshape(int(len(values) ** 0.5), -1)
        out[g] = {"n": int(m[0, 0]), "sy": m[0, 1], "syy": m[1, 1], "sx": m[0, 2:], "sxy": m[1, 2:], "sxx": m[2:, 2:]}
    return out


def elastic_net(sums: dict, penalty: float, mix: float) -> tuple[float, np.ndarray]:
    """(b, w) that minimise ``sum((y - b - x.w)^2) / 2n + penalty * (mix * sum(|v|) +
    (1 - mix) / 2 * sum(v^2))``, where v are the weights of the features scaled to
    variance 1. A feature that doesn't vary has weight 0.

    Coordinate descent: each weight in turn takes its best value given the others,
    until none moves."""
    n = sums["n"]
    mean, mean_y = sums["sx"] / n, sums["sy"] / n
    cov = sums["sxx"] / n - np.outer(mean, mean)
    varies = np.diag(cov) > 1e-12 * np.maximum(1e-300, np.diag(sums["sxx"]) / n)
    scale = np.sqrt(np.where(varies, np.diag(cov), 1.0))
    cov, with_y = cov / np.outer(scale, scale), (sums["sxy"] / n - mean * mean_y) / scale
    v, open_y = np.zeros(len(mean)), with_y.copy()
    for _ in range(PASSES):
        moved = 0.0
        for j in np.flatnonzero(varies):
            pull = open_y[j] + v[j]
            new = np.sign(pull) * max(abs(pull) - penalty * mix, 0.0) / (1 + penalty * (1 - mix))
            if new != v[j]:
                open_y -= cov[:, j] * (new - v[j])
                moved, v[j] = max(moved, abs(new - v[j])), new
        if moved <= TOLERANCE * max(1.0, np.abs(v).max(initial=0.0)):
            break
    w = v / scale
    return float(mean_y - mean @ w), w
