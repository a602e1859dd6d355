"""A tall matrix times a small one against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators.matrix import matmul


def test_tall_times_small(spark):
    rng = np.random.default_rng(3)
    x, w = rng.normal(size=(500, 784)), rng.normal(size=(784, 10))
    rows = [(i, r.tolist()) for i, r in enumerate(x)] + [(500, None), (501, [None] + [1.0] * 783)]
    m = spark.createDataFrame(rows, "row_id long, values array<double>").repartition(5)
    got = {r.row_id: r["values"] for r in matmul(m, w).collect()}
    assert got.pop(500) is None and got.pop(501) is None
    assert np.allclose([got[i] for i in range(500)], x @ w)
    assert matmul(m.limit(0), w).count() == 0
    with pytest.raises(Exception, match="rows must have 3 values"):
        matmul(m, w[:3]).collect()
