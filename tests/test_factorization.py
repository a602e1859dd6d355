"""The factorization machine's scores against a sum over all pairs, its gradient
against small changes of the weights, and a target that only pairs of pixels tell."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.ml import factorization as fm


def _case():
    rng = np.random.default_rng(4)
    return rng.normal(size=(6, 4)), rng.random((7, 5)), rng.integers(0, 2, 7)


def test_scores_equal_a_sum_over_all_pairs():
    weights, x, _ = _case()
    w, v = weights[:-1, 0], weights[:-1, 1:]
    for row, p in zip(x, fm.scores(weights, x)[0]):
        raw = weights[-1, 0] + w @ row + sum(v[i] @ v[j] * row[i] * row[j] for i in range(5) for j in range(i))
        assert np.isclose(p, 1 / (1 + np.exp(-raw)))


def test_gradient_follows_the_loss():
    weights, x, y = _case()
    loss = lambda w: -np.log(np.where(y == 1, fm.scores(w, x)[0], 1 - fm.scores(w, x)[0])).sum()
    grad = fm.gradient(weights, x, y)
    for cell in ((2, 0), (3, 2), (0, 3), (5, 0)):
        moved = weights.copy()
        moved[cell] += 1e-6
        assert np.isclose((loss(moved) - loss(weights)) / 1e-6, grad[cell], atol=1e-4)


def test_learns_what_only_pairs_of_pixels_tell(spark):
    rows = [(bytes([255 * a, 255 * b]), float(a != b)) for a in (0, 1) for b in (0, 1)] * 20
    images = spark.createDataFrame(rows, "pixels binary, target double").repartition(3)
    weights = fm.fit(images, 2, 2, seed=1, max_iter=60)
    wrong = images.where((fm.probability(weights) > 0.5) != (images.target == 1.0))
    assert wrong.count() == 0
    with pytest.raises(ValueError):
        fm.fit(images.where("target > 1"), 2, 2, seed=1)
