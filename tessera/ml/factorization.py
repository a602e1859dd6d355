"""A factorization machine for two classes of images.

The score of an image x is b + w.x plus the sum over all pairs of pixels of
x_i x_j (v_i.v_j). A slice of images needs a few matrix products for it and for its
gradient, whatever the number of pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.ml.sums import SLICE_ROWS, summed_vectors


def _scaled(pixels: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(pixels), np.uint8).reshape(len(pixels), -1) / 255.0


def scores(weights: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of class 1 for each row of ``x``, and its product with the factors.
    ``weights`` has a row per pixel (w, then v), and a last row that starts with b."""
    w, v = weights[:-1, 0], weights[:-1, 1:]
    xv = x @ v
    raw = weights[-1, 0] + x @ w + 0.5 * ((xv**2).sum(axis=1) - (x**2) @ (v**2).sum(axis=1))
    return 0.5 * (1 + np.tanh(raw / 2)), xv


def gradient(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Summed gradient of the logistic loss, laid out as ``weights``."""
    p, xv = scores(weights, x)
    d = p - y
    pairs = x.T @ (d[:, None] * xv) - ((x**2).T @ d)[:, None] * weights[:-1, 1:]
    last = np.append(d.sum(), np.zeros(pairs.shape[1]))
    return np.vstack([np.column_stack([x.T @ d, pairs]), last])


def fit(rows: DataFrame, width: int, factors: int, seed: int, max_iter: int = 100, step: float = 0.1, tol: float = 1e-6) -> np.ndarray:
    """Weights for ``rows`` (pixels, target 0 or 1) of ``width`` pixels, after up to
    ``max_iter`` Adam steps over all rows. It ends early once a step changes less
    than the share ``tol`` of the weights."""
    weights = np.zeros((width + 1, factors + 1))
    weights[:-1, 1:] = np.random.default_rng(seed).normal(0, 0.01, (width, factors))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for i in range(1, max_iter + 1):
        now = weights
        found = summed_vectors(rows, lambda pdf: np.append(gradient(now, _scaled(pdf["pixels"]), pdf["target"].to_numpy()), len(pdf)))
        if found is None:
            raise ValueError("no rows to learn from")
        grad = (found[:-1] / found[-1]).reshape(weights.shape)
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        change = step * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.999**i)) + 1e-8)
        weights = weights - change
        if np.linalg.norm(change) < tol * max(np.linalg.norm(weights), 1.0):
            break
    return weights


def probability(weights: np.ndarray, pixels: str = "pixels") -> Column:
    """Probability of class 1 for images of as many pixels as ``weights`` has."""

    @F.pandas_udf("double")
    def score(images: pd.Series) -> pd.Series:
        slices = [images.iloc[i : i + SLICE_ROWS] for i in range(0, len(images), SLICE_ROWS)]
        return pd.Series(np.concatenate([np.zeros(0), *(scores(weights, _scaled(s))[0] for s in slices)]))

    return score(pixels)
