"""Quality score of documents from a regularised quadratic discriminant.

Each class gets the mean and covariance of transformed text statistics, the
covariance shrunk towards its diagonal. A score compares the two Gaussian log
densities: squared Mahalanobis distances through Cholesky factors that are
computed once. The model uses the text alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import map_documents, small_batches, stored

# Each statistic is a share, with the value that a text without evidence has.
USUAL = {
    "symbols": 0.001,  # of characters
    "marks": 0.03,
    "capitals": 0.03,
    "digits": 0.002,
    "wordless": 0.005,  # of words: those without a letter
    "distinct_words": 0.8,
    "common_word": 0.05,
    "repeated_lines": 0.01,  # of lines
}
FEATURES = ("word_length", *USUAL)
WEIGHT = 20
SHRINKAGE = 0.1
NOISE = 0.01
CUT = 0.3
HELD_OUT_FOLDS = 5

_SYMBOLS = re.compile(r"[#*$%&|<>{}\\^~_=+@]")
_MARKS = re.compile(r"[!?;:.,]")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DIGITS = re.compile(r"[0-9]")


def statistics(text: str | None) -> list[float]:
    """The values of ``FEATURES``: the logarithms of the mean word length and of
    shares. Each counts ``WEIGHT`` usual words or lines besides the text's own,
    so that a short text stays near the usual values."""
    text = text or ""
    words = text.split()
    n, chars = len(words), sum(map(len, words))
    counts = Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    found = {
        "symbols": (len(_SYMBOLS.findall(text)), chars),
        "marks": (len(_MARKS.findall(text)), chars),
        "capitals": (len(_CAPITALS.findall(text)), chars),
        "digits": (len(_DIGITS.findall(text)), chars),
        "wordless": (sum(c for w, c in counts.items() if not any(map(str.isalpha, w))), n),
        "distinct_words": (len(counts), n),
        "common_word": (max(counts.values(), default=0), n),
        "repeated_lines": (len(lines) - len(set(lines)), len(lines)),
    }
    shares = [np.log((k + WEIGHT * USUAL[name]) / (of + WEIGHT)) for name, (k, of) in found.items()]
    return [float(x) for x in (np.log((chars + 5 * WEIGHT) / (n + WEIGHT)), *shares)]


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, one double per feature) for every row of ``docs``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pd.DataFrame([statistics(t) for t in pdf["text"]], columns=list(FEATURES))
            out.insert(0, "doc_id", pdf["doc_id"].to_numpy())
            yield out

    small_batches(docs.sparkSession)
    return map_documents(docs.select("doc_id", "text"), run, ", ".join(f"{f} double" for f in FEATURES))


@dataclass
class QuadraticDiscriminant:
    """Class priors, means and inverse Cholesky factors of the covariances."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, label: str, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        """From sums over all ``rows``, taken by Spark in one aggregation. A class
        without rows gets the moments of the other and a small prior. Without any
        labelled row both classes are the same, and every score is 0.5."""
        k = len(FEATURES)
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        sums = rows.groupBy(F.col(label).cast("int").alias("y")).agg(
            F.count(F.lit(1)).alias("n"),
            *(F.sum(f) for f in FEATURES),
            *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs),
        )
        found = {r["y"]: np.array(r[1:], float) for r in sums.collect() if r["y"] in (0, 1)}
        if not found:
            return cls(np.full(2, 0.5), np.zeros((2, k)), np.array([np.eye(k)] * 2), np.zeros(2))
        priors, means, factors, log_dets = [], [], [], []
        for y in (0, 1):
            s = found.get(y, found.get(1 - y))
            mean, cov = s[1 : k + 1] / s[0], np.zeros((k, k))
            for (i, j), v in zip(pairs, s[k + 1 :]):
                cov[i, j] = cov[j, i] = v / s[0] - mean[i] * mean[j]
            cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + NOISE * np.eye(k)
            lower = np.linalg.cholesky(cov)
            priors.append(s[0] if y in found else 0.5)
            means.append(mean)
            factors.append(np.linalg.inv(lower))
            log_dets.append(2 * np.log(np.diag(lower)).sum())
        return cls(np.array(priors) / sum(priors), np.array(means), np.array(factors), np.array(log_dets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = [
            np.log(p) - (d + (((x - m) @ f.T) ** 2).sum(axis=1)) / 2
            for p, m, f, d in zip(self.priors, self.means, self.factors, self.log_dets)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def quality_scores(docs: DataFrame, labels: DataFrame, cut: float = CUT) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each of ``docs`` (doc_id, text).

    ``labels`` (doc_id, quality) teaches the model, without the held-out
    documents. ``predicted`` is 1 from a score of ``cut`` on. NULL and empty
    texts are scored by their statistics like all others. If no document outside
    the held-out ones has a label, every score is 0.5. Rows that share an id, or
    have none, are scored one by one; without an id, a row teaches nothing."""
    rows = stored(text_statistics(docs), "statistics")
    learn = rows.join(labels.select("doc_id", "quality").where("quality IN (0, 1)"), "doc_id").where(~held_out())
    model = QuadraticDiscriminant.fit(learn, "quality")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            score = model.score(pdf[list(FEATURES)].to_numpy())
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "held_out": pdf["held_out"], "score": score, "predicted": (score >= cut).astype(np.int32)})

    return map_documents(rows.withColumn("held_out", F.coalesce(held_out(), F.lit(False))), run, "held_out boolean, score double, predicted int")
