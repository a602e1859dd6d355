"""Stretches of a text that repeat one phrase over and over.

A run is a longest possible stretch of words in which each word equals the one
a period later, with at least ``REPEATS`` periods and ``SHORTEST`` words. Each
word of a run thus occurs ``REPEATS`` times in it. Words that occur less often in
the stretch around them split it, the parts are counted anew, and so on until
nothing splits; ordinary text is gone after a pass or two. Groups of 1, 2, 4, ...
words in what is left show the periods by the distance to their next
occurrence, and groups that occur once split it further. The work grows with
the number of words times its logarithm, whatever the periods are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import small_batches

REPEATS = 4
SHORTEST = 6
SLICE = 1_000_000
RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def frequent_stretches(at: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ``at`` whose words can belong to a run, and a code for each word
    and stretch. Consecutive places form a stretch."""
    while len(at):
        stretch = np.cumsum(np.diff(at, prepend=at[0]) > 1)
        words = pd.factorize(stretch * (codes.max() + 1) + codes)[0]
        keep = (np.bincount(words)[words] >= REPEATS) & (np.bincount(stretch)[stretch] >= SHORTEST)
        # Splitting only saves work, so a pass that drops almost nothing is the last.
        last = keep.mean() > 0.99
        at, codes = at[keep], codes[keep]
        if last:
            return at, words[keep]
    return at, codes


def find_runs(at: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs among the words ``codes`` at the
    places ``at``, by start and period. A gap in ``at`` separates texts."""
    at, codes = frequent_stretches(at, codes)
    found, width = [np.empty((0, 3), np.int64)], 1
    while len(at):
        order = np.argsort(codes, kind="stable")
        same = codes[order[1:]] == codes[order[:-1]]
        here, after = order[:-1][same], order[1:][same]
        lag = np.zeros(len(at), np.int64)
        lag[here] = at[after] - at[here]
        repeated = lag > 0
        repeated[after] = True

        # Groups as wide as the period recur first after exactly one period.
        first = np.flatnonzero((np.diff(at, prepend=-9) != 1) | (np.diff(lag, prepend=-9) != 0))
        period = lag[first]
        length = np.diff(first, append=len(at)) + width - 1 + period
        fits = (period > width // 2) & (period <= width) & (length >= np.maximum(SHORTEST, REPEATS * period))
        found.append(np.stack([at[first], length, period], axis=1)[fits])

        at, codes = at[repeated], codes[repeated]
        wider = np.flatnonzero(at[width:] == at[:-width] + width)
        codes = pd.factorize(codes[wider] * (codes.max(initial=0) + 1) + codes[wider + width])[0]
        at, width = at[wider], 2 * width
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _texts(words: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats."""
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes + 1) - sizes - 1
    items = np.empty(sizes.sum(), dtype=object)
    items[:] = [w for text in words for w in text]
    at = np.arange(len(items)) + np.repeat(np.arange(len(words)), sizes)
    runs = find_runs(at, pd.factorize(items)[0])
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    offsets = np.searchsorted(text, np.arange(len(words) + 1)).astype(np.int32)
    kept = [b" ".join(w) for w in words]
    for i in np.flatnonzero(np.diff(offsets)):
        edges = np.zeros(sizes[i] + 1, np.int64)
        for start, length, period in runs[offsets[i] : offsets[i + 1]] - [starts[i], 0, 0]:
            edges[start + period] += 1
            edges[start + length] -= 1
        kept[i] = b" ".join(w for w, inside in zip(words[i], np.cumsum(edges).tolist()) if not inside)
    runs[:, 0] -= starts[text]
    rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T.copy()], fields=list(RUN))
    return pa.ListArray.from_arrays(pa.array(offsets), rows), pa.array(kept, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs``: its runs as (start,
    length, period) in words from 0, and its words joined by one space, where of
    each run only the first period stays.

    Words are runs of characters other than space and ``\\t\\n\\v\\f\\r``. NULL and
    blank texts have no runs and collapse to an empty text. Rows count one by one,
    also when they share an id or have none; other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, words = 0, 0, []
            for i, text in enumerate(batch.column("text"), 1):
                words.append((text.as_py() or "").encode("utf-8", "replace").split())
                held += len(words[-1])
                if held > SLICE or i == batch.num_rows:
                    ids = batch.column("doc_id").slice(first, i - first)
                    yield pa.RecordBatch.from_arrays([ids, *_texts(words)], ["doc_id", "runs", "collapsed"])
                    first, held, words = i, 0, []

    small_batches(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per text: the number of its runs, the longest of them (the first
    of equals), and digests of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return periodic_runs(docs).withColumn("top", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
