"""Sums of large vectors over the rows of a table, as training steps need them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

PIECE = 10_000  # values
SLICE_ROWS = 500


def summed_vectors(rows: DataFrame, vector: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray | None:
    """Sum of ``vector`` over slices of ``rows``; None without rows. Each task adds up
    its own slices and gives the sum in pieces. Equal pieces of all tasks are then
    added up together, so the driver gets one vector however many tasks there are."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            for i in range(0, len(pdf), SLICE_ROWS):
                found = vector(pdf.iloc[i : i + SLICE_ROWS])
                total = found if total is None else total + found
        if total is not None:
            starts = range(0, len(total), PIECE)
            yield pd.DataFrame({"start": starts, "piece": [total[i : i + PIECE] for i in starts]})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for pdf in batches:
            for start, piece in zip(pdf["start"], pdf["piece"]):
                sums[start] = sums.get(start, 0.0) + piece
        if sums:
            yield pd.DataFrame({"start": list(sums), "piece": list(sums.values())})

    schema = "start int, piece array<double>"
    pieces = rows.mapInPandas(partial, schema).repartition("start").mapInPandas(added, schema).collect()
    return np.concatenate([p.piece for p in sorted(pieces, key=lambda p: p.start)]) if pieces else None
