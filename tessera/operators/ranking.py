"""Ordering and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (NULLs last), ties broken by
    ``tiebreak`` ascending. ``orderBy`` next to ``limit`` plans as a single
    TakeOrderedAndProject: each task keeps only its own top k."""
    return df.orderBy(F.col(by).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]).limit(k)
