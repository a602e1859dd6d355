"""Sessionization by inactivity gap, safe for very active keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int,
    distinct_col: str | None = None,
    extremes: Mapping[str, tuple[Callable, Column]] | None = None,
) -> DataFrame:
    """Group each key's events into sessions: a new session starts at the key's
    first event and at every event more than ``gap_seconds`` after the
    previous one (events at equal times stay together).

    Returns one row per session: ``key``, ``session_start``, ``session_end``,
    ``events`` and, when ``distinct_col`` is given, ``pages`` = distinct
    non-NULL values of that column in the session. ``extremes`` adds columns:
    by name, ``F.min`` or ``F.max`` and the expression it applies to.

    Events are first reduced to slots of ``gap_seconds``: two events in one
    slot are less than a gap apart, so a session can only break between
    consecutive non-empty slots. The window that finds the breaks therefore
    sees at most (time span / gap) rows per key, however many events a hot
    key has, and the heavy counting is a partial (map-side) aggregation.
    """
    extremes = extremes or {}
    gap_us = gap_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    slot = F.floor(micros / F.lit(gap_us)).alias("_slot")
    detail_keys = [key, slot] + ([F.col(distinct_col).alias("_value")] if distinct_col else [])
    detail = events.where(F.col(ts).isNotNull()).groupBy(*detail_keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        *(pick(value).alias(name) for name, (pick, value) in extremes.items()),
    )
    slots = detail.groupBy(key, "_slot").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    w = Window.partitionBy(key).orderBy("_slot")
    prev_last = F.lag("_last").over(w)
    starts = F.when(
        prev_last.isNull() | ((F.unix_micros(F.col("_first")) - F.unix_micros(prev_last)) > gap_us), 1
    ).otherwise(0)
    slots = slots.withColumn("_session", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    joined = detail.join(slots.select(key, "_slot", "_session"), [key, "_slot"])
    aggs = [
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("events"),
        *(pick(name).alias(name) for name, (pick, _) in extremes.items()),
    ]
    if distinct_col:
        aggs.append(F.count_distinct("_value").alias("pages"))
    return joined.groupBy(key, "_session").agg(*aggs).drop("_session")
