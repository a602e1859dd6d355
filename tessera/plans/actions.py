"""Device open/close actions: hourly window counts, totals and a readable
timeline. The same window count runs as a stream in
:mod:`tessera.streaming.windows`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import date_label
from tessera.sources.files import read_table

WINDOW = "1 hour"


def window_counts(df: DataFrame, key: str = "action", ts: str = "event_time", size: str = WINDOW) -> DataFrame:
    """Rows per key and tumbling window of ``ts`` (NULL times not counted).
    Works unchanged on a streaming frame."""
    w = F.window(F.col(ts), size)
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.col(key), w.alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def window_totals(counts: DataFrame, key: str = "action") -> DataFrame:
    """Window counts summed back to one total per key."""
    return counts.groupBy(key).agg(F.sum("count").cast("bigint").alias("total_count"))


def timeline(counts: DataFrame) -> DataFrame:
    """Opens and closes per window in time order, labelled ``MMM-dd HH:mm``
    (ordered by the window end, not the label text)."""
    return (
        counts.groupBy("window_end")
        .agg(
            F.coalesce(F.sum(F.when(F.col("action") == "open", F.col("count"))), F.lit(0)).cast("bigint").alias("opens"),
            F.coalesce(F.sum(F.when(F.col("action") == "close", F.col("count"))), F.lit(0)).cast("bigint").alias("closes"),
        )
        .select("window_end", date_label("window_end").alias("label"), "opens", "closes")
        .orderBy("window_end")
    )


def _actions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "device_actions", ["event_time", "action"])


def action_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Actions per one-hour window."""
    return window_counts(_actions(spark, root))


def action_window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total per action value from the window counts."""
    return window_totals(action_window_counts(spark, root))


def action_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Hourly open/close timeline."""
    return timeline(action_window_counts(spark, root))
