"""Join helpers: a bucketed range lookup, and more splits for heavy rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_lookup(
    points: DataFrame,
    point: str,
    ranges: DataFrame,
    lo: str,
    hi: str,
    bucket_bits: int = 16,
) -> DataFrame:
    """Left join each row of ``points`` to every range with ``lo <= point <= hi``.

    A bare range predicate makes Spark use a nested-loop join. Here each range
    is exploded into the fixed-width buckets ``value >> bucket_bits`` it
    covers, so the join becomes an equi-join on the bucket plus a residual
    range filter. The planner broadcasts a small range side, from its measured
    bytes, and shuffles both sides on the bucket otherwise.
    Returns ``points`` columns plus the range columns (NULL when none covers).
    """
    shift = bucket_bits
    exploded = ranges.where(F.col(lo) <= F.col(hi)).select(
        "*",
        F.explode(F.sequence(F.shiftright(F.col(lo), shift), F.shiftright(F.col(hi), shift))).alias("_bucket"),
    )
    p = points.withColumn("_bucket", F.shiftright(F.col(point), shift))
    cond: Column = (
        (p["_bucket"] == exploded["_bucket"])
        & (p[point] >= exploded[lo])
        & (p[point] <= exploded[hi])
    )
    return p.join(exploded, cond, "left").drop(exploded["_bucket"]).drop(p["_bucket"])


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give heavy per-row work at least one partition per core.

    A large input already arrives in many splits and is returned unchanged
    (no shuffle). A file with a single row group arrives as one split; it is
    spread round-robin so parsing or decoding does not run in one task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
