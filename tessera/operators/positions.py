"""Global row positions without a single-task window.

``row_number()`` over a window with no partition (or one huge partition)
sorts everything in one task. Here the order key is first mapped to an
ordered bucket; bucket totals (a small table) give each bucket's offset and
a window inside each bucket numbers its rows, so the work spreads over as
many tasks as there are buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_path


def positions(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    groups: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name``: the 0-based place of each row in ``order`` within its
    ``groups``. ``bucket`` must be non-decreasing in ``order`` (rows in a
    lower bucket always come first)."""
    g = list(groups)
    b = df.withColumn("_pb", bucket)
    totals = b.groupBy(*g, "_pb").agg(F.count(F.lit(1)).alias("_n"))
    wt = Window.partitionBy(*g).orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1) if g else \
        Window.orderBy("_pb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_n").over(wt), F.lit(0))).drop("_n")
    wr = Window.partitionBy(*g, "_pb").orderBy(*order)
    return b.join(offsets, g + ["_pb"]).withColumn(
        name, (F.col("_off") + F.row_number().over(wr) - 1).cast("bigint")
    ).drop("_pb", "_off")


def key_positions(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """``(key, name)``: the 0-based place of each row's key in ascending order.

    Only the keys are sorted, over as many ranges as Spark gives the shuffle.
    Each is written with its place in its range, and the sizes of the ranges
    before it, one row per range, complete the number."""
    spark = df.sparkSession
    path = work_path(spark, "key-order")
    ordered = df.select(key).repartitionByRange(key).sortWithinPartitions(key)
    # The upper bits of this id are the range, the lower 33 count its rows.
    ordered.withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).select(
        key, F.shiftright("_at", 33).alias("_range"), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")
    )
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(before, "_range").select(key, (F.col("_before") + F.col("_at")).alias(name))
