"""Univariate statistics: moments, exact order statistics and category
counts, per column, computed without gathering any column in one task.

The input is first brought to long form ``(column_name, x)`` with
``unpivot``, so one set of aggregations serves every column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import work_path

SCALE_STATISTICS = [
    "min", "max", "range", "mean", "variance", "std_dev", "std_error", "coeff_variation",
    "skewness", "kurtosis", "se_skewness", "se_kurtosis", "median", "iqm",
]


def to_long(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """``(column_name, x)`` rows, one per input row and column."""
    cast = df.select(*[F.col(c).cast(value_type).alias(c) for c in columns])
    return cast.unpivot([], list(columns), "column_name", "x")


def counted_values(df: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """``(column_name, x, cnt, slice)``: each distinct non-NULL value of each
    column with its number of rows. Slices are ranges of ascending values. The
    table is written once, so that the statistics read it and not the input
    again, and every step sees the same slices."""
    spark = df.sparkSession
    path = work_path(spark, "value-counts")
    long = to_long(df, columns, value_type).where(F.col("x").isNotNull())
    counts = long.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("cnt"))
    counts.repartitionByRange("column_name", "x").withColumn("slice", F.spark_partition_id()).write.parquet(path)
    return spark.read.schema(f"column_name string, x {value_type}, cnt bigint, slice int").parquet(path)


def value_ranks(counts: DataFrame) -> DataFrame:
    """The rows of :func:`counted_values` with ``before``, the number of rows
    with a smaller value, so its copies occupy ranks
    ``[before, before + cnt)`` of the sorted column.

    A hot value is one row here. The totals of the slices give each slice's
    offset and a window inside each slice gives the running count, so no task
    ever sorts a whole column.
    """
    earlier = (Window.unboundedPreceding, -1)
    slices = Window.partitionBy("column_name").orderBy("slice").rowsBetween(*earlier)
    values = Window.partitionBy("column_name", "slice").orderBy("x").rowsBetween(*earlier)
    totals = counts.groupBy("column_name", "slice").agg(F.sum("cnt").alias("total"))
    offsets = totals.select("column_name", "slice", F.coalesce(F.sum("total").over(slices), F.lit(0)).alias("offset"))
    return counts.join(offsets, ["column_name", "slice"]).select(
        "column_name", "x", "cnt", (F.col("offset") + F.coalesce(F.sum("cnt").over(values), F.lit(0))).alias("before")
    )


def _summary(values: DataFrame) -> DataFrame:
    """Per column: count, extremes, mean, sums of the central powers, median
    (mean of the middle pair for even n) and interquartile mean."""
    x, cnt = F.col("x"), F.col("cnt")
    lo, hi = F.min("x"), F.max("x")
    # The mean of equal values is that value, free of rounding.
    mean = F.when(lo == hi, lo).otherwise(F.sum(x * cnt) / F.sum("cnt"))
    basic = values.groupBy("column_name").agg(F.sum("cnt").alias("n"), lo.alias("min"), hi.alias("max"), mean.alias("mean"))
    n = F.col("n").cast("double")
    start, end = F.col("before").cast("double"), (F.col("before") + cnt).cast("double")

    def at(rank: Column) -> Column:
        return F.max(F.when((start <= rank) & (rank < end), x))

    overlap = F.greatest(F.least(end, 3 * n / 4) - F.greatest(start, n / 4), F.lit(0.0))
    powers = [F.sum(cnt * F.pow(x - F.col("mean"), F.lit(k))).alias(f"m{k}") for k in (2, 3, 4)]
    return value_ranks(values).join(basic, "column_name").groupBy("column_name", "n", "min", "max", "mean").agg(
        *powers,
        ((at(F.floor((n - 1) / 2)) + at(F.ceil((n - 1) / 2))) / 2).alias("median"),
        F.sum(x * overlap).alias("middle"),
    )


def scale_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, statistic, value)`` for every scale column; NULLs are
    ignored and undefined results are NULL."""
    names = F.array(*[F.lit(c) for c in columns])
    every = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    j = every.join(_summary(counted_values(df, columns, "double")), "column_name", "left")
    n = F.col("n").cast("double")
    variance = F.when(n > 1, F.col("m2") / (n - 1))
    s = F.sqrt(variance)
    stats = {
        "min": F.col("min"),
        "max": F.col("max"),
        "range": F.col("max") - F.col("min"),
        "mean": F.col("mean"),
        "variance": variance,
        "std_dev": s,
        "std_error": s / F.sqrt(n),
        "coeff_variation": F.when(F.col("mean") != 0, s / F.col("mean")),
        "skewness": F.when(s > 0, F.col("m3") / n / F.pow(s, F.lit(3))),
        "kurtosis": F.when(s > 0, F.col("m4") / n / F.pow(s, F.lit(4)) - 3),
        "se_skewness": F.when(n > 2, F.sqrt(6 * n * (n - 1) / ((n - 2) * (n + 1) * (n + 3)))),
        "se_kurtosis": F.when(n > 3, F.sqrt(24 * n * F.pow(n - 1, 2) / ((n - 3) * (n - 2) * (n + 3) * (n + 5)))),
        "median": F.col("median"),
        "iqm": F.col("middle") / (n / 2),
    }
    arr = F.array(*[F.struct(F.lit(k).alias("statistic"), v.cast("double").alias("value")) for k, v in stats.items()])
    return j.select("column_name", F.inline(arr))


def categorical_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: number of distinct non-NULL values, the most frequent
    value (smallest in binary order among ties) and how many values share
    the top frequency. A column without values gives 0, NULL, 0."""
    vc = counted_values(df, columns, "string")
    per = vc.groupBy("column_name").agg(F.count(F.lit(1)).alias("num_categories"), F.max("cnt").alias("top"))
    modes = vc.join(per, "column_name").where(F.col("cnt") == F.col("top")).groupBy("column_name").agg(
        F.min("x").alias("mode"), F.count(F.lit(1)).alias("num_modes")
    )
    names = F.array(*[F.lit(c) for c in columns])
    every = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    return every.join(per, "column_name", "left").join(modes, "column_name", "left").select(
        "column_name",
        F.coalesce("num_categories", F.lit(0)).cast("bigint").alias("num_categories"),
        "mode",
        F.coalesce("num_modes", F.lit(0)).cast("bigint").alias("num_modes"),
    )


def univariate_profile(df: DataFrame, kinds: dict[str, int]) -> DataFrame:
    """One long profile driven by a kind per column: 1 = scale (moments and
    order statistics), 2 = categorical (category counts and mode)."""
    scale = [c for c, k in kinds.items() if k == 1]
    cat = [c for c, k in kinds.items() if k == 2]
    parts = []
    if scale:
        parts.append(scale_stats(df, scale).select(
            "column_name", F.lit(1).alias("kind"), "statistic", "value", F.lit(None).cast("string").alias("text_value")
        ))
    if cat:
        c = categorical_stats(df, cat)
        parts.append(c.select(
            "column_name", F.lit(2).alias("kind"),
            F.inline(F.array(
                F.struct(F.lit("num_categories").alias("statistic"), F.col("num_categories").cast("double").alias("value"),
                         F.lit(None).cast("string").alias("text_value")),
                F.struct(F.lit("mode").alias("statistic"), F.lit(None).cast("double").alias("value"),
                         F.col("mode").alias("text_value")),
                F.struct(F.lit("num_modes").alias("statistic"), F.col("num_modes").cast("double").alias("value"),
                         F.lit(None).cast("string").alias("text_value")),
            )),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``(column_name, q, value)``: an actual value whose rank is within
    ``n / accuracy`` of ``q * n``, from a fixed-size sketch per column."""
    long = to_long(df, columns, "double")
    names = F.array(*[F.lit(c) for c in columns])
    every = df.sparkSession.range(1).select(F.explode(names).alias("column_name"))
    qs = long.groupBy("column_name").agg(F.percentile_approx("x", list(probs), accuracy).alias("_v"))
    pa = F.array(*[F.lit(float(p)) for p in probs])
    return every.join(qs, "column_name", "left").select(
        "column_name",
        F.inline(F.arrays_zip(pa.alias("q"), F.coalesce(F.col("_v"), F.array_repeat(F.lit(None).cast("double"), len(probs))).alias("value"))),
    )
