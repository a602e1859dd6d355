"""Package-download reports over a day-sharded download table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.files import read_table

AS_OF = date(2024, 6, 20)
TRAILING_MONTHS = 6


def _downloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pkg_downloads")


def month_of(suffix: str = "table_suffix"):
    """``yyyyMM`` from a ``yyyyMMdd`` day-shard suffix."""
    return F.substring(F.col(suffix), 1, 6)


def trailing_window(as_of: date, months: int) -> tuple[str, str]:
    """Day-shard bounds ``(first day of the month ``months`` before, as_of)``
    as ``yyyyMMdd`` text. Computed up front so the bounds are literals the
    scan can push down (or prune partitions with, on a sharded layout)."""
    y, m = as_of.year, as_of.month - months
    while m <= 0:
        y, m = y - 1, m + 12
    return f"{y:04d}{m:02d}01", as_of.strftime("%Y%m%d")


def top_project(df: DataFrame) -> str:
    """The project with the most rows (ties to the smaller name)."""
    row = df.groupBy(F.col("file.project").alias("p")).count().orderBy(F.desc("count"), "p").limit(1).collect()
    return row[0].p if row else None


def monthly_downloads_of(df: DataFrame, project: str, as_of: date, months: int = TRAILING_MONTHS) -> DataFrame:
    """Downloads of ``project`` per month over the trailing window, newest first."""
    lo, hi = trailing_window(as_of, months)
    rows = df.where(F.col("table_suffix").between(lo, hi)).where(F.col("file.project") == project)
    return rows.groupBy(month_of().alias("month")).agg(F.count(F.lit(1)).alias("num_downloads")).orderBy(F.desc("month"))


def monthly_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Monthly downloads of the most downloaded project before 2024-06-20."""
    df = _downloads(spark, root)
    return monthly_downloads_of(df, top_project(df.select("file")), AS_OF)


def downloads_by_project_month(spark: SparkSession, root: str) -> DataFrame:
    """Downloads and distinct countries per project and month."""
    df = _downloads(spark, root)
    return df.groupBy(F.col("file.project").alias("project"), month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("downloads"), F.count_distinct("country_code").alias("countries")
    )


def downloads_country_join(spark: SparkSession, root: str) -> DataFrame:
    """Downloads per three-letter country code.

    Downloads are first counted per two-letter code (a map-side partial
    aggregation to a few hundred rows), so the join to the code table sees
    one row per code instead of one per download."""
    per_code = _downloads(spark, root).where(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    codes = read_table(spark, root, "country_codes", ["cca2", "cca3"])
    return per_code.join(codes, per_code["country_code"] == codes["cca2"]).groupBy("cca3").agg(
        F.sum("n").cast("bigint").alias("downloads")
    )


def approx_project_countries(spark: SparkSession, root: str) -> DataFrame:
    """Exact downloads and sketch-estimated distinct countries per project. A
    sketch takes 3 KB; a few hundred countries come out within about 1%."""
    df = _downloads(spark, root)
    return df.groupBy(F.col("file.project").alias("project")).agg(
        F.count(F.lit(1)).alias("downloads"), F.approx_count_distinct("country_code", 0.02).alias("countries")
    )


def installer_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's downloads per installer name (NULL its own group)."""
    df = _downloads(spark, root)
    g = df.groupBy(month_of().alias("month"), F.col("details.installer.name").alias("installer")).agg(
        F.count(F.lit(1)).alias("downloads")
    )
    # After the aggregation a month holds one row per installer, so the
    # per-month window is small.
    total = F.sum("downloads").over(Window.partitionBy("month"))
    return g.withColumn("share", F.col("downloads") / total)
