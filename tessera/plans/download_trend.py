"""A daily download trend that grows shard by shard.

Downloads are stored in one partition for each day shard. Taking in a shard reads
only its partition and writes its counts per project and day; the trend is made
from these small counts, so old downloads aren't read again. A late download is
in a later shard, whose counts then add to the earlier day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import work_path
from tessera.sources.files import read_table
from tessera.tables.versioned import read_if_exists

SHARD_COUNTS = "project string, day date, downloads long, table_suffix string"


def store_by_shard(downloads: DataFrame, path: str) -> None:
    """Write ``downloads`` below ``path``, partitioned by ``table_suffix``."""
    downloads.hint("rebalance", "table_suffix").write.partitionBy("table_suffix").mode("append").parquet(path)


def read_shards(spark: SparkSession, path: str, shards: Iterable[str]) -> DataFrame:
    """(download_time, project, table_suffix) of the named shards; the others are not opened."""
    rows = spark.read.schema("download_time timestamp, file struct<project: string>, table_suffix string").parquet(path)
    return rows.where(F.col("table_suffix").isin(list(shards))).select("download_time", "file.project", "table_suffix")


def take_in(spark: SparkSession, downloads: str, counts: str, shards: Iterable[str]) -> None:
    """Add the ``shards`` of the stored ``downloads`` to the table of ``counts``.
    Shards that it already has are left as they are."""
    known = {r.table_suffix for r in read_if_exists(spark, counts, SHARD_COUNTS).select("table_suffix").distinct().collect()}
    new = sorted(set(shards) - known)
    if new:
        rows = read_shards(spark, downloads, new)
        per_day = rows.groupBy("table_suffix", "project", F.to_date("download_time").alias("day")).agg(F.count(F.lit(1)).alias("downloads"))
        per_day.hint("rebalance", "table_suffix").write.partitionBy("table_suffix").mode("append").parquet(counts)


def daily_trend(counts: DataFrame) -> DataFrame:
    """Downloads per project and day, the total of the seven days up to it, and the
    growth over the seven days before those (NULL where they had none)."""
    days = counts.groupBy("project", "day").agg(F.sum("downloads").alias("downloads"))
    by_day = Window.partitionBy("project").orderBy(F.unix_date("day"))
    week, before = (F.sum("downloads").over(by_day.rangeBetween(*span)) for span in ((-6, 0), (-13, -7)))
    return days.select("project", "day", "downloads", week.alias("week"), (week / before).alias("growth"))


def downloads_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """The trend of all projects, from downloads stored by day shard."""
    work = work_path(spark, "downloads")
    rows = read_table(spark, root, "pkg_downloads", ["download_time", "file", "table_suffix"])
    store_by_shard(rows, f"{work}/by-day")
    take_in(spark, f"{work}/by-day", f"{work}/counts", [r.table_suffix for r in rows.select("table_suffix").distinct().collect()])
    daily_trend(read_if_exists(spark, f"{work}/counts", SHARD_COUNTS)).write.parquet(f"{work}/trend")
    return spark.read.parquet(f"{work}/trend")
