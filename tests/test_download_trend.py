"""The download trend, taken in at once and shard by shard."""

from __future__ import annotations

import re

from tessera.plans import download_trend as dt
from tessera.plans.downloads_sql import DOWNLOADS_DAILY_TREND_SQL
from tests.conftest import assert_same_rows, data_dir, duck


def test_trend(spark, root):
    assert_same_rows(dt.downloads_daily_trend(spark, root), duck(root), DOWNLOADS_DAILY_TREND_SQL)


def test_shards_one_at_a_time(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/pkg_downloads.parquet").where("table_suffix < '20230706'")
    shards = sorted(r.table_suffix for r in rows.select("table_suffix").distinct().collect())
    stored, step, whole = (str(tmp_path / name) for name in ("stored", "step", "whole"))
    dt.store_by_shard(rows, stored)
    dt.take_in(spark, stored, whole, shards)
    for shard in [*shards, shards[0]]:
        dt.take_in(spark, stored, step, [shard])
    read = lambda path: sorted(map(str, dt.daily_trend(spark.read.schema(dt.SHARD_COUNTS).parquet(path)).collect()))
    assert len(shards) > 2 and read(step) == read(whole)

    asked = dt.read_shards(spark, stored, shards[:1])
    assert re.search(r"PartitionFilters: \[[^\]]*table_suffix", asked._jdf.queryExecution().toString())
    files = asked.selectExpr("input_file_name() AS f").distinct().collect()
    assert files and all(f"table_suffix={shards[0]}" in r.f for r in files)
