"""Tables, streams and reports on small made-up rows with known answers."""

from __future__ import annotations

import json
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import date_label
from tessera.plans import weblog
from tessera.sources.access_log import read_parsed_log, read_quarantine, write_parsed_log
from tessera.streaming.tables import drain, published, start_state_sums
from tessera.tables.versioned import VersionedTable

LOANS = "addr_state string, loan_amnt double"


def test_interrupted_append_counts_once(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.create(spark.createDataFrame([("CA", 1.0)], LOANS))
    more = spark.createDataFrame([("CA", 2.0)], LOANS)
    # An append that stops before it is committed leaves staged rows only.
    more.write.parquet(f"{t.root}/staging/version=1")
    run = lambda: drain(start_state_sums(spark, t.root, str(tmp_path / "c"), str(tmp_path / "o")))
    run()
    VersionedTable(spark, t.root).append(more)
    run()
    assert [tuple(r) for r in published(spark, str(tmp_path / "o")).collect()] == [("CA", 2, 3.0)]


def test_unreadable_history_is_an_error(spark, tmp_path):
    (tmp_path / "t" / "history").mkdir(parents=True)
    (tmp_path / "t" / "history" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        VersionedTable(spark, str(tmp_path / "t")).exists()


def test_reports_follow_changed_input(spark, tmp_path):
    line = 'lb - - [01/Mar/2024:10:00:00 +0000]  "GET / HTTP/1.1" 200 5 "-" "curl" 1 "198.51.100.1"'
    root = str(tmp_path)
    lines = lambda n: spark.createDataFrame([("f", line)] * n, "log_file string, line string").write.mode("overwrite").parquet(f"{root}/weblog_lines.parquet")
    spark.createDataFrame([], "ip_from long, ip_to long, cca2 string").write.parquet(f"{root}/ip_ranges.parquet")
    spark.createDataFrame([], "country_name string, cca2 string, cca3 string").write.parquet(f"{root}/country_codes.parquet")
    lines(2)
    assert weblog.weblog_parse(spark, root).count() == 2
    time.sleep(0.01)
    lines(5)
    assert weblog.weblog_parse(spark, root).count() == 5


def test_empty_log(spark, tmp_path):
    empty = spark.createDataFrame([], "log_file string, line string")
    path = write_parsed_log(empty, str(tmp_path / "p"))
    assert read_parsed_log(spark, path).count() == read_quarantine(spark, path).count() == 0


def log_line(hour: int) -> str:
    """A request made up for the test."""
    return f'lb - - [01/Mar/2024:{hour:02}:00:00 +0000]  "GET / HTTP/1.1" 200 5 "-" "curl" 1 "198.51.100.1"'


def test_parsed_log_is_written_without_a_sort(spark, tmp_path):
    lines = spark.createDataFrame([("f", log_line(10)), ("f", "broken"), ("g", None)], "log_file string, line string")
    path = write_parsed_log(lines, str(tmp_path / "p"))
    # A folder for each status would have every task sort its rows.
    assert not [p for p in (tmp_path / "p").iterdir() if p.is_dir()]
    assert [(r.log_file, r.method) for r in read_parsed_log(spark, path).collect()] == [("f", "GET")]
    assert sorted(tuple(r) for r in read_quarantine(spark, path).collect()) == [("f", "broken"), ("g", None)]


def test_utc_reports_in_another_zone(spark):
    at = spark.createDataFrame([(1709254800,)], "s long").select(F.timestamp_seconds("s").alias("event_time"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert at.select(date_label("event_time")).first()[0] == "Mar-01 01:00"
        assert weblog.hourly_profile(at).first().hour == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_as_of_a_time_in_utc(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    row = spark.createDataFrame([("CA", 1.0)], LOANS)
    t.create(row)
    t.append(row, valid_from=datetime(2024, 3, 1))
    assert t.version_at(datetime(2024, 2, 29, 23)) == 0 and t.version_at(datetime(2024, 3, 1)) == 1
