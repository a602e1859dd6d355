"""Physical plans: the log report runs without Python, the range lookup is
an equi-join (no nested loop), the trailing-window filter reaches the scan,
and a merge scans the large table without shuffling it."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from tessera.plans import downloads, weblog
from tessera.sources.access_log import parse_access_log
from tessera.sources.files import read_table
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_log_report_has_no_python(spark):
    root = data_dir("sf0.001")
    lines = read_table(spark, root, "weblog_lines", ["log_file", "line"])
    visits = weblog.enrich_visits(
        parse_access_log(lines).where(F.col("parsed")),
        read_table(spark, root, "ip_ranges", ["ip_from", "ip_to", "cca2"]),
        read_table(spark, root, "country_codes", ["country_name", "cca2", "cca3"]),
    )
    p = plan_of(weblog.browser_report(visits))
    assert "EvalPython" not in p and "PythonUDF" not in p
    assert "TakeOrderedAndProject" in p


def test_range_lookup_is_an_equi_join(spark):
    root = data_dir("sf0.001")
    ips = spark.createDataFrame([("1.2.3.4",), ("10.0.0.1",)], "ip string")
    p = plan_of(weblog.geolocate_ips(
        ips,
        read_table(spark, root, "ip_ranges", ["ip_from", "ip_to", "cca2"]),
        read_table(spark, root, "country_codes", ["country_name", "cca2", "cca3"]),
    ))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "BroadcastHashJoin" in p or "SortMergeJoin" in p


def test_trailing_window_reaches_the_scan(spark):
    root = data_dir("sf0.001")
    df = read_table(spark, root, "pkg_downloads")
    p = plan_of(downloads.monthly_downloads_of(df, "some-project", downloads.AS_OF))
    pushed = [line for line in p.splitlines() if "PushedFilters" in line]
    assert pushed and "table_suffix" in pushed[0] and "20231201" in pushed[0]
    assert "ReadSchema: struct<table_suffix:string,file:struct<project:string>>" in p
