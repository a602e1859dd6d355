"""Jobs on small rows made up for the tests, with results worked out by hand or
by a direct formula."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import map_distinct
from tessera.ml.regression import grouped_gram_sums, hyperband
from tessera.operators.positions import key_positions
from tessera.operators.stats import scale_stats
from tessera.plans import copurchase, digits, loans, weblog
from tests.conftest import data_dir
from tests.test_plans import plan_of

EDGES = "prod_i long, prod_j long, x_ij double"


def test_hyperband_penalty_is_exact_ridge(spark):
    df = spark.range(900).select(F.col("id"), (F.col("id") % 7).cast("double").alias("x")).withColumn("y", 50 * F.col("x") + 3)
    sums = grouped_gram_sums(df, (F.col("id") % 10 - 1).cast("int"), [F.col("x")], F.col("y"))
    val = sums.pop(-1)
    best = hyperband([sums[i] for i in range(9)], val, 10.0, 10.0)
    x = np.array([i % 7 for i in range(900) if i % 10], float)
    spread = ((x - x.mean()) ** 2).sum()
    assert best["budget"] == 9 and best["weights"] == pytest.approx([50 * spread / (spread + 10)])


def test_change_log(spark):
    cols = "loan_id long, addr_state string, loan_status string, loan_amnt double, int_rate string"
    base = spark.createDataFrame([(1, "CA", "Current", 5.0, None), (2, "NY", "Current", 6.0, "1%")], cols)
    at = lambda d: datetime(2018, 1, d)
    updates = spark.createDataFrame([
        (1, 1, 1, at(1), "upsert", "CA", "Current", 5.0, None),   # changes nothing
        (2, 2, 1, at(1), "upsert", "TX", "Current", 6.0, "1%"),
        (3, 2, 1, at(2), "upsert", "WA", "Current", 6.0, "1%"),   # later in the same batch
        (4, 2, 3, at(9), "delete", None, None, None, None),
        (5, 3, 3, at(9), "upsert", "OR", None, 1.0, None),
        (6, 4, 3, at(9), "delete", None, None, None, None),       # unknown loan
    ], "update_id long, loan_id long, batch_no int, changed_at timestamp, op string, addr_state string, loan_status string, loan_amnt double, int_rate string")
    got = loans.change_log(base, updates).select("version", "loan_id", "change", "old_addr_state", "new_addr_state").collect()
    assert sorted(map(tuple, got)) == [(1, 2, "update", "NY", "WA"), (3, 2, "delete", "WA", None), (3, 3, "insert", None, "OR")]


def test_recommendations(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0), (1, 3, 1.0), (3, 3, 1.0)], EDGES)
    got = sorted(tuple(r) for r in copurchase.recommendations(edges, 1).collect())
    assert got == [(1, 1, 2, 2, 2 / 3), (2, 1, 1, 2, 2 / 3), (3, 1, 1, 1, 1 / 3)]


def test_factors_keep_row_sums(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (1, 2, 1.0), (1, 3, 1.0), (4, 2, 1.0)], EDGES)
    rows = copurchase.factorise(edges, factors=3, turns=2).collect()
    w = {r.product: np.array(r.factors) for r in rows if r.side == "from"}
    total = sum(np.array(r.factors) for r in rows if r.side == "to")
    assert {p: v @ total for p, v in w.items()} == pytest.approx({1: 3.0, 4: 1.0})


def test_retention(spark):
    at = lambda d: datetime(2024, 3, d, 12)
    visits = spark.createDataFrame([("a", at(1)), ("a", at(1)), ("a", at(8)), ("b", at(1)), ("b", at(9))], "visitor_id string, event_time timestamp")
    got = sorted(tuple(r) for r in weblog.retention_report(visits).collect())
    assert got == [(date(2024, 3, 1), 2, 1, 0.5), (date(2024, 3, 8), 1, 0, 0.0), (date(2024, 3, 9), 1, 0, 0.0)]


def test_mapped_function_is_callable_in_sql(spark):
    df = spark.createDataFrame([("https://Shop.example/a",), ("-",), (None,), ("-",)], "r string")
    got = [r.site for r in map_distinct(df, "r", weblog.referring_site, "site").collect()]
    assert sorted(got, key=str) == [None, "direct", "direct", "shop.example"]
    assert spark.sql("SELECT site('http://A.b?x')").first()[0] == "a.b"


def test_scale_stats_of_equal_and_few_values(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.1, None), (0.1, 2.0)], "a double, b double")
    got = {(r.column_name, r.statistic): r.value for r in scale_stats(df, ["a", "b"]).collect()}
    assert got["a", "variance"] == 0 and got["a", "skewness"] is None and got["a", "median"] == 0.1
    assert got["b", "mean"] == 1.5 and got["b", "variance"] == 0.5


def test_statistics_do_not_scan_the_input_again(spark):
    assert "loans.parquet" not in plan_of(loans.loan_scale_stats(spark, data_dir("sf0.001")))


def test_numbering_sorts_keys_only(spark):
    df = spark.createDataFrame([(9, b"x"), (3, b"y"), (5, b"z")], "k long, pixels binary")
    assert sorted(tuple(r) for r in key_positions(df, "k").collect()) == [(3, 0), (5, 1), (9, 2)]
    plan = plan_of(digits.pixel_matrix(spark, data_dir("sf0.001")))
    assert not [line for line in plan.split("Window")[1:] if "pixels" in line.split("\n\n")[0]]
