"""Linear fits on many features against NumPy and MLlib."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tessera.ml.elastic import elastic_net, product_sums
from tessera.ml.regression import ridge_from_sums
from tessera.plans import loan_rates
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def data():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 100)) * np.arange(1, 101)
    x[:, 7] = 5.0
    return x, x[:, :20] @ np.linspace(-1, 1, 20) + rng.normal(size=3000) + 3


@pytest.fixture(scope="module")
def rows(spark, data):
    x, y = data
    df = spark.createDataFrame([(i % 2, float(b), a.tolist()) for i, (a, b) in enumerate(zip(x, y))], "g int, y double, x array<double>")
    odd = spark.createDataFrame([(0, None, [1.0] * 100), (0, 1.0, None), (0, 1.0, [None] * 100)], df.schema)
    return df.unionByName(odd).repartition(7).cache()


def test_least_squares_of_100_features(rows, data):
    x, y = np.delete(data[0], 7, axis=1), data[1]
    sums = product_sums(rows.withColumn("x", F.filter("x", lambda v, i: i != 7)), "x", "y")[0]
    b, w = ridge_from_sums(sums, 0.0)
    want = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]
    assert sums["n"] == 3000 and np.allclose([b, *w], want, atol=1e-8)


def test_groups_and_no_rows(rows, data):
    sums = product_sums(rows, "x", "y", F.col("g"))
    assert np.allclose(sums[1]["sxx"], data[0][1::2].T @ data[0][1::2]) and sums[0]["n"] == 1500
    assert product_sums(rows.limit(0), "x", "y") == {}


@pytest.mark.parametrize("penalty, mix", [(0.1, 0.8), (0.05, 1.0), (0.5, 0.0)])
def test_elastic_net_equals_mllib(rows, penalty, mix):
    # MLlib applies the L2 part to a target scaled to deviation 1, so the test scales it first.
    whole = rows.where("y IS NOT NULL AND x[0] IS NOT NULL")
    rows = whole.withColumn("y", F.col("y") / whole.agg(F.stddev("y")).first()[0])
    whole = rows.select("y", array_to_vector("x").alias("v"))
    want = LinearRegression(featuresCol="v", labelCol="y", regParam=penalty, elasticNetParam=mix, tol=1e-12, maxIter=1000).fit(whole)
    b, w = elastic_net(product_sums(rows, "x", "y")[0], penalty, mix)
    assert w[7] == 0 and np.allclose(w, want.coefficients.toArray(), atol=1e-4) and abs(b - want.intercept) < 1e-3


def test_loan_rates(spark):
    rows = loan_rates.loan_rate_estimate(spark, data_dir("sf0.01")).collect()
    known = [r for r in rows if r.rate is not None]
    rate, estimate = np.array([r.rate for r in known]), np.array([r.estimate for r in known])
    assert len({r.loan_id for r in rows}) == len(rows) > len(known) and all(r.estimate is not None for r in rows)
    assert abs(rate.mean() - estimate.mean()) < 1e-9 and (rate - estimate).std() < 0.6 * rate.std()


def test_loans_without_any_rate(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/loans.parquet").withColumn("rate", F.lit(None).cast("double"))
    assert df.select(loan_rates.estimated_rate(loan_rates.fit_rates(df)).alias("e")).where("e IS NOT NULL").count() == 0
