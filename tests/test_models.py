"""Laws of the learning, sketch and image jobs, checked on the sf0.01 tables
against exact or brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import classify, downloads, fits, loans, weblog
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_forest_laws(spark, root):
    pred = classify.digit_forest_cv(spark, root)
    f1 = classify.digit_f1_eval(spark, root).collect()[0].weighted_f1
    assert f1 >= 0.7
    rt = classify.model_roundtrip(spark, root).collect()
    assert rt and all(r.prediction_before == r.prediction_after for r in rt)
    acc = classify.digit_accuracy(spark, root).collect()[0]
    assert acc.rows == pred.count() and acc.acc_before == acc.acc_after
    wrong = classify.digit_misclassified(spark, root).count()
    right = pred.where(F.col("prediction") == F.col("label")).count()
    assert wrong + right == pred.count()
    m = classify.digit_cv_metrics(spark, root).collect()
    assert sorted(r.max_depth for r in m) == [3, 5, 8]
    best = [r for r in m if r.is_best]
    assert len(best) == 1 and best[0].mean_f1 == max(r.mean_f1 for r in m)


def test_top_feature(spark, root):
    r = classify.digit_top_feature(spark, root).collect()[0]
    assert 0 <= r.feature < 784 and 0 < r.importance <= 1


def test_naive_bayes_matches_formula(spark, root):
    rows = classify.learning_rows(spark, root).collect()
    train = [r for r in rows if r.split == "train"]
    test = {r.image_id: r for r in rows if r.split == "test"}
    classes = sorted({int(r.label) for r in train})
    x = np.array([r.pixels.toArray() for r in train])
    y = np.array([int(r.label) for r in train])
    prior = np.array([np.log((y == c).sum() + 1) - np.log(len(y) + len(classes)) for c in classes])
    s = np.array([x[y == c].sum(axis=0) for c in classes])
    theta = np.log(s + 1) - np.log(s.sum(axis=1, keepdims=True) + 784)
    got = {r.image_id: r.prediction for r in classify.digit_naive_bayes(spark, root).collect()}
    for k, r in test.items():
        scores = prior + theta @ r.pixels.toArray()
        assert got[k] == classes[int(np.argmax(scores))]


def test_fm_accuracy(spark, root):
    rows = classify.digit_fm_binary(spark, root).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert sum(r.prediction == r.target for r in rows) / len(rows) >= 0.7


def test_least_squares_recovers_weights(spark, root):
    got = {r.j: r.weight for r in fits.least_squares_planted(spark, root).collect()}
    assert got == pytest.approx({j: (j + 1) / 10 for j in range(10)}, abs=1e-6)


def test_hyperband_result(spark, root):
    r = fits.hyperband_ridge_search(spark, root).collect()[0]
    assert 0.0 <= r.best_reg <= 20.0 and len(r.weights) == 98 and 0 < r.val_rmse < 2.5


def test_approx_visitors_within_tolerance(spark, root):
    exact = {r.browser_family: (r.users, r.events)
             for r in weblog.browser_report(weblog._visits(spark, root), None).collect()}
    for r in weblog.approx_users_by_browser(spark, root).collect():
        users, events = exact[r.browser_family]
        assert r.events == events and r.users >= 0
        assert abs(r.users - users) <= (5 if users <= 100 else 0.05 * users)


def test_approx_countries_within_tolerance(spark, root):
    con = duck(root)
    exact = dict(con.execute(
        "SELECT file.project, COUNT(DISTINCT country_code) FROM pkg_downloads GROUP BY 1").fetchall())
    for r in downloads.approx_project_countries(spark, root).collect():
        assert abs(r.countries - exact[r.project]) <= max(2, 0.05 * exact[r.project])


def test_approx_quantile_ranks(spark, root):
    con = duck(root)
    for r in loans.approx_loan_quantiles(spark, root).collect():
        rate = "TRY_CAST(regexp_replace(replace(int_rate, ' ', ''), '%$', '') AS DOUBLE)"
        col = rate if r.column_name == "int_rate_num" else r.column_name
        n, below, at = con.execute(
            f"SELECT COUNT(x), COUNT(*) FILTER (WHERE x < {r.value}), COUNT(*) FILTER (WHERE x = {r.value}) "
            f"FROM (SELECT {col} AS x FROM loans) WHERE x IS NOT NULL").fetchall()[0]
        assert at > 0
        target = r.q * n
        assert below - 0.01 * n <= target <= below + at + 0.01 * n
