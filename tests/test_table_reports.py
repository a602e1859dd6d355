"""History, details and fitted models of the loan table against its versions and inputs."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from tessera.plans import loans
from tests.conftest import data_dir, duck


def test_history_and_detail(spark):
    root = data_dir("sf0.001")
    con = duck(root)
    read = dict(con.execute("SELECT batch_no, count(*) FROM loan_updates GROUP BY 1").fetchall())
    read[0] = con.execute("SELECT count(*) FROM loans").fetchone()[0]
    log = loans.table_history(spark, root).orderBy("version").collect()
    assert {r.version: r.source_rows for r in log} == read
    assert [r.operation for r in log] == ["create"] + ["merge"] * (len(log) - 1)
    assert all(a.written_at <= b.written_at for a, b in zip(log, log[1:]))
    for r in (log[0], log[len(log) // 2]):
        assert loans.table_read_version(spark, root, r.version).count() == r.rows_after

    detail = loans.table_detail(spark, root).first()
    newest = loans.loan_table_upsert(spark, root)
    assert (detail.version, detail.num_columns, detail.num_rows) == (log[-1].version, len(newest.columns), newest.count())
    assert detail.num_rows == log[-1].rows_after and detail.num_files > 0 and detail.size_bytes > 0


def test_run_log_keeps_usable_models(spark):
    """Each tracked run has a saved model that gives the logged error again."""
    log = loans.loan_run_log(spark, data_dir("sf0.001"))
    runs = log.collect()
    folder = log.inputFiles()[0].removeprefix("file:").rsplit("/runs/", 1)[0]
    fitted = [r for r in runs if r.rmse is not None]
    assert fitted and [r.run_id for r in fitted if r.is_best] == [min(fitted, key=lambda r: (r.rmse, r.data_version)).run_id]
    for r in fitted:
        model = LinearRegressionModel.load(f"{folder}/models/{r.run_id}")
        residuals = spark.read.parquet(f"{folder}/residuals/run_id={r.run_id}")
        assert len(model.coefficients) == 1
        rmse = residuals.agg(F.sqrt(F.avg(F.col("residual") ** 2))).first()[0]
        assert abs(rmse - r.rmse) <= 1e-6 * max(1.0, r.rmse)
