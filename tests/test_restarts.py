"""Restarts: streams resume from their checkpoints without double counting,
a table stream refuses a rewritten table, and the correction job resumes at
the first uncommitted batch. All rows here are made up for the test."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tessera.plans.loans import LOAN_COLUMNS, maintain_loan_table
from tessera.streaming import tables as ts
from tessera.tables.versioned import VersionedTable

T0 = datetime(2024, 3, 1)


def _action_file(folder, name, rows, mtime):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        for t, a in rows:
            fh.write(json.dumps({"event_time": None if t is None else t.strftime("%Y-%m-%dT%H:%M:%SZ"),
                                 "action": a, "source_file": name}) + "\n")
    os.utime(path, (mtime, mtime))


def test_table_stream_refuses_rewrite(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "t"))
    t.create(spark.createDataFrame([("AA", 1.0)], "addr_state string, loan_amnt double"))
    q = ts.start_state_sums(spark, t.root, str(tmp_path / "ck"), str(tmp_path / "out"))
    ts.drain(q)
    t.append(spark.createDataFrame([("AA", 2.0)], "addr_state string, loan_amnt double"))
    ts.drain(ts.start_state_sums(spark, t.root, str(tmp_path / "ck"), str(tmp_path / "out")))
    assert [tuple(r) for r in ts.published(spark, str(tmp_path / "out")).collect()] == [("AA", 2, 3.0)]
    t.overwrite(t.read().where(F.col("loan_amnt") > 1), "delete")
    t.append(spark.createDataFrame([("BB", 5.0)], "addr_state string, loan_amnt double"))
    with pytest.raises(Exception, match="rewritten"):
        ts.drain(ts.start_state_sums(spark, t.root, str(tmp_path / "ck"), str(tmp_path / "out")))


def _loan(i, state):
    row = {c: None for c in LOAN_COLUMNS}
    row.update(loan_id=i, member_id=100 + i, issue_d="Jan-2015", addr_state=state, zip_code="123xx",
               loan_status="Current", loan_amnt=1000.0 * i, term=" 36 months", int_rate="10.00%",
               grade="A", emp_length="1 year", purpose="car", dti=1.0)
    return tuple(row[c] for c in LOAN_COLUMNS)


def test_correction_job_resumes(spark, tmp_path):
    root = str(tmp_path / "tables")
    schema = ", ".join(f"{c} {'bigint' if c in ('loan_id', 'member_id') else 'double' if c in ('loan_amnt', 'funded_amnt', 'annual_inc', 'dti') else 'string'}" for c in LOAN_COLUMNS)
    spark.createDataFrame([_loan(1, "AA"), _loan(1, "AA"), _loan(2, "BB"), _loan(3, "CC")], schema) \
        .write.parquet(f"{root}/loans.parquet")
    t = datetime(2018, 1, 1)
    ups = [
        (10, 1, 1, t, "upsert", "ZZ", None, 5.0, "9%"),
        (11, 1, 1, t, "upsert", "YY", "Paid", 6.0, "8%"),
        (12, 2, 1, t, "delete", None, None, None, None),
        (13, 4, 2, t + timedelta(days=7), "upsert", "DD", "New", 7.0, "7%"),
        (14, 9, 2, t + timedelta(days=7), "delete", None, None, None, None),
        (15, 2, 3, t + timedelta(days=14), "upsert", "EE", None, 8.0, None),
    ]
    spark.createDataFrame(ups, "update_id bigint, loan_id bigint, batch_no int, changed_at timestamp, op string, "
                               "addr_state string, loan_status string, loan_amnt double, int_rate string") \
        .write.parquet(f"{root}/loan_updates.parquet")
    table_root = str(tmp_path / "loan-table")
    maintain_loan_table(spark, root, table_root, upto_batch=1)
    assert maintain_loan_table(spark, root, table_root, upto_batch=1).latest_version() == 1
    again = maintain_loan_table(spark, root, table_root)
    again = maintain_loan_table(spark, root, table_root)
    hist = [(r.version, r.operation) for r in again.history().collect()]
    assert hist == [(0, "create"), (1, "merge"), (2, "merge"), (3, "merge")]
    rows = {r.loan_id: r for r in again.read().collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].addr_state, rows[1].loan_status, rows[1].member_id) == ("YY", "Paid", 101)
    assert (rows[2].addr_state, rows[2].member_id, rows[2].loan_status) == ("EE", None, None)
    assert (rows[4].addr_state, rows[4].member_id) == ("DD", None)
    assert sorted(r.loan_id for r in again.read(1).collect()) == [1, 3]
    assert [(r.version, r.rows_after) for r in again.history().collect()] == [(0, 3), (1, 2), (2, 3), (3, 4)]


def test_later_batches_keep_versions(spark, tmp_path):
    from tessera.tables.changelog import ChangeLogTable

    t = ChangeLogTable(spark, str(tmp_path / "c"), "k", ["v"])
    t.create(spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "k long, o string, v double"))
    batch = "update_id long, k long, changed_at timestamp, op string, v double"
    t.add_batch(1, spark.createDataFrame([(1, 1, T0, "upsert", 10.0), (2, 2, T0, "delete", None)], batch))
    before = {v: sorted(map(tuple, t.read(v).collect())) for v in (0, 1)}
    t.add_batch(2, spark.createDataFrame([(3, 3, T0, "upsert", 3.0), (4, 1, T0, "delete", None)], batch))
    assert {v: sorted(map(tuple, t.read(v).collect())) for v in (0, 1)} == before
    assert sorted(map(tuple, t.read(2).collect())) == [(3, None, 3.0)]
    assert [r.rows_after for r in t.history().collect()] == [2, 1, 1]
