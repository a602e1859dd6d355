"""Joins of bucketed tables: same rows as of plain ones, and no shuffle."""

from __future__ import annotations

from collections import Counter

from tessera.plans import loans
from tessera.sources.files import read_table, write_bucketed
from tests.conftest import data_dir


def test_join_without_a_shuffle(spark, tmp_path):
    root = data_dir("odd")
    updates, rows = read_table(spark, root, "loan_updates"), loans.loans(spark, root)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plain = loans.corrections_beside_loans(updates, rows)
        dealt = loans.corrections_beside_loans(
            write_bucketed(updates, "corrections_by_loan", str(tmp_path / "u"), "loan_id", 4),
            write_bucketed(rows, "loans_by_loan", str(tmp_path / "l"), "loan_id", 4),
        )
        plan = [df._jdf.queryExecution().executedPlan().toString() for df in (plain, dealt)]
        assert "Exchange" in plan[0] and "Exchange" not in plan[1]
        assert Counter(map(tuple, dealt.collect())) == Counter(map(tuple, plain.collect()))
        assert dealt.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql("DROP TABLE IF EXISTS corrections_by_loan")
        spark.sql("DROP TABLE IF EXISTS loans_by_loan")
