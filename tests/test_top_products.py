"""Largest dot products against a full comparison with NumPy."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from tessera.operators.top_products import top_products
from tessera.plans import copurchase
from tessera.session import work_root

VECTORS = "id long, vector array<double>"


@pytest.fixture
def small_blocks(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    yield
    spark.conf.set(name, before)


def best_scores(left, right, linked, k):
    out = {}
    for i, v in left.items():
        scores = [float(np.dot(v, w)) for j, w in right.items() if j != i and (i, j) not in linked]
        out[i] = sorted(scores, reverse=True)[:k]
    return out


@pytest.mark.parametrize("leaders", [1, 20])
def test_every_best_partner_is_found(spark, small_blocks, leaders):
    rng = np.random.default_rng(5)
    draw = lambda n: {i: (rng.pareto(2, 4) * (rng.random(4) < 0.5)).tolist() for i in range(n)}
    left, right = draw(150), draw(400)
    linked = {(int(i), int(j)) for i, j in zip(rng.integers(0, 150, 900), rng.integers(0, 400, 900))}
    linked |= {(7, j) for j in range(395)}  # fewer than k are left for this one
    got = top_products(
        spark.createDataFrame(list(left.items()), VECTORS), spark.createDataFrame(list(right.items()), VECTORS),
        spark.createDataFrame(list(linked), "id long, other long"), 10, leaders,
    ).orderBy("id", "rank").collect()
    assert not {(r.id, r.other) for r in got} & (linked | {(i, i) for i in left})
    assert len({(r.id, r.other) for r in got}) == len(got)
    want = best_scores(left, right, linked, 10)
    for i in left:
        mine = [r for r in got if r.id == i]
        assert [r.rank for r in mine] == list(range(1, len(want[i]) + 1))
        assert [r.score for r in mine] == pytest.approx(want[i])


def test_new_pairs_leave_out_known_ones(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (3, 2, 1.0), (3, 4, 1.0), (5, 1, 1.0)], "prod_i long, prod_j long, x_ij double")
    got = copurchase.new_pairs(copurchase.factorise(edges, factors=2, turns=2), edges).collect()
    assert {(r.product, r.suggested) for r in got} == {(1, 4), (3, 1), (5, 2), (5, 4)}


def test_without_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert top_products(none, none, spark.createDataFrame([], "id long, other long")).collect() == []


def test_rows_meet_only_blocks_that_could_beat_their_best(spark):
    left = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(1, 101)], VECTORS).coalesce(1)
    right = spark.createDataFrame([(1000 + i, [2.0 if i < 20 else 1.0, 0.0]) for i in range(400)], VECTORS)
    blocks = lambda: set(Path(work_root(spark)).glob("left-blocks-*"))
    before = blocks()
    got = top_products(left, right, spark.createDataFrame([], "id long, other long"), 10, 20)
    # The largest left row would beat the smallest one's best with any partner, but not its own best.
    (new,) = blocks() - before
    assert spark.read.parquet(str(new)).where("size(meets) > 0").count() == 0
    assert {(r.id, r.score) for r in got.collect()} == {(i, 2.0 * i) for i in range(1, 101)}
