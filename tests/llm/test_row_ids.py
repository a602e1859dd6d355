"""Text operators on rows that share an id, have none, or have ids too large for
a fraction. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tessera.llm import decontaminate, license_scan, near_duplicates, packing, quality_model, repeated_passages

BIG = 2**60 + 1


def text(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


SCHEMA = "doc_id long, text string, row string, named int, n long"


@pytest.fixture(scope="module")
def rows(spark):
    """Two texts under one id, equal texts with and without an id."""
    found = [(BIG, text(1)), (BIG, text(2)), (BIG + 1, text(2)), (BIG + 2, text(3)), (None, text(3)), (None, text(4)), (None, None)]
    return spark.createDataFrame([(i, t, f"r{k}", k, None) for k, (i, t) in enumerate(found)], SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def large_ids(spark):
    """Ids that differ, one of them missing."""
    found = [(BIG, text(5)), (BIG - 1, text(6)), (None, text(7))]
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in found], SCHEMA).coalesce(1)


def test_near_duplicates(rows, large_ids):
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(rows).collect())
    groups = Counter({(BIG, BIG, True): 2, (BIG + 1, BIG, False): 1, (BIG + 2, BIG + 2, True): 1, (None, BIG + 2, False): 1, (None, None, True): 2})
    assert got == groups
    kept = near_duplicates.keep_one_per_group(rows)
    assert kept.columns == rows.columns and sorted(r.named for r in kept.collect()) == [0, 1, 3, 5, 6]
    assert near_duplicates.keep_one_per_group(large_ids).count() == 3


def test_decontamination(spark, rows, large_ids):
    bench = spark.createDataFrame([(BIG, text(2)), (None, text(4))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(rows, bench).collect()} == {(BIG, BIG), (BIG + 1, BIG), (None, None)}
    left = decontaminate.without_benchmark(rows, bench)
    assert left.columns == rows.columns and sorted(r.named for r in left.collect()) == [0, 3, 4, 6]
    bench = spark.createDataFrame([(1, text(5))], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.without_benchmark(large_ids, bench).collect()} == {BIG - 1, None}


def test_repeated_passages(rows):
    got = Counter((r.doc_id, r.n_removed, r.kept_sha256) for r in repeated_passages.without_repeats(rows).collect())
    whole = lambda i, t: (i, 0, hashlib.sha256((t or "").encode()).hexdigest())
    gone = lambda i, t: (i, len(t), hashlib.sha256(b"").hexdigest())
    assert got == Counter([
        whole(BIG, text(1)), gone(BIG, text(2)), gone(BIG + 1, text(2)), gone(BIG + 2, text(3)), gone(None, text(3)), whole(None, text(4)), whole(None, None),
    ])


def test_ids_stay_whole_beside_a_missing_one(rows, large_ids):
    labels = large_ids.selectExpr("doc_id", "1 AS quality")
    for table in (rows, large_ids):
        ids = Counter(r.doc_id for r in table.collect())
        for found in (packing.pack(table), license_scan.license_scan(table), quality_model.quality_scores(table, labels)):
            assert Counter(r.doc_id for r in found.collect()) == ids
