"""The corpus pipeline on documents with planted copies and benchmark text."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline(spark, tmp_path):
    root = data_dir("sf0.001")
    docs, bench = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    before = {r.doc_id for r in corpus_pipeline.run(spark, root).collect()}
    assert 100 < len(before) < docs.count()

    # Documents that passed, changed for the test: a near copy, one with a benchmark item, and junk.
    clean = docs.where(docs.doc_id.isin(before)).orderBy("doc_id").limit(3).collect()
    item = bench.orderBy("item_id").first().text
    planted = [
        (900_001, clean[0].text + " indeed"), (900_002, "\n".join([clean[1].text.replace("e", "o").replace("a", "u"), item])), (900_003, "buy " * 500),
    ]
    more = spark.createDataFrame([(i, t, "en", "planted", len(t)) for i, t in planted], "doc_id long, text string, lang string, source string, n_chars long")
    docs.unionByName(more.select(*(more[f.name].cast(f.dataType) for f in docs.schema))).write.parquet(str(tmp_path / "documents.parquet"))
    bench.write.parquet(str(tmp_path / "benchmark.parquet"))

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokens = Counter()
    for r in rows:
        tokens[r.doc_id] += r.length
    # The near copy loses the lines that it repeats; what stays of it is at most its changed line.
    assert before == tokens.keys() - {900_001} and 2 * tokens[900_001] < tokens[clean[0].doc_id]
    assert max(r.offset + r.length for r in rows) <= 4096
