"""Rows told apart where their ids don't do so.

The operators that compare documents name them by ``doc_id``. If some rows share
an id or have none, they work on numbered rows instead, so that one text never
answers for another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import stored


def numbered_rows(docs: DataFrame) -> DataFrame | None:
    """(doc_id, row): every row of ``docs`` with a number of its own, ascending
    with its id; rows without an id come last. None if all ids are there and
    differ, which takes one pass over the ids alone."""
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("doc_id IS NULL OR n > 1")
    if unclear.isEmpty():
        return None
    order = [F.asc_nulls_last("row.doc_id"), F.xxhash64("row.text").asc()]
    rows = docs.select(F.struct("*").alias("row")).repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(rows.select(F.monotonically_increasing_id().alias("doc_id"), "row"), "numbered-rows")


def per_row(docs: DataFrame, run: Callable[[DataFrame], DataFrame], *more_ids: str) -> DataFrame:
    """``run(docs)``, whose ``doc_id`` and ``more_ids`` name documents, with each
    row taken for a document of its own."""
    rows = numbered_rows(docs)
    if rows is None:
        return run(docs)
    out = run(rows.select("doc_id", "row.text"))
    columns = out.columns
    for name in ("doc_id", *more_ids):
        named = rows.select(F.col("doc_id").alias(name), F.col("row.doc_id").cast("long").alias("named"))
        out = out.join(named, name, "left").drop(name).withColumnRenamed("named", name)
    return out.select(columns)


def without_found(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows that ``find`` names by their ``doc_id``."""
    rows = numbered_rows(docs)
    if rows is None:
        return docs.join(find(docs).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    found = find(rows.select("doc_id", "row.text")).select("doc_id")
    return rows.join(found, "doc_id", "left_anti").select("row.*")
