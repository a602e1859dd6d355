"""Token ids in ORC files, in the order of document ids.

ORC packs the ids with integer run-length encoding. Its row indexes and Bloom
filters on ``doc_id`` let a reader skip stripes and row groups, and readers
take stripes in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import text_encoder, tokenizer_path
from tessera.llm.words import small_batches

FORMAT = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}
SCHEMA = "doc_id long, part int, ahead long, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of every document (doc_id, text), end id included, to a new
    folder. ``part`` counts the files in order, and ``ahead`` the ids before a
    document in its file. NULL and empty texts hold the end id alone."""
    tokenizer = tokenizer or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ahead, part = text_encoder(tokenizer), 0, TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, len(batch), 500):
                some = batch.slice(first, 500)
                ids = [encode(t) for t in some.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays([
                    some.column("doc_id"),
                    pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(ahead + ends[:-1]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view(np.int32))),
                ], names=["doc_id", "part", "ahead", "ids"])
                ahead += int(ends[-1])

    small_batches(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, SCHEMA).write.options(**FORMAT).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows; a filter on ``doc_id`` is answered from the indexes."""
    return spark.read.schema(SCHEMA).orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document: ``start``
    counts the ids of all documents before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends, data = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy().view(np.uint8))
            crcs = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("ahead"), pa.array(np.diff(ends).astype(np.int64)), pa.array(crcs, pa.int64())],
                names=["doc_id", "part", "ahead", "n_tokens", "ids_crc32"],
            )

    small_batches(spark)
    stored = read_tokens(spark, path)
    # One row per file: its last document tells how many ids the file holds.
    totals = stored.groupBy("part").agg(F.sum(F.size("ids")).alias("n"))
    before = totals.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rows = stored.mapInArrow(run, "doc_id long, part int, ahead long, n_tokens long, ids_crc32 long")
    return rows.join(before, "part").select("doc_id", (F.col("before") + F.col("ahead")).alias("start"), "n_tokens", "ids_crc32")
