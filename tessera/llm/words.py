"""Words, shingles and 64-bit hashes shared by the text operators.

All hashes are fixed functions of the bytes, so any executor, and any retry of
a task, gets the same values.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_path

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BATCH_BYTES = str(16 << 20)


def small_batches(spark: SparkSession) -> None:
    """Bound the bytes, not only the rows, that Python receives at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back: later steps
    neither repeat its work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_documents(docs: DataFrame, run: Callable, columns: str) -> DataFrame:
    """``docs.mapInPandas``, where ``run`` returns ``doc_id`` and then ``columns``.

    ``doc_id`` is text inside ``run``: next to a NULL, pandas would turn whole
    numbers into fractions, which can't tell large ids apart."""
    out = docs.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(run, f"doc_id string, {columns}")
    return out.withColumn("doc_id", F.col("doc_id").cast("long"))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and ``\\t\\n\\v\\f\\r``, with A-Z in
    lower case. NULL has no words."""
    return (text or "").encode("utf-8", "replace").lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    if not words:
        return np.empty(0, np.uint64)
    items = np.empty(len(words), dtype=object)
    items[:] = words
    return pd.util.hash_array(items, categorize=False)


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is
    one shingle, and a text without words has none."""
    h = hash_words(words)
    if not len(h):
        return h
    size = min(size, len(h))
    n = len(h) - size + 1
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out * GOLDEN + h[i : i + n])
    return np.unique(out)
