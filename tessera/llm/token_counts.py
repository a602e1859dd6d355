"""Token counts of whole texts, by looking up the parts that they are made of.

A first look at some texts finds frequent parts and their token counts, a table
of bounded size that every task gets. Parts missing there are encoded where they
occur and held by the worker. No part of a text is ever shuffled, and the counts
don't depend on what the table holds.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.text_parts import text_parts
from tessera.llm.tokens import tokenizer_path
from tessera.llm.words import small_batches

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
FIRST_LOOK = 2_000
FREQUENT = 50_000
FREQUENT_IN_TASK = 5_000
LONG = 40
PARTS_HELD = 2_000_000


class PartLengths(dict):
    """Number of tokens of each text part that follows a space. An unknown part
    is encoded, and held unless it is long or the memory is full."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, part: str) -> int:
        n = self.encoded(" " + part)
        if len(part) <= LONG and len(self) < PARTS_HELD:
            self[part] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of ``text``. The name of a special token in it is that token, so
        such texts are encoded as a whole."""
        if any(s in text for s in self.special):
            return self.encoded(text)
        first, *rest = text_parts(text)
        return self.encoded(first) + sum(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def part_lengths(path: str) -> PartLengths:
    """One memory for all tasks of a Python worker."""
    return PartLengths(path)


def frequent_parts(docs: DataFrame, path: str) -> dict[str, int]:
    """Token counts of up to ``FREQUENT`` parts that repeat in about ``FIRST_LOOK`` texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                seen.update(p for p in text_parts(text.as_py())[1:] if len(p) <= LONG)
        held = part_lengths(path)
        rows = [(part, held[part], n) for part, n in seen.most_common(FREQUENT_IN_TASK) if n > 1]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "n_tokens", "n"), r)) for r in rows], pa.schema(
            [("part", pa.string()), ("n_tokens", pa.int64()), ("n", pa.int64())]
        ))

    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("string"))
    share = min(1.0, FIRST_LOOK / max(1, docs.count()))
    found = texts.sample(share, seed=1).mapInArrow(run, "part string, n_tokens long, n long")
    return {r.part: r.n_tokens for r in found.orderBy(F.desc("n"), "part").limit(FREQUENT).collect()}


def token_counts(docs: DataFrame, path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs``: its size in
    UTF-8, its tokens by the tokenizer file ``path``, without any added around the
    text, and whether they are more than ``limit``.

    NULL counts as an empty text, with no tokens. Rows count one by one, also when
    they share an id or have none; other columns are left out."""
    path = path or tokenizer_path(VOCABULARY)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_parts(docs, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = part_lengths(path)
        held.update(frequent.value)
        for batch in batches:
            counts = pa.array([held.count(t.as_py() or "") for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    small_batches(docs.sparkSession)
    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
