"""Documents that contain benchmark items, up to a few edits.

An item with room for ``e`` edits is cut into ``e + 1`` pieces. Wherever a
document holds the item with at most ``e`` edits, at least one piece stands
there unchanged, so exact piece hits find every such place, and a
bit-parallel edit distance confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.edit_distance import best_match
from tessera.llm.row_ids import without_found
from tessera.llm.words import map_documents, small_batches

EDITS_PERCENT = 4
BLOCK_CHARS = 4_000_000
COLUMNS = "item_id string, distance int, match_end long"


def plain(text: str | None) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join((text or "").lower().split())


def pieces(item: str, percent: int) -> list[tuple[int, str]]:
    """(start, piece) of the item's ``e + 1`` pieces, as even as possible."""
    n = len(item) * percent // 100 + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def _scan(docs: DataFrame, items: list[tuple[int, str]], percent: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, item) in enumerate(items):
            for start, piece in pieces(item, percent):
                places.setdefault(piece, []).append((k, start))
        finder = ahocorasick.Automaton()
        for piece, at in places.items():
            finder.add_word(piece, (len(piece), at))
        finder.make_automaton()
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                text, best, tried = plain(text), {}, {}
                for end, (size, at) in finder.iter(text):
                    for k, start in at:
                        item = items[k][1]
                        edits = len(item) * percent // 100
                        first = end + 1 - size - start
                        # A window tried just before covers the shifts of this one.
                        if k in tried and 0 <= first - tried[k] <= edits:
                            continue
                        tried[k] = first
                        low = max(0, first - edits)
                        distance, stop = best_match(item, text[low : first + len(item) + 3 * edits])
                        if distance <= edits and distance < best.get(k, (edits + 1,))[0]:
                            best[k] = (distance, low + stop)
                rows += [(doc_id, items[k][0], d, stop) for k, (d, stop) in best.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "match_end"])

    return map_documents(docs.select("doc_id", "text"), run, COLUMNS)


def contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = EDITS_PERCENT) -> DataFrame:
    """One row for each document (doc_id, text) and benchmark item (item_id,
    text) it contains with edits in at most ``percent`` of the item's
    characters: the smallest distance and where that match ends.

    Case and runs of white space don't count; ``match_end`` counts characters
    of the text so simplified. Empty and NULL items match nothing. Items go to
    the executors in blocks of bounded size, and each block meets all
    documents. Rows that share an id are searched one by one."""
    spark = docs.sparkSession
    small_batches(spark)
    items = benchmark.select(F.col("item_id").cast("long").cast("string").alias("item_id"), "text").where("length(trim(text)) > 0")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = spark.createDataFrame([], f"doc_id long, {COLUMNS}")
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        block = [(r.item_id, plain(r.text)) for r in block if plain(r.text)]
        if block:
            found = found.unionByName(_scan(docs, block, percent)) if i else _scan(docs, block, percent)
    return found.withColumn("item_id", F.col("item_id").cast("long"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, percent: int = EDITS_PERCENT) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item. Of rows that
    share an id or have none, only those with an item go."""
    return without_found(docs, lambda rows: contaminated(rows, benchmark, percent))
