"""Packing of tokenised documents into sequences of a fixed length.

Only the counts per length reach the driver: at most one number for each
length, whatever the corpus. The plan made from them says which ranks of which
length go where; documents find their place by length and rank.

The plan follows linear grouping. Large lengths are cut into groups of equal
cardinality and rounded up to their group's largest. With few distinct sizes,
configurations (which sizes share a sequence) are chosen one at a time: each
holds the largest size left and the combination that fills the rest best, and
is repeated while its sizes last. Then the real lengths replace the rounded
ones, and small documents fill the remaining room, best fit first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import text_encoder, tokenizer_path
from tessera.llm.words import map_documents, small_batches, stored
from tessera.operators.positions import positions

CAPACITY = 4096
SMALL = 8
GROUPS = (8, 16, 32, 64)
CELL_ROWS = 200_000


def _best_configuration(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How many of each size (at most ``left``) fill ``room`` best."""
    reach: dict[int, tuple[int, int, int]] = {0: (-1, 0, 0)}  # total -> (size's place, how many, total before)
    for g, size in enumerate(sizes):
        if left[g]:
            for total in list(reach):
                for k in range(1, min(left[g], (room - total) // size) + 1):
                    reach.setdefault(total + k * size, (g, k, total))
    use, total = [0] * len(sizes), max(reach)
    while total:
        g, k, total = reach[total]
        use[g] += k
    return use


def plan(counts: dict[int, int], capacity: int = CAPACITY, small: int = SMALL, groups: int = 16) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, n, first sequence, offset): the ``n`` documents
    of that length from that rank on go to consecutive sequences, at that
    offset. ``counts`` maps lengths from 1 to ``capacity`` to numbers of
    documents; lengths of at most ``capacity / small`` count as small."""
    taken = dict.fromkeys(counts, 0)
    runs: list[list[list]] = [[] for _ in range(capacity + 1)]  # by room left: [n, [(length, rank), ...]]

    # Linear grouping of the large lengths, largest first.
    large = [[n, counts[n]] for n in sorted(counts, reverse=True) if n > capacity // small and counts[n]]
    share = -(-sum(c for _, c in large) // groups)
    grouped: list[list[list[int]]] = []
    room = 0
    for length, count in large:
        while count:
            if not room:
                grouped.append([])
                room = share
            k = min(count, room)
            grouped[-1].append([length, k])
            count, room = count - k, room - k
    sizes = [g[0][0] for g in grouped]
    left = [sum(k for _, k in g) for g in grouped]

    for first in range(len(sizes)):
        while left[first]:
            left[first] -= 1
            use = _best_configuration(sizes, left, capacity - sizes[first])
            left[first] += 1
            use[first] += 1
            times = min(left[g] // k for g, k in enumerate(use) if k)
            slots = [g for g, k in enumerate(use) for _ in range(k)]
            for g in slots:
                left[g] -= times
            # Real lengths take the slots; equal neighbours stay one run.
            parts = []
            for g in slots:
                part, need = [], times
                while need:
                    length, k = grouped[g][0]
                    k = min(k, need)
                    part.append([length, k])
                    need -= k
                    grouped[g][0][1] -= k
                    if not grouped[g][0][1]:
                        grouped[g].pop(0)
                parts.append(part)
            while times:
                n = min(p[0][1] for p in parts)
                items = []
                for p in parts:
                    items.append((p[0][0], taken[p[0][0]]))
                    taken[p[0][0]] += n
                    p[0][1] -= n
                    if not p[0][1]:
                        p.pop(0)
                runs[capacity - sum(length for length, _ in items)].append([n, items])
                times -= n

    # Small lengths, longest first, each into the least room that holds it.
    for length in sorted((n for n in counts if n <= capacity // small), reverse=True):
        count = counts[length]
        space = length
        while count:
            while space < capacity and not runs[space]:
                space += 1
            n, items = runs[space].pop() if runs[space] else (count, [])
            each = min(space // length, count)
            use = min(n, count // each)
            if use < n and items:
                runs[space].append([n - use, [(size, rank + use) for size, rank in items]])
            added = [(length, taken[length] + i * use) for i in range(each)]
            taken[length] += each * use
            count -= each * use
            runs[space - each * length].append([use, [*items, *added]])

    rows, sequence = [], 0
    for run in runs:
        for n, items in run:
            offset = 0
            for length, rank in items:
                rows.append((length, rank, n, sequence, offset))
                offset += length
            sequence += n
    return rows


def best_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """The plan with fewest sequences over several numbers of groups."""
    plans = (plan(counts, capacity, groups=g) for g in GROUPS)
    return min(plans, key=lambda rows: max((first + n for _, _, n, first, _ in rows), default=0))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenised pieces of at most ``capacity`` ids; only longer documents have
    more than one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(tokenizer)
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                ids = encode(text)
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    small_batches(docs.sparkSession)
    return map_documents(docs.select("doc_id", "text"), run, "piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document (doc_id, text): where it stands in the
    document and in the packed sequences. NULL and empty texts are one piece
    that holds the end id alone. Rows that share an id, or have none, are packed
    one by one."""
    pieces = stored(token_pieces(docs, tokenizer or tokenizer_path(), capacity), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    cells = sum(counts.values()) // CELL_ROWS + 1
    placed = pd.DataFrame(best_plan(counts, capacity), columns=["length", "rank", "n", "sequence", "offset"]).sort_values(["length", "rank"])
    key = (placed["length"].to_numpy(np.int64) << 48) + placed["rank"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((key, *(placed[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, ranks, sequences, offsets = shared.value
        for pdf in batches:
            at = np.searchsorted(keys, (pdf["length"].to_numpy(np.int64) << 48) + pdf["rank"].to_numpy(np.int64), side="right") - 1
            pdf["sequence_id"] = sequences[at] + pdf["rank"].to_numpy(np.int64) - ranks[at]
            pdf["offset"] = offsets[at]
            yield pdf.drop(columns="rank")

    cell = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(cells)))
    ranked = positions(cell, ["cell", "doc_id", "piece"], F.col("cell"), ["length"], "rank").drop("cell")
    return map_documents(
        ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank"),
        place, "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
