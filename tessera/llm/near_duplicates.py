"""Groups of near-duplicate documents by the Jaccard similarity of their word
shingles.

Sketches come from fast similarity sketching: in each round every shingle is
hashed to one coordinate, later rounds send all shingles to one fixed
coordinate each, and an earlier round always wins. Every coordinate is filled
for any non-empty set, long texts need about two rounds, and the share of
equal coordinates estimates the similarity with concentration. Bands of
coordinates propose candidates, and full shingle sets confirm every link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.grouping import components, cross_pairs, star_pairs, with_group
from tessera.llm.row_ids import per_row, without_found
from tessera.llm.words import GOLDEN, lower_words, map_documents, mix, shingle_set, small_batches, stored

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 32, 4
EMPTY = np.uint64(2**64 - 1)
SLICE = 400_000
CELLS = 1 << 18


def sketches(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` values for each (non-empty) set."""
    out = np.full((len(sets), coordinates), EMPTY, np.uint64)
    flat = out.reshape(-1)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * coordinates):
        h = mix(values + np.uint64((int(GOLDEN) * (turn + 1)) % 2**64))
        at = (h % np.uint64(coordinates)).astype(np.int64) if turn < coordinates else turn - coordinates
        np.minimum.at(flat, owner * coordinates + at, (np.uint64(turn) << np.uint64(55)) | (h >> np.uint64(9)))
        unfilled = (out == EMPTY).any(axis=1)[owner]
        if not unfilled.any():
            break
        values, owner = values[unfilled], owner[unfilled]
    return out


def band_hashes(sketch: np.ndarray, bands: int) -> np.ndarray:
    parts = sketch.reshape(len(sketch), bands, -1)
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        out = mix(out * GOLDEN + parts[:, :, i])
    return out.view(np.int64)


def signatures(docs: DataFrame, size: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, digest of the whole set, band hashes); digest and
    bands are NULL for a text without words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            held, start, total = [], 0, 0
            for i, text in enumerate(pdf["text"]):
                held.append(shingle_set(lower_words(text), size))
                total += len(held[-1])
                if total > SLICE or i + 1 == len(pdf):
                    full = [s for s in held if len(s)]
                    hashes = iter(band_hashes(sketches(full, bands * rows), bands) if full else ())
                    yield pd.DataFrame({
                        "doc_id": pdf["doc_id"].iloc[start : i + 1].to_numpy(),
                        "n_shingles": [len(s) for s in held],
                        "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in held],
                        "bands": [next(hashes) if len(s) else None for s in held],
                    })
                    held, start, total = [], i + 1, 0

    small_batches(docs.sparkSession)
    return map_documents(docs.select("doc_id", "text"), run, "n_shingles long, digest binary, bands array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(node, n, hashes): the sorted shingle hashes of each text as bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sets = [shingle_set(lower_words(t), size) for t in pdf["text"]]
            yield pd.DataFrame({"node": pdf["doc_id"], "n": [len(s) for s in sets], "hashes": [s.tobytes() for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(run, "node long, n long, hashes binary")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets reach ``percent`` similarity."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keep = []
            for x, y in zip(pdf["x"], pdf["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pdf.loc[keep, ["a", "b"]]

    sizes = sets.select("node", "n")
    near = (
        pairs.join(sizes.toDF("a", "na"), "a").join(sizes.toDF("b", "nb"), "b")
        .where(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")).select("a", "b")
    )
    first = sets.select(F.col("node").alias("a"), F.col("hashes").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("hashes").alias("y"))
    return near.join(first, "a").join(second, "b").mapInPandas(run, "a long, b long")


def rare_first(sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, node, n, place): of each set the shingles of which two sets of
    ``percent`` similarity must share one, rarest first.

    The order only has to be the same everywhere, so it may use counts per
    hash cell: an array of fixed size, whatever the number of shingles."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, np.int64)
        for pdf in batches:
            for s in pdf["hashes"]:
                total += np.bincount((np.frombuffer(s, np.uint64) % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "n": total[cells]})

    cells = sets.select("hashes").mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[cells["cell"].to_numpy(np.int64)] = cells["n"]
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for node, s in zip(pdf["node"], pdf["hashes"]):
                s = np.frombuffer(s, np.uint64)
                order = np.lexsort((s, shared.value[(s % np.uint64(CELLS)).astype(np.int64)]))
                first = s[order[: len(s) + percent * len(s) // -100 + 1]]
                out.append(pd.DataFrame({"bucket": first.view(np.int64), "node": node, "n": len(s), "place": np.arange(len(first))}))
            if out:
                yield pd.concat(out)

    return sets.mapInPandas(run, "bucket long, node long, n long, place long")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``
    (doc_id, text).

    Two documents are linked when the sets of their ``size``-word shingles
    (lower case; a shorter text is one shingle) have a Jaccard similarity of
    ``percent`` or more. ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks that document. Texts without words, NULL
    included, are linked with nothing. Rows that share an id are compared like
    other rows, each with its own text, and so are rows without an id; ``kept``
    marks one row of each group.
    """
    return per_row(docs, lambda rows: _groups(rows, size, percent), "component_id")


def _groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    found = stored(signatures(docs, size), "signatures")
    classes = found.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node"))
    members = (
        found.select(F.col("doc_id").alias("node"), "bands").join(classes.select("node"), "node", "left_semi")
        .select("node", F.explode("bands").alias("bucket"))
    )
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "buckets")
    texts = docs.select("doc_id", "text").join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
    sets = stored(shingle_sets(texts, size), "shingles")

    links = stored(confirmed(star_pairs(members), sets, percent), "links")
    groups = components(links)
    # What the hubs left open: documents whose buckets still hold several groups.
    grouped = with_group(members, groups)
    unsettled = grouped.groupBy("bucket").agg(F.min("grp").alias("x"), F.max("grp").alias("y")).where("x < y")
    unsettled = grouped.join(unsettled.select("bucket"), "bucket", "left_semi").select("node").distinct()
    prefixes = with_group(rare_first(sets.join(unsettled, "node", "left_semi"), percent), groups)
    room = 1 + F.least(F.col("l.n") - F.col("l.place"), F.col("r.n") - F.col("r.place")) - 1
    more = confirmed(
        cross_pairs(stored(prefixes, "prefixes"), (100 + percent) * room >= percent * (F.col("l.n") + F.col("r.n"))), sets, percent
    )
    more = stored(more, "links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    return (
        found.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def keep_one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that repeat an earlier one; rows that share
    an id or have none are told apart by their texts."""
    return without_found(docs, lambda rows: _groups(rows, size, percent).where("NOT kept"))
