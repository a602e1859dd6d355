"""Removal of long passages that occur more than once in a corpus.

A suffix array over every byte would be many times the size of the text, so
the arrays hold sampled suffixes: of every 200-byte window, the one whose
leading 32 bytes have the smallest fingerprint. Equal windows choose equal
suffixes, so any repeated passage of that length meets itself in the array.
Suffixes are ordered by the fingerprint, which keeps equal ones together as
alphabetical order would.

The index is a family of such arrays. A new batch of documents gets its own
array, is merge-joined with every level, and becomes a level; levels made of
equally many batches are merged, so ``n`` batches leave about ``log2(n)``
levels and every suffix is rewritten that often.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.row_ids import per_row
from tessera.llm.words import map_documents, mix, small_batches, stored

LENGTH = 200
LEAD = 32
SAMPLED = LENGTH - LEAD + 1
BLOCK = 1 << 20
PLACE_BITS = np.uint64(21)  # a place in a block and its overhang
BATCHES = 4
GROUP_ROWS = 20_000  # passages of under 400 bytes, compared in one task
SLICE_ROWS = 4000

_STEP = 0xD1342543DE82EF95
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class _Fingerprints:
    """Hashes of any substring of ``data`` from one pass of prefix sums."""

    powers = backs = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(self.powers) < n:
            size = max(n, 1 << 16)
            for name, step in (("powers", _STEP), ("backs", pow(_STEP, -1, 2**64))):
                factors = np.full(size, step, np.uint64)
                factors[0] = 1
                setattr(_Fingerprints, name, np.cumprod(factors))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[data] * self.powers[: n - 1], out=self.sums[1:])

    def all(self, length: int) -> np.ndarray:
        raw = self.sums[length:] - self.sums[:-length]
        return mix(raw * self.backs[: len(raw)])

    def some(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.backs[starts] + (ends - starts).astype(np.uint64))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return edges[::2], edges[1::2]


def sampled_suffixes(docs: DataFrame) -> DataFrame:
    """(doc_id, start, windows, suffix, body): runs of consecutive windows that
    chose the same suffix, its fingerprint, and that of all the run's bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            parts = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                data = np.frombuffer(_bytes(text), np.uint8)
                for low in range(0, len(data) - LENGTH + 1, BLOCK):
                    prints = _Fingerprints(data[low : low + BLOCK + LENGTH - 1])
                    # The place in the low bits makes the first of equal leads win,
                    # so equal windows of one repetitive text choose apart.
                    leads, width = prints.all(LEAD), 1
                    least = leads >> PLACE_BITS << PLACE_BITS | np.arange(len(leads), dtype=np.uint64)
                    while 2 * width <= SAMPLED:
                        least = np.minimum(least[:-width], least[width:])
                        width *= 2
                    if width < SAMPLED:
                        least = np.minimum(least[: width - SAMPLED], least[SAMPLED - width :])
                    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
                    windows = np.diff(np.r_[starts, len(least)])
                    chosen = (least[starts] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
                    parts.append((np.full(len(starts), doc_id), low + starts, windows, leads[chosen], prints.some(starts, starts + windows + LENGTH - 1)))
            if parts:
                doc, start, windows, suffix, body = map(np.concatenate, zip(*parts))
                yield pd.DataFrame({"doc_id": doc, "start": start, "windows": windows, "suffix": suffix.view(np.int64), "body": body.view(np.int64)})

    small_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, start long, windows int, suffix long, body long")


class SuffixLevels:
    """The levels of suffix arrays, and the suffixes found more than once."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []
        self.repeated: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch (suffix): match it with itself and with every level."""
        array = suffixes.groupBy("suffix").agg(F.count(F.lit(1)).alias("n"))
        array = stored(array.sortWithinPartitions("suffix"), "suffix-array")
        found = array.where("n > 1").select("suffix")
        for _, level in self.levels:
            found = found.unionByName(array.join(level.hint("merge"), "suffix", "left_semi").select("suffix"))
        self.repeated.append(found)
        size, level = 1, array.select("suffix")
        while self.levels and self.levels[-1][0] == size:
            level = level.unionByName(self.levels.pop()[1])
            size *= 2
        if size > 1:
            level = stored(level.distinct().sortWithinPartitions("suffix"), "suffix-array")
        self.levels.append((size, level))

    def matches(self) -> DataFrame:
        found = self.repeated[0]
        for more in self.repeated[1:]:
            found = found.unionByName(more)
        return found.distinct()


def _passages(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the runs in ``wanted`` (doc_id, start, windows, suffix, copies, many)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, text, want in zip(pdf["doc_id"], pdf["text"], pdf["want"]):
                data = _bytes(text)
                rows += [
                    (w["suffix"], doc_id, w["start"], w["copies"], w["many"], data[w["start"] : w["start"] + w["windows"] + LENGTH - 1])
                    for w in want
                ]
            yield pd.DataFrame(rows, columns=["suffix", "doc_id", "start", "copies", "many", "data"])

    want = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "suffix", "copies", "many")).alias("want"))
    return docs.select("doc_id", "text").join(want, "doc_id").mapInPandas(
        run, "suffix long, doc_id long, start long, copies long, many boolean, data binary"
    )


def _shared_in_groups(passages: DataFrame) -> DataFrame:
    """Spans of windows that stand twice among the passages of one suffix. A
    group has at most ``GROUP_ROWS`` passages and is compared in memory."""

    def spans(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, place, prints = [], [], []
        for k, data in enumerate(pdf["data"]):
            found = _Fingerprints(np.frombuffer(data, np.uint8)).all(LENGTH)
            prints.append(found)
            place.append(np.full(len(found), k))
        if not prints:
            return pd.DataFrame({"doc_id": [], "low": [], "high": []})
        place = np.concatenate(place)
        group = mix(pdf["suffix"].to_numpy().view(np.uint64))[place]
        _, which, counts = np.unique(np.concatenate(prints) ^ group, return_inverse=True, return_counts=True)
        twice = np.split(counts[which] > 1, np.flatnonzero(np.diff(place)) + 1)
        for doc_id, start, flags in zip(pdf["doc_id"], pdf["start"], twice):
            rows += [(doc_id, start + a, start + b - 1 + LENGTH) for a, b in zip(*_runs(flags))]
        return pd.DataFrame(rows, columns=["doc_id", "low", "high"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for pdf in batches:
            for first in range(0, len(pdf), SLICE_ROWS):
                some = pdf.iloc[first : first + SLICE_ROWS]
                some = some if rest is None else pd.concat([rest, some], ignore_index=True)
                open_group = some["suffix"] == some["suffix"].iloc[-1]
                yield spans(some[~open_group])
                rest = some[open_group]
        if rest is not None:
            yield spans(rest)

    return passages.repartition("suffix").sortWithinPartitions("suffix").mapInPandas(run, "doc_id long, low long, high long")


def _shared_in_large_groups(passages: DataFrame) -> DataFrame:
    """The same for suffixes with more passages: one row per window, counted by
    Spark, so that no task holds a whole group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for suffix, doc_id, start, data in zip(pdf["suffix"], pdf["doc_id"], pdf["start"], pdf["data"]):
                found = _Fingerprints(np.frombuffer(data, np.uint8)).all(LENGTH).view(np.int64)
                yield pd.DataFrame({"suffix": suffix, "window": found, "doc_id": doc_id, "low": start + np.arange(len(found))})

    windows = passages.select("suffix", "doc_id", "start", "data").mapInPandas(run, "suffix long, window long, doc_id long, low long")
    twice = windows.groupBy("suffix", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return windows.join(twice, ["suffix", "window"]).select("doc_id", "low", (F.col("low") + LENGTH).alias("high"))


def repeated_spans(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, low, high): byte spans whose union covers every ``LENGTH``-byte
    string that starts at least twice in the corpus."""
    suffixes = stored(sampled_suffixes(docs), "suffixes")
    index = SuffixLevels()
    for i in range(batches):
        index.add(suffixes.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i))
    # Stored first, so that adaptive execution can split a passage in many documents.
    matches = stored(index.matches(), "matches")
    matched = stored(suffixes.join(matches, "suffix", "left_semi"), "matched")

    # Runs that are equal as a whole are repeated as a whole.
    bodies = stored(
        matched.groupBy("suffix", "body").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("at")), "bodies"
    )
    whole = matched.join(bodies.where("copies > 1").select("suffix", "body"), ["suffix", "body"], "left_semi").select(
        "doc_id", F.col("start").alias("low"), (F.col("start") + F.col("windows") + LENGTH - 1).alias("high")
    )
    # Others share some windows at most: compare one copy of each.
    groups = bodies.groupBy("suffix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.select("suffix", (F.col("n") > GROUP_ROWS).alias("many"))
    wanted = bodies.join(groups, "suffix").select("suffix", "copies", "many", "at.*")
    passages = stored(_passages(docs, wanted), "passages")
    return (
        whole.unionByName(_shared_in_groups(passages.where("NOT many")))
        .unionByName(_shared_in_large_groups(passages.where("many")))
    )


def without_repeats(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) for each row of
    ``docs`` (doc_id, text), as UTF-8 bytes.

    Every byte covered by a ``LENGTH``-byte string that also starts elsewhere,
    in the same or another document, is removed; all copies go. ``n_spans``
    counts the removed stretches, and ``kept`` holds the remaining bytes. NULL
    counts as empty. Rows that share an id, or have none, are documents like all
    others: what stands in two of them repeats."""
    return per_row(docs, lambda rows: _without_repeats(rows, batches))


def _without_repeats(docs: DataFrame, batches: int) -> DataFrame:

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, text, spans in zip(pdf["doc_id"], pdf["text"], pdf["spans"]):
                data, kept, at, count, removed = _bytes(text), [], 0, 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in (spans if spans is not None else ())):
                    if low > at or not count:
                        kept.append(data[at:low])
                        count += 1
                        at = low
                    if high > at:
                        removed += high - at
                        at = high
                left = b"".join([*kept, data[at:]])
                rows.append((doc_id, len(data), removed, count, hashlib.sha256(left).hexdigest(), left))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    spans = repeated_spans(docs, batches)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    return map_documents(
        docs.select("doc_id", "text").join(spans, "doc_id", "left"),
        run, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )
