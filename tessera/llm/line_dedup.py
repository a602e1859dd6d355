"""Removal of lines that repeat across a corpus, exactly or with small edits.

Lines are compared by their words in lower case, without ASCII punctuation.
Each distinct line gets ``KEYS`` keys, each made of ``LEAST`` minimum hashes of
its pairs of adjacent words. Lines with a few edits share most pairs, and so
almost always a key; unlike lines rarely do. In a line of few words one edit
changes most pairs, so runs of four bytes take their place.

Of the lines that share a key, each is first compared with one of them, the hub.
Unlike lines share keys where they quote the same passage, and there can be any
number of them. So a line unlike its hub gets new keys, made of what it has
beyond the hub: there the passage is gone, and only lines that are alike in the
rest, and unlike the same hub, meet again. These are compared by a 64-bit SimHash of their longer words,
each counted once, so that a phrase repeated all over a line doesn't decide it.
An edit similarity confirms each candidate, and of every connected group of lines
only the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.edit_distance import edit_distance
from tessera.llm.grouping import components, cross_pairs, hub_pairs, with_group
from tessera.llm.words import GOLDEN, hash_words, mix, small_batches, stored

PERCENT = 90
BITS_APART = 20
KEYS, LEAST, LEAST_BEYOND = 8, 3, 2
FEW_WORDS = 8
SLICE = 100_000
_KEEP = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
# The eight bits of each byte, in a byte each.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def line_words(line: str) -> list[bytes]:
    return line.lower().encode("utf-8", "replace").translate(_KEEP).split()


def simhashes(hashes: np.ndarray, lengths: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One SimHash for each run of ``sizes`` word hashes: the majority of each
    bit. Words of up to three letters are in most lines and would make unlike
    lines agree, so they count only in lines without longer ones."""
    starts = np.cumsum(sizes) - sizes
    long = lengths > 3
    counted = long | np.repeat(np.add.reduceat(long, starts, dtype=np.int64) == 0, sizes)
    sizes = np.add.reduceat(counted, starts, dtype=np.int64)
    # One addition counts eight bits, each in a byte, which holds the count of 255 words.
    parts = -(-sizes // 255)
    first = np.cumsum(parts) - parts
    part_starts = np.repeat(np.cumsum(sizes) - sizes - 255 * first, parts) + 255 * np.arange(parts.sum())
    counts = np.add.reduceat(_BITS[hashes[counted].view(np.uint8).reshape(-1, 8)], part_starts, axis=0)
    ones = np.add.reduceat(counts.view(np.uint8), first, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > sizes[:, None], axis=1).view(np.int64).reshape(-1)


def _keys(features: np.ndarray, sizes: np.ndarray, least: int = LEAST) -> np.ndarray:
    """One row of ``KEYS`` 32-bit keys for each run of ``sizes`` features. Two
    runs agree on a minimum with the probability that a feature of either is in both."""
    starts = np.cumsum(sizes) - sizes
    factors = mix(np.arange(1, KEYS * least + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    out = np.zeros((len(sizes), KEYS), np.uint64)
    for i, factor in enumerate(factors):
        out[:, i % KEYS] = mix(out[:, i % KEYS] * GOLDEN + np.minimum.reduceat(features * factor, starts))
    return out.astype(np.uint32).view(np.int32)


def line_keys(lines: list[bytes], hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The keys of ``lines``, whose words have ``hashes``. Lines of about
    ``FEW_WORDS`` words have keys of both kinds, to meet shorter and longer ones."""
    ends = np.cumsum(sizes) - 1
    pairs = mix(hashes * GOLDEN + np.roll(hashes, -1))
    inside = np.ones(len(hashes), bool)
    inside[ends[sizes > 1]] = False
    keys = _keys(pairs[inside], np.maximum(sizes - 1, 1))
    few = np.flatnonzero(sizes <= FEW_WORDS)
    if len(few):
        # Three zero bytes after each line keep its runs apart from the next line's.
        text = np.frombuffer(b"".join(lines[i] + bytes(3) for i in few), np.uint8).astype(np.uint64)
        runs = text[:-3] | text[1:-2] << np.uint64(8) | text[2:-1] << np.uint64(16) | text[3:] << np.uint64(24)
        short = _keys(mix(runs[text[:-3] > 0] * GOLDEN), np.array([len(lines[i]) for i in few]))
        both = sizes[few] >= FEW_WORDS - 1
        short[both, KEYS // 2 :] = keys[few[both], KEYS // 2 :]
        keys[few] = short
    return keys


def _hashed(lines: list[bytes], words: list[bytes], sizes: np.ndarray) -> dict:
    hashes, lengths = mix(hash_words(words)), np.fromiter(map(len, words), np.int64, len(words))
    once = ~pd.Series(hashes + np.repeat(np.arange(len(sizes), dtype=np.uint64) * GOLDEN, sizes)).duplicated().to_numpy()
    distinct = np.add.reduceat(once, np.cumsum(sizes) - sizes, dtype=np.int64)
    return {
        "node": hash_words(lines).view(np.int64), "sim": simhashes(hashes[once], lengths[once], distinct),
        "few": sizes <= FEW_WORDS, "keys": list(line_keys(lines, hashes, sizes)),
    }


def versions(docs: DataFrame) -> DataFrame:
    """(doc_id, version, text) of the rows with an id and a text. ``version`` tells
    texts apart that share an id."""
    text = F.col("text").cast("string")
    return docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.alias("text"))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, version, line, node, sim, few, keys): each line with a word, its hash
    and SimHash, whether it has few words, and its keys. ``line`` counts from 0."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            ids, numbers, sizes, words, whole = [], [], [], [], []
            for i, (doc_id, version, text) in enumerate(zip(pdf["doc_id"], pdf["version"], pdf["text"]), 1):
                for number, line in enumerate(text.split("\n")):
                    if found := line_words(line):
                        ids.append((doc_id, version))
                        numbers.append(number)
                        whole.append(b" ".join(found))
                        sizes.append(len(found))
                        words += found
                if words and (len(words) > SLICE or i == len(pdf)):
                    names = dict(zip(("doc_id", "version"), np.array(ids, np.int64).T))
                    yield pd.DataFrame(names | {"line": numbers} | _hashed(whole, words, np.array(sizes)))
                    ids, numbers, sizes, words, whole = [], [], [], [], []

    small_batches(docs.sparkSession)
    return versions(docs).mapInPandas(run, "doc_id long, version long, line int, node long, sim long, few boolean, keys array<int>")


def line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, words): the words of the lines named by ``wanted`` (node, doc_id, version, line)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for first in range(0, len(pdf), 500):
                rows = []
                for text, want in zip(pdf["text"][first : first + 500], pdf["want"][first : first + 500]):
                    lines = text.split("\n")
                    rows += [(w["node"], b" ".join(line_words(lines[w["line"]])).decode()) for w in want]
                yield pd.DataFrame(rows, columns=["node", "words"])

    want = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("node", "line")).alias("want"))
    return versions(docs).join(want, ["doc_id", "version"]).select("text", "want").mapInPandas(run, "node long, words string")


def alike(x: str, y: str, percent: int) -> bool:
    """Whether the edit distance is within what ``percent`` similarity allows."""
    room = (100 - percent) * max(len(x), len(y))
    return 100 * abs(len(x) - len(y)) <= room and 100 * edit_distance(x, y) <= room


def _features(line: str) -> list[set[str]]:
    """Pairs of adjacent words, and for a line of few words runs of four characters."""
    words = line.split()
    pairs = {f"{a} {b}" for a, b in zip(words, words[1:])} or {line}
    return [pairs] if len(words) > FEW_WORDS else [pairs, {line[i : i + 4] for i in range(len(line))}]


def compared(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """(node, hub, beyond) for ``pairs`` of a line and its hub. ``beyond`` is NULL if
    they are alike, and else has keys made of what the line has beyond the hub."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for first in range(0, len(pdf), 1000):
                rows = pdf.iloc[first : first + 1000]
                keys, beyond, owners = [None] * len(rows), [], []
                for i, (x, y) in enumerate(zip(rows["x"], rows["y"])):
                    if not alike(x, y, percent):
                        of_hub = _features(y)
                        new = [list(f - of_hub[min(k, len(of_hub) - 1)] or f) for k, f in enumerate(_features(x))]
                        beyond += new
                        owners += [i] * len(new)
                if beyond:
                    hashes = mix(hash_words([f.encode() for features in beyond for f in features]))
                    for i, found in zip(owners, _keys(hashes, np.array([len(f) for f in beyond]), LEAST_BEYOND)):
                        keys[i] = found if keys[i] is None else np.concatenate([keys[i], found])
                yield pd.DataFrame({"node": rows["node"], "hub": rows["hub"], "beyond": keys})

    return pairs.join(texts.toDF("node", "x"), "node").join(texts.toDF("hub", "y"), "hub").mapInPandas(run, "node long, hub long, beyond array<int>")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of lines that are alike."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.loc[[alike(x, y, percent) for x, y in zip(pdf["x"], pdf["y"])], ["a", "b"]]

    return pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").mapInPandas(run, "a long, b long")


def shared_keys(lines: DataFrame, keys: str, *within: str) -> DataFrame:
    """(node, bucket, size) for every key that several of ``lines`` have, with the same
    values of the columns ``within``; ``size`` is their number. A node has one row for
    each of these values."""
    members = lines.select("node", *within, F.posexplode(keys).alias("place", "key"))
    members = members.select("node", F.xxhash64("place", "key", *within).alias("bucket"))
    several = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(several, "bucket")


def repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, version, line) of every line that repeats an earlier one, where
    earlier means a smaller id and version, or a smaller number in the same text."""
    lines = stored(hashed_lines(docs), "lines")
    distinct = lines.groupBy("node").agg(*(F.first(c).alias(c) for c in ("sim", "few", "keys")), F.min(F.struct("doc_id", "version", "line")).alias("at"))
    distinct = stored(distinct, "distinct-lines")
    members = stored(shared_keys(distinct, "keys"), "blocks")
    wanted = distinct.join(members.select("node").distinct(), "node", "left_semi").select("node", "at.*")
    texts = stored(line_texts(docs, wanted), "line-texts")

    with_hub = stored(compared(hub_pairs(members), texts, percent), "compared")
    links = with_hub.where("beyond IS NULL").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b"))
    groups = components(links)

    unlike = with_hub.where("beyond IS NOT NULL")
    still_open = shared_keys(unlike, "beyond", "hub").join(distinct.select("node", "sim", "few"), "node")
    # One line stands for all with its SimHash in a group.
    still_open = with_group(still_open, groups).groupBy("bucket", "sim", "few", "grp").agg(F.min("node").alias("node"))
    # One edit changes much of the SimHash of a line of few words.
    near = (F.bit_count(F.col("l.sim").bitwiseXOR(F.col("r.sim"))) <= BITS_APART) | (F.col("l.few") & F.col("r.few"))
    more = stored(confirmed(stored(cross_pairs(stored(still_open, "open"), near), "pairs"), texts, percent), "links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    place = F.struct("doc_id", "version", "line")
    grouped = with_group(lines.select("doc_id", "version", "line", "node"), groups)
    first = grouped.groupBy("grp").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("c")).where("c > 1")
    return grouped.join(first, "grp").where(place != F.col("first")).select("doc_id", "version", "line")


def without_repeated_lines(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and the number of cut lines in
    ``n_removed``, which replaces a column of that name.

    Every row stays, if need be with an empty text. Lines without a word stay, a
    NULL text stays NULL, and rows without an id are left alone. Different texts
    under one id are different documents; rows equal in id and text are one, and
    each gets its result."""
    gone = repeated_lines(docs, percent).groupBy("doc_id", "version").agg(F.collect_set("line").alias("gone"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").cast("long"), F.xxhash64(F.col("text").cast("string")).alias("version"))
    # Built from places, so the work is linear in the lines of a document.
    cut = F.expr(
        "transform(array(split(row.text, '\\n')), lines -> array_join("
        "transform(array_except(sequence(0, size(lines) - 1), gone), i -> lines[i]), '\\n'))[0]"
    )
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(cut)
    return rows.join(gone, ["doc_id", "version"], "left").select(
        *(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c != "n_removed"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"),
    )
