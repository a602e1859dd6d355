"""Which tokens of two tokenizers end together, and how often across a corpus.

A byte-level tokenizer A and a piece tokenizer B cut the same bytes differently.
Where tokens of both end at one byte, they are linked, and the tokens since the
last such byte form a group. The corpus-wide number of links of an id pair tells
which ids of A and B stand for each other.

The pairs are counted by inverted bitmaps. Documents are numbered within blocks,
and each block holds for each pair the bitmap of its documents. A pair can be
linked several times in one document, so bit k of that number has a bitmap of
its own, a plane: the planes' population counts, weighted by 2^k, add up to the
links, and their union has the documents. Bitmaps with few documents are stored
as lists of 16-bit numbers. The same bitmaps then carry the pairs' counts back to
the documents, so that neither way shuffles a row per link.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.text_parts import text_parts
from tessera.llm.tokens import tokenizer_path
from tessera.llm.words import small_batches

BYTE_TOKENS, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLOCK_ROWS, BLOCK_CHARS = 50_000, 4_000_000
PARTS_HELD = 400_000
LEARNT_AT_ONCE, ENCODED_TOGETHER = 10_000, 50
ID_BITS = 20

DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string())]
POSTING = [("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("n_docs", pa.int64()), ("n_links", pa.int64()), ("listed", pa.bool_()), ("docs", pa.binary())]
PARTS = pa.schema([("block", pa.int64()), ("place", pa.int32()), *DOCUMENT, *POSTING])
PARTS_DDL = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups string, "
    "a int, b int, plane int, n_docs long, n_links long, listed boolean, docs binary"
)


def byte_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each token. Printable bytes stand for themselves; the others, in
    order, are written as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]


def piece_tokens(pieces: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each piece: U+2581 is a space, and <0xHH> the byte HH."""
    return [
        bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
        for i, p in enumerate(pieces.id_to_piece(list(range(pieces.vocab_size()))))
    ]


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Aligner:
    """Aligned tokens of text parts. Every part starts with a space, where tokens of
    both kinds begin, so the parts of a text are aligned one by one and held."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        self.a_bytes, self.b_bytes = byte_tokens(self.a), piece_tokens(self.b)
        self.a_width, self.b_width = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        ids = range(max(len(self.a_bytes), len(self.b_bytes)))
        #: Each id as text, with the mark that follows it.
        self.written = {mark: np.array([f"{i}{mark}" for i in ids], object) for mark in ",|;\n"}
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.groups: list[str] = []
        #: Per part: tokens of A, tokens of B, groups (-1: the bytes differ from the part).
        self.sizes = array("q")
        self.links = array("q")

    def parts(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The number of each part of ``texts``. New parts are aligned and held."""
        before = len(self.known)
        numbers = [np.fromiter(map(self.known.__getitem__, found), np.int64, len(found)) for found in texts]
        new = list(islice(self.known, before, None))
        for first in range(0, len(new), LEARNT_AT_ONCE):
            self._learn(new[first : first + LEARNT_AT_ONCE])
        return numbers

    def _encode(self, runs: list[list[str]]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Each run of parts with its ids of A and B. Where the bytes of a run differ
        from its ids', its parts follow one by one; such a part has no ids."""
        texts = [" ".join(run) for run in runs]
        a = self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        # Alone, a blank part would have no pieces; after a letter it has its own.
        b = self.b.encode(["x " + t for t in texts], num_threads=1)
        for run, text, x, y in zip(runs, texts, a, b):
            x, y = x.ids, y[1:]
            if b"".join(map(self.a_bytes.__getitem__, x)) == b"".join(map(self.b_bytes.__getitem__, y)) == f" {text}".encode("utf-8", "replace"):
                yield run, x, y
            elif len(run) > 1:
                yield from self._encode([[part] for part in run])
            else:
                yield run, [], []

    def _learn(self, parts: list[str]) -> None:
        # Parts are encoded many at a time, as the text that they are the parts of:
        # in it, only the last may end in white space.
        runs: list[list[str]] = [[]]
        for part in parts:
            runs[-1].append(part)
            if len(runs[-1]) == ENCODED_TOGETHER or not part or part[-1].isspace():
                runs.append([])
        encoded = list(self._encode([run for run in runs if run]))
        a, b = (np.fromiter(chain.from_iterable(row[i] for row in encoded), np.int64) for i in (1, 2))
        ends = np.cumsum([len(part.encode("utf-8", "replace")) + 1 if x else 0 for run, x, _ in encoded for part in run])
        n_a, n_b = (np.diff(np.searchsorted(np.cumsum(width[ids]), ends, "right"), prepend=0) for width, ids in ((self.a_width, a), (self.b_width, b)))
        # Parts whose bytes were changed have no tokens.
        good = n_a > 0
        n_groups = np.full(len(parts), -1)
        n_groups[good], groups = self._align(a, b, n_a[good])
        found = iter(groups)
        self.groups += [next(found) if has else "" for has in good.tolist()]
        self.sizes.frombytes(np.stack([n_a, n_b, n_groups], axis=1).tobytes())

    def _align(self, a: np.ndarray, b: np.ndarray, n_a: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """Hold the links of parts that stand one after the other as ids ``a`` and ``b``,
        of which ``n_a`` ids of A belong to each; returns their numbers of groups, and the groups."""
        if not len(a):
            return np.zeros(len(n_a), np.int64), []
        a_end, b_end = np.cumsum(self.a_width[a]), np.cumsum(self.b_width[b])
        a_last, b_last = np.flatnonzero(np.isin(a_end, b_end)), np.flatnonzero(np.isin(b_end, a_end))
        self.links.frombytes((a[a_last] << ID_BITS | b[b_last]).tobytes())
        part_end = np.cumsum(n_a)
        n_groups = np.diff(np.searchsorted(a_last, part_end - 1, "right"), prepend=0)

        # A group's ids of A stand before its ids of B.
        a_place = np.arange(len(a)) + np.append(0, b_last + 1)[np.searchsorted(a_last, np.arange(len(a)))]
        b_place = np.arange(len(b)) + (a_last + 1)[np.searchsorted(b_last, np.arange(len(b)))]
        text = np.empty(len(a) + len(b), object)
        text[a_place], text[b_place] = self.written[","][a], self.written[","][b]
        text[a_place[a_last]], text[b_place[b_last]] = self.written["|"][a[a_last]], self.written[";"][b[b_last]]
        last = b_last[np.cumsum(n_groups) - 1]
        text[b_place[last]] = self.written["\n"][b[last]]
        return n_groups, "".join(text.tolist()).split("\n")[:-1]


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(a_path, b_path)


def postings(pair: np.ndarray, doc: np.ndarray, times: np.ndarray, n_docs: int) -> Iterator[dict]:
    """The planes of all pairs of a block. ``times`` counts the links of ``pair`` in
    ``doc``; a document counts in ``n_docs`` of its highest plane, so the sum over
    the planes is the size of their union."""
    key, where = np.unique(pair * n_docs + doc, return_inverse=True)
    times = np.bincount(where, weights=times).astype(np.int64)
    pair, doc = key // n_docs, key % n_docs
    plane = 0
    while len(pair):
        inside = times >> plane & 1 > 0
        ids, docs, top = pair[inside], doc[inside].astype("<u2"), times[inside] >> plane == 1
        first = np.flatnonzero(np.diff(ids, prepend=-1))
        sizes = np.diff(first, append=len(ids))
        tops = np.add.reduceat(top, first, dtype=np.int64) if len(first) else sizes
        few = sizes * 16 <= n_docs
        for listed in (True, False):
            rows = np.flatnonzero(few == listed)
            if not len(rows):
                continue
            members = np.repeat(few == listed, sizes)
            if listed:
                data, widths = docs[members], 2 * sizes[rows]
            else:
                bits = np.zeros((len(rows), n_docs), bool)
                bits[np.repeat(np.arange(len(rows)), sizes[rows]), docs[members]] = True
                data = np.packbits(bits, axis=1)
                widths = np.full(len(rows), data.shape[1])
            offsets = np.concatenate([[0], np.cumsum(widths)]).astype(np.int32)
            yield {
                "a": ids[first[rows]] >> ID_BITS, "b": ids[first[rows]] & ((1 << ID_BITS) - 1),
                "plane": np.full(len(rows), plane), "n_docs": tops[rows], "n_links": sizes[rows] << plane, "listed": np.full(len(rows), listed),
                "docs": pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]),
            }
        more = times >> plane > 1
        pair, doc, times, plane = pair[more], doc[more], times[more], plane + 1


def _batch(n: int, block: int, columns: dict) -> pa.RecordBatch:
    columns = {"block": np.full(n, block), **columns}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in PARTS], schema=PARTS
    )


def _block(ids: pa.Array, texts: list[str], block: int, held: Aligner) -> Iterator[pa.RecordBatch]:
    if len(held.known) > PARTS_HELD:
        held.forget()
    docs = held.parts([text_parts(t) if t else [] for t in texts])
    sizes, links = np.array(held.sizes).reshape(-1, 3), np.array(held.links)
    docs = [parts if (sizes[parts, 2] >= 0).all() else parts[:0] for parts in docs]
    doc, part = np.repeat(np.arange(len(docs)), [len(p) for p in docs]), np.concatenate(docs)
    n_a, n_b, n_groups = (np.bincount(doc, weights=c[part], minlength=len(docs)).astype(np.int64) for c in sizes.T)
    strings = (";".join(map(held.groups.__getitem__, p.tolist())) for p in docs)
    yield _batch(len(docs), block, {
        "place": np.arange(len(docs)), "doc_id": ids, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "groups": pa.array(strings, pa.string()),
    })
    # Count the parts of each document first: they are fewer than its links.
    key, times = np.unique(doc * len(sizes) + part, return_counts=True)
    doc, part = np.divmod(key, max(1, len(sizes)))
    many = np.maximum(sizes[:, 2], 0)
    rows = many[part]
    inside = np.arange(rows.sum()) - np.repeat(np.cumsum(rows) - rows, rows)
    pair = links[np.repeat((np.cumsum(many) - many)[part], rows) + inside]
    for columns in postings(pair, np.repeat(doc, rows), np.repeat(times, rows), len(docs)):
        yield _batch(len(columns["a"]), block, columns)


def aligned(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Two kinds of rows for ``docs``, to be stored before they are used.

    One row per document (``place`` is set): doc_id, its tokens ``n_a`` and ``n_b``,
    and its groups as text ``a1,a2|b1;a3|b2``. The others hold the bitmaps: pair
    ``a``, ``b``, ``plane``, and its documents and links in the row's ``block``.

    A text that is NULL or empty, or whose tokens don't give back its bytes after a
    space, has no tokens. Rows count one by one, also when they share an id or
    have none; other columns are left out."""
    a_path, b_path = a_path or tokenizer_path(BYTE_TOKENS), b_path or tokenizer_path(PIECES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = aligner(a_path, b_path), TaskContext.get().partitionId() << 32
        for batch in batches:
            first, chars, texts = 0, 0, []
            for i, text in enumerate(batch.column("text"), 1):
                texts.append(text.as_py() or "")
                chars += len(texts[-1])
                if chars > BLOCK_CHARS or len(texts) == BLOCK_ROWS or i == batch.num_rows:
                    yield from _block(batch.column("doc_id").slice(first, i - first), texts, block, held)
                    first, chars, texts, block = i, 0, [], block + 1

    small_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PARTS_DDL)


def pair_counts(parts: DataFrame) -> DataFrame:
    """(a, b, n_docs, n_links, best) for each pair of ids linked in ``parts``: the
    documents with it, its links, and whether no other pair of ``b`` has more."""
    counts = parts.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
    # One row for each id of B, so the vocabulary bounds the size.
    most = F.broadcast(counts.groupBy("b").agg(F.max("n_links").alias("most")))
    return counts.join(most, "b").select("a", "b", "n_docs", "n_links", (F.col("n_links") == F.col("most")).alias("best"))


def _scores(docs: pa.Table, found: pa.Table) -> pa.Table:
    """Add up the counts of a block's pairs for each of its documents."""
    n = docs.num_rows
    best, total = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if found.num_rows:
        found = found.combine_chunks()
        listed, weight = found.column("listed").to_numpy(), 1 << found.column("plane").to_numpy().astype(np.int64)
        count, top = found.column("n_links").to_numpy(), found.column("best").to_numpy()
        data = found.column("docs").to_pylist()
        few = np.flatnonzero(listed)
        sizes = np.array([len(data[i]) // 2 for i in few], np.int64)
        doc, row = np.frombuffer(b"".join(data[i] for i in few), "<u2"), np.repeat(few, sizes)
        np.add.at(total, doc, (weight * count)[row])
        np.add.at(best, doc, (weight * top)[row])
        for i in np.flatnonzero(~listed):
            bits = np.unpackbits(np.frombuffer(data[i], np.uint8), count=n)
            total += bits * (weight[i] * count[i])
            best += bits * (weight[i] * top[i])
    place = docs.column("place").to_numpy()
    return docs.drop_columns(["block", "place"]).append_column("n_best", pa.array(best[place])).append_column("count_sum", pa.array(total[place]))


def document_scores(parts: DataFrame) -> DataFrame:
    """The document rows of ``parts`` with ``n_best``, their links whose pair is the
    most frequent of its id of B, and ``count_sum``, the counts of all their links.

    ``parts`` is the stored result of ``aligned``; columns derived from it before
    it was stored are kept."""
    docs = parts.where("place IS NOT NULL").drop(*(name for name, _ in POSTING))
    found = parts.where("a IS NOT NULL").select("block", "a", "b", "plane", "listed", "docs").join(pair_counts(parts), ["a", "b"])
    found = found.select(F.col("block").alias("of"), "plane", "listed", "docs", "n_links", "best")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in ("block", "place")]
    return docs.groupBy("block").cogroup(found.groupBy("of")).applyInArrow(_scores, ", ".join([*kept, "n_best long", "count_sum long"]))
