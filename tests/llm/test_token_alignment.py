"""Aligned tokens and their corpus counts against whole texts encoded directly."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm.token_alignment import BYTE_TOKENS, PIECES, Aligner, aligned, byte_tokens, document_scores, pair_counts, piece_tokens
from tessera.llm.tokens import tokenizer_path
from tessera.llm.words import stored

# Made-up pieces of text; the last ones don't survive one of the tokenizers or name special tokens.
PARTS = ["a", "The", "the", " ", " ", "  ", "\n", "\t", "'s", "23", ",", "é", "日本", "😀", "\x1c", "　", "<|endoftext|>", "<s>", "▁", "\x00"]


def ends(tokens: list[bytes]) -> dict[int, int]:
    out, end = {}, 0
    for i, token in enumerate(tokens):
        end += len(token)
        out[end] = i
    return out


def by_hand(texts: list[str | None]) -> tuple[list[tuple], Counter, Counter]:
    a_model, b_model = Tokenizer.from_file(tokenizer_path(BYTE_TOKENS)), SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = byte_tokens(a_model), piece_tokens(b_model)
    rows, n_links, n_docs = [], Counter(), Counter()
    for text in texts:
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        data = (" " + (text or "")).encode()
        if not text or not b"".join(a_bytes[i] for i in a) == b"".join(b_bytes[i] for i in b) == data:
            rows.append((0, 0, "", []))
            continue
        a_ends, b_ends = ends([a_bytes[i] for i in a]), ends([b_bytes[i] for i in b])
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append("|".join(",".join(map(str, ids)) for ids in (a[i : a_ends[end] + 1], b[j : b_ends[end] + 1])))
            i, j = a_ends[end] + 1, b_ends[end] + 1
            links.append((a[i - 1], b[j - 1]))
        rows.append((len(a), len(b), ";".join(groups), links))
        n_links.update(links)
        n_docs.update(set(links))
    return rows, n_links, n_docs


@pytest.mark.parametrize("copies", [1, 40])
def test_alignment(spark, copies):
    rng = random.Random(copies)
    texts = ["".join(rng.choices(PARTS[:-4] if i % 4 else PARTS, k=rng.randint(0, 25))) for i in range(600)]
    texts += [None, "", " ", "  ", "a ", "the " * 5000] + ["the same text"] * copies
    docs = spark.createDataFrame([(2**60 + i, t, i) for i, t in enumerate(texts)] + [(None, None, 0)], "doc_id long, text string, block int")
    parts = stored(aligned(docs.repartition(3)), "alignment")
    rows, n_links, n_docs = by_hand(texts)

    most = defaultdict(int)
    for (_, b), n in n_links.items():
        most[b] = max(most[b], n)
    counts = {(r.a, r.b): (r.n_docs, r.n_links, r.best) for r in pair_counts(parts).collect()}
    assert counts == {p: (n_docs[p], n, n == most[p[1]]) for p, n in n_links.items()}

    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_best, r.count_sum) for r in document_scores(parts).collect()}
    assert got.pop(None) == (0, 0, 0, "", 0, 0)
    assert got == {
        2**60 + i: (n_a, n_b, len(links), groups, sum(n_links[p] == most[p[1]] for p in links), sum(n_links[p] for p in links))
        for i, (n_a, n_b, groups, links) in enumerate(rows)
    }


def test_no_rows_and_no_tokens(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (1, "")], "doc_id long, text string")
    assert document_scores(stored(aligned(docs.limit(0)), "alignment")).count() == 0
    parts = stored(aligned(docs), "alignment")
    assert pair_counts(parts).count() == 0
    assert [tuple(r) for r in document_scores(parts).collect()] == [(1, 0, 0, 0, "", 0, 0)] * 3


def test_parts_are_encoded_many_at_a_time():
    together, alone = (Aligner(tokenizer_path(BYTE_TOKENS), tokenizer_path(PIECES)) for _ in range(2))
    passed, tokenizer = [], together.a

    class Counted:
        def encode_batch_fast(self, texts, **options):
            passed.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    together.a = Counted()
    # Made-up words; one doesn't survive the piece tokenizer, and some end in white space.
    parts = [f"wo{i}rd," for i in range(1000)] + ["", "a\n", "▁", "b", " c"]
    numbers = together.parts([parts, parts[::-1]])
    assert len(passed) < 100
    for part in parts:
        alone.parts([[part]])
    assert [n.tolist() for n in numbers] == [list(range(1005)), list(range(1005))[::-1]]
    assert (together.groups, together.sizes, together.links) == (alone.groups, alone.sizes, alone.links)
    assert together.sizes[3 * 1002 : 3 * 1003].tolist() == [0, 0, -1]
