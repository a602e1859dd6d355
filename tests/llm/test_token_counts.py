"""Token counts against the tokenizer applied to whole texts."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from tessera.llm.token_counts import VOCABULARY, PartLengths, frequent_parts, token_counts
from tessera.llm.tokens import tokenizer_path

# Made-up pieces of text in which white space, marks and special names meet.
PIECES = [
    "a", "The", "the", " ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "　", "'s", "'", "'ll", "1", "23", ",", "!?",
    "é", "日本", "😀", "<|endoftext|>", "<|",
]


def test_counts_of_parts_add_up():
    whole, held, rng = Tokenizer.from_file(tokenizer_path(VOCABULARY)), PartLengths(tokenizer_path(VOCABULARY)), random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 12)))
        assert held.count(text) == len(whole.encode(text, add_special_tokens=False)), text


def test_rows(spark):
    whole, rng = Tokenizer.from_file(tokenizer_path(VOCABULARY)), random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=30)) for _ in range(200)] + [None, "", "word " * 512, "word" + " word" * 511, "x" * 100_000, "again", "again"]
    rows = [(2**60 + i // 2, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    want = []
    for doc_id, text, _ in rows:
        n = len(whole.encode(text or "", add_special_tokens=False))
        want.append((doc_id or 0, len((text or "").encode()), n, n > 512))
    assert sorted((r.doc_id or 0, *tuple(r)[1:]) for r in token_counts(docs).collect()) == sorted(want)
    assert token_counts(docs.limit(0)).count() == 0


def test_frequent_parts(spark):
    docs = spark.createDataFrame([("one two two two",), ("two straightforwardness straightforwardness",), (None,)], "text string").coalesce(1)
    assert frequent_parts(docs, tokenizer_path(VOCABULARY)) == {"two": 1, "straightforwardness": 2}
