"""Repeated phrases against a search that tries every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from tessera.llm.periodic_runs import find_runs, periodic_runs, run_summary


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            shorter = any(words[start : start + length - d] == words[start + d : start + length] for d in range(1, period))
            if length >= max(6, 4 * period) and i > start and not shorter:
                found.append((start, length, period))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looped(rng: random.Random) -> list[str]:
    """Made-up words with a few repeated phrases put in."""
    words = rng.choices("abcd", k=rng.randint(0, 60))
    for _ in range(rng.randint(0, 3)):
        at = rng.randint(0, len(words))
        words[at:at] = (rng.choices("abc", k=rng.randint(1, 9)) * 9)[: rng.randint(0, 50)]
    return words


def test_find_runs():
    rng = random.Random(1)
    for _ in range(1000):
        words = looped(rng)
        codes = np.array([ord(w) for w in words], np.int64)
        assert [tuple(r) for r in find_runs(np.arange(len(words)), codes).tolist()] == all_runs(words)


def test_texts_and_odd_rows(spark):
    rng = random.Random(2)
    texts = [" \n".join(looped(rng)) for _ in range(100)]
    texts += [None, "", " \t ", "é é é é é é", "go " * 5, "x " * 50_000 + "end", "a\x1fb " * 6, *texts[:3]]
    rows = [(2**60 + i, t, "x") for i, t in enumerate(texts)] + [(None, "no id " * 9, "x"), (2**60, "other text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs(docs).collect())
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = all_runs(words) if len(words) < 1000 else [(0, 50_000, 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id or 0, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), runs))
    assert got == sorted(want)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_summary(spark):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = spark.createDataFrame([(1, "a b a b a b a b a c c c c c c c c c"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in run_summary(docs).collect()}
    assert got == {
        1: (2, 0, 9, 2, 4500, sha("0,9,2\n9,9,1\n"), sha("a b c")),
        2: (0, None, None, None, None, sha(""), sha("")),
    }
