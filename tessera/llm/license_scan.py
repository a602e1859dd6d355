"""Licence notices in documents: named licences and reworded notice texts.

A notice template matches a text block (a run of twice the template's number
of words) that holds at least ``PERCENT`` of its distinct words. The search is
an exact set-similarity join. Template words are ordered from rare to common
over the whole corpus. A matching block must hold one of the template's first
few words in that order (prefix filter), documents with too few of its words
are passed over (length filter), and only blocks around such a word, with
enough template words still possible, are counted (positional filter).
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import map_documents, small_batches

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
PERCENT = 85

# Short notices and the opening words of public licence texts, by label.
TEMPLATES = {
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
    ],
    "apache": ["licensed under the apache license version 2 0"],
    "gpl": [
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met",
    ],
    "cc": ["licensed under cc by 4 0", "this work is licensed under a creative commons attribution international license"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}

# Lower case for A-Z; every other ASCII character outside 0-9 and a-z ends a word.
_KEEP = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def notice_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_KEEP).split()


def phrase_places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the words of ``phrase`` stand one after the other."""
    out, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return out
        if words[at : at + len(phrase)] == phrase:
            out.append(at)


def _vocabulary_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """Documents that hold each template word: one row per word reaches the driver."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for pdf in batches:
            for text in pdf["text"]:
                total.update(vocabulary.intersection(notice_words(text)))
        yield pd.DataFrame({"word": list(total), "n": list(total.values())})

    counts = docs.select("text").mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def best_block(words: list[bytes], template: list[bytes], need: int) -> int:
    """The most distinct template words in any block of twice the template's
    length, if that is ``need`` or more, else 0. ``template`` holds distinct
    words from rare to common."""
    span, rank = 2 * len(template), {w: i for i, w in enumerate(template)}
    places = [(i, rank[w]) for i, w in enumerate(words) if w in rank]
    at, best = [i for i, _ in places], 0
    for i, first in places:
        # A block whose rarest word is this one can hold no rarer ones.
        if len(template) - first < max(need, best + 1):
            continue
        near = places[bisect.bisect_right(at, i - span) : bisect.bisect_left(at, i + span)]
        if len({r for _, r in near}) < max(need, best + 1):
            continue
        held: Counter = Counter()
        low = 0
        for place, r in near:
            held[r] += 1
            while near[low][0] <= place - span:
                held[near[low][1]] -= 1
                if not held[near[low][1]]:
                    del held[near[low][1]]
                low += 1
            best = max(best, len(held))
    return best if best >= need else 0


def license_scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, percent: int = PERCENT) -> DataFrame:
    """One row per document (doc_id, text).

    ``n_base`` counts the places of the named phrases, ``first_word`` and
    ``last_word`` are the first and last of their starts (NULL without one),
    ``base_labels`` names them, ``labels`` adds the matched templates, and
    ``score`` is 1 for a named licence, else the largest share of a matched
    template's words. NULL and empty texts have no words and no labels.
    Rows that share an id, or have none, are scanned one by one."""
    small_batches(docs.sparkSession)
    sets = [(label, list(dict.fromkeys(notice_words(text)))) for label, texts in templates.items() for text in texts]
    counts = _vocabulary_counts(docs, frozenset(w for _, t in sets for w in t))
    rules = []
    for label, template in sets:
        template.sort(key=lambda w: (counts.get(w, 0), w))
        need = -(-percent * len(template) // 100)
        rules.append((label, template, need, frozenset(template[: len(template) - need + 1])))
    phrases = [(notice_words(p), label) for p, label in PHRASES.items()]
    triggers = frozenset().union(*(prefix for *_, prefix in rules))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                words = notice_words(text)
                held = set(words)
                places, base, score = [], set(), 0.0
                for phrase, label in phrases:
                    if held.issuperset(phrase) and (at := phrase_places(words, phrase)):
                        places += at
                        base.add(label)
                        score = 1.0
                labels = set(base)
                if not triggers.isdisjoint(held):
                    for label, template, need, prefix in rules:
                        if not prefix.isdisjoint(held) and len(held.intersection(template)) >= need:
                            if best := best_block(words, template, need):
                                labels.add(label)
                                score = max(score, best / len(template))
                rows.append((
                    doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                    ",".join(sorted(base)), ",".join(sorted(labels)), score,
                ))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return map_documents(
        docs.select("doc_id", "text"), run, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
