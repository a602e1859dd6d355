"""Text operators against brute force and exact round trips, on made-up rows
that include NULL, empty, repeated and very long texts and extra columns."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm import (
    decontaminate, license_scan, line_dedup, near_duplicates, packing, quality_model, quality_rules, repeated_passages, token_store, warc,
)
from tessera.llm.edit_distance import best_match, edit_distance
from tessera.llm.tokens import TextEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, node string, n long, bucket string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghijklm", k=rng.randint(2, 8))) for _ in range(n)]


def texts() -> list[str | None]:
    """Made-up documents: a base text, edited copies, exact copies and odd rows."""
    rng = random.Random(3)
    base = words(rng, 120)
    out: list[str | None] = [" ".join(base)]
    for edits in (1, 2, 3, 5, 8, 13, 30):
        copy = list(base)
        for i in rng.sample(range(len(copy)), edits):
            copy[i] = "changed"
        out.append(" ".join(copy))
    out += [" ".join(base), None, "", " \n\t", "one", "One", "two words", "a" * 3000, "é" * 500, " ".join(words(rng, 20_000))]
    out += ["\n".join(" ".join(words(rng, 12)) for _ in range(5)) for _ in range(4)]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", i, None) for i, t in enumerate(texts())], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_edit_distance():
    def table(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(0, 8))) for _ in range(2))
        assert edit_distance(a, b) == table(a, b)
        if a:
            assert best_match(a, b)[0] == min(table(a, b[i:j]) for i in range(len(b) + 1) for j in range(i, len(b) + 1))


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, none, size, percent):
    sets = {}
    for i, t in enumerate(texts()):
        w = (t or "").lower().split()
        k = min(size, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.near_duplicate_groups(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), label[i], label[i] == i) for i in sets}
    assert near_duplicates.keep_one_per_group(docs, size, percent).columns == docs.columns
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_repeated_passages(docs, none):
    data = {i: (t or "").encode() for i, t in enumerate(texts())}
    seen = Counter(d[i : i + 200] for d in data.values() for i in range(len(d) - 199))
    want = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(d, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        want[i] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    got = repeated_passages.without_repeats(docs).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in got} == want
    assert repeated_passages.without_repeats(none).count() == 0


def test_line_dedup(spark, none):
    long = " ".join(words(random.Random(5), 80))
    rows = [
        (1, f"{long}\nshort line\n...\nonly here"), (2, f"Short, LINE!\n{long.replace('a', 'b', 1)}\n..."),
        (3, None), (4, ""), (5, "short line\nshort line"), (6, "another line"),
    ]
    got = line_dedup.without_repeated_lines(spark.createDataFrame([(i, t, "x", i, None) for i, t in rows], SCHEMA)).collect()
    cut = {r.doc_id: (r.text, r.n_removed) for r in got}
    assert cut[1] == (rows[0][1], 0) and cut[3] == (None, 0) and cut[4] == ("", 0)
    assert cut[5] == ("", 2) and cut[6] == ("another line", 0)
    assert cut[2] == ("...", 2)
    assert line_dedup.without_repeated_lines(none).count() == 0


def test_decontamination(spark, none):
    item = " ".join(words(random.Random(7), 30))
    edited = item.replace(" ", "  ", 2).upper()[:-3] + "zzz"
    rows = [(1, f"before {item} after"), (2, edited), (3, item[: len(item) // 2]), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x", i, None) for i, t in rows], SCHEMA)
    bench = spark.createDataFrame([(10, item), (11, None), (12, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.distance for r in decontaminate.contaminated(docs, bench).collect()}
    assert got == {(1, 10): 0, (2, 10): 3}
    assert {r.doc_id for r in decontaminate.without_benchmark(docs, bench).collect()} == {3, 4, 5}
    assert decontaminate.contaminated(none, bench).count() == decontaminate.contaminated(docs, bench.limit(0)).count() == 0


def test_tokens_and_packing(spark, docs, none, tmp_path):
    plain = TextEncoder(tokenizer_path()).tokenizer
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts())}
    crc = lambda x: zlib.crc32(b"".join(v.to_bytes(4, "little") for v in x))
    rows = packing.pack(docs).collect()
    used = {}
    for r in rows:
        assert r.start == 4096 * r.piece and r.ids_crc32 == crc(ids[r.doc_id][r.start : r.start + r.length])
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(used) == -(-sum(map(len, ids.values())) // 4096)

    token_store.write_tokens(docs, str(tmp_path / "ids"))
    before = 0
    for r in sorted(token_store.token_index(spark, str(tmp_path / "ids")).collect()):
        assert (r.start, r.n_tokens, r.ids_crc32) == (before, len(ids[r.doc_id]), crc(ids[r.doc_id]))
        before += r.n_tokens
    assert packing.pack(none).count() == 0


def test_licences(spark, none):
    rows = [(1, "The MIT License. MIT-license"), (2, "Licensed under CC BY 4.0."), (3, "GNU General  Public\nLicense"), (4, "plain"), (5, None)]
    got = license_scan.license_scan(spark.createDataFrame([(i, t, "x", i, None) for i, t in rows], SCHEMA)).collect()
    got = {r.doc_id: tuple(r)[1:7] for r in got}
    assert got == {
        1: (5, 2, 1, 3, "mit", "mit"), 2: (6, 0, None, None, "", "cc"), 3: (4, 1, 1, 1, "gpl", "gpl"),
        4: (1, 0, None, None, "", ""), 5: (0, 0, None, None, "", ""),
    }
    assert license_scan.license_scan(none).count() == 0


def test_quality_rules(docs, none):
    for r in quality_rules.quality_report(docs).collect():
        w = (texts()[r.doc_id] or "").split()
        grams, covered = Counter(zip(w, w[1:], w[2:])), set()
        for i, g in enumerate(zip(w, w[1:], w[2:])):
            covered |= {i, i + 1, i + 2} if grams[g] > 1 else set()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and 0 in {r.doc_id for r in kept.collect()}
    assert quality_rules.quality_report(none).count() == 0


def test_quality_model(spark, none):
    rng = random.Random(9)
    good = [(i, " ".join(words(rng, 80)).capitalize() + ".", 1) for i in range(150)]
    bad = [(i, " | ".join(words(rng, 80)), 0) for i in range(150, 220)]
    rows = spark.createDataFrame([*good, *bad, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    got = quality_model.quality_scores(rows, rows.select("doc_id", "quality")).collect()
    truth = {i: y for i, _, y in good + bad}
    assert len(got) == 222 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == truth[r.doc_id] for r in got if r.held_out and r.doc_id in truth)
    labels = rows.select("doc_id", "quality")
    assert quality_model.quality_scores(none, labels).count() == 0
    unlabelled = quality_model.quality_scores(rows, labels.limit(0)).collect()
    assert len(unlabelled) == 222 and {r.score for r in unlabelled} == {0.5}


def test_web_archives(spark, tmp_path):
    long = "<p>é</p>" * 400
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "u", long), (4, "u", "x"), (5, "u", "x"), (6, "u", None), (7, "u", "é\r\n\r\n" * 50_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, df, str(tmp_path / "w")).collect()}
    for i, _, html in pages:
        body = (html or "").encode()
        assert got[i] == (len(body), hashlib.sha1(body).hexdigest(), *(("revisit", 3) if i < 3 else ("response", None)))
    path = str(tmp_path / "v")
    chunks = warc.read_archives(spark, warc.write_archives(df, path), path, chunk_bytes=4096).where("page_id = 7").collect()
    assert b"".join(bytes(r.data) for r in sorted(chunks, key=lambda r: r.chunk)) == pages[-1][2].encode()
    assert warc.archived_pages(spark, df.limit(0), str(tmp_path / "e")).count() == 0


def test_web_archives_keep_repeated_rows_and_rows_without_id(spark, tmp_path):
    long, other, large = "<p>a</p>" * 400, "<p>b</p>" * 400, 2**60 + 1
    pages = [(1, "u", long), (1, "u", long), (1, "u", other), (large, "u", long), (None, "u", long), (None, "u", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = Counter((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived_pages(spark, df, str(tmp_path / "w")).collect())
    a, b, x = (hashlib.sha1(t.encode()).hexdigest() for t in (long, other, "x"))
    assert got == {
        (1, a, "revisit", large): 2, (1, b, "response", None): 1, (large, a, "response", None): 1,
        (None, a, "response", None): 1, (None, x, "response", None): 1,
    }


def test_repeated_phrase_does_not_decide_a_line_hash(spark):
    # Filler text made up for the test: unlike lines that share one phrase many times.
    lines = [" ".join(f"{name}{i}" for i in range(40)) + " again" * 300 for name in ("apple", "stone")]
    rows = line_dedup.hashed_lines(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "doc_id long, text string")).collect()
    assert bin((rows[0].sim ^ rows[1].sim) & (2**64 - 1)).count("1") > line_dedup.BITS_APART


def test_line_hash_is_the_majority_of_each_bit():
    # More words than one byte can count, among them lines of one and of 255 words.
    rng, sizes = np.random.default_rng(3), np.array([1, 700, 255, 256, 3])
    hashes = rng.integers(0, 2**64, sizes.sum(), dtype=np.uint64) | np.uint64(1 << 40)
    got = line_dedup.simhashes(hashes, np.full(len(hashes), 5), sizes)
    for value, part in zip(got.tolist(), np.split(hashes, np.cumsum(sizes)[:-1])):
        assert value % 2**64 == sum(1 << b for b in range(64) if 2 * sum(int(h) >> b & 1 for h in part) > len(part))


def test_lines_are_dealt_out_once_to_count_their_keys(spark):
    lines = spark.createDataFrame([(1, [5, 6]), (2, [5, 7]), (3, [8, 6])], "node long, keys array<int>")
    found = line_dedup.shared_keys(lines, "keys")
    assert sorted((r.node, r.size) for r in found.collect()) == [(1, 2), (1, 2), (2, 2), (3, 2)]
    assert "Exchange hashpartitioning(node" not in found._jdf.queryExecution().executedPlan().toString()


def test_line_dedup_finds_edited_lines(spark):
    # Made-up lines; the second half are copies with letters or a word changed.
    rng = random.Random(11)
    lines = [" ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(rng.randint(8, 60))) for _ in range(600)]
    copies = []
    for i, line in enumerate(lines):
        found = line.split()
        for _ in range(1 + len(found) // 20):
            at = rng.randrange(len(found))
            found[at] = "zz" + found[at][2:] if i % 2 else "".join(rng.choices("qrstuvw", k=min(4, len(found[at]))))
        copies.append(" ".join(found))
    alike = {i for i, (x, y) in enumerate(zip(lines, copies)) if x != y and 10 * edit_distance(x, y) <= max(len(x), len(y))}
    docs = spark.createDataFrame(list(enumerate(lines + copies)), "doc_id long, text string")
    gone = {r.doc_id - len(lines) for r in line_dedup.repeated_lines(docs).collect()}
    assert len(alike) > 500 and gone <= alike and len(gone) >= 0.9 * len(alike)


def test_line_dedup_finds_edits_in_lines_of_few_words(spark):
    rows = [(1, "subscribe to our weekly newsletter"), (2, "subscribe to our weekly newsletters"), (3, "unsubscribe from this list")]
    assert [r.doc_id for r in line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()] == [2]


def test_line_dedup_keeps_texts_that_share_an_id_apart(spark):
    # Lines made up for the test. The second text under id 2**60 + 1 has a line of its own.
    big = 2**60 + 1
    rows = [
        (big, "a line about rivers and lakes\nfirst", 1, "x"), (big, "second\nonly in this text", 2, "x"), (big + 1, "second\nA line about rivers, and lakes", 3, "x"),
        (None, "second", 4, "x"), (big + 2, "equal rows keep this", 5, "x"), (big + 2, "equal rows keep this", 5, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_lines int, text_lines string")
    docs = docs.withColumn("n_removed", docs.gone_lines).withColumnRenamed("text_lines", "version")
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted((r.gone_lines, r.text, r.n_removed, r.version) for r in got.collect()) == [
        (1, rows[0][1], 0, "x"), (2, rows[1][1], 0, "x"), (3, "", 2, "x"), (4, "second", 0, "x"), (5, "equal rows keep this", 0, "x"), (5, "equal rows keep this", 0, "x"),
    ]


def test_line_dedup_of_lines_that_quote_one_passage(spark):
    # Made-up lines: all quote the same passage, and every third is an edited copy of the one before.
    rng = random.Random(4)
    quote, lines = words(rng, 15), []
    for i in range(300):
        own = words(rng, 15) if i % 3 else lines[-1].split()[:15] if lines else words(rng, 15)
        lines.append(" ".join([*own, *quote[:-1], quote[-1] + "x" * (i % 3 == 0)]))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    gone = {r.doc_id for r in line_dedup.repeated_lines(docs).collect()}
    copies = {i for i in range(3, 300, 3)}
    assert gone <= copies and len(gone) >= 0.9 * len(copies)
