"""Operator tests on small rows built here, including odd rows."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.columns import ip_to_long, keyed_uniform
from tessera.images.augment import rotate_batch
from tessera.ml.classify import weighted_f1
from tessera.operators.positions import positions
from tessera.operators.sessions import sessionize
from tessera.operators.stats import scale_stats
from tessera.plans.weblog import classify_agents
from tessera.sources.access_log import parse_access_log
from tessera.sources.files import read_edges


def test_parse_layouts(spark):
    # Log lines made up for the test.
    lines = [
        ('a', '10.0.0.1 - - [01/Mar/2024:05:00:00 -0500]  "GET /x HTTP/1.1" 200 12 "ref" "agent" 0.1 "1.2.3.4, 5.6.7.8"'),
        ('a', '10.0.0.1 - - [01/Mar/2024:05:00:00 +0000] "GET /x HTTP/1.1" 304 - "" "" 0.1 "1.2.3.4"'),
        ('b', '9.9.9.9 - - [01/Mar/2024:05:00:00 +0100] "POST /y HTTP/1.1" 500 7'),
        ('b', '9.9.9.9 - - [31/Feb/2024:05:00:00 +0000] "POST /y HTTP/1.1" 500 7'),
        ('b', '9.9.9.9 - - [01/Foo/2024:05:00:00 +0000] "POST /y HTTP/1.1" 500 7'),
        ('c', ''),
        ('c', '\x00\x01garbage'),
        ('c', '9.9.9.9 - - [01/Mar/2024:05:00:00 +0000] "GET'),
    ]
    df = parse_access_log(spark.createDataFrame(lines, "log_file string, line string"))
    rows = df.orderBy("log_file").collect()
    assert [r.parsed for r in rows] == [True, True, True, False, False, False, False, False]
    assert rows[0].event_time == datetime(2024, 3, 1, 10, 0)
    assert rows[0].ip1 == "1.2.3.4" and rows[0].ip2 == "5.6.7.8" and rows[0].ip3 is None
    assert rows[1].content_size is None and rows[1].agent == "" and rows[1].ip2 is None
    assert rows[2].event_time == datetime(2024, 3, 1, 4, 0) and rows[2].referrer is None and rows[2].ip1 is None


def test_agent_rules(spark):
    # Agent strings made up for the test.
    cases = {
        "Mozilla/5.0 (compatible; Googlebot/2.1)": ("Crawler", "Other"),
        "Mozilla/5.0 (Windows NT 10.0) Chrome/120 Safari/537 Edg/120": ("Edge", "Windows"),
        "Mozilla/5.0 (Linux; Android 14) Chrome/120 Mobile Safari/537": ("Chrome Mobile", "Android"),
        "Mozilla/5.0 (iPhone; CPU iPhone OS 17_4 like Mac OS X) Version/17 Mobile/15E148 Safari/604.1": ("Mobile Safari", "iOS"),
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 11_6) Version/13.1 Safari/605.1.15": ("Safari", "Mac OS X"),
        "curl/8.1": ("curl", "Other"),
        "": ("Other", "Other"),
    }
    df = classify_agents(spark.createDataFrame([(k,) for k in cases], "agent string"))
    got = {r.agent: (r.browser_family, r.os_family) for r in df.collect()}
    assert got == cases


def test_ip_to_long(spark):
    vals = ["1.2.3.4", "255.255.255.255", "256.1.1.1", "1.2.3", "a.b.c.d", None, "01.2.3.4"]
    df = spark.createDataFrame([(v,) for v in vals], "ip string").select("ip", ip_to_long("ip").alias("n"))
    got = {r.ip: r.n for r in df.collect()}
    assert got["1.2.3.4"] == 16909060 and got["255.255.255.255"] == 4294967295
    assert got["256.1.1.1"] is None and got["1.2.3"] is None and got["a.b.c.d"] is None and got[None] is None
    assert got["01.2.3.4"] == 16909060


def test_keyed_uniform_matches_md5(spark):
    row = spark.range(1).select(keyed_uniform(123, F.lit(42)).alias("u")).collect()[0]
    want = int(hashlib.md5(b"123:42").hexdigest()[:8], 16) / 2 ** 32
    assert row.u == pytest.approx(want, abs=0)


def _brute_sessions(events, gap):
    out = {}
    for v in sorted({e[0] for e in events}):
        ts = sorted((e for e in events if e[0] == v), key=lambda e: e[1])
        cur = None
        for _, t, page in ts:
            if cur is None or (t - cur["last"]).total_seconds() > gap:
                cur = {"start": t, "last": t, "n": 0, "pages": set()}
                out[(v, t)] = cur
            cur["last"] = t
            cur["n"] += 1
            if page is not None:
                cur["pages"].add(page)
    return {k: (c["last"], c["n"], len(c["pages"])) for k, c in out.items()}


def test_sessions_against_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2024, 3, 1).timestamp()
    events = []
    for _ in range(400):
        v = rng.choice(["hot", "hot", "hot", "a", "b"])
        t = datetime.utcfromtimestamp(base + rng.choice([0, 60, 1799, 1800, 1801, 3600]) * rng.randint(0, 20))
        events.append((v, t, rng.choice(["/x", "/y", None])))
    events += events[:30]
    df = spark.createDataFrame(events, "visitor_id string, event_time timestamp, endpoint string")
    got = {(r.visitor_id, r.session_start): (r.session_end, r.events, r.pages)
           for r in sessionize(df, "visitor_id", "event_time", 1800, "endpoint").collect()}
    assert got == _brute_sessions(events, 1800)


def test_scale_stats_against_numpy(spark):
    rng = np.random.default_rng(1)
    vals = [float(v) for v in rng.integers(0, 20, 101)] + [None, None, 7.0, 7.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r.statistic: r.value for r in scale_stats(df, ["x"]).collect()}
    x = np.sort(np.array([v for v in vals if v is not None]))
    n = len(x)
    assert got["median"] == pytest.approx(np.median(x))
    assert got["variance"] == pytest.approx(x.var(ddof=1))
    m3 = ((x - x.mean()) ** 3).mean()
    assert got["skewness"] == pytest.approx(m3 / x.std(ddof=1) ** 3)
    w = np.array([max(0.0, min(i, 3 * n / 4) - max(i - 1, n / 4)) for i in range(1, n + 1)])
    assert got["iqm"] == pytest.approx((x * w).sum() / (n / 2))


def test_positions_match_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["g1", "g2"]), rng.randint(0, 1000), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, i int")
    got = positions(df, ["k", "i"], F.floor(F.col("k") / 100), groups=["g"]).collect()
    for g in ("g1", "g2"):
        want = [r[2] for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))]
        mine = [r.i for r in sorted((r for r in got if r.g == g), key=lambda r: r.position)]
        assert mine == want
        assert sorted(r.position for r in got if r.g == g) == list(range(len(want)))


def test_edges_odd_lines(spark):
    # Edge-list lines made up for the test.
    lines = ["# comment", "1\t2", "3\t4\r", "5 6", "7\t", "x8\t9", "1\t2\t3", "10\t10", "1\t2"]
    edges, skipped = read_edges(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2, 1.0), (1, 2, 1.0), (3, 4, 1.0), (10, 10, 1.0)]
    assert skipped.get["skipped"] == 4


def test_rotation_zero_is_identity():
    img = np.random.default_rng(0).integers(0, 256, (2, 28, 28)).astype(np.uint8)
    out = rotate_batch(img, np.array([0, 90]))
    assert (out[0] == img[0]).all()
    assert out[1].shape == (28, 28)


def test_weighted_f1_brute_force(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 3), float(rng.randint(0, 4))) for _ in range(300)]
    got = weighted_f1(spark.createDataFrame(rows, "label int, prediction double")).collect()[0].weighted_f1
    total, acc = len(rows), 0.0
    for c in {r[0] for r in rows}:
        tp = sum(1 for a, b in rows if a == c and b == c)
        pp = sum(1 for _, b in rows if b == c)
        lc = sum(1 for a, _ in rows if a == c)
        p = tp / pp if pp else 0.0
        r = tp / lc
        acc += (2 * p * r / (p + r) if p + r else 0.0) * lc / total
    assert got == pytest.approx(acc)


def test_matmul_null_cells(spark):
    from tessera.operators.matrix import matmul_vector

    m = spark.createDataFrame([(0, [1.0, 2.0]), (1, [None, 1.0]), (2, None)], "row_id long, values array<double>")
    got = {r.row_id: r.y for r in matmul_vector(m, [0.5, 2.0]).collect()}
    assert got == {0: 4.5, 1: None, 2: None}
