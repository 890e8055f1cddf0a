"""Chat activity operators against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import random

from social_signals.operators import chat_stats
from social_signals.sources.tables import ORDER

BASE = dt.datetime(2024, 1, 1, 0, 50)


def brute_sessions(rows, gap=dt.timedelta(minutes=30)):
    out = []
    by = {}
    for s, a, t in rows:
        by.setdefault((s, a), []).append(t)
    for (s, a), ts in by.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((s, a, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((s, a, start, prev, n))
    return sorted(out)


def test_sessions_match_brute_force_across_bucket_edges(spark):
    rnd = random.Random(7)
    rows = []
    for author in ("a", "b", "c"):
        t = BASE
        for _ in range(60):
            t += dt.timedelta(minutes=rnd.choice([1, 29, 30, 31, 45, 90]), seconds=rnd.choice([0, 1]))
            rows.append(("s", author, t))
    rows.append(("s", "a", BASE + dt.timedelta(minutes=30)))  # exactly 30 minutes after the start
    df = spark.createDataFrame(rows, "streamer string, author_id string, formatted_date timestamp")
    got = sorted(tuple(r) for r in chat_stats.sessions(df).collect())
    assert got == brute_sessions(rows)


def test_prefix_max_with_many_chunks_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [("f", i, rnd.choice(["u1", "u2"]), rnd.randint(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "file string, row long, url string, ts long") \
        .selectExpr("url", "ts", f"named_struct('file', file, 'row', row) AS {ORDER}")
    got = {(r[ORDER]["row"]): r["_prev_max"]
           for r in chat_stats.prefix_max_before(df, "url", ORDER, "ts", chunk_rows=16).collect()}
    best = {}
    for _, i, url, ts in rows:
        assert got[i] == best.get(url)
        best[url] = max(best.get(url, ts), ts)


def test_lateness_buckets(spark):
    minute = 60_000_000
    rows = [("u", 0, 10 * minute), ("u", 1, 10 * minute - 30_000_000), ("u", 2, 10 * minute - 2 * minute),
            ("u", 3, None), ("u", 4, 11 * minute), ("u", 5, 11 * minute - 86_400_000_000)]
    df = spark.createDataFrame(rows, "url string, row long, timestamp long") \
        .selectExpr("url", "timestamp", f"named_struct('file', 'f', 'row', row) AS {ORDER}")
    got = {r["bucket"]: r["rows"] for r in chat_stats.lateness_profile(df).collect()}
    assert got == {"on_time": 2, "under_1m": 1, "under_1h": 1, "over_1d": 1}


def test_delivery_report_and_wordy_messages(spark):
    ev = spark.createDataFrame([("u", "1"), ("u", "1"), ("u", "2"), ("u", None), ("v", "1")],
                               "url string, message_id string")
    got = {r["url"]: tuple(r)[1:] for r in chat_stats.delivery_report(ev).collect()}
    assert got == {"u": (3, 2, 1, 1), "v": (1, 1, 0, 0)}
    msgs = spark.createDataFrame([("s", "9", " ".join("abcdefghi")), ("s", "10", " ".join("abcdefghi") + "  ")],
                                 "streamer string, message_id string, message string")
    kept = {r["message_id"]: r["pieces"] for r in chat_stats.wordy_messages(msgs).collect()}
    assert kept == {"10": 10}
