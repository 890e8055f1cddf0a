"""Posts stored by term, week and day, and worker slices, against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from social_signals.functions.text import terms
from social_signals.operators.terms import stop_words
from social_signals.plans import indexes, posts, stored


def test_searches_of_the_index_equal_searches_of_the_texts(spark, small):
    index = indexes.post_term_index(spark, small)
    found = {}
    for row in index.collect():
        found.setdefault(row.id, {}).update({at: row.term for at in row.positions})
    texts = stored.distinct_posts(spark, small, ["tweet"]).select("id", terms("tweet").alias("terms")).collect()
    assert {i: [t for _, t in sorted(at.items())] for i, at in found.items()} == {r.id: r.terms for r in texts if r.terms}
    assert all(sorted(at) == list(range(1, len(at) + 1)) for at in found.values())
    for phrase in ("game night", "GAME", "night game night", "no such phrase", "!"):
        want = {r.id for r in posts.phrase_search(spark, small, phrase).collect()} if phrase != "!" else set()
        assert {r.id for r in indexes.posts_with_phrase(index, phrase).collect()} == want
    assert {r.id for r in indexes.posts_with_terms(index, "night game").collect()} == {r.id for r in texts if {"night", "game"} <= set(r.terms)}


def test_late_posts_join_their_own_week(spark, tmp_path):
    at = lambda day: dt.datetime(2024, 1, day, 12, tzinfo=dt.UTC).timestamp() * 1000
    table = lambda rows: spark.createDataFrame(rows, "id string, username string, created_at double, nlikes long, nretweets long, nreplies long")
    indexes.add_by_week(table([("a", "u", at(1), 5, 0, None), ("b", "u", at(7), 2, 2, 1), ("c", "u", at(8), None, None, None)]), f"{tmp_path}/w")
    indexes.add_by_week(table([("0", "v", at(3), 9, 0, 0)]), f"{tmp_path}/w")
    rows = [(str(r.week), r.rank, r.id, r.response) for r in indexes.top_posts(spark.read.parquet(f"{tmp_path}/w"), 2).collect()]
    assert sorted(rows) == [("2024-01-01", 1, "0", 9), ("2024-01-01", 2, "a", 5), ("2024-01-08", 1, "c", 0)]
    assert len(spark.read.parquet(f"{tmp_path}/w").where("week = date'2024-01-08'").inputFiles()) >= 1


def test_period_terms_are_within_their_error(spark, small):
    stop = {r.term for r in stop_words(stored.lexicon(spark, small)).collect()}
    rows = stored.posts(spark, small).select(F.to_date("created_at").alias("day"), terms("tweet").alias("terms")).collect()
    report = indexes.period_top_terms(spark, small).collect()
    for since, until in indexes.PERIODS:
        true = Counter(t for r in rows if r.day and since <= r.day < until for t in r.terms or [] if t not in stop)
        got, error = {r.term: r.frequency for r in report if r.since == since}, sum(true.values()) / 1000
        assert len(got) == min(50, len(true)) and all(abs(true[t] - n) <= error for t, n in got.items())
        assert all(true[t] <= min(got.values()) + error for t in true if t not in got)


def test_slices_are_even_disjoint_and_complete(spark, tmp_path):
    keys = sorted((f"s{i % 3}", f"{i:04}") for i in range(101))
    table = spark.createDataFrame(keys[::-1], "streamer string, message_id string")
    for workers, rows in ((8, keys), (200, keys[:3]), (4, [])):
        part = table.where(F.struct("streamer", "message_id").isin([F.struct(F.lit(a), F.lit(b)) for a, b in rows])) if len(rows) == 3 else table.limit(len(rows))
        cut = sorted(map(tuple, indexes.slices(part, ["streamer", "message_id"], workers, f"{tmp_path}/{workers}").collect()))
        assert [c[0] for c in cut] == list(range(1, min(workers, len(rows)) + 1))
        taken = [[k for k in rows if (a, b) <= k <= (c, d)] for _, a, b, c, d, _ in cut]
        assert [len(t) for t in taken] == [c[5] for c in cut] and sum(taken, []) == rows
        assert not cut or max(map(len, taken)) - min(map(len, taken)) <= 1
