"""Discussions, keyword alerts, shared audiences and the import of old posts."""

from __future__ import annotations

import ast
import datetime as dt

from social_signals.functions.legacy import texts_from_list, typed_posts
from social_signals.operators.chat_stats import audience_overlap
from social_signals.plans import dashboard, posts
from social_signals.schemas import SCORE_COLUMNS


def test_replies_are_followed_to_their_root(spark, tmp_path):
    chain = [("r", "r", "ann", 0.0)] + [(f"c{n}", "r" if n == 0 else f"c{n - 1}", "bob" if n % 2 else "Bob", 1000.0 * n) for n in range(21)]
    others = [("lone", "lone", "cy", 5.0), ("x", "y", "dee", 1.0), ("y", "x", "dee", 1.0), ("z", "x", "dee", 1.0),
              ("gone", "missing", "eve", 1.0), ("after", "gone", "eve", 1.0), ("none", None, "eve", 1.0)]
    table = spark.createDataFrame(chain + others, "id string, conversation_id string, username string, created_at double")
    found = {r.id: (r.up, r.steps) for r in posts.discussions(table, str(tmp_path)).collect()}
    assert found == {"r": ("r", 0), "lone": ("lone", 0)} | {f"c{n}": ("r", n + 1) for n in range(21)}


def test_thread_summary_counts_every_post_that_reaches_a_root(spark, small):
    rows = {r.id: r for r in posts.stored.distinct_posts(spark, small, ["conversation_id", "username", "created_at"]).collect()}
    want = {i: [] for i, r in rows.items() if r.conversation_id == i}
    for i in rows:
        path = [i]
        while path[-1] in rows and path[-1] not in want and rows[path[-1]].conversation_id not in path:
            path.append(rows[path[-1]].conversation_id)
        if path[-1] in want and len(path) > 1:
            want[path[-1]].append((len(path) - 1, rows[i].username, rows[i].created_at))
    got = posts.thread_summary(spark, small).collect()
    assert len(got) == len(want)
    for r in got:
        replies = want[r.root_id]
        assert (r.username, r.replies, r.depth) == (rows[r.root_id].username, len(replies), max([0, *[x[0] for x in replies]]))
        assert r.participants == len({r.username, *[x[1] for x in replies]})
        assert (r.last_reply_at is None) == (not replies)


def test_spikes_compare_with_the_week_before(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    counts = {("a", 0): 7, ("a", 7): 2, ("a", 8): 1, ("b", 3): 7, ("b", 8): 2, ("b", 9): 3, ("b", 30): 1, ("b", 6): 50}
    rows = [(day(n), k, c) for (k, n), c in counts.items()]
    got = dashboard.spikes(spark.createDataFrame(rows, "day date, keyword string, mentions long")).collect()
    # Day 7 of "a" has exactly twice its baseline; the days before day 7 have no full week.
    assert {(r.keyword, r.day, r.mentions, round(r.baseline, 6)) for r in got} == {
        ("a", day(8), 1, round(2 / 7, 6)), ("b", day(30), 1, 0.0)}
    assert dashboard.spikes(spark.createDataFrame([], "day date, keyword string, mentions long")).count() == 0


def test_channels_share_authors_not_messages(spark):
    seats = {"x": "abcd", "y": "cde", "z": "d", "alone": "q"}
    rows = [(s, a) for s, people in seats.items() for a in people for _ in range(3)] + [("x", None), ("y", None)]
    got = {(r.streamer_a, r.streamer_b): (r.shared, round(r.similarity, 6)) for r in
           audience_overlap(spark.createDataFrame(rows, "streamer string, author_id string")).collect()}
    assert got == {("x", "y"): (2, 0.4), ("x", "z"): (1, 0.25), ("y", "z"): (1, round(1 / 3, 6))}


def test_python_lists_read_like_python_reads_them(spark):
    lists = [["a,b", "it's", 'say "hi"', "]["], ["back\\slash", "\\n", "tab\t", "\x00\x7f\x9b"], ["a\u200db", "\ufeffx", "\U000e0041", "\U0001f600é"],
             [], [""], ["'\"\\'"], ["x"] * 300]
    texts = [repr(x) for x in lists] + [r"['\101\d', '\U0001f600']", "[ 'a' , \"b\", ]"]
    # Made-up damage: cut off, no comma, no quotes, half an escape, a lone surrogate, other values.
    broken = ["['a', 'b", "['a' 'b']", "[a]", r"['\x4']", r"['\ud83d']", "['a', None]", "", "['a'", "'a'", "['a]", "[,]"]
    table = spark.createDataFrame([(n, t) for n, t in enumerate(texts + broken)], "n int, t string")
    got = [r[1] for r in sorted(table.select("n", texts_from_list(table.t)).collect())]
    assert got == [x for x in lists] + [["A\\d", "\U0001f600"], ["a", "b"]] + [None] * len(broken)


def test_old_posts_keep_their_rows_and_name_what_cannot_be_read(spark, small):
    old = spark.read.parquet(f"{small}/legacy_posts.parquet")
    row = {c: None for c in old.columns} | {"twitter_handle": "h", "tweet": "t"}
    rows = [row, row | dict.fromkeys(SCORE_COLUMNS, "-1"), row | dict.fromkeys(SCORE_COLUMNS, "0.5") | {"sentiment": "-1", "how_neutral": "n/a"},
            row | {"hashtags": "['b', 'a', '', 'b']", "created_at": "2024-02-30 10:00:00", "retrieved_date": "2024-02-29 10:00:00",
                   "contains_url": "True", "possibly_sensitive": "None", "references_other_tweets": "yes"}]
    got = typed_posts(spark.createDataFrame(rows, old.schema)).collect()
    assert [r.unreadable for r in got] == [[], [], ["how_neutral"], ["created_at", "references_other_tweets"]]
    assert [r.sentiment for r in got] == [None, None, -1.0, None] and got[2].how_positive == 0.5
    assert got[3].hashtags == ["a", "b"] and got[3].contains_url is True and got[3].possibly_sensitive is None
    assert got[3].retrieved_date == dt.datetime(2024, 2, 29, 10)
    whole = posts.legacy_post_import(spark, small).collect()
    assert len(whole) == old.count()

    def tags(text):
        try:
            return sorted(set(ast.literal_eval(text)) - {""})
        except (SyntaxError, ValueError):
            return None
    assert sorted(map(str, (tags(r.hashtags) for r in old.where("hashtags is not null").collect()))) == \
        sorted(str(r.hashtags) for r in whole if r.hashtags is not None or "hashtags" in r.unreadable)
