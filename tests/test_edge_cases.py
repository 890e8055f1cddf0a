"""Edge cases of the loads and reports on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from social_signals import schemas
from social_signals.operators import chat_stats, normalize
from social_signals.operators import terms as T
from social_signals.plans import api, stored
from social_signals.sources.tables import ORDER


def test_api_flags_need_non_empty_lists(spark):
    item = ("1", "t #x", "2024-01-01T00:00:00.500Z", "en", "app", None, (None,), [], None)
    item2 = ("2", "u", "2024-01-01T00:00:01.000Z", "en", "app", True, ([("http://x",)],), [("9",)], (1, 2, 3, 4))
    df = spark.createDataFrame([("acme_20240101.json", dt.datetime(2024, 1, 2), (2,), [item, item2])],
                               schemas.API_RESPONSES)
    got = {r["tweet_id"]: r for r in normalize.explode_api_responses(df).collect()}
    assert (got["1"]["contains_url"], got["1"]["references_other_tweets"]) == (False, False)
    assert (got["2"]["contains_url"], got["2"]["references_other_tweets"]) == (True, True)
    assert got["1"]["twitter_handle"] == "acme" and got["1"]["hashtags"] == ["x"]
    assert got["1"]["created_at"] == dt.datetime(2024, 1, 1)


def test_reactions_default_each_key_alone(spark):
    df = spark.createDataFrame([("p", "u", "t", None, 0, 1, 0, {"like": 5, "care": 2}, None, None),
                                ("q", "u", "t", None, 0, 1, 0, None, None, None)], schemas.PAGE_FEED)
    got = {r["post_id"]: [r[f"num_{k}"] for k in normalize.REACTION_KEYS]
           for r in normalize.spread_reactions(df).collect()}
    assert got == {"p": [0, 5, 0, 0, 0], "q": [0, 0, 0, 0, 0]}


def test_roots_and_replies(spark):
    df = spark.createDataFrame([("1", "1"), ("2", "1"), ("3", None)], "id string, conversation_id string")
    root = normalize.is_root(F.col("conversation_id"), F.col("id")).alias("root")
    got = [r["root"] for r in df.orderBy("id").select(root).collect()]
    assert got == [True, False, False]


def test_engagement_window_edges(spark):
    as_of = dt.datetime(2024, 4, 1)
    posts = spark.createDataFrame(
        [("h", "a", "1", as_of - dt.timedelta(days=30), 0, 0, 0, 0),
         ("h", "b", "2", as_of - dt.timedelta(days=30, seconds=1), 0, 0, 0, 0),
         ("h", "c", "3", as_of - dt.timedelta(days=1), 0, 0, 0, 0)],
        "twitter_handle string, tweet string, tweet_id string, created_at timestamp, num_rts long, "
        "num_likes long, num_replies long, num_quotes long")
    snaps = spark.createDataFrame(
        [("1", as_of - dt.timedelta(days=2), 1, 1, 1, 1), ("1", as_of - dt.timedelta(days=1), 5, 5, 5, 5),
         ("2", as_of - dt.timedelta(days=1), 7, 7, 7, 7), ("3", as_of - dt.timedelta(days=1), None, None, None, None),
         ("1", as_of + dt.timedelta(days=1), 9, 9, 9, 9)],
        schemas.ENGAGEMENT_SNAPSHOTS)
    got = {r["tweet"]: r["num_rts"] for r in api.refresh_engagement(posts, snaps, as_of).collect()}
    assert got == {"a": 5, "b": 0, "c": 0}


def test_author_registry_counts_each_name_once(spark):
    live = spark.createDataFrame([("ann",), (None,), ("Ann",)], "author_name string")
    replay = spark.createDataFrame([("ann",), (None,)], "author_name string")
    empty = spark.createDataFrame([], "author_name string, processed boolean")
    first = stored.register_authors(empty, live, replay)
    assert sorted(tuple(r) for r in first.collect()) == [("Ann", False), ("ann", False)]
    assert stored.register_authors(first, live, replay).count() == 0


def test_top_term_and_map_count_every_occurrence(spark):
    posts = spark.createDataFrame([("p1", "b a b a")], "tweet_id string, tweet string")
    stop = spark.createDataFrame([], "term string")
    top = T.top_terms(T.term_counts(posts, "tweet", stop), 1)
    assert [tuple(r) for r in top.collect()] == [("a", 2)]
    assert [tuple(r) for r in T.term_map(posts, "tweet", "tweet_id", stop, top).collect()] == [("p1", "a"), ("p1", "a")]


def test_wordy_threshold(spark):
    nine = " ".join(f"w{i}" for i in range(9))
    ten = " ".join(f"w{i}" for i in range(10))
    df = spark.createDataFrame([("s", "9", nine), ("s", "10", ten)], "streamer string, message_id string, message string")
    assert [r["message_id"] for r in chat_stats.wordy_messages(df).collect()] == ["10"]


def test_live_chat_validation_and_first_copy(spark):
    author = ("1", "ann", False, True, False)
    rows = [("https://live/x", "c", 1, "m1", "text_message", "hi", author, ("f", 0)),
            ("https://live/x", "c", 1, "m1", "text_message", "hi", author, ("f", 5)),
            ("https://live/x", "c", 2, "m2", "text_message", "é" * 501, author, ("f", 1)),
            ("https://live/x", "c", 3, "m3", "text_message", "", None, ("f", 2)),
            ("https://live/x", "c", 4, "m4", "text_message", None, author, ("f", 3))]
    ddl = schemas.CHAT_EVENTS.simpleString()[7:-1] + f", {ORDER} struct<file:string,row:bigint>"
    df = spark.createDataFrame(rows, ddl)
    cand = normalize.normalize_live_chat(df)
    reasons = {r["message_id"]: r["reasons"] for r in cand.collect()}
    assert reasons["m1"] == []
    assert reasons["m2"] == ["bytes:message"]
    assert reasons["m3"] == ["null:author_id", "null:author_is_moderator", "null:author_is_subscriber",
                             "null:author_is_turbo", "null:author_name", "null:message"]
    assert "m4" not in reasons
    assert cand.where("message_id = 'm1'").count() == 2
