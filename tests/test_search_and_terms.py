"""Keyword, phrase and term jobs against brute-force Python versions."""

from __future__ import annotations

import collections
import re
import unicodedata

from pyspark.sql import functions as F

from social_signals.operators import search
from social_signals.plans import dashboard, posts
from social_signals.sources.tables import read_input

WORD = re.compile(r"[^\W]+")


def py_terms(text: str | None) -> list[str]:
    if text is None:
        return []
    normal = unicodedata.normalize("NFKC", text)
    if normal != text:
        normal = "".join(ch for ch in normal if not unicodedata.combining(ch))
    return WORD.findall(normal.lower())


def test_phrase_in(spark):
    rows = [("1", "Game-night tonight"), ("2", "gamenight"), ("3", "the GAME night!"), ("4", "night game"),
            ("5", None)]
    df = spark.createDataFrame(rows, "id string, tweet string")
    got = sorted(r["id"] for r in df.where(search.phrase_in(F.col("tweet"), "game night")).collect())
    assert got == ["1", "3"]


def test_keyword_matching_needs_every_term(spark):
    items = spark.createDataFrame([("1", "Big BOSS fight today"), ("2", "boss only"), ("3", "ﬁght the boss")],
                                  "id string, text string")
    kw = spark.createDataFrame([("boss fight", "g", None, "BOSSFIGHT"), (" Boss ", "g", None, None),
                                ("!!!", "g", None, None)],
                               "keyword string, keyword_group string, facebook_keyword string, overloaded string")
    got = sorted((r["id"], r["keyword_filter"], r["canonical"])
                 for r in search.match_keywords(items, ["id"], "text", kw).collect())
    assert got == [("1", "boss", "boss"), ("1", "boss fight", "BOSSFIGHT"), ("2", "boss", "boss"),
                   ("3", "boss", "boss"), ("3", "boss fight", "BOSSFIGHT")]


def test_filter_links(spark):
    df = spark.createDataFrame([("u", [("https://a/x",), ("https://wiki.a/x",), ("https://a/User:x",),
                                       ("https://a/x",), (None,), ("https://a/user:x",)])],
                               "username string, detected array<struct<link:string>>")
    got = sorted(r["link"] for r in search.filter_links(df, "username", "detected").collect())
    assert got == ["https://a/user:x", "https://a/x"]


def _posts_py(spark, base):
    rows = read_input(spark, base, "scraped_posts", ordered=True).select(
        "search", "link", "tweet", "_ord").collect()
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: (r["_ord"]["file"], r["_ord"]["row"])):
        key = (r["search"], r["link"])
        if None in key or key in seen:
            continue
        seen.add(key)
        out.append(r)
    return out


def test_term_jobs_match_brute_force(spark, small):
    stop = {r["token"].lower() for r in read_input(spark, small, "lexicon").where("kind = 'stop'").collect()}
    stored = _posts_py(spark, small)
    counts = collections.Counter(t for r in stored for t in py_terms(r["tweet"]) if t not in stop)
    got = {r["term"]: r["frequency"] for r in dashboard.term_counts(spark, small).collect()}
    assert got == dict(counts)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:50]
    assert [tuple(r) for r in dashboard.top_terms(spark, small).collect()] == top
    chosen = {t for t, _ in top}
    expected_map = collections.Counter((r["link"], t) for r in stored for t in py_terms(r["tweet"]) if t in chosen)
    got_map = collections.Counter(tuple(r) for r in dashboard.term_map(spark, small).collect())
    assert got_map == expected_map


def test_watchlist_and_index_match_brute_force(spark, small):
    first = {}
    for r in sorted(read_input(spark, small, "scraped_posts", ordered=True).collect(),
                    key=lambda r: (r["_ord"]["file"], r["_ord"]["row"])):
        if r["id"] is not None and r["id"] not in first:
            first[r["id"]] = r
    kws = read_input(spark, small, "watch_keywords").collect()
    expected_index = {}
    expected_match = set()
    for pid, r in first.items():
        have = set(py_terms(r["tweet"]))
        names = set()
        for k in kws:
            want = set(py_terms(k["keyword"].strip()))
            if want and want <= have:
                names.add(k["overloaded"] or k["keyword"].strip().lower())
                expected_match.add((pid, k["keyword"].strip().lower(), "keyword"))
        expected_index[pid] = sorted(names)
    roster = {r["name"].lower() for r in posts.roster_clean(spark, small).collect() if r["platform"] == "social"}
    for pid, r in first.items():
        if r["username"] and r["username"].lower() in roster:
            expected_match.add((pid, "from:" + r["username"].lower(), "account"))
    got_index = {r["id"]: list(r["key_words"]) for r in posts.keyword_index(spark, small).collect()}
    assert got_index == expected_index
    assert {tuple(r) for r in posts.watchlist_match(spark, small).collect()} == expected_match


def test_split_threads_and_union_sources(spark):
    df = spark.createDataFrame([("1", "1", "a"), ("2", "1", "b"), ("3", None, "c")],
                               "id string, conversation_id string, text string")
    roots, replies = search.split_threads(df)
    assert [r["id"] for r in roots.collect()] == ["1"]
    assert sorted(r["id"] for r in replies.collect()) == ["2", "3"]
    other = spark.createDataFrame([("k", 1, "d")], "a string, b int, body string").withColumn("t", F.lit(None))
    union = search.union_sources([("posts", df.withColumn("t", F.lit(None)), ["id"], "text", "t"),
                                  ("other", other, ["a", "b"], "body", "t")])
    assert sorted(r["item"] for r in union.collect()) == ['{"a":"k","b":1}', '{"id":"1"}', '{"id":"2"}', '{"id":"3"}']


def test_cross_platform_mentions_match_brute_force(spark, small):
    from social_signals.operators.normalize import export_time
    from social_signals.plans import stored
    kws = [(set(py_terms(k["keyword"].strip())), k["overloaded"] or k["keyword"].strip().lower())
           for k in read_input(spark, small, "watch_keywords").collect()]
    first_post = {}
    for r in stored.posts(spark, small).collect():
        if r["tweet_id"] not in first_post or r["search_filter"] < first_post[r["tweet_id"]]["search_filter"]:
            first_post[r["tweet_id"]] = r
    export = read_input(spark, small, "channel_export").select(
        "file_name", "line_no", "author_id", "posted", "content", export_time(F.col("posted")).alias("t"))
    sources = {
        "posts": [(k, r["tweet"], r["created_at"]) for k, r in first_post.items()],
        "api_posts": [((r["twitter_handle"], r["tweet"]), r["tweet"], r["created_at"])
                      for r in stored.api_posts(spark, small).collect()],
        "page_posts": [(r["post_id"], r["text"], r["time"]) for r in stored.first_page_posts(spark, small).collect()],
        "live_chat": [((r["streamer"], r["message_id"]), r["message"], r["formatted_date"])
                      for r in stored.live_chat(spark, small).collect()],
        "channel_messages": [((r["file_name"], r["line_no"], r["author_id"], r["posted"], r["content"]),
                              r["content"], r["t"]) for r in export.collect()],
    }
    expected = collections.Counter()
    for source, items in sources.items():
        seen = set()
        for item, text, time in items:
            if time is None:
                continue
            have = set(py_terms(text))
            for want, name in kws:
                if want and want <= have and (item, time.date(), name) not in seen:
                    seen.add((item, time.date(), name))
                    expected[(time.date(), name, source)] += 1
    got = {(r["day"], r["keyword"], r["source"]): r["mentions"]
           for r in dashboard.cross_platform_keyword_mentions(spark, small).collect()}
    assert got == dict(expected)
