"""Loads that add to what is stored, archives, tags and session time zones."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from social_signals.operators import chat_stats
from social_signals.plans import api, posts


def test_a_load_sees_files_that_land_later_and_adds_only_new_posts(spark, small, tmp_path):
    landed = spark.read.parquet(f"{small}/scraped_posts.parquet").where("search is not null and link is not null")
    whole = landed.select("search", "link").distinct().count()
    half = landed.where("pmod(xxhash64(link), 2) = 0")
    half.write.parquet(f"{tmp_path}/scraped_posts.parquet")
    first = posts.scraped_post_load(spark, str(tmp_path))
    assert first.count() == half.select("search", "link").distinct().count() < whole
    landed.where("pmod(xxhash64(link), 2) = 1").write.mode("append").parquet(f"{tmp_path}/scraped_posts.parquet")
    second = posts.scraped_post_load(spark, str(tmp_path), first)
    assert second.count() == whole
    assert posts.scraped_post_load(spark, str(tmp_path), second).count() == whole


def test_archived_posts_load_once_and_broken_lines_are_set_aside(spark, tmp_path):
    post = lambda **more: json.dumps({"link": "l1", "tweet": "caf\u00e9 #One", "created_at": 1704751871872, "nlikes": 2, "geo": ""} | more)
    lines = [post(), post(nlikes=9), post(link="l2", geo={"coordinates": [1, 2]}), post()[:40], " \t", post(link=None), "[1]", post(tweet=None)]
    rows = [("archive_001/ann_b.json", n + 1, line) for n, line in enumerate(lines)] + [("archive_002/ann_b.json", 1, post(nlikes=5)), ("x.json", 1, None)]
    table = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    candidates, rejected = posts.archive_lines(table)
    assert sorted(r.line_no for r in rejected.collect()) == [4, 6, 7, 8] and candidates.count() == 4
    table.write.parquet(f"{tmp_path}/post_archives.parquet")
    loaded = posts.archive_post_replay(spark, str(tmp_path))
    assert sorted((r.search_filter, r.tweet_id, r.tweet, r.num_likes, r.hashtags) for r in loaded.collect()) == [
        ("ann_b", "l1", "caf\u00e9 #One", 2, ["One"]), ("ann_b", "l2", "caf\u00e9 #One", 2, ["One"])]
    assert posts.archive_post_replay(spark, str(tmp_path), loaded).count() == 2


def test_api_tags_are_the_stored_lists(spark, small):
    tags = api.api_hashtag_bridge(spark, small)
    want = {(r.twitter_handle, r.tweet, t) for r in api.api_post_load(spark, small).collect() for t in r.hashtags or []}
    got = [(r.twitter_handle, r.tweet, r.hashtag) for r in tags.collect()]
    assert set(got) == want and len(got) == len(want)
    assert api.api_hashtag_bridge(spark, small, tags).count() == len(want)


def test_small_author_counts_are_exact(spark):
    rows = spark.range(300 * 100).selectExpr("concat('c', id % 300) streamer", "timestamp'2024-01-01 10:00:00' formatted_date", "concat('a', id) author_id")
    assert {r.authors for r in chat_stats.distinct_authors_approx(rows).collect()} == {100}


def test_periods_do_not_depend_on_the_local_time_zone(small, tmp_path):
    code = ("import sys; from social_signals.session import build_session; from social_signals.plans import posts\n"
            "s = build_session('local[2]', conf={'spark.checkpoint.dir': sys.argv[2]})\n"
            "print('ROWS', sorted(map(tuple, posts.posts_in_period(s, sys.argv[1]).collect())))")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = {zone: subprocess.run([sys.executable, "-c", code, small, str(tmp_path)], capture_output=True, text=True, check=True, timeout=120,
                                env=os.environ | {"TZ": zone, "PYTHONPATH": root}).stdout.split("ROWS")[1] for zone in ("UTC", "America/New_York")}
    assert out["UTC"] == out["America/New_York"]
