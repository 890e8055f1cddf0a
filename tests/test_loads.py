"""Loads and multi-output jobs checked against plain Python over the same tables."""

from __future__ import annotations

import collections
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from social_signals.plans import chat, dashboard, posts, stored


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def expected_placement(base: str) -> dict[str, tuple[str, str]]:
    """id -> (target, search filter) for keyword hits, first row per id winning."""
    raw = pd.read_parquet(os.path.join(base, "scraped_posts.parquet"),
                          columns=["id", "conversation_id", "search"])
    hits = raw[~raw["search"].str.startswith("from:") & raw["id"].notna()]
    first = hits.drop_duplicates("id", keep="first")
    roots = set(first.loc[first["conversation_id"] == first["id"], "id"])
    out = {}
    for row in first.itertuples(index=False):
        if row.conversation_id == row.id:
            target = "roots"
        elif row.conversation_id in roots:
            target = "replies"
        else:
            target = "orphans"
        out[row.id] = (target, row.search)
    return out


def test_keyword_post_load_places_each_post_once(spark, odd):
    got = posts.keyword_post_load(spark, odd).collect()
    assert len({r["id"] for r in got}) == len(got)
    assert {r["id"]: (r["target"], r["search_filter"]) for r in got} == expected_placement(odd)
    index = {r["id"]: list(r["key_words"]) for r in posts.keyword_index(spark, odd).collect()}
    for r in got:
        assert list(r["key_words"] or []) == index.get(r["id"], [])
        if r["sentiment"] is None:
            assert r["how_positive"] is None and r["sentiment_label"] is not None
            continue
        assert -1 <= r["sentiment"] <= 1
        assert abs(r["how_positive"] + r["how_neutral"] + r["how_negative"] - 1) < 1e-3
        label = "Positive" if r["sentiment"] >= 0.05 else "Negative" if r["sentiment"] <= -0.05 else "Neutral"
        assert r["sentiment_label"] == label


def test_staging_promotion_reports_what_each_table_received(spark, odd):
    expected = collections.Counter(target for target, _ in expected_placement(odd).values())
    got = {r["target"]: r["rows"] for r in posts.staging_promotion(spark, odd).collect()}
    assert got == dict(expected)


def test_dashboard_datasets_match_each_dataset_job(spark, small):
    got = {r["dataset"]: r["rows"] for r in dashboard.dashboard_datasets(spark, small).collect()}
    jobs = {"hashtags": dashboard.hashtag_dataset, "authors": dashboard.author_dataset,
            "top_terms": dashboard.top_terms, "term_map": dashboard.term_map,
            "report": dashboard.sentiment_report}
    assert got == {name: job(spark, small).count() for name, job in jobs.items()}


def test_heavy_hitters_are_the_exact_top_counts(spark, odd):
    tags = [r["tag"] for r in chat.live_tags(stored.live_chat(spark, odd)).collect()]
    ranked = sorted(collections.Counter(tags).items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["tag"], r["occurrences"]) for r in chat.hashtag_heavy_hitters(spark, odd).collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == ranked


def first_page_rows(base: str) -> dict:
    import pyarrow.parquet as pq
    first = {}
    for row in pq.read_table(os.path.join(base, "page_feed.parquet")).to_pylist():
        if row["post_id"] is not None and row["post_id"] not in first:
            first[row["post_id"]] = row
    return first


def test_channel_next_id_follows_the_export_rows(spark, odd):
    from social_signals.plans import channels
    rows = len(pd.read_parquet(os.path.join(odd, "channel_export.parquet"), columns=["line_no"]))
    assert channels.channel_next_id(spark, odd, first_id=7).collect()[0]["next_id"] == 7 + rows
    assert channels.channel_message_load(spark, odd, first_id=7).count() == rows


def test_post_timeline_matches_python(spark, odd):
    import regex
    raw = pd.read_parquet(os.path.join(odd, "scraped_posts.parquet"), columns=["id", "tweet", "username", "created_at"])
    first = raw[raw["id"].notna()].drop_duplicates("id", keep="first")
    counts = collections.Counter()
    for row in first.itertuples(index=False):
        if row.tweet is None or "patch" not in regex.findall(r"[\p{L}\p{N}_]+", row.tweet.lower()):
            continue
        hour = None if pd.isna(row.created_at) else int(row.created_at // 3_600_000 * 3600)
        counts[(row.username, hour)] += 1
    timeline = posts.post_timeline(spark, odd, query="patch", granularity="hour")
    got = {(r["username"], r["hour"]): r["posts"]
           for r in timeline.select("username", F.unix_seconds("bucket").alias("hour"), "posts").collect()}
    assert got == dict(counts)
