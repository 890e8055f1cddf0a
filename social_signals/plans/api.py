"""API post jobs: replayed loads, engagement refresh, hashtag rebuild."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.functions.text import hashtags
from social_signals.plans import stored
from social_signals.sources.tables import read_input

API_KEY = ["twitter_handle", "tweet"]
COUNTERS = {"num_rts": "retweet_count", "num_likes": "like_count",
            "num_replies": "reply_count", "num_quotes": "quote_count"}


def api_post_load(spark: SparkSession, base: str, stored_posts: DataFrame | None = None) -> DataFrame:
    """Replay archived API responses into per-tenant api_posts, once per handle and text.

    Given the posts stored so far, only posts with new keys are added.
    """
    folder = f"{stored.job_folder(spark, 'api_posts')}/api_posts"
    return stored.load_into(stored_posts, stored.api_posts(spark, base), API_KEY, folder, partition_by=["tenant"])


def api_hashtag_bridge(spark: SparkSession, base: str, stored_tags: DataFrame | None = None) -> DataFrame:
    """Every tag of every stored API post, keyed by handle, text and tag.

    Given the tags stored so far, only new ones are added.
    """
    tags = (stored.api_posts(spark, base).select("tenant", "twitter_handle", "tweet", F.explode("hashtags").alias("hashtag"))
            .distinct())
    folder = f"{stored.job_folder(spark, 'api_hashtags')}/api_hashtags"
    return stored.load_into(stored_tags, tags, [*API_KEY, "hashtag"], folder, partition_by=["tenant"])


def latest_snapshots(snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per tweet id, the counters of the latest successful snapshot up to ``as_of``.

    Ties on ``fetched_at`` go to the greatest counter tuple.
    """
    ok = snapshots.where((F.col("fetched_at") <= F.lit(as_of)) & ~(
        F.col("retweet_count").isNull() & F.col("like_count").isNull()
        & F.col("reply_count").isNull() & F.col("quote_count").isNull()))
    counters = F.struct(*[F.col(c) for c in COUNTERS.values()])
    order = F.struct(F.col("fetched_at"), *[F.col(c) for c in COUNTERS.values()])
    return (ok.groupBy("tweet_id").agg(F.max_by(counters, order).alias("latest"))
            .select(F.col("tweet_id").alias("_snap_id"), "latest"))


def refresh_engagement(posts: DataFrame, snapshots: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Overwrite the four counters of recent posts with their latest snapshot."""
    latest = latest_snapshots(snapshots, as_of)
    since = as_of - dt.timedelta(days=days)
    candidate = F.col("tweet_id").isNotNull() & (F.col("created_at") >= F.lit(since))
    joined = posts.join(latest, posts["tweet_id"] == latest["_snap_id"], "left")
    hit = candidate & F.col("_snap_id").isNotNull()
    return joined.select(*[
        F.when(hit, F.col(f"latest.{COUNTERS[c]}")).otherwise(F.col(c)).alias(c) if c in COUNTERS else F.col(c)
        for c in posts.columns])


def engagement_refresh(spark: SparkSession, base: str,
                       as_of: dt.datetime = dt.datetime(2024, 4, 1, tzinfo=dt.UTC)) -> DataFrame:
    """Counters of api_posts created in the last 30 days, from the latest good snapshot."""
    posts = stored.api_posts(spark, base)
    snaps = read_input(spark, base, "engagement_snapshots")
    refreshed = refresh_engagement(posts, snaps, as_of)
    folder = f"{stored.job_folder(spark, 'api_posts')}/api_posts"
    out = stored.write_snapshot(refreshed, folder, partition_by=["tenant"])
    return out.select("twitter_handle", "tweet", "tweet_id", "created_at", *COUNTERS)


def recompute_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every api_posts row's hashtag list from its text, in every tenant."""
    posts = stored.api_posts(spark, base).withColumn("hashtags", hashtags("tweet"))
    folder = f"{stored.job_folder(spark, 'api_posts')}/api_posts"
    out = stored.write_snapshot(posts, folder, partition_by=["tenant"])
    return out.select("tenant", "twitter_handle", "tweet", "hashtags")
