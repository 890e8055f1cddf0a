"""Flatten landed payloads into the stored tables' shapes.

Each function maps raw rows to candidate rows of one stored table; keyed
de-duplication and validation are separate steps (``keys``, ``validate``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.functions.text import hashtags
from social_signals.functions.time import from_epoch_micros, from_epoch_millis, from_iso, from_iso_seconds
from social_signals.operators.validate import reasons
from social_signals.schemas import SCORE_COLUMNS
from social_signals.sources.tables import ORDER

UNKNOWN = "UNKNOWN"

# Profile hosts of the three platforms a roster URL can point to.
PLATFORM_HOSTS = {
    "social": "social.example.com",
    "live": "live.example.net",
    "pages": "pages.example.org",
}


def null_scores() -> list[Column]:
    return [F.lit(None).cast("double").alias(c) for c in SCORE_COLUMNS]


# ---------------------------------------------------------------- rosters

def account_name(url: Column, host: Column) -> Column:
    """Text after the first '<host>/' (the whole URL if absent), '@' removed."""
    marker = F.concat(host, F.lit("/"))
    pos = F.instr(url, marker)
    tail = F.when(host.isNotNull() & (pos > 0), url.substr(pos + F.length(marker), F.length(url)))
    return F.replace(F.coalesce(tail, url), F.lit("@"), F.lit(""))


def clean_roster(accounts: DataFrame, hosts: dict[str, str] | None = None) -> DataFrame:
    """``(platform, name, account_group)`` per roster row with a profile URL.

    The name is the text after the platform's host; case is kept.
    """
    hosts = hosts or PLATFORM_HOSTS
    host_map = F.create_map(*[x for k, v in hosts.items() for x in (F.lit(k), F.lit(v))])
    host = F.try_element_at(host_map, F.col("platform"))
    return (accounts.where(F.col("profile_url").isNotNull())
            .select("platform", account_name(F.col("profile_url"), host).alias("name"), "account_group"))


def roster_handles(accounts: DataFrame, platform: str = "social") -> DataFrame:
    """``(handle, account_group)`` of one platform's roster, handles lower-cased."""
    return (clean_roster(accounts).where(F.col("platform") == platform)
            .select(F.lower("name").alias("handle"), "account_group"))


def live_channels(accounts: DataFrame) -> DataFrame:
    """Distinct tracked live channel URLs (``streamer``)."""
    return (accounts.where((F.col("platform") == "live") & F.col("profile_url").isNotNull())
            .select(F.trim("profile_url").alias("streamer")).distinct())


# ---------------------------------------------------------------- chat

LIVE_CHAT_COLUMNS = [
    "streamer", "channel_id", "timestamp", "formatted_date", "message_id", "message_type", "message",
    "author_id", "author_name", "author_is_moderator", "author_is_subscriber", "author_is_turbo",
    *SCORE_COLUMNS, "language", "original_message", "translated", "original_language"]

REPLAY_CHAT_COLUMNS = [
    "vod_url", "timestamp", "formatted_date", "message_type", "message", "author_id", "author_name",
    *SCORE_COLUMNS, "message_id", "language", "original_message", "translated", "original_language"]

LIVE_LIMIT_SHORT = 50
MESSAGE_LIMIT = 1000


def normalize_live_chat(events: DataFrame) -> DataFrame:
    """Chat events with a message as ``live_chat`` rows plus ``reasons``.

    ``reasons`` lists the broken NOT NULL and byte-length rules.
    """
    rows = events.where(F.col("message").isNotNull()).select(
        F.col("url").alias("streamer"), "channel_id", "timestamp",
        from_epoch_micros(F.col("timestamp")).alias("formatted_date"),
        "message_id", "message_type", "message",
        F.col("author.id").alias("author_id"), F.col("author.name").alias("author_name"),
        F.col("author.is_moderator").alias("author_is_moderator"),
        F.col("author.is_subscriber").alias("author_is_subscriber"),
        F.col("author.is_turbo").alias("author_is_turbo"),
        *null_scores(),
        F.lit(UNKNOWN).alias("language"), F.col("message").alias("original_message"),
        F.lit(False).alias("translated"), F.lit(UNKNOWN).alias("original_language"),
        *([F.col(ORDER)] if ORDER in events.columns else []))
    not_null = {c: F.col(c) for c in [
        "streamer", "channel_id", "timestamp", "message_id", "message_type", "message", "author_id",
        "author_name", "author_is_moderator", "author_is_subscriber", "author_is_turbo"]}
    limits = {c: (F.col(c), LIVE_LIMIT_SHORT) for c in [
        "streamer", "channel_id", "message_id", "message_type", "author_id", "author_name"]}
    limits["message"] = (F.col("message"), MESSAGE_LIMIT)
    flags = ("timestamp", "author_is_moderator", "author_is_subscriber", "author_is_turbo")
    return rows.withColumn("reasons", reasons(not_null, limits, flags))


def normalize_replay_chat(events: DataFrame) -> DataFrame:
    """Chat events of recorded videos as ``replay_chat`` rows plus ``reasons``."""
    rows = events.where(F.col("message").isNotNull()).select(
        F.col("url").alias("vod_url"), "timestamp",
        from_epoch_micros(F.col("timestamp")).alias("formatted_date"),
        "message_type", "message",
        F.col("author.id").alias("author_id"), F.col("author.name").alias("author_name"),
        *null_scores(), "message_id",
        F.lit(UNKNOWN).alias("language"), F.col("message").alias("original_message"),
        F.lit(False).alias("translated"), F.lit(UNKNOWN).alias("original_language"),
        *([F.col(ORDER)] if ORDER in events.columns else []))
    not_null = {c: F.col(c) for c in ["vod_url", "timestamp", "message", "author_id"]}
    limits = {"vod_url": (F.col("vod_url"), 128), "message_id": (F.col("message_id"), 128),
              "author_id": (F.col("author_id"), 100), "author_name": (F.col("author_name"), 50),
              "message_type": (F.col("message_type"), 50), "message": (F.col("message"), MESSAGE_LIMIT)}
    return rows.withColumn("reasons", reasons(not_null, limits, ("timestamp",)))


def catalog_videos(listings: DataFrame) -> DataFrame:
    """``(streamer_name, vod_url, processed)``: one row per listed video URL.

    The streamer is the one of the earliest listing (then smallest name).
    """
    urls = (listings.select("streamer", "listed_at", F.explode("data").alias("v"))
            .select("streamer", "listed_at", F.col("v.url").alias("vod_url"))
            .where(F.col("vod_url").isNotNull()))
    return (urls.groupBy("vod_url")
            .agg(F.min_by("streamer", F.struct("listed_at", "streamer")).alias("streamer_name"))
            .select("streamer_name", "vod_url", F.lit(False).alias("processed")))


# ---------------------------------------------------------------- posts

POSTS_COLUMNS = [
    "search_filter", "tweet_id", "twitter_handle", "twitter_name", "tweet_place", "tweet",
    *SCORE_COLUMNS, "hashtags", "created_at", "device", "language", "num_rts", "num_likes",
    "num_replies", "geo", "near", "rt_date", "original_message", "translated", "original_language"]


def geo_text(geo: Column) -> Column:
    """The coordinates when ``geo`` is a JSON object carrying them, else the text."""
    coords = F.get_json_object(geo, "$.coordinates")
    return F.coalesce(coords, F.nullif(geo, F.lit("")))


def normalize_scraped_posts(raw: DataFrame) -> DataFrame:
    """Scraper rows as ``posts`` candidates; the post's link is its ``tweet_id``."""
    rt = F.try_to_timestamp(F.nullif(F.col("retweet_date"), F.lit("")), F.lit("yyyy-MM-dd HH:mm:ss"))
    return raw.select(
        F.col("search").alias("search_filter"), F.col("link").alias("tweet_id"),
        F.col("username").alias("twitter_handle"), F.col("name").alias("twitter_name"),
        F.col("place").alias("tweet_place"), "tweet", *null_scores(),
        hashtags("tweet").alias("hashtags"),
        from_epoch_millis(F.col("created_at")).alias("created_at"),
        F.col("source").alias("device"), "language",
        F.col("nretweets").alias("num_rts"), F.col("nlikes").alias("num_likes"),
        F.col("nreplies").alias("num_replies"),
        geo_text(F.col("geo")).alias("geo"), "near", rt.alias("rt_date"),
        F.col("tweet").alias("original_message"), F.lit(False).alias("translated"),
        F.col("language").alias("original_language"),
        *([F.col(ORDER)] if ORDER in raw.columns else []))


def is_root(conversation_id: Column, post_id: Column) -> Column:
    """A root post is its own conversation; a null conversation is a reply."""
    return F.coalesce(conversation_id == post_id, F.lit(False))


API_POSTS_COLUMNS = [
    "tenant", "twitter_handle", "tweet", "tweet_id", "created_at", "retrieved_date", "hashtags",
    "contains_url", "references_other_tweets", "possibly_sensitive", "device", "language",
    "num_rts", "num_likes", "num_replies", "num_quotes"]


def file_handle(file_name: Column) -> Column:
    """``<handle>_<yyyyMMdd>.json`` -> handle (text before the last '_')."""
    return F.regexp_extract(file_name, r"^(.*)_[^_]*$", 1)


def file_day(file_name: Column) -> Column:
    return F.try_to_date(F.regexp_extract(file_name, r"_(\d{8})\.json$", 1), F.lit("yyyyMMdd"))


def _nonempty(c: Column) -> Column:
    return F.coalesce(F.size(c) > 0, F.lit(False))


def explode_api_responses(responses: DataFrame) -> DataFrame:
    """One candidate per data item of responses that carry results."""
    keep = (F.col("meta").isNotNull() & F.col("data").isNotNull()
            & F.coalesce(F.col("meta.result_count") != 0, F.lit(True)))
    items = responses.where(keep).select(
        file_handle(F.col("file_name")).alias("twitter_handle"), "retrieved_at",
        *([F.col(ORDER)] if ORDER in responses.columns else []),
        F.posexplode("data").alias("item_pos", "d"))
    return items.select(
        "twitter_handle", F.col("d.text").alias("tweet"), F.col("d.id").alias("tweet_id"),
        from_iso_seconds(F.col("d.created_at")).alias("created_at"),
        F.col("retrieved_at").alias("retrieved_date"),
        hashtags(F.col("d.text")).alias("hashtags"),
        _nonempty(F.col("d.entities.urls")).alias("contains_url"),
        _nonempty(F.col("d.referenced_tweets")).alias("references_other_tweets"),
        F.col("d.possibly_sensitive").alias("possibly_sensitive"),
        F.col("d.source").alias("device"), F.col("d.lang").alias("language"),
        F.col("d.public_metrics.retweet_count").alias("num_rts"),
        F.col("d.public_metrics.like_count").alias("num_likes"),
        F.col("d.public_metrics.reply_count").alias("num_replies"),
        F.col("d.public_metrics.quote_count").alias("num_quotes"),
        *([F.col(ORDER)] if ORDER in responses.columns else []), "item_pos")


# ---------------------------------------------------------------- pages

REACTION_KEYS = ("haha", "like", "love", "sorry", "wow")

PAGE_POSTS_COLUMNS = [
    "post_id", "post_url", "text", "time", "comments", "likes", "shares",
    *[f"num_{k}" for k in REACTION_KEYS], "link", *SCORE_COLUMNS, "language"]


def spread_reactions(feed: DataFrame) -> DataFrame:
    """Page posts with the reaction map spread into five counters (0 if absent)."""
    counters = [F.coalesce(F.try_element_at("reactions", F.lit(k)), F.lit(0)).cast("long").alias(f"num_{k}")
                for k in REACTION_KEYS]
    return feed.select("post_id", "post_url", "text", "time", "comments", "likes", "shares",
                       *counters, "link")


def explode_page_comments(feed: DataFrame) -> DataFrame:
    """One row per nested comment with its parent ``post_id`` and position."""
    return (feed.select("post_id", "post_url", F.posexplode("comments_full").alias("comment_pos", "c"))
            .select("post_id", "post_url", "comment_pos", "c.comment_id", "c.comment_url", "c.comment_text",
                    "c.comment_time", "c.commenter_id"))


def page_of(post_url: Column, host: str = PLATFORM_HOSTS["pages"]) -> Column:
    """The path segment after '<host>/' in a page post URL."""
    return F.regexp_extract(post_url, host.replace(".", r"\.") + r"/([^/?#]+)", 1)


# ---------------------------------------------------------------- channel exports

CHANNEL_MESSAGES_COLUMNS = [
    "id", "channel_id", "authorid", "author", "created_at", "content", "language", "attachments",
    "reactions", "sentiment_label", *SCORE_COLUMNS]


def export_time(posted: Column) -> Column:
    """Exported ISO time with a UTC offset (7 fraction digits) as a UTC instant."""
    return from_iso(posted)


def decimal_id(c: Column) -> Column:
    return c.cast(T.DecimalType(30, 0))
