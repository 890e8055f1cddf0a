"""Chat jobs: ingest reports, activity, sessions and delivery quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_signals.functions import legacy
from social_signals.functions.text import HASHTAG_PATTERN, folded_tag
from social_signals.operators import chat_stats, keys, validate
from social_signals.plans import stored
from social_signals.sources.tables import read_input


def chat_live_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Live chat rows that break a NOT NULL or byte-length rule, with reasons."""
    _, rejected = validate.split_valid(stored.live_chat_candidates(spark, base))
    return rejected.select("streamer", "message_id", "reasons",
                           F.octet_length("message").cast("long").alias("message_bytes"))


def streamer_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per live channel and UTC day: messages, authors, subscriber and moderator messages."""
    return chat_stats.daily_activity(stored.live_chat(spark, base))


def first_time_chatters(spark: SparkSession, base: str) -> DataFrame:
    """Authors seen for the first time in a live channel, per UTC day."""
    return chat_stats.first_time_chatters(stored.live_chat(spark, base))


def viewer_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of the viewers who first chatted in a channel in one week came back in each later week."""
    return chat_stats.viewer_retention(stored.live_chat(spark, base))


def chat_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and author: bursts of messages split by gaps over 30 minutes."""
    return chat_stats.sessions(stored.live_chat(spark, base))


def chat_distinct_authors_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct chat authors per channel and UTC day (HLL sketch)."""
    return chat_stats.distinct_authors_approx(stored.live_chat(spark, base))


def channel_audience_overlap(spark: SparkSession, base: str) -> DataFrame:
    """The common chatters of every pair of live channels."""
    return chat_stats.audience_overlap(stored.live_chat(spark, base))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source url: rows, distinct messages, redelivered messages, dropped copies."""
    events = read_input(spark, base, "chat_events", columns=["url", "message_id"])
    return chat_stats.delivery_report(events)


def moderation_actions(spark: SparkSession, base: str) -> DataFrame:
    """Non-text chat events per channel and type, once per message id."""
    events = read_input(spark, base, "chat_events", columns=["url", "message_type", "message_id"])
    return chat_stats.moderation_actions(events)


def chat_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """How late chat events arrive against the newest earlier event of their url."""
    events = read_input(spark, base, "chat_events", ordered=True, columns=["url", "timestamp"])
    return chat_stats.lateness_profile(events)


def wordy_messages(spark: SparkSession, base: str) -> DataFrame:
    """Live chat messages with at least ten distinct single-space pieces."""
    return chat_stats.wordy_messages(stored.live_chat(spark, base))


def video_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The videos work table: one unprocessed row per listed recorded video.

    Loading into a videos table inserts only unseen URLs; the result is the
    table after loading the listings into an empty one, then again.
    """
    catalog = stored.videos(spark, base)
    folder = stored.job_folder(spark, "videos")
    empty = spark.createDataFrame([], catalog.schema)
    _, first = keys.insert_new(empty, catalog, ["vod_url"])
    table = stored.write_snapshot(first, f"{folder}/v1")
    _, second = keys.insert_new(table, catalog, ["vod_url"])
    return stored.write_snapshot(second, f"{folder}/v2")


def video_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Recorded videos still waiting to have their chat drained."""
    return (stored.videos(spark, base).where(~F.col("processed"))
            .select("vod_url", "streamer_name"))


def chat_author_registry(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct chat author name from live and recorded chat, unprocessed.

    Registering twice adds nothing: the second pass is anti-joined against
    the registry written by the first.
    """
    folder = stored.job_folder(spark, "chat_authors")
    names = stored.write_snapshot(
        stored.chat_author_names(stored.live_chat(spark, base), stored.replay_chat(spark, base)),
        f"{folder}/names")
    empty = spark.createDataFrame([], "author_name string, processed boolean")
    first = stored.write_snapshot(stored.register_names(empty, names), f"{folder}/v1")
    again = stored.register_names(first, names)
    return stored.write_snapshot(first.unionByName(again), f"{folder}/v2")


def live_tags(live: DataFrame) -> DataFrame:
    """Every tag occurrence of live chat, lower-cased, trailing punctuation removed."""
    occurrences = F.regexp_extract_all(F.col("message"), F.lit(HASHTAG_PATTERN), 1)
    return (live.select(F.explode(occurrences).alias("raw"))
            .select(folded_tag(F.col("raw")).alias("tag"))
            .where(F.col("tag") != ""))


def hashtag_heavy_hitters(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The most used live chat hashtags and their occurrence counts.

    Counts are combined map-side before the shuffle, so they are exact (an
    error of zero is within any bound) and a hot tag costs one partial count
    per task; the top ``k`` is taken with a bounded top-k.
    """
    counts = live_tags(stored.live_chat(spark, base)).groupBy("tag") \
        .agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.desc("occurrences"), F.asc("tag")).limit(k)


def pending_batch(spark: SparkSession, base: str, offset: int = 0, limit: int = 50000,
                  after: tuple[str, str] | None = None) -> DataFrame:
    """The next slice of language-pending live chat, by (streamer, message_id).

    ``offset`` rows are skipped, then ``limit`` rows are taken, numbered from
    ``offset + 1``. ``after`` pages by key instead: given the last
    ``(streamer, message_id)`` of the previous slice, the slice starts after
    it (a filter the scan can use), so a deep page costs a top-``limit`` and
    not a top-``offset + limit``; ``offset`` then only numbers the rows.
    """
    pending = stored.live_chat(spark, base).where(F.col("language") == "UNKNOWN") \
        .select("streamer", "message_id", "message")
    ordered_keys = ("streamer", "message_id")
    if after is None:
        page = pending.orderBy(*ordered_keys).offset(offset).limit(limit)
    else:
        streamer, message_id = after
        later = (F.col("streamer") > F.lit(streamer)) \
            | ((F.col("streamer") == F.lit(streamer)) & (F.col("message_id") > F.lit(message_id)))
        page = pending.where(later).orderBy(*ordered_keys).limit(limit)
    position = F.row_number().over(Window.orderBy(*ordered_keys)) + F.lit(offset)
    return page.select(position.cast("long").alias("position"), "streamer", "message_id", "message")


def legacy_chat_export(spark: SparkSession, base: str) -> DataFrame:
    """Live chat in the legacy text form (-1 sentinels, 0/1 flags), checked by a round trip."""
    return legacy.chat_round_trip(stored.live_chat(spark, base))

