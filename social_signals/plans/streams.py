"""Streaming jobs, each drained to completion and restarted once from its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.operators import keys, normalize
from social_signals.operators.normalize import LIVE_CHAT_COLUMNS, REPLAY_CHAT_COLUMNS
from social_signals.plans import stored
from social_signals.sources.tables import read_input
from social_signals.streaming import chat, listings


def chat_live_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream live chat of tracked channels into the keyed live_chat table.

    The stream is drained, then restarted from its checkpoint to show that a
    restart neither loses nor repeats a message.
    """
    folder = stored.job_folder(spark, "chat_live_ingest")
    accounts = read_input(spark, base, "watch_accounts")
    table, _ = chat.ingest_live_chat(spark, base, accounts, folder)
    chat.ingest_live_chat(spark, base, accounts, folder)
    return spark.read.parquet(table).select(*LIVE_CHAT_COLUMNS)


def chat_replay_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Drain the recorded chat of unprocessed catalogued videos, then mark them processed."""
    folder = stored.job_folder(spark, "chat_replay_ingest")
    videos = stored.write_snapshot(stored.videos(spark, base), f"{folder}/videos/v1")
    table = chat.ingest_replays(spark, base, videos, folder)
    drained = videos.where(~F.col("processed")).select("vod_url")
    stored.write_snapshot(chat.mark_processed(videos, drained, "vod_url"), f"{folder}/videos/v2")
    return spark.read.parquet(table).select(*REPLAY_CHAT_COLUMNS)


def chat_volume_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per live channel and one-minute window: messages and distinct authors, streamed.

    The live_chat table written by the ingest stream is read as a stream;
    the window counts live in the checkpointed state (there is no lateness
    limit, so no window is ever closed). Each trigger writes only the
    windows it changed, with their full counts, into a folder named by its
    batch id (a replayed batch overwrites its own folder); the result is the
    newest version of every window, so a restart never counts a message
    twice and no trigger rewrites windows it did not touch.
    """
    folder = stored.job_folder(spark, "chat_volume_windows")
    accounts = read_input(spark, base, "watch_accounts")
    table, _ = chat.ingest_live_chat(spark, base, accounts, f"{folder}/ingest")
    out = f"{folder}/windows"
    schema = spark.read.parquet(table).schema
    for _ in range(2):
        stream = spark.readStream.schema(schema).parquet(table)
        chat.await_drained(chat.write_window_versions(stream, out, f"{folder}/_checkpoints/windows"))
    return chat.newest_windows(spark, out)


def chat_dedupe_bounded(spark: SparkSession, base: str, delay: str = "7 days") -> DataFrame:
    """Live chat without copies of messages that arrived in the last ``delay``."""
    folder = stored.job_folder(spark, "chat_dedupe_bounded")
    accounts = read_input(spark, base, "watch_accounts")
    channels = keys.small_side(normalize.live_channels(accounts))
    events = chat.event_stream(spark, base)
    live = events.join(channels, events["url"] == channels["streamer"], "left_semi")
    rows = normalize.normalize_live_chat(live).where(F.size("reasons") == 0).select(*LIVE_CHAT_COLUMNS)
    chat.await_drained(chat.write_recent_distinct(rows, f"{folder}/live_chat", f"{folder}/_checkpoints/live_chat", delay))
    return spark.read.parquet(f"{folder}/live_chat").select(*LIVE_CHAT_COLUMNS)


def chat_before_listing(spark: SparkSession, base: str) -> DataFrame:
    """Store the recorded chat of listed videos while both still arrive; chat waits for its video's listing."""
    folder = stored.job_folder(spark, "chat_before_listing")
    listings.drain_both(spark, base, folder)
    return listings.stored_messages(spark, folder)
