"""Recorded chat and video listings as two streams, of which either may be ahead.

Chat of a video that isn't listed yet waits in a standing table, however long.
Once a listing names the video, its chat moves to the stored messages. Both
streams write by key, so a batch that is repeated after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.operators import keys, normalize
from social_signals.operators.standing import StandingTable
from social_signals.streaming.chat import REPLAY_KEY, await_drained, event_stream

LISTING_KEY = ("vod_url", "streamer", "listed_at")


def tables(spark: SparkSession, folder: str) -> tuple[StandingTable, StandingTable, StandingTable]:
    """The stored messages, the waiting ones, and every listing of a video."""
    return (StandingTable(spark, f"{folder}/messages", tuple(REPLAY_KEY)), StandingTable(spark, f"{folder}/waiting", tuple(REPLAY_KEY)),
            StandingTable(spark, f"{folder}/listings", LISTING_KEY))


def take_chat(folder: str) -> Callable[[DataFrame, int], None]:
    """Store a batch of chat whose video is listed; let the rest wait."""
    def take(batch: DataFrame, batch_id: int) -> None:
        messages, waiting, listings = tables(batch.sparkSession, folder)
        rows = normalize.normalize_replay_chat(batch).where(F.size("reasons") == 0).select(*normalize.REPLAY_CHAT_COLUMNS).dropDuplicates(REPLAY_KEY).persist()
        if listings.exists():
            listed = keys.small_side(listings.rows().select("vod_url").distinct())
            messages.append(messages.new_rows(rows.join(listed, "vod_url", "left_semi").select(*rows.columns)))
            waiting.append(waiting.new_rows(rows.join(listed, "vod_url", "left_anti").select(*rows.columns)))
        else:
            waiting.append(waiting.new_rows(rows))
        rows.unpersist()

    return take


def take_listings(folder: str) -> Callable[[DataFrame, int], None]:
    """Move the waiting chat of newly listed videos to the stored messages, then keep the listings.

    In this order a batch that is cut off finds its videos still new when it is repeated.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        messages, waiting, listings = tables(batch.sparkSession, folder)
        named = batch.select("streamer", "listed_at", F.explode("data.url").alias("vod_url")).where("vod_url is not null").distinct().persist()
        new = named.select("vod_url").distinct()
        if listings.exists():
            new = new.join(listings.rows().select("vod_url").distinct(), "vod_url", "left_anti")
        if waiting.exists():
            released = waiting.rows()
            messages.append(messages.new_rows(released.join(keys.small_side(new), "vod_url", "left_semi").select(*released.columns)))
        listings.append(listings.new_rows(named))
        named.unpersist()

    return take


def drain(stream: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything that has landed to ``take``, from where the last drain stopped."""
    await_drained(stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def drain_both(spark: SparkSession, base: str, folder: str) -> None:
    """Take the chat and the listings that have landed below ``base`` since the last call."""
    drain(event_stream(spark, base), take_chat(folder), f"{folder}/_checkpoints/chat")
    drain(event_stream(spark, base, "video_listings"), take_listings(folder), f"{folder}/_checkpoints/listings")


def stored_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored message with its video's streamer and first listing, and whether it came before that."""
    messages, _, listings = tables(spark, folder)
    videos = listings.rows().groupBy("vod_url").agg(F.min_by("streamer", F.struct("listed_at", "streamer")).alias("streamer_name"),
                                                    F.min("listed_at").alias("first_listed_at"))
    found = messages.rows().select("vod_url", "message_id", "formatted_date").join(keys.small_side(videos), "vod_url")
    return found.select("vod_url", "message_id", "streamer_name", "first_listed_at", (F.col("formatted_date") < F.col("first_listed_at")).alias("early"))
