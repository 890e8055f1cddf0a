"""Channel export jobs: message loads, reactions, words and daily activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.operators import keys, reactions
from social_signals.operators.normalize import export_time
from social_signals.plans import stored
from social_signals.sources.tables import read_input

MSGIDS_PER_BUCKET = 1_000_000


def channel_messages(spark: SparkSession, base: str, first_id: int = 1) -> DataFrame:
    return stored.channel_messages(spark, base, stored.lexicon(spark, base), first_id)


def channel_message_load(spark: SparkSession, base: str, first_id: int = 1) -> DataFrame:
    """Load channel exports as messages with gap-free ids from ``first_id`` in file order.

    Writes ``channel_messages`` and a one-row ``next_id`` table beside it.
    """
    folder = stored.job_folder(spark, "channel_messages")
    table = stored.write_snapshot(channel_messages(spark, base, first_id), f"{folder}/channel_messages")
    stored.write_snapshot(keys.next_id(table, first_id), f"{folder}/next_id")
    return table


def channel_next_id(spark: SparkSession, base: str, first_id: int = 1) -> DataFrame:
    """The next free message id after loading the exports from ``first_id``."""
    return keys.next_id(read_input(spark, base, "channel_export", columns=["line_no"]), first_id)


def _parsed(spark: SparkSession, base: str, first_id: int = 1) -> DataFrame:
    """Reaction pieces of the numbered messages, parsed, with their channel."""
    messages = stored.numbered_messages(spark, base, first_id, ["channel_id", "reactions"]) \
        .select(F.col("id").cast("decimal(30,0)").alias("id"), "channel_id", "reactions")
    return reactions.parse_pieces(reactions.reaction_pieces(messages, keep=("channel_id",)))


def _numbered_reactions(good: DataFrame, lexicon: DataFrame) -> DataFrame:
    named = reactions.name_emoji(good.select("msgid", "position", "emoji", "counter"), lexicon)
    order = [F.col("msgid"), F.col("position")]
    bucket = [F.floor(F.col("msgid") / MSGIDS_PER_BUCKET)]
    numbered = keys.assign_ids(named, order, bucket, 1, "id")
    return numbered.select(F.col("id").cast("long").alias("id"), "msgid", "emoji", "emoji_translated", "counter")


def _rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("well_formed")).select("msgid", "position", "piece")


def reaction_rows(spark: SparkSession, base: str, first_id: int = 1) -> DataFrame:
    good = _parsed(spark, base, first_id).where(F.col("well_formed"))
    return _numbered_reactions(good, stored.lexicon(spark, base))


def reaction_load(spark: SparkSession, base: str) -> DataFrame:
    """Split packed reactions into one row per emoji and count; write rejects apart.

    The exports are numbered and their reactions parsed once, into a
    snapshot; the rejects and the numbered reaction rows are both cut from it.
    """
    folder = stored.job_folder(spark, "reactions")
    parsed = stored.write_snapshot(_parsed(spark, base), f"{folder}/pieces")
    stored.write_snapshot(_rejects(parsed), f"{folder}/reaction_rejects")
    rows = _numbered_reactions(parsed.where(F.col("well_formed")), stored.lexicon(spark, base))
    return stored.write_snapshot(rows, f"{folder}/reactions")


def reaction_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Reaction pieces that do not parse, with their message and position."""
    return _rejects(_parsed(spark, base))


def emoji_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and named emoji: messages carrying it and total count.

    Each piece carries its message's channel from the parse, so no join
    back to the messages and no reaction ids are needed.
    """
    good = _parsed(spark, base).where(F.col("well_formed"))
    named = reactions.name_emoji(good.select("msgid", "channel_id", "emoji", "counter"), stored.lexicon(spark, base))
    return (named.groupBy("channel_id", "emoji_translated")
            .agg(F.count_distinct("msgid").alias("messages"), F.sum("counter").alias("total")))


def channel_daily_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per channel and UTC day: messages, distinct authors, with content, with attachments."""
    export = read_input(spark, base, "channel_export",
                        columns=["channel_id", "posted", "author_id", "content", "attachments"])
    return (export.groupBy("channel_id", F.to_date(export_time(F.col("posted"))).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("author_id").alias("authors"),
                 F.count("content").alias("with_content"), F.count("attachments").alias("with_attachments")))
