"""Erasing people who asked for it from every stored table that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.operators.keys import small_side
from social_signals.plans import api, channels, chat, enrichment, stored
from social_signals.sources.tables import read_input

# Per platform, the tables that hold an account and the column that names it.
HOLDERS = {
    "live": {"live_chat": "author_id", "replay_chat": "author_id"},
    "social": {"posts": "twitter_handle", "api_posts": "twitter_handle"},
    "pages": {"page_comments": "commenter_id"},
    "channels": {"channel_messages": "authorid"},
}


def stored_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Every table that holds people or depends on one that does, as its load stores it."""
    return {
        "live_chat": stored.live_chat(spark, base), "replay_chat": stored.replay_chat(spark, base),
        "posts": stored.posts(spark, base), "api_posts": api.api_post_load(spark, base),
        "page_comments": enrichment.page_comment_load(spark, base),
        "channel_messages": channels.channel_message_load(spark, base),
        "reactions": channels.reaction_load(spark, base), "chat_authors": chat.chat_author_registry(spark, base),
    }


def _account(c: Column, platform: str) -> Column:
    """An account as text; social handles are compared without case."""
    return F.lower(c) if platform == "social" else c.cast("string")


def erase(tables: dict[str, DataFrame], requests: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The tables without the requested accounts, each written below ``folder``.

    Reactions go with their message, and a registered chat author goes once no
    remaining chat row carries the name. Remaining rows keep all values, and
    rows without an account stay. Erasing again removes nothing.
    """
    kept = {}
    for platform, holders in HOLDERS.items():
        account = F.regexp_replace("account", "^@", "") if platform == "social" else F.col("account")
        wanted = requests.where((F.col("platform") == platform) & F.col("account").isNotNull())
        wanted = small_side(wanted.select(_account(account, platform).alias("_account")).distinct())
        for name, column in holders.items():
            table = tables[name]
            gone = _account(table[column], platform) == F.col("_account")
            kept[name] = stored.write_snapshot(table.join(wanted, gone, "left_anti"), f"{folder}/{name}")
            if name == "channel_messages":
                removed = small_side(table.join(wanted, gone, "left_semi").select(F.col("id").alias("msgid")))
                kept["reactions"] = stored.write_snapshot(tables["reactions"].join(removed, "msgid", "left_anti").select(
                    *tables["reactions"].columns), f"{folder}/reactions")
    names = stored.chat_author_names(kept["live_chat"], kept["replay_chat"])
    kept["chat_authors"] = stored.write_snapshot(
        tables["chat_authors"].join(names, "author_name", "left_semi"), f"{folder}/chat_authors")
    return kept


def author_erasure(spark: SparkSession, base: str) -> DataFrame:
    """Erase everyone who asked for it; report erased and kept rows per table."""
    tables = stored_tables(spark, base)
    kept = erase(tables, read_input(spark, base, "erasure_requests"), stored.job_folder(spark, "erasure"))
    counts = [(name, table.count(), kept[name].count()) for name, table in tables.items()]
    return spark.createDataFrame([(name, before - after, after) for name, before, after in counts],
                                 "table_name string, erased bigint, kept bigint")
