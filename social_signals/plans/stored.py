"""The stored tables, built from the landed inputs.

Downstream jobs start from these tables as the loads store them. The
``build_*`` functions are the lazy plans; the public functions return the
table written once per session and input folder (see ``materialized``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.operators import keys, language, normalize, sentiment, validate
from social_signals.functions.text import sentiment_label
from social_signals.schemas import SCORE_COLUMNS
from social_signals.session import checkpoint_root, run_folder
from social_signals.sources.tables import ORDER, read_input


def nulls_last(*cols: str) -> list:
    """Struct fields that sort ascending with nulls after values."""
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def write_snapshot(df: DataFrame, folder: str, partition_by: list[str] | None = None,
                   mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet snapshot and return the snapshot's scan."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return df.sparkSession.read.parquet(folder).select(*df.columns)


def input_version(spark: SparkSession, base: str) -> tuple[int, int]:
    """Changes whenever a file below ``base`` is added, replaced or removed.

    Spark lists the files and sums hashes of their path, size and time; their
    content is not read and the list never reaches the driver process.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count(F.lit(1)).alias("files"), F.sum(state).alias("state")).first()
    return found["files"], int(found["state"] or 0)


_TABLES: dict[tuple[str, str, str], tuple[tuple[int, int], DataFrame]] = {}


def materialized(spark: SparkSession, base: str, name: str,
                 build: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
    """The stored table ``name`` built from the inputs in ``base``, built once.

    Downstream jobs read stored tables, as they would in production: the
    first use writes the table as Parquet below ``spark.checkpoint.dir`` (so
    later scans prune columns and push filters down, and the lineage is cut)
    and later uses in the same session read that snapshot, until the input
    files change.
    """
    memo, version = (spark.sparkContext.applicationId, base, name), input_version(spark, base)
    if memo not in _TABLES or _TABLES[memo][0] != version:
        folder = f"{checkpoint_root(spark)}/social_signals/stored-{uuid.uuid4().hex[:12]}/{name}"
        _TABLES[memo] = version, write_snapshot(build(spark, base), folder)
    return _TABLES[memo][1]


def load_into(stored_rows: DataFrame | None, batch: DataFrame, key: list[str], folder: str,
              partition_by: list[str] | None = None) -> DataFrame:
    """The stored table after a load: its rows, unchanged, and the batch's rows with new keys.

    ``batch`` holds one row per key. A first load has no stored rows to compare with.
    """
    table = batch if stored_rows is None else keys.insert_new(stored_rows, batch, key)[1]
    return write_snapshot(table, folder, partition_by=partition_by)


# ---------------------------------------------------------------- posts

def posts(spark: SparkSession, base: str) -> DataFrame:
    """The ``posts`` table: one row per (search_filter, tweet_id), first wins."""
    return materialized(spark, base, "posts", build_posts)


def build_posts(spark: SparkSession, base: str) -> DataFrame:
    return posts_of(read_input(spark, base, "scraped_posts", ordered=True))


def posts_of(scraped: DataFrame) -> DataFrame:
    """Rows of ``posts`` from scraped ones: once per search filter and post, first wins."""
    cand = normalize.normalize_scraped_posts(scraped)
    valid = cand.where(F.col("search_filter").isNotNull() & F.col("tweet_id").isNotNull())
    return keys.first_per_key(valid, ["search_filter", "tweet_id"]).select(*normalize.POSTS_COLUMNS)


def first_posts(spark: SparkSession, base: str) -> DataFrame:
    """Scraped posts once per non-null ``id``: the first row in table order.

    Stored once per session and input folder, so the search and index jobs
    that all start from it share one keyed aggregate over the scraped posts.
    """
    return materialized(spark, base, "first_posts", build_first_posts)


def build_first_posts(spark: SparkSession, base: str) -> DataFrame:
    raw = read_input(spark, base, "scraped_posts", ordered=True)
    return keys.first_per_key(raw.where(F.col("id").isNotNull()), ["id"]).drop(ORDER)


def distinct_posts(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Scraped posts by distinct non-null ``id``, values from the first row."""
    return first_posts(spark, base).select("id", *[c for c in columns if c != "id"])


# ---------------------------------------------------------------- chat

def live_chat_candidates(spark: SparkSession, base: str) -> DataFrame:
    events = read_input(spark, base, "chat_events", ordered=True)
    channels = keys.small_side(normalize.live_channels(read_input(spark, base, "watch_accounts")))
    live = events.join(channels, events["url"] == channels["streamer"], "left_semi")
    return normalize.normalize_live_chat(live)


def live_chat(spark: SparkSession, base: str) -> DataFrame:
    """The ``live_chat`` table: valid rows, once per (streamer, message_id)."""
    return materialized(spark, base, "live_chat", build_live_chat)


def build_live_chat(spark: SparkSession, base: str) -> DataFrame:
    valid, _ = validate.split_valid(live_chat_candidates(spark, base))
    return keys.first_per_key(valid.drop("reasons"), ["streamer", "message_id"]) \
        .select(*normalize.LIVE_CHAT_COLUMNS)


def videos(spark: SparkSession, base: str) -> DataFrame:
    return normalize.catalog_videos(read_input(spark, base, "video_listings"))


def replay_candidates(spark: SparkSession, base: str, catalog: DataFrame | None = None) -> DataFrame:
    events = read_input(spark, base, "chat_events", ordered=True)
    catalog = videos(spark, base) if catalog is None else catalog
    pending = catalog.where(~F.col("processed")).select("vod_url")
    replay = events.join(pending, events["url"] == pending["vod_url"], "left_semi")
    return normalize.normalize_replay_chat(replay)


def replay_chat(spark: SparkSession, base: str) -> DataFrame:
    """The ``replay_chat`` table: valid rows, once per (vod_url, message_id)."""
    return materialized(spark, base, "replay_chat", build_replay_chat)


def build_replay_chat(spark: SparkSession, base: str) -> DataFrame:
    valid, _ = validate.split_valid(replay_candidates(spark, base))
    return keys.first_per_key(valid.drop("reasons"), ["vod_url", "message_id"]) \
        .select(*normalize.REPLAY_CHAT_COLUMNS)


def chat_author_names(live: DataFrame, replay: DataFrame) -> DataFrame:
    """Distinct non-null author names of both chat tables (case-sensitive)."""
    return (live.select("author_name").unionByName(replay.select("author_name"))
            .where(F.col("author_name").isNotNull()).distinct())


def register_names(registry: DataFrame, names: DataFrame) -> DataFrame:
    """New ``chat_authors`` rows: names not in the registry yet, unprocessed."""
    rows = names.select("author_name", F.lit(False).alias("processed"))
    new_rows, _ = keys.insert_new(registry, rows, ["author_name"])
    return new_rows


def register_authors(registry: DataFrame, live: DataFrame, replay: DataFrame) -> DataFrame:
    """New ``chat_authors`` rows from both chat tables."""
    return register_names(registry, chat_author_names(live, replay))


def chat_authors(spark: SparkSession, base: str) -> DataFrame:
    live, replay = live_chat(spark, base), replay_chat(spark, base)
    empty = spark.createDataFrame([], "author_name string, processed boolean")
    return register_authors(empty, live, replay)


# ---------------------------------------------------------------- API posts

def api_posts(spark: SparkSession, base: str) -> DataFrame:
    """``api_posts`` of every tenant: once per (twitter_handle, tweet)."""
    return materialized(spark, base, "api_posts", build_api_posts)


def build_api_posts(spark: SparkSession, base: str) -> DataFrame:
    return api_posts_of(read_input(spark, base, "api_responses", ordered=True), read_input(spark, base, "watch_accounts"))


def api_posts_of(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of ``api_posts`` from saved responses: once per handle and text of the tracked accounts."""
    items = normalize.explode_api_responses(responses)
    roster = (normalize.roster_handles(accounts, "social")
              .groupBy("handle").agg(F.min("account_group").alias("tenant")))
    roster = keys.small_side(roster)
    tenanted = items.join(roster, F.lower(items["twitter_handle"]) == roster["handle"]).drop("handle")
    order = F.struct(*nulls_last("retrieved_date", "created_at", "tweet_id"), F.col(ORDER), F.col("item_pos"))
    return keys.first_per_key(tenanted.withColumn("_key_order", order).drop(ORDER, "item_pos"),
                              ["twitter_handle", "tweet"], "_key_order") \
        .select(*normalize.API_POSTS_COLUMNS)


# ---------------------------------------------------------------- pages

def first_page_posts(spark: SparkSession, base: str) -> DataFrame:
    """Each page post's first row in table order."""
    return materialized(spark, base, "first_page_posts", build_first_page_posts)


def build_first_page_posts(spark: SparkSession, base: str) -> DataFrame:
    feed = read_input(spark, base, "page_feed", ordered=True)
    return keys.first_per_key(feed, ["post_id"]).drop(ORDER)


def page_posts(spark: SparkSession, base: str, profile: language.Profile, lexicon: DataFrame) -> DataFrame:
    return enriched_page_posts(first_page_posts(spark, base), profile, lexicon)


def enriched_page_posts(first: DataFrame, profile: language.Profile, lexicon: DataFrame) -> DataFrame:
    """Rows of ``page_posts`` from each post's first row: reaction counters, language and scores."""
    counted = normalize.spread_reactions(first)
    scored = sentiment.with_scores(counted, "text", lexicon)
    langs = language.detect(counted.select("text").where(F.col("text").isNotNull()), profile, "text", "text")
    out = scored.join(langs, "text", "left")
    return out.select(*normalize.PAGE_POSTS_COLUMNS)


def page_comments(spark: SparkSession, base: str) -> DataFrame:
    return page_comments_of(first_page_posts(spark, base))


def page_comments_of(first: DataFrame) -> DataFrame:
    """Comments of each post's first row, once per (post_id, comment_id)."""
    comments = normalize.explode_page_comments(first)
    return keys.first_per_key(comments, ["post_id", "comment_id"], "comment_pos").drop("comment_pos")


def enriched_page_comments(comments: DataFrame, profile: language.Profile, lexicon: DataFrame) -> DataFrame:
    """``page_comments`` with the language and sentiment of each comment."""
    scored = sentiment.with_scores(comments.drop("post_url"), "comment_text", lexicon)
    langs = language.detect(comments.select("comment_text").where(F.col("comment_text").isNotNull()), profile, "comment_text", "comment_text")
    return scored.join(langs, "comment_text", "left").select(
        "post_id", "comment_id", "comment_url", "comment_text", "comment_time", "commenter_id", "sentiment", "language")


# ---------------------------------------------------------------- channel exports

LINES_PER_BUCKET = 1_000_000


def numbered_messages(spark: SparkSession, base: str, first_id: int = 1,
                      columns: list[str] | None = None) -> DataFrame:
    """Channel export rows with gap-free ids in file order (file, line, then ties)."""
    order_cols = ["file_name", "line_no", "author_id", "posted", "content"]
    keep = None if columns is None else sorted(set(columns) | set(order_cols))
    export = read_input(spark, base, "channel_export", columns=keep)
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    bucket = [F.col("file_name"), F.floor(F.col("line_no") / LINES_PER_BUCKET)]
    return keys.assign_ids(export, order, bucket, first_id, "id")


def channel_messages(spark: SparkSession, base: str, lexicon: DataFrame, first_id: int = 1) -> DataFrame:
    numbered = numbered_messages(spark, base, first_id)
    scored = sentiment.with_scores(numbered, "content", lexicon)
    return scored.select(
        normalize.decimal_id(F.col("id")).alias("id"), "channel_id", F.col("author_id").alias("authorid"),
        "author", normalize.export_time(F.col("posted")).alias("created_at"), "content",
        F.lit("").alias("language"), "attachments", "reactions",
        sentiment_label(F.col("sentiment")).alias("sentiment_label"), *SCORE_COLUMNS)


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "lexicon")


_PROFILES: dict[tuple[str, str], tuple[tuple[int, int], language.Profile]] = {}


def detector_profile(spark: SparkSession, base: str) -> language.Profile:
    """Language profiles fitted on the labelled chat-like texts.

    The fitted profile is a checkpointed table; it is fitted once per
    session and input folder and reused by every job that detects language,
    until the input files change.
    """
    memo, version = (spark.sparkContext.applicationId, base), input_version(spark, base)
    if memo not in _PROFILES or _PROFILES[memo][0] != version:
        _PROFILES[memo] = version, _fit_detector(spark, base)
    return _PROFILES[memo][1]


def _fit_detector(spark: SparkSession, base: str) -> language.Profile:
    return language.fit_profiles(read_input(spark, base, "labelled_texts"), "text", "language")


def job_folder(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)
