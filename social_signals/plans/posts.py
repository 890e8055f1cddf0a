"""Post jobs: loads, audits, threads, searches and watchlists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.functions import legacy
from social_signals.functions.text import hashtags, sentiment_label
from social_signals.functions.time import from_epoch_millis
from social_signals.operators import keys, search, sentiment
from social_signals.operators.normalize import POSTS_COLUMNS, clean_roster, is_root, normalize_scraped_posts
from social_signals.plans import stored
from social_signals.schemas import SCRAPED_POSTS
from social_signals.sources.tables import ORDER, read_input

POST_KEY = ["search_filter", "tweet_id"]


def scraped_post_load(spark: SparkSession, base: str, stored_posts: DataFrame | None = None) -> DataFrame:
    """Normalise scraped posts into ``posts``, once per search filter and post.

    Given the posts stored so far, only posts with new keys are added.
    """
    return stored.load_into(stored_posts, stored.posts(spark, base), POST_KEY, f"{stored.job_folder(spark, 'posts')}/posts")


def archive_lines(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(candidates, rejected)`` of archived post lines; lines of white space are in neither.

    A candidate is one complete JSON object with a link and a text. Its search
    is the archived account, taken from the file's name.
    """
    fields = T.StructType([*SCRAPED_POSTS.fields, T.StructField("_broken", T.StringType())])
    line = F.trim(F.regexp_replace("line", r"^\s+|\s+$", ""))
    parsed = archives.where(F.length(line) > 0).withColumn(
        "post", F.from_json(line, fields, {"columnNameOfCorruptRecord": "_broken", "allowSingleQuotes": "false"}))
    good = (line.startswith("{") & line.endswith("}") & F.col("post._broken").isNull()
            & F.col("post.link").isNotNull() & F.col("post.tweet").isNotNull())
    parsed = parsed.withColumn("_good", F.coalesce(good, F.lit(False)))
    account = F.regexp_extract("file_name", r"([^/]*?)(?:\.json)?$", 1)
    posts = parsed.where("_good").select(
        *[account.alias(c) if c == "search" else F.col(f"post.{c}").alias(c) for c in SCRAPED_POSTS.names],
        F.struct("file_name", "line_no").alias(ORDER))
    return posts, parsed.where("not _good").select("file_name", "line_no", "line")


def archive_post_replay(spark: SparkSession, base: str, stored_posts: DataFrame | None = None) -> DataFrame:
    """Load posts from saved JSON archives of single accounts into ``posts``.

    Broken lines are set aside with their file name and line number.
    """
    candidates, rejected = archive_lines(read_input(spark, base, "post_archives"))
    folder = stored.job_folder(spark, "archive_posts")
    stored.write_snapshot(rejected, f"{folder}/rejected_lines")
    first = keys.first_per_key(normalize_scraped_posts(candidates), POST_KEY).select(*POSTS_COLUMNS)
    return stored.load_into(stored_posts, first, POST_KEY, f"{folder}/posts")


def legacy_post_import(spark: SparkSession, base: str) -> DataFrame:
    """The old, mostly textual posts table as typed columns; unreadable values are named."""
    return legacy.typed_posts(read_input(spark, base, "legacy_posts"))


def discussions(posts: DataFrame, folder: str) -> DataFrame:
    """Every post that leads to a root: id, username, created_at, up (the root), steps to it.

    Each turn lets all open posts jump to where their parent has got to, so a
    chain of n replies takes about log2(n) turns. Posts that reach a missing
    post drop out, and a turn that brings nobody to a root is the last one:
    only circles and broken chains are left then.
    """
    root = is_root(F.col("conversation_id"), F.col("id"))
    columns = ["id", "username", "created_at"]
    placed = posts.where(root).select(*columns, F.col("id").alias("up"), F.lit(0).alias("steps"))
    waiting = posts.where(~root & F.col("conversation_id").isNotNull()) \
        .select(*columns, F.col("conversation_id").alias("up"), F.lit(1).alias("steps"))
    turn = 0
    while True:
        turn += 1
        parents = placed.withColumn("rooted", F.lit(True)).union(waiting.withColumn("rooted", F.lit(False))) \
            .select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), "rooted")
        moved = waiting.join(parents, "up").select(*columns, F.col("next").alias("up"),
                                                   (F.col("steps") + F.col("more")).alias("steps"), "rooted")
        moved = stored.write_snapshot(moved, f"{folder}/turn_{turn}")
        arrived = moved.where("rooted").drop("rooted")
        if arrived.isEmpty():
            return placed
        placed, waiting = placed.union(arrived), moved.where("not rooted").drop("rooted")


def thread_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per root post: the replies that lead to it, also through other replies."""
    posts = stored.distinct_posts(spark, base, ["conversation_id", "username", "created_at"])
    reply = F.col("steps") > 0
    return (discussions(posts, stored.job_folder(spark, "discussions")).groupBy(F.col("up").alias("root_id"))
            .agg(F.max(F.when(~reply, F.col("username"))).alias("username"), F.count_if(reply).alias("replies"),
                 F.count_distinct("username").alias("participants"), F.max("steps").alias("depth"),
                 from_epoch_millis(F.max(F.when(reply, F.col("created_at")))).alias("last_reply_at")))


def load_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per search filter: rows a posts load inserted, refused as copies or as invalid.

    Every stored key holds exactly one inserted row, so ``inserted`` is the
    number of distinct valid keys of the filter; no join back is needed.
    """
    cand = read_input(spark, base, "scraped_posts", columns=["search", "link"])
    invalid = F.col("search").isNull() | F.col("link").isNull()
    audit = cand.groupBy(F.col("search").alias("search_filter")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(invalid).alias("invalid"),
        F.count_distinct(F.when(~invalid, F.col("link"))).alias("inserted"))
    return audit.select("search_filter", "inserted",
                        (F.col("total") - F.col("inserted") - F.col("invalid")).alias("duplicates"),
                        "invalid")


def thread_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total, root and reply counts per search filter over all scraped rows."""
    raw = read_input(spark, base, "scraped_posts", columns=["search", "id", "conversation_id"])
    root = is_root(F.col("conversation_id"), F.col("id"))
    return (raw.groupBy(F.col("search").alias("search_filter"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(root).alias("roots"))
            .select("search_filter", "total", "roots", (F.col("total") - F.col("roots")).alias("replies")))


def _post_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every non-null scraped post id, once (read from the stored first posts)."""
    return stored.first_posts(spark, base).select("id")


def orphan_replies(spark: SparkSession, base: str) -> DataFrame:
    """Replies whose root exists (or whose parent is null) and the orphans."""
    posts = stored.distinct_posts(spark, base, ["id", "conversation_id"])
    children = posts.where(~is_root(F.col("conversation_id"), F.col("id")))
    parents = _post_ids(spark, base).select(F.col("id").alias("parent_id"))
    joined = children.join(parents, children["conversation_id"] == parents["parent_id"], "left")
    kept = F.col("conversation_id").isNull() | F.col("parent_id").isNotNull()
    return joined.select("id", "conversation_id", kept.alias("kept"))


def hashtag_bridge(posts: DataFrame) -> DataFrame:
    """``(hashtag, id, count)`` per distinct tag of each post's text."""
    return (posts.select("id", F.explode(hashtags("tweet")).alias("hashtag"))
            .select("hashtag", "id", F.lit(1).cast("long").alias("count")))


def enforce_parents(child: DataFrame, parent_ids: DataFrame, on: str,
                    parent_key: str = "id") -> tuple[DataFrame, DataFrame]:
    """``(kept, orphans)``: child rows whose ``on`` is a parent key, or null."""
    parents = parent_ids.select(F.col(parent_key).alias("_parent")).distinct()
    cond = child[on] == parents["_parent"]
    has_parent = child.join(parents, cond, "left_semi")
    kept = has_parent.unionByName(child.where(F.col(on).isNull()))
    orphans = child.where(F.col(on).isNotNull()).join(parents, cond, "left_anti")
    return kept, orphans


def post_hashtag_bridge(spark: SparkSession, base: str) -> DataFrame:
    """The post_hashtags bridge, refusing rows whose post is missing."""
    posts = stored.distinct_posts(spark, base, ["id", "tweet"])
    kept, _ = enforce_parents(hashtag_bridge(posts), _post_ids(spark, base), "id")
    return kept


def cascade_delete(spark: SparkSession, base: str, since: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.UTC),
                   until: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=dt.UTC)) -> DataFrame:
    """Delete roots created in ``[since, until)`` with their tags, replies and replies' tags.

    Writes the surviving posts and bridge as new snapshots and returns one
    row per surviving (id, hashtag), hashtag null for a post without tags.
    """
    posts = stored.distinct_posts(spark, base, ["id", "conversation_id", "created_at", "tweet"])
    created = from_epoch_millis(F.col("created_at"))
    deleted = (posts.where(is_root(F.col("conversation_id"), F.col("id"))
                           & search.in_range(created, since, until))
               .select(F.col("id").alias("_gone")))
    survivors = (posts.join(deleted, posts["id"] == deleted["_gone"], "left_anti")
                 .join(deleted, posts["conversation_id"] == deleted["_gone"], "left_anti"))
    folder = stored.job_folder(spark, "cascade_delete")
    kept_posts = stored.write_snapshot(survivors.select("id", "conversation_id", "tweet"), f"{folder}/posts")
    bridge = stored.write_snapshot(hashtag_bridge(kept_posts), f"{folder}/post_hashtags")
    return (kept_posts.select("id").join(bridge.select("id", "hashtag"), "id", "left")
            .select("id", "hashtag"))


def account_posts(spark: SparkSession, base: str, handle: str = "acme_news",
                  language: str | None = "en") -> DataFrame:
    """Posts written by one account (case-insensitive), optionally in one language."""
    raw = read_input(spark, base, "scraped_posts", ordered=True,
                     columns=["id", "username", "created_at", "language"])
    cond = F.lower(F.col("username")) == handle.lower()
    if language is not None:
        cond = cond & (F.col("language") == language)
    first = keys.first_per_key(raw.where(cond), ["id"])
    return first.select("id", "username", from_epoch_millis(F.col("created_at")).alias("created_at"))


def replies_to_account(spark: SparkSession, base: str, handle: str = "city_desk") -> DataFrame:
    """Replies addressed to one account; root posts are discarded."""
    raw = read_input(spark, base, "scraped_posts", ordered=True, columns=["id", "conversation_id", "reply_to"])
    to_handle = F.exists("reply_to", lambda r: F.lower(r["screen_name"]) == handle.lower())
    rows = raw.where(F.coalesce(to_handle, F.lit(False)) & ~is_root(F.col("conversation_id"), F.col("id")))
    return keys.first_per_key(rows.drop("reply_to"), ["id"]).select("id", "conversation_id")


def posts_in_period(spark: SparkSession, base: str,
                    since: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=dt.UTC), until: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.UTC),
                    as_of: dt.datetime = dt.datetime(2024, 3, 31, 12, tzinfo=dt.UTC), last_days: int = 7) -> DataFrame:
    """Posts in a half-open date range, and in a look-back of N days to midnight."""
    raw = read_input(spark, base, "scraped_posts", columns=["id", "created_at"]).where(F.col("id").isNotNull())
    ts = from_epoch_millis(F.col("created_at"))
    flags = raw.groupBy("id").agg(F.bool_or(search.in_range(ts, since, until)).alias("in_range"),
                                  F.bool_or(search.in_lookback(ts, as_of, last_days)).alias("in_lookback"))
    return flags.where(F.col("in_range") | F.col("in_lookback"))


def post_timeline(spark: SparkSession, base: str, query: str = "patch", granularity: str = "hour") -> DataFrame:
    """Post counts per account and time bucket for posts holding every query term."""
    if granularity not in ("minute", "hour", "day"):
        raise ValueError("granularity must be minute, hour or day")
    posts = stored.distinct_posts(spark, base, ["id", "tweet", "username", "created_at"])
    hits = posts.where(search.all_terms_in(F.col("tweet"), query))
    bucket = F.date_trunc(granularity, from_epoch_millis(F.col("created_at")))
    return hits.groupBy("username", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("posts"))


def phrase_search(spark: SparkSession, base: str, phrase: str = "game night") -> DataFrame:
    """Posts holding a phrase as consecutive whole terms, case-insensitive."""
    raw = read_input(spark, base, "scraped_posts", ordered=True, columns=["id", "tweet"])
    rows = raw.where(F.col("id").isNotNull() & search.phrase_in(F.col("tweet"), phrase))
    return keys.first_per_key(rows, ["id"]).select("id", "tweet")


def watchlist_match(spark: SparkSession, base: str) -> DataFrame:
    """Every post against every tracked keyword and account, one row per match."""
    posts = stored.distinct_posts(spark, base, ["id", "tweet", "username"])
    kw = search.match_keywords(posts, ["id"], "tweet", read_input(spark, base, "watch_keywords"))
    acc = search.match_accounts(posts, ["id"], "username", read_input(spark, base, "watch_accounts"))
    return (kw.select("id", F.col("keyword_filter").alias("search_filter"), F.lit("keyword").alias("kind"))
            .unionByName(acc.select("id", "search_filter", F.lit("account").alias("kind")))
            .distinct())


def key_words(items: DataFrame, key: str, text_col: str, watch_keywords: DataFrame) -> DataFrame:
    """``(key, key_words)``: sorted canonical names of the keywords each item holds."""
    hits = search.match_keywords(items, [key], text_col, watch_keywords)
    names = hits.groupBy(key).agg(F.array_sort(F.collect_set("canonical")).alias("key_words"))
    return (items.select(key).join(names, key, "left")
            .select(key, F.coalesce(F.col("key_words"), F.array().cast("array<string>")).alias("key_words")))


def keyword_index(spark: SparkSession, base: str) -> DataFrame:
    """For each post, the canonical names of the tracked keywords its text holds."""
    posts = stored.distinct_posts(spark, base, ["id", "tweet"])
    return key_words(posts, "id", "tweet", read_input(spark, base, "watch_keywords"))


WIDE_COLUMNS = ["id", "conversation_id", "created_at", "search_filter", "target", "hashtags_modif",
                "key_words", "sentiment", "how_positive", "how_neutral", "how_negative", "sentiment_label"]


def stage_keyword_hits(spark: SparkSession, base: str) -> DataFrame:
    """Keyword search hits, once per post, enriched and placed.

    ``target`` is 'roots' for a root, 'replies' for a reply whose root is a
    staged root, and 'orphans' for the other replies. The first row per id
    and the placed posts are written once each, so the scan, the keyed
    aggregate and the root join run once although scoring, the keyword index
    and the placement all read them.
    """
    folder = stored.job_folder(spark, "keyword_hits")
    raw = read_input(spark, base, "scraped_posts", ordered=True,
                     columns=["id", "conversation_id", "created_at", "search", "tweet"])
    hits = raw.where(~F.coalesce(F.col("search").startswith("from:"), F.lit(False)) & F.col("id").isNotNull())
    posts = stored.write_snapshot(keys.first_per_key(hits, ["id"]).drop(ORDER), f"{folder}/hits")
    root = is_root(F.col("conversation_id"), F.col("id"))
    roots = posts.where(root).select(F.col("id").alias("_root"))
    placed = posts.join(roots, posts["conversation_id"] == roots["_root"], "left")
    target = F.when(root, F.lit("roots")).when(F.col("_root").isNotNull(), F.lit("replies")) \
        .otherwise(F.lit("orphans"))
    staged = stored.write_snapshot(
        placed.select("id", "conversation_id", from_epoch_millis(F.col("created_at")).alias("created_at"),
                      F.col("search").alias("search_filter"), target.alias("target"), "tweet",
                      hashtags("tweet").alias("hashtags_modif")),
        f"{folder}/placed")
    index = key_words(staged, "id", "tweet", read_input(spark, base, "watch_keywords"))
    scored = sentiment.with_scores(staged, "tweet", read_input(spark, base, "lexicon")).join(index, "id", "left")
    return scored.withColumn("sentiment_label", sentiment_label(F.col("sentiment")))


def promote(staged: DataFrame, folder: str) -> DataFrame:
    """Write staged posts, then move them to the roots, replies and orphans tables.

    The staging table is read once: one write partitioned by ``target``
    creates the three final tables as the folders ``target=roots``,
    ``target=replies`` and ``target=orphans`` below ``<folder>/final``.
    """
    stage = stored.write_snapshot(staged, f"{folder}/staging")
    stage.write.mode("overwrite").partitionBy("target").parquet(f"{folder}/final")
    return staged.sparkSession.read.schema(staged.schema).parquet(f"{folder}/final").select(*staged.columns)


def keyword_post_load(spark: SparkSession, base: str) -> DataFrame:
    """Collect, enrich, split and index keyword hits into the wide post tables."""
    staged = stage_keyword_hits(spark, base)
    promoted = promote(staged, stored.job_folder(spark, "keyword_posts"))
    return promoted.select(*WIDE_COLUMNS)


def staging_promotion(spark: SparkSession, base: str) -> DataFrame:
    """Promote staged wide posts and report the rows each final table received."""
    promoted = promote(stage_keyword_hits(spark, base), stored.job_folder(spark, "promotion"))
    return promoted.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))


def tracked_values(spark: SparkSession, base: str, group: str = "games") -> DataFrame:
    """Distinct tracked keywords, pages and accounts of one interest group."""
    kw = read_input(spark, base, "watch_keywords").where(F.col("keyword_group") == group)
    acc = read_input(spark, base, "watch_accounts").where(F.col("account_group") == group)
    parts = [
        kw.select(F.lit("keyword").alias("kind"), F.col("keyword").alias("value")),
        kw.where(F.col("facebook_keyword").isNotNull())
          .select(F.lit("page").alias("kind"), F.col("facebook_keyword").alias("value")),
        acc.where(F.col("profile_url").isNotNull())
           .select(F.lit("account").alias("kind"), F.col("profile_url").alias("value")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()


def roster_clean(spark: SparkSession, base: str) -> DataFrame:
    """A roster of profile URLs as bare account names."""
    return clean_roster(read_input(spark, base, "watch_accounts"))
