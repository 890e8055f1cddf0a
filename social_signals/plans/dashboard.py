"""Dashboard datasets: terms, tags, authors, the sentiment report, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_signals.functions.text import sentiment_label
from social_signals.operators import keys, search, sentiment
from social_signals.operators import terms as T
from social_signals.operators.normalize import export_time
from social_signals.plans import stored
from social_signals.schemas import SCORE_COLUMNS
from social_signals.sources import files
from social_signals.sources.tables import read_input


def term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every normalised term of stored posts, stop words removed."""
    return T.term_counts(stored.posts(spark, base), "tweet", T.stop_words(stored.lexicon(spark, base)))


def top_terms(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """The 50 most frequent terms of stored posts and their counts."""
    return T.top_terms(term_counts(spark, base), k)


def term_map(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """One row per occurrence of a top term in a stored post."""
    posts = stored.posts(spark, base)
    stop = T.stop_words(stored.lexicon(spark, base))
    top = T.top_terms(T.term_counts(posts, "tweet", stop), k)
    return T.term_map(posts, "tweet", "tweet_id", stop, top)


def hashtag_dataset_of(posts: DataFrame) -> DataFrame:
    return posts.select(F.col("tweet_id").alias("TWEET_ID"), F.col("twitter_name").alias("TWITTER_NAME"),
                        F.explode("hashtags").alias("tags"), F.lit(1).alias("tag_count"))


def author_dataset_of(posts: DataFrame) -> DataFrame:
    """Despite its name, ``users_tagged`` is each post's own handle."""
    return posts.select(F.col("tweet_id").alias("id"), F.col("twitter_name").alias("name"),
                        F.col("twitter_handle").alias("users_tagged"), F.lit(1).alias("tag_count"))


def hashtag_dataset(spark: SparkSession, base: str) -> DataFrame:
    """One row per stored post and tag, with a count of one."""
    return hashtag_dataset_of(stored.posts(spark, base))


def author_dataset(spark: SparkSession, base: str) -> DataFrame:
    """One row per stored post: id, name and handle."""
    return author_dataset_of(stored.posts(spark, base))


def score_unscored(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rows with all four scores unset are scored (any language); others keep theirs."""
    unscored = F.col("sentiment").isNull() & F.col("how_positive").isNull() \
        & F.col("how_neutral").isNull() & F.col("how_negative").isNull()
    todo = posts.where(unscored).drop(*SCORE_COLUMNS)
    scored = sentiment.with_scores(todo, "tweet", lexicon).select(*posts.columns)
    return scored.unionByName(posts.where(~unscored))


REPORT = [("Tweet_ID", "tweet_id"), ("Tweet_Text", "tweet"), ("Retweet_Count", "num_rts"),
          ("Favorite_Count", "num_likes"), ("Tweet_Source", "tweet_place"), ("Tweet_Created", "created_at"),
          ("User_ID", "twitter_name"), ("Tweet_Tags", "hashtags"), ("Tweet_Replies", "num_replies"),
          ("Users_Tagged", "twitter_handle")]


def report_of(scored: DataFrame) -> DataFrame:
    """The 14-column renamed report of scored posts."""
    return scored.select(*[F.col(src).alias(name) for name, src in REPORT],
                         F.lit(None).cast("double").alias("Sentiment_score"),
                         F.col("sentiment").alias("Sentiment_Compound_Score"),
                         sentiment_label(F.col("sentiment")).alias("Sentiment_Label"),
                         F.col("search_filter").alias("Search_Term"))


def sentiment_report(spark: SparkSession, base: str) -> DataFrame:
    """Score unscored posts, label all, write the scored table and the report as CSV."""
    scored = score_unscored(stored.posts(spark, base), stored.lexicon(spark, base))
    folder = stored.job_folder(spark, "sentiment_report")
    table = stored.write_snapshot(scored, f"{folder}/scored_posts")
    files.write_csv(table, f"{folder}/scored_posts_csv")
    report = report_of(table)
    files.write_csv(report, f"{folder}/report_csv")
    return report


def dashboard_datasets(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    """From one scan of stored posts, write the five CSV datasets; report their rows.

    The posts are materialised once; the top terms are written first and the
    term map reads them back, so they are computed once for both outputs.
    """
    folder = stored.job_folder(spark, "dashboard")
    posts = stored.write_snapshot(stored.posts(spark, base), f"{folder}/posts")
    lexicon = stored.lexicon(spark, base)
    stop = T.stop_words(lexicon)
    written = {}
    written["hashtags"] = files.write_csv(hashtag_dataset_of(posts), f"{folder}/hashtags")
    written["authors"] = files.write_csv(author_dataset_of(posts), f"{folder}/authors")
    top = T.top_terms(T.term_counts(posts, "tweet", stop), k)
    written["top_terms"] = files.write_csv(top, f"{folder}/top_terms")
    top_back = files.read_csv(spark, f"{folder}/top_terms", "Tweet_Term string, Term_Frequency long")
    written["term_map"] = files.write_csv(T.term_map(posts, "tweet", "tweet_id", stop, top_back),
                                          f"{folder}/term_map")
    written["report"] = files.write_csv(report_of(score_unscored(posts, lexicon)), f"{folder}/report")
    counts = None
    for name, (path, schema) in written.items():
        part = files.read_csv(spark, path, schema).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("dataset"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def channel_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Raw word counts of channel export contents, case and punctuation kept."""
    return T.word_counts(read_input(spark, base, "channel_export", columns=["content"]), "content")


def _distinct_post_items(spark: SparkSession, base: str) -> DataFrame:
    """Stored posts once per tweet_id (the copy of the smallest search filter)."""
    posts = stored.posts(spark, base).select("tweet_id", "search_filter", "tweet", "created_at")
    return keys.first_per_key(posts, ["tweet_id"], "search_filter")


def hashtag_trends_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily hashtag use across posts, API posts and live chat, case folded."""
    parts = [
        T.daily_tag_items(_distinct_post_items(spark, base), "tweet", "created_at", "posts"),
        T.daily_tag_items(stored.api_posts(spark, base), "tweet", "created_at", "api_posts"),
        T.daily_tag_items(stored.live_chat(spark, base), "message", "formatted_date", "live_chat"),
    ]
    items = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return items.groupBy("day", "tag", "source").agg(F.count(F.lit(1)).alias("items"))


def cross_platform_keyword_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Per day, keyword and source: items mentioning a tracked keyword."""
    export = read_input(spark, base, "channel_export",
                        columns=["file_name", "line_no", "author_id", "content", "posted"]) \
        .withColumn("created_at", export_time(F.col("posted")))
    items = search.union_sources([
        ("posts", _distinct_post_items(spark, base), ["tweet_id"], "tweet", "created_at"),
        ("api_posts", stored.api_posts(spark, base), ["twitter_handle", "tweet"], "tweet", "created_at"),
        ("page_posts", stored.first_page_posts(spark, base), ["post_id"], "text", "time"),
        ("live_chat", stored.live_chat(spark, base), ["streamer", "message_id"], "message", "formatted_date"),
        ("channel_messages", export, ["file_name", "line_no", "author_id", "posted", "content"], "content",
         "created_at"),
    ]).select("source", "item", F.to_date("time").alias("day"), "text").where(F.col("day").isNotNull())
    hits = search.match_keywords(items, ["source", "item", "day"], "text", read_input(spark, base, "watch_keywords"))
    return (hits.select("source", "item", "day", F.col("canonical").alias("keyword")).distinct()
            .groupBy("day", "keyword", "source").agg(F.count(F.lit(1)).alias("mentions")))


def spikes(mentions: DataFrame, factor: float = 2, days: int = 7) -> DataFrame:
    """Days on which a keyword had more than ``factor`` times its daily mean of the ``days`` before.

    ``mentions`` holds one row per day and keyword; a missing day counts as 0.
    The first ``days`` days of all have no full period before them and are left out.
    """
    first = mentions.agg(F.min("day")).first()[0]
    before = Window.partitionBy("keyword").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    total = F.coalesce(F.sum("mentions").over(before), F.lit(0))
    return (mentions.withColumn("_before", total).where(F.col("day") >= F.date_add(F.lit(first).cast("date"), days))
            .where(F.col("mentions") * days > F.col("_before") * factor)
            .select("day", "keyword", "mentions", (F.col("_before") / days).alias("baseline")))


def keyword_spikes(spark: SparkSession, base: str, factor: float = 2) -> DataFrame:
    """Days when a tracked keyword was mentioned far more, over all sources, than in the week before."""
    daily = cross_platform_keyword_mentions(spark, base).groupBy("day", "keyword").agg(F.sum("mentions").alias("mentions"))
    return spikes(stored.write_snapshot(daily, stored.job_folder(spark, "daily_mentions")), factor)


def sentiment_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and search filter: posts, mean compound score and label counts.

    Posts are scored in any language (as the report does). Scores carry four
    decimals, so the mean is computed from exact integer sums and does not
    depend on the order in which partitions are added.
    """
    scored = score_unscored(stored.posts(spark, base), stored.lexicon(spark, base))
    label = sentiment_label(F.col("sentiment"))
    units = F.round(F.col("sentiment") * 10_000).cast("long")
    return (scored.groupBy(F.to_date("created_at").alias("day"), "search_filter")
            .agg(F.count(F.lit(1)).alias("posts"),
                 (F.sum(units) / F.count("sentiment") / 10_000).alias("mean_sentiment"),
                 F.count_if(label == "Positive").alias("positive"),
                 F.count_if(label == "Neutral").alias("neutral"),
                 F.count_if(label == "Negative").alias("negative")))
