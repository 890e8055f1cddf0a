"""Posts stored for quick answers: by term, by week, and as daily summaries; and fair slices of pending chat."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_signals.functions.text import terms
from social_signals.functions.time import from_epoch_millis
from social_signals.operators import keys
from social_signals.operators.terms import stop_words, term_occurrences
from social_signals.plans import stored

WORKERS = 8
PERIODS = ((dt.date(2024, 1, 1), dt.date(2024, 2, 1)), (dt.date(2024, 1, 17), dt.date(2024, 3, 5)), (dt.date(2024, 3, 25), dt.date(2024, 4, 1)))
# A summary that tracks so many terms is off by less than 0.03% of a period's term occurrences.
TERMS_TRACKED = 10_000


def term_positions(posts: DataFrame, text: str = "tweet") -> DataFrame:
    """``(term, id, positions)``: where each term stands among a post's terms, from 1.

    The rows are in order of term and id. A term in a third of all posts is
    spread over several files by id.
    """
    found = posts.select("id", F.posexplode(terms(text)).alias("before", "term"))
    grouped = found.repartitionByRange("term", "id").groupBy("term", "id").agg(F.sort_array(F.collect_list(F.col("before") + 1)).alias("positions"))
    return grouped.sortWithinPartitions("term", "id")


def post_term_index(spark: SparkSession, base: str) -> DataFrame:
    """Every term of every post with its positions, stored so that a search reads only the part with its terms."""
    return stored.materialized(spark, base, "post_terms", lambda s, b: term_positions(stored.distinct_posts(s, b, ["tweet"])))


def _terms_of(spark: SparkSession, text: str) -> list[str]:
    return spark.range(1).select(terms(F.lit(text)).alias("terms")).first()["terms"]


def posts_with_phrase(index: DataFrame, phrase: str) -> DataFrame:
    """Ids of the posts in which the terms of ``phrase`` stand one after another. Without a term it finds none."""
    wanted = _terms_of(index.sparkSession, phrase)
    hits = index.where(F.col("term").isin(wanted)).groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("at"))

    def start(term: str, place: int) -> Column:
        return F.transform(F.try_element_at("at", F.lit(term)), lambda p: p - place)

    starts = [start(term, place) for place, term in enumerate(wanted)]
    return hits.where(F.size(reduce(F.array_intersect, starts)) > 0).select("id") if starts else hits.select("id").limit(0)


def posts_with_terms(index: DataFrame, query: str) -> DataFrame:
    """Ids of the posts that hold every term of ``query``, in any order."""
    wanted = set(_terms_of(index.sparkSession, query))
    return index.where(F.col("term").isin(list(wanted))).groupBy("id").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") == len(wanted)).select("id")


def add_by_week(posts: DataFrame, folder: str) -> None:
    """Add posts to the folder of the week in which they were written, however late they come.

    ``created_at`` is in epoch milliseconds. Within a week's files posts are in
    order of time, so that a search for some days skips the rest.
    """
    week = F.to_date(F.date_trunc("week", from_epoch_millis(F.col("created_at"))))
    (posts.withColumn("week", week).hint("rebalance", "week").sortWithinPartitions("week", "created_at")
     .write.mode("append").partitionBy("week").parquet(folder))


def top_posts(by_week: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts of each week with the highest response; ties go to the smaller id."""
    response = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0)) for c in ("nlikes", "nretweets", "nreplies")])
    order = Window.partitionBy("week").orderBy(F.desc("response"), "id")
    return (by_week.select("week", "id", "username", response.alias("response")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("week", "rank", "id", "username", "response"))


def weekly_top_posts(spark: SparkSession, base: str) -> DataFrame:
    """The ten posts of each week that drew most response, from posts stored by week."""
    folder = f"{stored.job_folder(spark, 'posts_by_week')}/posts"
    add_by_week(stored.distinct_posts(spark, base, ["username", "created_at", "nlikes", "nretweets", "nreplies"]), folder)
    return top_posts(spark.read.parquet(folder))


def daily_term_summaries(posts: DataFrame, stop: DataFrame) -> DataFrame:
    """One small summary of term frequencies per day: ``(day, summary)``."""
    found = term_occurrences(posts.withColumn("day", F.to_date("created_at")), "tweet", stop, ["day"])
    return found.groupBy("day").agg(F.expr(f"approx_top_k_accumulate(term, {TERMS_TRACKED})").alias("summary"))


def top_terms_between(summaries: DataFrame, since: dt.date, until: dt.date, k: int = 50) -> DataFrame:
    """The most frequent terms from ``since`` up to ``until`` (excluded), from the summaries of these days."""
    days = summaries.where((F.col("day") >= F.lit(since)) & (F.col("day") < F.lit(until)))
    merged = days.agg(F.count(F.lit(1)).alias("days"), F.expr(f"approx_top_k_combine(summary, {TERMS_TRACKED})").alias("summary")).where("days > 0")
    return (merged.select(F.explode(F.expr(f"approx_top_k_estimate(summary, {k})")).alias("top"))
            .select(F.lit(since).alias("since"), F.lit(until).alias("until"), F.col("top.item").alias("term"), F.col("top.count").alias("frequency")))


def period_top_terms(spark: SparkSession, base: str, periods: tuple[tuple[dt.date, dt.date], ...] = PERIODS) -> DataFrame:
    """The 50 most frequent terms of each period, from stored daily summaries instead of the posts."""
    summaries = stored.materialized(spark, base, "daily_terms", lambda s, b: daily_term_summaries(stored.posts(s, b), stop_words(stored.lexicon(s, b))))
    return reduce(DataFrame.unionByName, [top_terms_between(summaries, since, until) for since, until in periods])


def slices(rows: DataFrame, key: list[str], workers: int, folder: str) -> DataFrame:
    """Cut ``rows`` into one stretch of consecutive keys per worker; sizes differ by one row at most.

    The rows are sorted once into a snapshot, so that rows finished meanwhile
    don't shift the borders. With fewer rows than workers each row is a slice.
    """
    ordered = rows.select(*key).repartitionByRange(*key).sortWithinPartitions(*key).withColumn("_place", F.monotonically_increasing_id())
    snapshot = stored.write_snapshot(ordered, folder).withColumn("_part", F.shiftright("_place", 33))
    total = snapshot.count()
    ranked = keys.assign_ids(snapshot, [F.col("_part"), F.col("_place")], [F.col("_part")], 0, "_rank")
    one = F.floor(F.col("_rank") * min(workers, total) / F.lit(max(total, 1))).cast("int") + 1
    ends = ranked.groupBy(one.alias("slice")).agg(F.min(F.struct(*key)).alias("first"), F.max(F.struct(*key)).alias("last"), F.count(F.lit(1)).alias("rows"))
    return ends.select("slice", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in key], "rows")


def worker_slices(spark: SparkSession, base: str, workers: int = WORKERS) -> DataFrame:
    """Fair slices of the live chat that still needs language detection, for outside workers."""
    pending = stored.live_chat(spark, base).where(F.col("language") == "UNKNOWN")
    return slices(pending, ["streamer", "message_id"], workers, f"{stored.job_folder(spark, 'slices')}/pending")
