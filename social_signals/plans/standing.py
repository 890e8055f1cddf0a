"""Scheduled runs: each takes a few days of landed rows and adds what is new to standing tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.functions.time import from_epoch_millis
from social_signals.operators import keys, language, normalize, sentiment
from social_signals.operators.normalize import is_root
from social_signals.operators.standing import Added, StandingTable
from social_signals.plans import stored
from social_signals.schemas import SCORE_COLUMNS
from social_signals.sources.tables import ORDER, read_input

FIRST_RUN, LAST_RUN = dt.date(2024, 1, 8), dt.date(2024, 4, 1)
EVERY, LOOK_BACK = dt.timedelta(days=7), dt.timedelta(days=10)
STANDING_KEYS = {"posts": ("search_filter", "tweet_id"), "api_posts": ("twitter_handle", "tweet"),
                 "page_posts": ("post_id",), "page_comments": ("post_id", "comment_id")}


def run_days(first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN, every: dt.timedelta = EVERY) -> list[dt.date]:
    return [first + n * every for n in range((last - first) // every + 1)]


def taken_by(run_day: dt.date, rows: DataFrame, time: str, look_back: dt.timedelta = LOOK_BACK) -> DataFrame:
    """The rows of the ``look_back`` before a run's start at midnight UTC; ``time`` is a timestamp or epoch milliseconds.

    The bounds are literals of the column's own type, so Parquet skips other rows.
    """
    until = dt.datetime.combine(run_day, dt.time(), dt.UTC)
    bounds = (until - look_back, until)
    if dict(rows.dtypes)[time] != "timestamp":
        bounds = tuple(b.timestamp() * 1000 for b in bounds)
    return rows.where((F.col(time) >= F.lit(bounds[0])) & (F.col(time) < F.lit(bounds[1])))


def scheduled_load(spark: SparkSession, base: str, run_day: dt.date, folder: str) -> dict[str, Added]:
    """One scheduled run over all four standing tables below ``folder``.

    The run's own rows are stored first, so a repeated or interrupted run finds
    the same rows. The tables don't depend on each other and load side by side.
    """
    tables = {name: StandingTable(spark, f"{folder}/{name}", key) for name, key in STANDING_KEYS.items()}
    staging = stored.job_folder(spark, f"scheduled-{run_day}")

    def load_posts() -> list[Added]:
        rows = stored.posts_of(taken_by(run_day, read_input(spark, base, "scraped_posts", ordered=True), "created_at"))
        return [tables["posts"].add(stored.write_snapshot(rows, f"{staging}/posts"))]

    def load_api_posts() -> list[Added]:
        responses = taken_by(run_day, read_input(spark, base, "api_responses", ordered=True), "retrieved_at")
        rows = stored.api_posts_of(responses, read_input(spark, base, "watch_accounts"))
        return [tables["api_posts"].add(stored.write_snapshot(rows, f"{staging}/api_posts"))]

    def load_pages() -> list[Added]:
        feed = taken_by(run_day, read_input(spark, base, "page_feed", ordered=True), "time")
        first = stored.write_snapshot(keys.first_per_key(feed, ["post_id"]).drop(ORDER), f"{staging}/page_posts")
        comments = stored.write_snapshot(stored.page_comments_of(first), f"{staging}/page_comments")
        return [tables["page_posts"].add(normalize.spread_reactions(first)), tables["page_comments"].add(comments)]

    with ThreadPoolExecutor(3) as pool:
        done = [job.result() for job in [pool.submit(load) for load in (load_posts, load_api_posts, load_pages)]]
    return dict(zip(STANDING_KEYS, [one for part in done for one in part]))


def text_results(spark: SparkSession, base: str, folder: str) -> tuple[StandingTable, Callable[[DataFrame], DataFrame]]:
    """The standing table of language and scores per text and model version, and the job that works them out."""
    profile, lexicon = stored.detector_profile(spark, base), sentiment.scoring_tables(stored.lexicon(spark, base))

    def compute(new: DataFrame) -> DataFrame:
        scored = sentiment.score_texts(new, lexicon, "text")
        found = language.detect(new, profile, "text", "text")
        return new.join(scored.hint("merge"), "text").join(found.hint("merge"), "text").select("text", "version", "language", *SCORE_COLUMNS)

    return StandingTable(spark, f"{folder}/text_results", ("text", "version")), compute


def model_version(run_day: dt.date) -> int:
    return next(version for since, version in VERSIONS if run_day >= since)


def standing_table_loads(spark: SparkSession, base: str, days: list[dt.date] | None = None, folder: str | None = None) -> DataFrame:
    """Run the scheduled scrapes one after another and report what each added to the standing tables.

    One row per run and table: rows added, rows refused because their key was
    stored already, and all rows stored afterwards. Given the ``folder`` of
    earlier runs, the tables there go on. The texts of new page posts and
    comments get their language and scores once, after the loads; see
    ``with_text_results``.
    """
    folder, days = folder or stored.job_folder(spark, "standing"), run_days() if days is None else days
    report = [(day, name, one.added, one.refused, one.total) for day in days for name, one in scheduled_load(spark, base, day, folder).items()]
    memory, compute = text_results(spark, base, folder)
    texts = [spark.read.parquet(f"{folder}/{name}").select(F.col(text).alias("text")) for name, text in (("page_posts", "text"), ("page_comments", "comment_text"))]
    new = texts[0].union(texts[1]).where("text is not null").distinct().withColumn("version", F.lit(model_version(days[-1])))
    memory.add(stored.write_snapshot(new, f"{stored.job_folder(spark, 'page-texts')}/texts"), compute)
    return spark.createDataFrame(report, "run_day date, table_name string, added bigint, refused bigint, total bigint")


def with_text_results(table: DataFrame, text: str, memory: StandingTable, version: int) -> DataFrame:
    """A standing table with the language and the four scores of its ``text``; null for a null text."""
    results = memory.rows().where(F.col("version") == version).drop("version").withColumnRenamed("text", text)
    return table.join(results, text, "left").select(*table.columns, "language", *SCORE_COLUMNS)


VERSIONS = ((dt.date(2024, 3, 4), 2), (dt.date.min, 1))


def remembered_enrichment(spark: SparkSession, base: str, days: list[dt.date] | None = None, folder: str | None = None) -> DataFrame:
    """Language and sentiment of each scheduled run's posts, computed only for texts new to the model version.

    One row per run: its distinct texts, how many an earlier run had done with
    the same version, and how many were computed. Given the ``folder`` of earlier
    runs, their results are remembered.
    """
    memory, compute = text_results(spark, base, folder or stored.job_folder(spark, "remembered"))
    staging, report = stored.job_folder(spark, "run-texts"), []
    for day in run_days() if days is None else days:
        version = model_version(day)
        posts = taken_by(day, read_input(spark, base, "scraped_posts", columns=["tweet", "created_at"]), "created_at")
        texts = posts.where("tweet is not null").select(F.col("tweet").alias("text"), F.lit(version).alias("version")).distinct()
        done = memory.add(stored.write_snapshot(texts, f"{staging}/{day}"), compute)
        report.append((day, version, done.added + done.refused, done.refused, done.added))
    return spark.createDataFrame(report, "run_day date, version int, texts bigint, remembered bigint, computed bigint")


def thread_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Load the history of posts month by month, newest first; replies wait until the post they answer is stored.

    One row per month: its roots and replies, replies placed at once, replies of
    earlier deliveries released now, and all replies still waiting.
    """
    posts = stored.distinct_posts(spark, base, ["conversation_id", "created_at", "username", "tweet"]) \
        .withColumn("month", F.trunc(from_epoch_millis(F.col("created_at")), "month"))
    months = [r["month"] for r in posts.select("month").distinct().orderBy(F.desc("month")).collect()]
    threads = Threads(spark, stored.job_folder(spark, "threads"))
    report = [(month, *threads.deliver(posts.where(F.col("month").eqNullSafe(F.lit(month))).drop("month"))) for month in months]
    return spark.createDataFrame(report, "month date, roots bigint, replies bigint, placed bigint, released bigint, waiting bigint")


class Threads:
    """Standing tables of roots and replies, and the replies that wait for their root.

    Deliveries may come in any order, and one delivered twice adds nothing. A
    delivery reads only the ids of the stored roots, and joins the waiting
    replies only with its own new roots. The replies that still wait are written
    anew each time, as a numbered version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder, self.deliveries = spark, folder, 0
        self.roots, self.replies = (StandingTable(spark, f"{folder}/{name}", ("id",)) for name in ("roots", "replies"))
        self.waiting: DataFrame | None = None

    def deliver(self, posts: DataFrame) -> tuple[int, int, int, int, int]:
        """Add ``posts`` (one row per id); returns roots, replies, placed, released and waiting."""
        self.deliveries += 1
        step = f"{self.folder}/delivery_{self.deliveries}"
        posts = stored.write_snapshot(posts, f"{step}/posts")
        root = is_root(F.col("conversation_id"), F.col("id"))
        roots, replies = posts.where(root), posts.where(~root)
        new_roots = stored.write_snapshot(self.roots.new_rows(roots), f"{step}/roots")
        self.roots.append(new_roots)
        replies = self.replies.new_rows(replies)
        if self.waiting is not None:
            replies = replies.join(keys.small_side(self.waiting.select("id")), "id", "left_anti").select(*posts.columns)
        # Replies are few beside the stored roots, so their root ids are sent to the roots.
        wanted = keys.small_side(replies.select(F.col("conversation_id").alias("id")).where("id is not null").distinct())
        known = self.roots.rows().select("id").join(wanted, "id", "left_semi").select(F.col("id").alias("known"))
        placed = F.col("known").isNotNull()
        split = replies.join(known, F.col("conversation_id") == F.col("known"), "left").select(*posts.columns, placed.alias("placed"), F.lit(False).alias("released"))
        if self.waiting is not None:
            arrived = keys.small_side(new_roots.select(F.col("id").alias("known")))
            released = self.waiting.join(arrived, F.col("conversation_id") == F.col("known"), "left").select(*posts.columns, placed.alias("placed"), F.lit(True).alias("released"))
            split = split.union(released)
        split = stored.write_snapshot(split, f"{step}/split")
        self.replies.append(split.where("placed").select(*posts.columns))
        self.waiting = split.where("not placed").select(*posts.columns)
        counts = split.agg(*[F.count_if(F.expr(e)) for e in ("placed and not released", "placed and released", "not placed")]).first()
        return roots.count(), posts.where(~root).count(), *counts
