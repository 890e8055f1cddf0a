"""Page feed jobs: commenters and daily reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_signals.operators.normalize import page_of
from social_signals.plans import stored


def top_commenters(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` most active commenters of each page (ties by commenter id).

    The rank filter becomes a per-group limit that Spark also applies before
    the shuffle, so a page with millions of commenters ships only its top k
    from each task.
    """
    comments = stored.page_comments(spark, base).where(F.col("commenter_id").isNotNull())
    counts = (comments.groupBy(page_of(F.col("post_url")).alias("page"), "commenter_id")
              .agg(F.count(F.lit(1)).alias("comments")))
    rank = F.row_number().over(Window.partitionBy("page").orderBy(F.desc("comments"), F.asc("commenter_id")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("page", F.col("rank").cast("int").alias("rank"), "commenter_id", "comments"))


def page_reaction_daily(spark: SparkSession, base: str) -> DataFrame:
    """Reactions per UTC day and reaction kind across scraped page posts."""
    posts = stored.first_page_posts(spark, base).where(F.col("time").isNotNull())
    entries = (posts.select(F.to_date("time").alias("day"), F.explode("reactions").alias("reaction", "value"))
               .where(F.col("value").isNotNull()))
    return entries.groupBy("day", "reaction").agg(F.count(F.lit(1)).alias("posts"), F.sum("value").alias("total"))
