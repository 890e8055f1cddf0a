"""Approximate distinct authors stay within their stated error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from social_signals.operators import chat_stats


def test_distinct_authors_within_five_percent_and_exact_when_small(spark):
    days = spark.range(0, 40).select(F.col("id").alias("d"))
    rows = (spark.range(0, 200_000)
            .select((F.col("id") % 40).alias("d"), F.col("id"))
            .select(F.lit("s").alias("streamer"),
                    (F.lit(dt.datetime(2024, 1, 1)) + F.make_interval(days=F.col("d").cast("int"))).alias("formatted_date"),
                    (F.col("id") % ((F.col("d") + 1) * 60)).cast("string").alias("author_id")))
    got = chat_stats.distinct_authors_approx(rows)
    exact = rows.groupBy("streamer", F.to_date("formatted_date").alias("day")) \
        .agg(F.count_distinct("author_id").alias("exact"))
    joined = got.join(exact, ["streamer", "day"]).collect()
    assert len(joined) == days.count()
    for r in joined:
        if r["exact"] <= 100:
            assert r["authors"] == r["exact"]
        assert abs(r["authors"] - r["exact"]) <= 0.05 * r["exact"]
