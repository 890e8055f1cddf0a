"""Activity measures over chat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30 * 60


def daily_activity(live: DataFrame) -> DataFrame:
    """Per (streamer, UTC day): messages, distinct authors, flagged messages."""
    return (live.groupBy("streamer", F.to_date("formatted_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("author_id").alias("authors"),
                 F.count_if(F.col("author_is_subscriber")).alias("subscriber_messages"),
                 F.count_if(F.col("author_is_moderator")).alias("moderator_messages")))


def viewer_retention(chat: DataFrame) -> DataFrame:
    """Per channel, week of the first message (cohort) and later week: how many of the cohort wrote, and their share.

    Weeks begin on Monday. Messages are reduced to one row per viewer and week
    before anything else, so busy viewers and channels cost no more than quiet ones.
    """
    week = F.to_date(F.date_trunc("week", "formatted_date"))
    active = chat.where("author_id is not null and formatted_date is not null").select("streamer", "author_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("streamer", "author_id"))
    counts = active.withColumn("cohort", first).groupBy("streamer", "cohort", "week").agg(F.count(F.lit(1)).alias("viewers"))
    size = F.max(F.when(F.col("week") == F.col("cohort"), F.col("viewers"))).over(Window.partitionBy("streamer", "cohort"))
    return counts.select("streamer", "cohort", F.floor(F.date_diff("week", "cohort") / 7).cast("int").alias("weeks_later"), "viewers",
                         (F.col("viewers") / size).alias("share"))


def first_time_chatters(live: DataFrame) -> DataFrame:
    """Per (streamer, day): authors whose earliest message there is that day."""
    first = (live.where(F.col("author_id").isNotNull())
             .groupBy("streamer", "author_id").agg(F.min("formatted_date").alias("first_seen")))
    return (first.groupBy("streamer", F.to_date("first_seen").alias("day"))
            .agg(F.count(F.lit(1)).alias("new_authors")))


def sessions(live: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket: str = "hour") -> DataFrame:
    """Bursts of an author's messages in a channel, split by gaps over ``gap``.

    Two passes keep a very active author from landing whole in one task:
    sessions are first built inside hourly buckets (in parallel), then the
    bucket sessions are merged where the gap between them is at most
    ``gap_seconds``. A gap of exactly ``gap_seconds`` continues a session.
    """
    msgs = live.select("streamer", "author_id", "formatted_date") \
        .where(F.col("formatted_date").isNotNull())
    local = (msgs.groupBy("streamer", "author_id", F.date_trunc(bucket, "formatted_date").alias("b"),
                          F.session_window("formatted_date", f"{gap_seconds} seconds").alias("s"))
             .agg(F.min("formatted_date").alias("start"), F.max("formatted_date").alias("end"),
                  F.count(F.lit(1)).alias("messages")))
    # A bucket session spans [start, end + gap): sessions that touch merge.
    reach = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(1_000_000) + F.lit(gap_seconds)
    span = F.make_interval(secs=reach.cast("decimal(18,6)"))
    merged = (local.groupBy("streamer", "author_id", F.session_window("start", span).alias("s"))
              .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                   F.sum("messages").alias("messages")))
    return merged.select("streamer", "author_id", "session_start", "session_end", "messages")


LATENESS_BUCKETS = [  # (name, exclusive upper bound in microseconds)
    ("under_1m", 60 * 1_000_000),
    ("under_1h", 3600 * 1_000_000),
    ("under_1d", 86400 * 1_000_000),
]


def prefix_max_before(df: DataFrame, group: str, order: str, value: str,
                      chunk_rows: int = 1_000_000) -> DataFrame:
    """``df`` plus ``_prev_max``: the max ``value`` of earlier rows of ``group``.

    ``order`` is the table-order struct (file, row). Rows are cut into chunks
    of ``chunk_rows`` consecutive rows of one file; a running max inside each
    chunk and a running max over the small table of chunk maxima combine into
    the exact prefix max, so a hot group is spread over many tasks.
    """
    chunk = F.struct(F.col(f"{order}.file"), F.floor(F.col(f"{order}.row") / chunk_rows))
    with_chunk = df.withColumn("_chunk", chunk)
    inside = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = with_chunk.withColumn("_local_max", F.max(value).over(inside))
    chunk_max = with_chunk.groupBy(group, "_chunk").agg(F.max(value).alias("_cmax"))
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(group, "_chunk", F.max("_cmax").over(earlier).alias("_carry"))
    out = local.join(carried, [group, "_chunk"], "left")
    return out.select(*df.columns, F.greatest("_local_max", "_carry").alias("_prev_max")).drop("_chunk")


def lateness_profile(events: DataFrame) -> DataFrame:
    """Per (url, bucket): how late rows arrive against the newest earlier row."""
    rows = events.where(F.col("timestamp").isNotNull()).select("url", "timestamp", "_ord")
    with_prev = prefix_max_before(rows, "url", "_ord", "timestamp")
    late = F.col("_prev_max") - F.col("timestamp")
    bucket = F.when(F.col("_prev_max").isNull() | (late <= 0), F.lit("on_time"))
    for name, bound in LATENESS_BUCKETS:
        bucket = bucket.when(late < bound, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_1d"))
    return with_prev.groupBy("url", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))


def delivery_report(events: DataFrame) -> DataFrame:
    """Per url: rows, distinct message ids, ids seen twice or more, extra copies."""
    per_key = (events.where(F.col("message_id").isNotNull())
               .groupBy("url", "message_id").agg(F.count(F.lit(1)).alias("copies")))
    return (per_key.groupBy("url")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("keys"),
                 F.count_if(F.col("copies") > 1).alias("redelivered"))
            .select("url", "rows", "keys", "redelivered", (F.col("rows") - F.col("keys")).alias("dropped")))


def moderation_actions(events: DataFrame) -> DataFrame:
    """Per (url, message_type) other than text: events once per message id."""
    other = events.where(F.col("message_type").isNull() | (F.col("message_type") != "text_message"))
    return (other.groupBy("url", "message_type")
            .agg((F.count_distinct("message_id") + F.count_if(F.col("message_id").isNull()))
                 .alias("events")))


def distinct_authors_approx(live: DataFrame, lg_config_k: int = 14, exact_below: int = 110) -> DataFrame:
    """Per (streamer, day): distinct authors, estimated by an HLL sketch if there are many.

    Partial sketches combine map-side; lgConfigK 14 gives a relative standard
    error near 0.8%, so a 5% error is a six-sigma event. Groups estimated at
    ``exact_below`` or fewer are counted exactly.
    """
    group = ["streamer", "day"]
    authors = live.where(F.col("author_id").isNotNull()).select("streamer", F.to_date("formatted_date").alias("day"), "author_id")
    estimated = authors.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_config_k)).alias("authors"))
    few = estimated.where(F.col("authors") <= exact_below).select(*[F.col(c).alias(f"_{c}") for c in group])
    same = F.col("streamer").eqNullSafe(F.col("_streamer")) & F.col("day").eqNullSafe(F.col("_day"))
    exact = authors.join(few, same, "left_semi").groupBy(*group).agg(F.count_distinct("author_id").alias("authors"))
    return estimated.where(F.col("authors") > exact_below).unionByName(exact)


def audience_overlap(live: DataFrame) -> DataFrame:
    """Per pair of channels with common authors: how many, and their share of both audiences.

    Authors are first counted by the set of channels they write in, so the
    pairs are built from the few different sets, not from the authors.
    """
    channels = F.array_sort(F.collect_set("streamer")).alias("channels")
    sets = (live.where(F.col("author_id").isNotNull() & F.col("streamer").isNotNull()).groupBy("author_id").agg(channels)
            .groupBy("channels").agg(F.count(F.lit(1)).alias("authors")))
    placed = sets.select("authors", "channels", F.posexplode("channels").alias("at", "streamer_a"))
    later = F.slice("channels", F.col("at") + 2, F.size("channels"))
    pairs = (placed.select("authors", "streamer_a", F.explode(later).alias("streamer_b"))
             .groupBy("streamer_a", "streamer_b").agg(F.sum("authors").alias("shared")))
    sizes = placed.groupBy("streamer_a").agg(F.sum("authors").alias("size_a"))
    both = (pairs.join(sizes, "streamer_a")
            .join(sizes.select(F.col("streamer_a").alias("streamer_b"), F.col("size_a").alias("size_b")), "streamer_b"))
    either = F.col("size_a") + F.col("size_b") - F.col("shared")
    return both.select("streamer_a", "streamer_b", "shared", (F.col("shared") / either).alias("similarity"))


def wordy_messages(live: DataFrame, min_pieces: int = 10) -> DataFrame:
    """Messages with at least ``min_pieces`` distinct single-space pieces."""
    pieces = F.size(F.array_distinct(F.split(F.col("message"), " ", -1)))
    return (live.select("streamer", "message_id", pieces.cast("int").alias("pieces"))
            .where(F.col("pieces") >= min_pieces))
