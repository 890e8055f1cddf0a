"""Chat ingest as Structured Streaming queries.

Landed chat events are read as a file stream with a declared schema. Valid
rows go to the keyed chat table through a streaming de-duplication on the
table key (its state store holds every key seen, so a copy redelivered
weeks later is still dropped); rejected rows go, with their reasons, to a
quarantine table. Both sinks are file sinks whose commit log, together with
the checkpoint, makes a restarted query resume with no loss and no
duplicates. Redelivered events are exact copies, so which copy is kept does
not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from social_signals import schemas
from social_signals.operators import keys, normalize
from social_signals.sources.tables import table_path

LIVE_KEY = ["streamer", "message_id"]
REPLAY_KEY = ["vod_url", "message_id"]


def event_stream(spark: SparkSession, base: str, name: str = "chat_events",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Input ``name`` as a file stream with its declared schema.

    The table is a folder of files, or a single file that is then picked out
    of ``base`` by name.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def await_drained(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def append_files(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .queryName(name).trigger(availableNow=True).start())


def ingest_live_chat(spark: SparkSession, base: str, accounts: DataFrame, folder: str,
                     group: str | None = None) -> tuple[str, str]:
    """Drain landed chat of tracked channels into ``live_chat`` and its quarantine.

    Returns the table and quarantine folders. Running it again with the same
    ``folder`` resumes from the checkpoints.
    """
    if group is not None:
        accounts = accounts.where(F.col("account_group") == group)
    channels = keys.small_side(normalize.live_channels(accounts))
    events = event_stream(spark, base)
    live = events.join(channels, events["url"] == channels["streamer"], "left_semi")
    rows = normalize.normalize_live_chat(live)
    valid = rows.where(F.size("reasons") == 0).select(*normalize.LIVE_CHAT_COLUMNS) \
        .dropDuplicates(LIVE_KEY)
    rejected = rows.where(F.size("reasons") > 0).select(
        "streamer", "message_id", "reasons", F.octet_length("message").cast("long").alias("message_bytes"))
    table, quarantine = f"{folder}/live_chat", f"{folder}/live_chat_rejects"
    for q in (append_files(valid, table, f"{folder}/_checkpoints/live_chat", "live_chat_ingest"),
              append_files(rejected, quarantine, f"{folder}/_checkpoints/live_chat_rejects", "live_chat_rejects")):
        await_drained(q)
    return table, quarantine


def ingest_replays(spark: SparkSession, base: str, videos: DataFrame, folder: str) -> str:
    """Drain the recorded chat of the unprocessed ``videos`` into ``replay_chat``."""
    pending = keys.small_side(videos.where(~F.col("processed")).select("vod_url"))
    events = event_stream(spark, base)
    replay = events.join(pending, events["url"] == pending["vod_url"], "left_semi")
    rows = normalize.normalize_replay_chat(replay)
    valid = rows.where(F.size("reasons") == 0).select(*normalize.REPLAY_CHAT_COLUMNS) \
        .dropDuplicates(REPLAY_KEY)
    rejected = rows.where(F.size("reasons") > 0).select("vod_url", "message_id", "reasons")
    table = f"{folder}/replay_chat"
    for q in (append_files(valid, table, f"{folder}/_checkpoints/replay_chat", "replay_chat_ingest"),
              append_files(rejected, f"{folder}/replay_chat_rejects", f"{folder}/_checkpoints/replay_rejects",
                        "replay_chat_rejects")):
        await_drained(q)
    return table


def mark_processed(target: DataFrame, done: DataFrame, key: str, flag: str = "processed") -> DataFrame:
    """``target`` with ``flag`` set on the rows whose ``key`` is in ``done``."""
    finished = done.select(F.col(key).alias("_done")).distinct()
    joined = target.join(finished, target[key] == finished["_done"], "left")
    return joined.select(*[F.when(F.col("_done").isNotNull(), F.lit(True)).otherwise(F.col(c)).alias(c)
                           if c == flag else F.col(c) for c in target.columns])


def write_recent_distinct(live: DataFrame, out: str, checkpoint: str, delay: str = "7 days") -> StreamingQuery:
    """Stream ``live`` into ``out`` without copies of messages stored in the last ``delay``.

    What counts is when a message arrived, not when it was sent: a new message
    is kept however late it comes, and a copy passes again only if it arrives
    more than ``delay`` after the original was stored. Each trigger writes its
    own folder ``<out>/batch=<id>`` and compares with earlier batches only, so
    a repeated trigger overwrites what it wrote before.
    """
    stored = T.StructType([*live.schema.fields, T.StructField("arrived", T.TimestampType()), T.StructField("batch", T.LongType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(LIVE_KEY)
        if batch_id:
            recent = (batch.sparkSession.read.schema(stored).parquet(out)
                      .where((F.col("batch") < batch_id) & (F.col("arrived") >= F.current_timestamp() - F.expr(f"INTERVAL {delay}"))))
            new = new.join(recent.select(*LIVE_KEY), LIVE_KEY, "left_anti")
        new.select(*live.columns, F.current_timestamp().alias("arrived")).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return live.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def volume_windows(live: DataFrame, width: str = "1 minute") -> DataFrame:
    """Messages and distinct authors per channel and tumbling event-time window."""
    return (live.groupBy("streamer", F.window("formatted_date", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.size(F.collect_set("author_id")).cast("long")
                 .alias("authors"))
            .select("streamer", F.col("w.start").alias("window_start"), "messages", "authors"))


WINDOW_VERSIONS = "streamer string, window_start timestamp, messages bigint, authors bigint, batch long"


def write_window_versions(live: DataFrame, out: str, checkpoint: str, width: str = "1 minute") -> StreamingQuery:
    """Stream ``volume_windows`` of ``live`` into ``out`` as window versions.

    Each trigger writes only the windows it changed, with their full counts,
    into ``<out>/batch=<id>``; a replayed batch overwrites its own folder.
    With no watermark no window is ever closed, so late rows still count.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (volume_windows(live, width).writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def newest_windows(spark: SparkSession, out: str) -> DataFrame:
    """The newest version of every window written by ``write_window_versions``."""
    versions = spark.read.schema(WINDOW_VERSIONS).parquet(out)
    newest = F.max_by(F.struct("messages", "authors"), "batch")
    return (versions.groupBy("streamer", "window_start").agg(newest.alias("v"))
            .select("streamer", "window_start", "v.messages", "v.authors"))
