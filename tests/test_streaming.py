"""Streamed chat equals the batch tables, and restarts change nothing."""

from __future__ import annotations

import tempfile

from social_signals.operators.normalize import LIVE_CHAT_COLUMNS, normalize_live_chat
from social_signals.plans import stored
from social_signals.sources.tables import read_input
from social_signals.streaming import chat


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_live_ingest_equals_batch_and_survives_restart(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    accounts = read_input(spark, small, "watch_accounts")
    table, quarantine = chat.ingest_live_chat(spark, small, accounts, folder)
    first = spark.read.parquet(table).select(*LIVE_CHAT_COLUMNS)
    batch = stored.live_chat(spark, small)
    assert rows(first) == rows(batch)
    n_rejects = spark.read.parquet(quarantine).count()
    chat.ingest_live_chat(spark, small, accounts, folder)
    assert spark.read.parquet(table).count() == first.count()
    assert spark.read.parquet(quarantine).count() == n_rejects


def test_volume_windows_stream_equals_batch(spark, small):
    live = stored.live_chat(spark, small)
    batch = chat.volume_windows(live)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    live.write.parquet(f"{folder}/live")
    stream = spark.readStream.schema(live.schema).parquet(f"{folder}/live")
    q = (chat.volume_windows(stream).writeStream.format("memory").queryName("windows_test")
         .outputMode("complete").option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start())
    chat.await_drained(q)
    assert rows(spark.table("windows_test")) == rows(batch)


def test_mark_processed(spark):
    videos = spark.createDataFrame([("s", "u1", False), ("s", "u2", False)], "streamer_name string, vod_url string, processed boolean")
    done = spark.createDataFrame([("u1",)], "vod_url string")
    got = {r["vod_url"]: r["processed"] for r in chat.mark_processed(videos, done, "vod_url").collect()}
    assert got == {"u1": True, "u2": False}


def _events(spark, rows):
    from social_signals import schemas
    return spark.createDataFrame(rows, schemas.CHAT_EVENTS)


def test_redelivery_after_restart_is_stored_once(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    author = ("1", "ann", False, False, False)
    day = 1_704_067_200_000_000  # 2024-01-01 in epoch microseconds
    month = 31 * 86_400_000_000
    accounts = spark.createDataFrame([("live", "https://live.example.net/x", "g")], "platform string, profile_url string, account_group string")
    first = [("https://live.example.net/x", "c", day, "m1", "text_message", "hello", author),
             ("https://live.example.net/x", "c", day + 1, "m2", "text_message", "again", author)]
    _events(spark, first).write.parquet(f"{base}/chat_events.parquet")
    table, _ = chat.ingest_live_chat(spark, base, accounts, folder)
    assert spark.read.parquet(table).count() == 2
    later = [first[0], ("https://live.example.net/x", "c", day - month, "m3", "text_message", "late", author)]
    _events(spark, later).write.mode("append").parquet(f"{base}/chat_events.parquet")
    chat.ingest_live_chat(spark, base, accounts, folder)
    got = sorted(r["message_id"] for r in spark.read.parquet(table).collect())
    assert got == ["m1", "m2", "m3"]


def test_bounded_dedupe_keeps_late_messages_and_drops_recent_copies(spark):
    author = ("1", "ann", False, False, False)
    day = 86_400_000_000
    event = lambda name, at: ("https://live.example.net/x", "c", at, name, "text_message", "hello", author)
    now = 1_710_000_000_000_000
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def deliver(number, rows):
        live = normalize_live_chat(_events(spark, rows)).drop("reasons")
        live.coalesce(1).write.parquet(f"{folder}/in/delivery={number}")
        stream = spark.readStream.schema(live.schema).option("recursiveFileLookup", "true").parquet(f"{folder}/in")
        chat.await_drained(chat.write_recent_distinct(stream, f"{folder}/out", f"{folder}/ck"))
        return sorted(r.message_id for r in spark.read.parquet(f"{folder}/out").collect())

    assert deliver(1, [event("m1", now)] * 3) == ["m1"]
    assert deliver(2, [event("m2", now - 35 * day), event("m1", now)]) == ["m1", "m2"]


def test_window_versions_across_batches_and_a_restart_equal_batch(spark, small):
    from pyspark.sql import functions as F
    live = stored.live_chat(spark, small)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Rows of every minute are spread over three files, so later batches
    # update windows that earlier batches already wrote.
    part = F.pmod(F.xxhash64("message_id"), F.lit(3))
    out, checkpoint = f"{folder}/windows", f"{folder}/ck"

    def add_file(i):
        live.where(part == i).coalesce(1).write.parquet(f"{folder}/live/part{i}")

    def run():
        stream = spark.readStream.schema(live.schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(f"{folder}/live")
        chat.await_drained(chat.write_window_versions(stream, out, checkpoint))

    add_file(0)
    add_file(1)
    run()
    add_file(2)
    run()
    assert rows(chat.newest_windows(spark, out)) == rows(chat.volume_windows(live))
    assert spark.read.parquet(out).select("batch").distinct().count() >= 3
