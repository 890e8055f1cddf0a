"""Chat and listings that arrive in any order, in parts and with restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from social_signals.plans import streams
from social_signals.streaming import listings


def test_order_of_arrival_does_not_matter(spark, small, tmp_path):
    want = {(r.vod_url, r.message_id) for r in streams.chat_replay_ingest(spark, small).collect()}
    tables = {name: spark.read.parquet(f"{small}/{name}.parquet") for name in ("chat_events", "video_listings")}
    part = lambda name, n: tables[name].where(F.pmod(F.xxhash64("url" if name == "chat_events" else "listed_at"), F.lit(2)) == n)
    found = []
    for order in ((("chat_events", 0), ("video_listings", 1)), (("video_listings", 0), ("chat_events", 1))):
        base, folder = f"{tmp_path}/{order[0][0]}", f"{tmp_path}/{order[0][0]}-stored"
        # The first table lands whole and the other one half; then the rest.
        first, second = order[0][0], order[1][0]
        tables[first].write.parquet(f"{base}/{first}.parquet")
        part(second, 0).write.parquet(f"{base}/{second}.parquet")
        listings.drain_both(spark, base, folder)
        part(second, 1).write.mode("append").parquet(f"{base}/{second}.parquet")
        listings.drain_both(spark, base, folder)
        # A batch repeated after a restart changes nothing.
        listings.take_chat(folder)(part("chat_events", 0), 0)
        listings.take_listings(folder)(part("video_listings", 0), 0)
        found.append(sorted(map(tuple, listings.stored_messages(spark, folder).collect())))
    assert found[0] == found[1] and [(r[0], r[1]) for r in found[0]] == sorted(want)
    assert {r[4] for r in found[0]} <= {True, False}
