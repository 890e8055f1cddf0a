"""People who asked to be erased are gone from every table, and nobody else."""

from __future__ import annotations

from social_signals.plans import erasure


def test_erasure_removes_the_requested_accounts_only(spark, small, tmp_path):
    tables = erasure.stored_tables(spark, small)
    asked = {(r.platform, r.account) for r in spark.read.parquet(f"{small}/erasure_requests.parquet").collect()}
    # Made-up requests that match for certain: a handle in other case with '@', and a channel author.
    asked |= {("social", "@" + tables["posts"].first().twitter_handle.upper()), ("live", tables["live_chat"].first().author_id),
              ("channels", str(tables["channel_messages"].first().authorid)), ("pages", "nobody")}
    requests = spark.createDataFrame(sorted(asked) * 2, "platform string, account string")
    kept = erasure.erase(tables, requests, f"{tmp_path}/once")
    social = {a.lower().removeprefix("@") for p, a in asked if p == "social"}
    gone = {"posts": lambda r: r.twitter_handle.lower() in social, "api_posts": lambda r: r.twitter_handle.lower() in social,
            "live_chat": lambda r: ("live", r.author_id) in asked, "replay_chat": lambda r: ("live", r.author_id) in asked,
            "page_comments": lambda r: ("pages", r.commenter_id) in asked,
            "channel_messages": lambda r: ("channels", str(r.authorid)) in asked}
    rows = {name: table.collect() for name, table in tables.items()}
    removed = {r.id for r in rows["channel_messages"] if gone["channel_messages"](r)}
    gone["reactions"] = lambda r: r.msgid in removed
    names = {r.author_name for t in ("live_chat", "replay_chat") for r in rows[t] if not gone[t](r)}
    gone["chat_authors"] = lambda r: r.author_name not in names
    for name, table in kept.items():
        want = [r for r in rows[name] if not gone[name](r)]
        assert sorted(map(repr, table.select(*tables[name].columns).collect())) == sorted(map(repr, want)), name
    assert all(len(rows[n]) > kept[n].count() for n in ("posts", "live_chat", "channel_messages"))
    again = erasure.erase(kept, requests, f"{tmp_path}/twice")
    assert {n: t.count() for n, t in again.items()} == {n: t.count() for n, t in kept.items()}
