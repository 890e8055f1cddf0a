"""Standing tables against plain simulations of the runs that fill them."""

from __future__ import annotations

import datetime as dt
import random

import duckdb

from social_signals.operators.standing import StandingTable
from social_signals.plans import standing

DAYS = [dt.date(2024, 2, 26), dt.date(2024, 3, 4)]


def test_keys_with_nulls_are_added_once_and_stored_rows_never_change(spark, tmp_path):
    table = StandingTable(spark, f"{tmp_path}/t", ("a", "b"))
    rows = [("x", None, 1), (None, "x", 2), ("x", "x", 3)]
    batch = lambda more: spark.createDataFrame(more, "a string, b string, n int")
    assert [table.add(batch(rows)), table.add(batch(rows))] == [standing.Added(3, 0, 3), standing.Added(0, 3, 3)]
    assert table.add(batch([("x", None, 9), (None, None, 4)])) == standing.Added(1, 1, 4)
    assert sorted(r.n for r in table.rows().collect()) == [1, 2, 3, 4]


def test_scheduled_runs_add_what_a_simulation_adds(spark, small, tmp_path):
    def plain():
        seen = {"posts": set(), "page_posts": set(), "page_comments": set()}
        for day in DAYS:
            since = day - dt.timedelta(days=10)
            posts = duckdb.sql(f"select search, link from '{small}/scraped_posts.parquet' where created_at >= epoch_ms(timestamp '{since}') and created_at < epoch_ms(timestamp '{day}')").fetchall()
            feed = duckdb.sql(f"select post_id, list_transform(comments_full, lambda x: x.comment_id) from '{small}/page_feed.parquet' where time >= '{since}' and time < '{day}'").fetchall()
            first = {}
            for post, comments in feed:
                first.setdefault(post, comments or [])
            found = {"posts": {p for p in posts if None not in p}, "page_posts": set(first), "page_comments": {(p, c) for p, cs in first.items() for c in cs}}
            for name, keys in found.items():
                yield day, name, len(keys - seen[name]), len(keys & seen[name]), len(keys | seen[name])
                seen[name] |= keys

    duckdb.sql("set timezone = 'UTC'")
    report = standing.standing_table_loads(spark, small, DAYS, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in report if r.table_name != "api_posts") == sorted(plain())
    again = standing.standing_table_loads(spark, small, DAYS[1:], str(tmp_path)).collect()
    assert {r.added for r in again} == {0} and {(r.table_name, r.total) for r in again} == {(r.table_name, r.total) for r in report if r.run_day == DAYS[1]}
    memory = StandingTable(spark, f"{tmp_path}/text_results", ("text", "version"))
    pages = standing.with_text_results(spark.read.parquet(f"{tmp_path}/page_posts"), "text", memory, 2)
    assert pages.where("text is not null and (language is null or sentiment is null)").count() == 0 < pages.count()


def test_texts_are_computed_once_per_version(spark, small, tmp_path):
    days, seen, want = [dt.date(2024, 2, 19), *DAYS], set(), []
    for day in days:
        texts = {t for t, in duckdb.sql(f"select tweet from '{small}/scraped_posts.parquet' where created_at >= epoch_ms(timestamp '{day - dt.timedelta(days=10)}') "
                                        f"and created_at < epoch_ms(timestamp '{day}')").fetchall()}
        version = 2 if day >= dt.date(2024, 3, 4) else 1
        done = {t for t in texts if (t, version) in seen}
        seen |= {(t, version) for t in texts}
        want.append((day, version, len(texts), len(done), len(texts - done)))
    assert sorted(map(tuple, standing.remembered_enrichment(spark, small, days, str(tmp_path)).collect())) == want
    assert [r.computed for r in standing.remembered_enrichment(spark, small, days[2:], str(tmp_path)).collect()] == [0]


def test_any_order_of_deliveries_gives_the_same_threads(spark, tmp_path):
    draw = random.Random(1)
    posts = [(str(i), draw.choice([str(i), str(draw.randrange(70)), None])) for i in range(60)]
    roots = {i for i, c in posts if i == c}
    for n in range(2):
        draw.shuffle(posts)
        threads, waiting = standing.Threads(spark, f"{tmp_path}/{n}"), 0
        for part, new in ((posts[:20], True), (posts[20:45], True), (posts[20:45], False), (posts[45:], True)):
            _, replies, placed, released, now = threads.deliver(spark.createDataFrame(part, "id string, conversation_id string"))
            assert now == waiting + replies * new - placed - released
            waiting = now
        assert {r.id for r in threads.roots.rows().collect()} == roots
        assert sorted(r.id for r in threads.replies.rows().collect()) == sorted(i for i, c in posts if i != c and c in roots)
        assert sorted(r.id for r in threads.waiting.collect()) == sorted(i for i, c in posts if i != c and c not in roots)
