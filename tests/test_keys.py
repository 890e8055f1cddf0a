"""Keyed loads, gap-free ids and constraint checks."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from social_signals.operators import keys, validate
from social_signals.sources.tables import ORDER


def test_first_per_key_takes_smallest_order(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), (None, 2, "n"), ("j", 5, "j")],
                               f"key string, {ORDER} int, v string")
    got = {r["key"]: r["v"] for r in keys.first_per_key(df, ["key"]).collect()}
    assert got == {"k": "a", None: "n", "j": "j"}


def test_insert_new_is_idempotent(spark):
    stored = spark.createDataFrame([("a", 1)], "k string, v int")
    batch = spark.createDataFrame([("a", 9), ("b", 2), (None, 3)], "k string, v int")
    new_rows, table = keys.insert_new(stored, batch, ["k"])
    assert sorted(map(tuple, new_rows.collect()), key=repr) == sorted([("b", 2), (None, 3)], key=repr)
    again, table2 = keys.insert_new(table, batch, ["k"])
    assert again.count() == 0
    assert {tuple(r) for r in table2.collect()} == {("a", 1), ("b", 2), (None, 3)}


def test_assign_ids_from_a_start_value(spark):
    df = spark.createDataFrame([("f", 3), ("f", 1), ("f", 2)], "file string, line long")
    out = keys.assign_ids(df, [F.col("file"), F.col("line")], [F.col("file")], first_id=100)
    assert sorted((r["line"], r["id"]) for r in out.collect()) == [(1, 100), (2, 101), (3, 102)]
    assert keys.next_id(df, 100).first()["next_id"] == 103


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50)), min_size=1, max_size=40))
def test_assign_ids_matches_a_global_numbering(spark, rows):
    df = spark.createDataFrame(rows, "file string, line long").repartition(3)
    out = keys.assign_ids(df, [F.col("file"), F.col("line")], [F.col("file"), F.floor(F.col("line") / 7)], 1)
    got = sorted((r["id"], r["file"], r["line"]) for r in out.collect())
    expected = [(i + 1, f, line) for i, (f, line) in enumerate(sorted(rows))]
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    assert sorted(g[1:] for g in got) == sorted(e[1:] for e in expected)
    # ids follow the order: the i-th smallest (file, line) gets id i
    assert [g[1:] for g in got] == [e[1:] for e in expected]


def test_validation_reports_every_reason_and_splits_exactly(spark):
    df = spark.createDataFrame([("é" * 501, "x"), ("ok", ""), ("ok", "y")], "m string, n string")
    checked = df.withColumn("reasons", validate.reasons({"n": F.col("n"), "m": F.col("m")},
                                                        {"m": (F.col("m"), 1000)}))
    valid, rejected = validate.split_valid(checked)
    assert [r["reasons"] for r in rejected.orderBy("n").collect()] == [["null:n"], ["bytes:m"]]
    assert valid.count() + rejected.count() == df.count()


def test_small_side_falls_back_beyond_the_limit(spark):
    df = spark.range(10)
    assert keys.small_side(df, max_rows=5) is df
    assert keys.small_side(df, max_rows=50) is not df


def test_small_side_checks_bytes_as_well_as_rows(spark):
    df = spark.createDataFrame([("x" * 1000, [1, 2], 3)] * 10, "text string, items array<int>, n long")
    assert keys.small_side(df, max_rows=50, max_bytes=5_000) is df
    assert keys.small_side(df, max_rows=50, max_bytes=50_000) is not df
