"""CSV, JSON and routed-folder round trips."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from social_signals import schemas
from social_signals.sources import files

TEXTS = ['say "hi"', "two\nlines", "NA", "null", "None", "emoji 🎮 ok", "  padded  ", "a,b"]


def fresh(tmp="/tmp"):
    return tempfile.mkdtemp(prefix="run-", dir=tmp)


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame([(i, t, ["x", "y"]) for i, t in enumerate(TEXTS)], "id int, text string, tags array<string>")
    path, schema = files.write_csv(df, f"{fresh()}/out")
    back = files.read_csv(spark, path, schema)
    got = {r["id"]: (r["text"], r["tags"]) for r in back.collect()}
    assert {i: t for i, (t, _) in got.items()} == dict(enumerate(TEXTS))
    assert all(tags == '["x","y"]' for _, tags in got.values())


def test_concat_csv_aligns_by_name(spark):
    folder = f"{fresh()}/exports"
    files.write_csv(spark.createDataFrame([("1", "2")], "a string, b string"), folder)
    files.write_csv(spark.createDataFrame([("3", "4"), ("3", "4")], "b string, c string"), folder, mode="append")
    got = sorted((tuple(r) for r in files.concat_csv(spark, folder).select("a", "b", "c").collect()), key=repr)
    assert got == sorted([("1", "2", None), (None, "3", "4"), (None, "3", "4")], key=repr)


def test_routed_write_replaces_only_present_folders(spark):
    path = f"{fresh()}/routed"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    files.write_routed(first, path, ["k"])
    files.write_routed(spark.createDataFrame([("a", 9)], "k string, v int"), path, ["k"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect())
    assert got == [("a", 9), ("b", 2)]


def test_archive_keeps_null_folders(spark):
    path = f"{fresh()}/archive"
    df = spark.createDataFrame([("x", 1), (None, 2), (None, 3)], "s string, v int")
    files.archive_raw(df, path, ["s"])
    back = spark.read.schema("v int, s string").json(path)
    assert sorted(back.groupBy("s").agg(F.count("*").alias("n")).collect(), key=repr) == \
        sorted([(None, 2), ("x", 1)], key=repr)


def test_post_json_round_trip_lines_and_arrays(spark):
    from social_signals import schemas
    folder = fresh()
    posts = spark.createDataFrame([], schemas.SCRAPED_POSTS).unionByName(
        spark.createDataFrame([("1", "1", 'say "hi" 🎮')], "id string, conversation_id string, tweet string"),
        allowMissingColumns=True)
    posts.write.json(f"{folder}/lines")
    back = files.read_post_json(spark, f"{folder}/lines")
    assert [(r["id"], r["tweet"]) for r in back.collect()] == [("1", 'say "hi" 🎮')]
    with open(f"{folder}/array.json", "w", encoding="utf-8") as f:
        f.write('[{"id": "2", "tweet": "a"},\n {"id": "3", "tweet": "b"}]')
    arr = files.read_post_json(spark, f"{folder}/array.json", multi_line=True)
    assert sorted(r["id"] for r in arr.collect()) == ["2", "3"]


def test_api_response_files(spark):
    folder = fresh()
    # Made-up API responses for the test.
    with open(f"{folder}/acme_news_20240102.json", "w", encoding="utf-8") as f:
        f.write('{"meta": {"result_count": 1}, "data": [{"id": "9", "text": "hi #x", "lang": "en"}]}')
    with open(f"{folder}/acme_news_20240103.json", "w", encoding="utf-8") as f:
        f.write('{"meta": {"result_count": 0}}')
    df = files.read_api_responses(spark, folder)
    got = {r["file_name"]: (r["meta"]["result_count"], r["data"]) for r in df.collect()}
    assert got["acme_news_20240103.json"] == (0, None)
    assert got["acme_news_20240102.json"][1][0]["text"] == "hi #x"


def test_routed_folders_are_moved_into_place_by_several_writes(spark, tmp_path):
    path = str(tmp_path / "routed")
    rows = spark.range(40).select((F.col("id") % 20).alias("k"), F.when(F.col("id") % 3 > 0, "x").alias("part"), "id")
    files.write_routed(rows, path, ["k", "part"])
    # A file's name holds the id of the write that made it.
    assert len({f.name.split("-", 2)[2] for f in (tmp_path / "routed").rglob("part-*.parquet")}) > 1
    files.write_routed(rows.where("k = 3").withColumn("id", -F.col("id")), path, ["k", "part"])
    back = spark.read.schema(rows.schema).parquet(path)
    assert sorted(r.id for r in back.collect()) == sorted(-n if n % 20 == 3 else n for n in range(40))
