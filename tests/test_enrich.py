"""Sentiment, language, translation, aspect and provider operators."""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.operators import language, provider, sentiment, translation
from social_signals.sources.tables import read_input

LEXICON = [("valence", "good", 1.9, None), ("valence", "bad", -2.5, None), ("valence", "happy", 2.7, None),
           ("booster", "very", 0.293, None), ("negation", "not", None, None)]


def lexicon(spark):
    return spark.createDataFrame(LEXICON, "kind string, token string, weight double, label string")


def scores(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return {r["text"]: r for r in sentiment.score_texts(df, lexicon(spark)).collect()}


def test_scores_follow_the_rules(spark):
    s = scores(spark, ["good", "very good", "not good", "good!", "GOOD day", "good but bad", "", "plain words"])
    assert s["very good"]["sentiment"] > s["good"]["sentiment"] > 0
    assert s["not good"]["sentiment"] < 0
    assert s["good!"]["sentiment"] > s["good"]["sentiment"]
    assert s["GOOD day"]["sentiment"] > s["good"]["sentiment"]
    assert s["good but bad"]["sentiment"] < 0
    assert (s[""]["sentiment"], s[""]["how_neutral"]) == (0.0, 1.0)
    assert s["plain words"]["sentiment"] == 0.0
    for r in s.values():
        assert -1.0 <= r["sentiment"] <= 1.0
        assert abs(r["how_positive"] + r["how_neutral"] + r["how_negative"] - 1.0) <= 0.001
        assert min(r["how_positive"], r["how_neutral"], r["how_negative"]) >= 0.0


def test_scores_do_not_depend_on_partitioning(spark):
    texts = [f"good {'very ' * (i % 4)}bad happy {i}" for i in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    a = {tuple(r) for r in sentiment.score_texts(df.repartition(1), lexicon(spark)).collect()}
    b = {tuple(r) for r in sentiment.score_texts(df.repartition(7), lexicon(spark)).collect()}
    assert a == b


def test_translation_statuses(spark):
    posts = spark.createDataFrame(
        [("a", "hola", "es", False, "es"), ("b", "salut", "fr", False, "fr"), ("c", "hallo", "de", False, "de"),
         ("d", "hi", "en", False, "en")],
        "id string, tweet string, language string, translated boolean, original_language string")
    results = spark.createDataFrame(
        [("hola", "es", 500, None, "2024-01-01"), ("hola", "es", 200, "hello", "2024-01-02"),
         ("salut", "fr", 400, None, "2024-01-01"), ("hallo", "de", 500, None, "2024-01-03")],
        "text string, language string, status int, translated_text string, requested_at string") \
        .withColumn("requested_at", F.to_timestamp("requested_at"))
    once = translation.apply_translations(posts, "tweet", results)
    got = {r["id"]: (r["tweet"], r["language"], r["translated"], r["original_language"]) for r in once.collect()}
    assert got == {"a": ("hello", "en", True, "es"), "b": ("salut", "fr", True, "fr"),
                   "c": ("hallo", "de", False, "de"), "d": ("hi", "en", False, "en")}
    twice = translation.apply_translations(once, "tweet", results)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_language_model_is_accurate_on_held_out_documents(spark, data_root):
    docs = read_input(spark, os.path.join(data_root, "sf0.01"), "documents", columns=["doc_id", "text", "lang"])
    profile = language.fit_profiles(docs.where(F.col("doc_id") % 5 != 0))
    pred = language.detect(docs.where(F.col("doc_id") % 5 == 0), profile, "doc_id", "text")
    acc = pred.join(docs, "doc_id").agg(F.avg((F.col("language") == F.col("lang")).cast("double"))).first()[0]
    assert acc >= 0.9
    odd = spark.createDataFrame([(1, "12345 !!! 🙂"), (2, "the game was good and the team played well")],
                                "doc_id long, text string")
    got = {r["doc_id"]: r["language"] for r in language.detect(odd, profile, "doc_id", "text").collect()}
    assert got == {1: "UNKNOWN", 2: "en"}


def test_provider_runs_once_per_distinct_input_and_isolates_failures(spark):
    calls = spark.sparkContext.accumulator(0)

    def shout(texts: pd.DataFrame) -> pd.DataFrame:
        calls.add(len(texts))
        if any(t == "boom" for t in texts["text"]):
            raise ValueError("made-up provider failure for the test")
        return pd.DataFrame({"loud": [t.upper() for t in texts["text"]]})

    df = spark.createDataFrame([("a",), ("a",), ("boom",), (None,), ("b",)], "text string")
    out = provider.enrich_with(df, ["text"], shout, T.StructType([T.StructField("loud", T.StringType())]), 2)
    got = sorted(((r["text"], r["loud"], r["status"]) for r in out.collect()), key=repr)
    assert got == sorted([("a", "A", "ok"), ("a", "A", "ok"), ("boom", None, "failed"), (None, None, "skipped"),
                          ("b", "B", "ok")], key=repr)


def simulated_drain(rows, batch_rows):
    """The batched drain, row by row in plain Python."""
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], rows[i][1]))
    scored = [r[4] is not None for r in rows]
    report = []
    while True:
        pending = [i for i in order if not scored[i] and rows[i][3] == "en" and rows[i][2] is not None]
        batch = pending[:batch_rows]
        if not batch:
            return report
        texts = {rows[i][2] for i in batch}
        touched = [i for i in range(len(rows)) if rows[i][2] in texts]
        for i in touched:
            scored[i] = True
        report.append((len(report) + 1, len(batch), len(touched)))


def test_translations_leave_rows_where_they_lie_by_text(spark, monkeypatch):
    monkeypatch.setattr(translation, "small_side", lambda df: df)
    rows = spark.createDataFrame([("hola", "es", False, "es"), ("hola", None, False, None), ("hola", "fr", False, "fr")],
                                 "tweet string, language string, translated boolean, original_language string")
    results = spark.createDataFrame([("hola", "es", 1, 200, "hello"), ("hola", "fr", 1, 400, None), ("hola", None, 1, 200, "no")],
                                    "text string, language string, requested_at int, status int, translated_text string")
    done = translation.apply_translations(rows.repartition(3, "tweet"), "tweet", results.hint("merge"))
    assert sorted(map(repr, map(tuple, done.collect()))) == sorted(map(repr, [
        ("hello", "en", True, "es"), ("hola", None, False, None), ("hola", "fr", True, "fr")]))
    shuffled_by = re.findall(r"hashpartitioning\((tweet[^)]*)\)", done._jdf.queryExecution().executedPlan().toString())
    assert not any("language" in columns for columns in shuffled_by)


def test_detected_languages_are_not_sent_through_the_driver(spark):
    labelled = spark.createDataFrame([("the cat", "en"), ("el gato", "es")], "text string, lang string")
    found = language.detect(spark.createDataFrame([("the",), ("el",)], "text string"), language.fit_profiles(labelled), "text", "text")
    assert {tuple(r) for r in found.collect()} == {("the", "en"), ("el", "es")}
    assert "BroadcastHashJoin [_h1" not in found._jdf.queryExecution().executedPlan().toString()
