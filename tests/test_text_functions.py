"""Column expressions: tags, terms, tokens, labels, times and legacy forms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from social_signals.functions import legacy
from social_signals.functions.text import folded_tag, hashtags, sentiment_label, terms, whitespace_tokens
from social_signals.functions.time import from_epoch_millis, from_iso_seconds


def one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_hashtags_keep_case_and_punctuation_drop_empty(spark):
    assert one(spark, hashtags("s"), "#a x#b #a #A ##c # #d,") == ["#c", "A", "a", "d,"]


def test_hashtags_split_on_unicode_and_separator_spaces(spark):
    text = "#one　#two\x1c#three x#no"
    assert one(spark, hashtags("s"), text) == ["one", "three", "two"]


def test_hashtags_of_null_text_is_empty(spark):
    assert one(spark, hashtags("s"), None) == []


def test_terms_split_on_non_word_characters(spark):
    assert one(spark, terms("s"), "Café, don't a_b") == ["café", "don", "t", "a_b"]


def test_terms_apply_compatibility_normalisation(spark):
    assert one(spark, terms("s"), "ﬁne ＧＧ") == ["fine", "gg"]


def test_terms_drop_combining_marks_only_when_normalisation_changed_the_text(spark):
    # Precomposed letters are already NFKC and keep their accents.
    assert one(spark, terms("s"), "été") == ["été"]
    # A mark NFKC cannot compose stays in the text, so it splits the term there.
    assert one(spark, terms("s"), "x́y") == ["x", "y"]


def test_whitespace_tokens_keep_case_and_punctuation(spark):
    assert one(spark, whitespace_tokens("s"), " GG gg gg!\n") == ["GG", "gg", "gg!"]


def test_folded_tag(spark):
    assert one(spark, folded_tag(F.col("s")), "SpeedRun!?") == "speedrun"


def test_sentiment_label_thresholds(spark):
    df = spark.createDataFrame([(0.05,), (0.0499,), (-0.05,), (None,)], "c double")
    got = [r["l"] for r in df.select(sentiment_label("c").alias("l")).collect()]
    assert got == ["Positive", "Neutral", "Negative", None]


def test_event_times(spark):
    iso = one(spark, from_iso_seconds(F.col("s")), "2021-06-09T23:59:58.987Z")
    ms = one(spark, from_epoch_millis(F.col("s")), 1623283198987.0, "s double")
    assert iso == dt.datetime(2021, 6, 9, 23, 59, 58)
    assert ms == dt.datetime(2021, 6, 9, 23, 59, 58, 987000)


def test_legacy_scores_round_trip(spark):
    df = spark.createDataFrame([("-1", "-1", "-1", "-1"), ("-1", "0.2", "0.5", "0.3")], "a string, b string, c string, d string")
    back = df.select(*legacy.scores_from_text([F.col(c) for c in "abcd"])).collect()
    assert list(back[0]) == [None, None, None, None]
    assert list(back[1]) == [-1.0, 0.2, 0.5, 0.3]


def test_jvm_and_python_normalisation_agree(spark):
    from social_signals.functions import text
    samples = ["ｆｕｌｌｗｉｄｔｈ", "ﬁne", "café", "café", "Ⅻ", "①②", "plain", None, "ǅ", "ẛ̣",
               "한국어", "⁵", "ｶﾞ", "é̂", "x⃝", ""]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = df.select("t", text._nfkc_jvm(F.col("t")).alias("jvm"), text._nfkc_batch(F.col("t")).alias("py")).collect()
    for r in got:
        assert r["jvm"] == r["py"] == text._nfkc_strip(r["t"])
