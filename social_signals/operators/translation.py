"""Apply supplied translation results to pending rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_signals.operators.keys import small_side

SKIP_LANGUAGES = ("en", "UNKNOWN", "und")
OK, REFUSED = 200, 400


def pending_translation(language: Column, translated: Column) -> Column:
    """Untranslated rows in a language that is known and not English."""
    return (~F.coalesce(translated, F.lit(False)) & language.isNotNull()
            & ~language.isin(*SKIP_LANGUAGES))


def latest_results(results: DataFrame) -> DataFrame:
    """Per (text, language): the latest request's status and translation.

    Ties on ``requested_at`` go to the smaller status.
    """
    outcome = F.struct(F.col("status").alias("status"), F.col("translated_text").alias("translated_text"))
    order = F.struct(F.col("requested_at"), -F.col("status"))
    return (results.groupBy(F.col("text").alias("_t_text"), F.col("language").alias("_t_lang"))
            .agg(F.max_by(outcome, order).alias("_res")))


def apply_translations(df: DataFrame, text_col: str, results: DataFrame) -> DataFrame:
    """Translate pending rows of ``df`` by exact (text, language) lookup.

    Status 200 replaces the text, sets language 'en', marks it translated
    and keeps the old language in ``original_language``; status 400 only
    marks it translated; anything else leaves the row pending.
    """
    # One row per text, its results by language: rows that already lie together by text aren't shuffled again.
    by_language = F.map_from_entries(F.collect_list(F.struct("_t_lang", "_res"))).alias("_by_language")
    latest = small_side(latest_results(results.where(F.col("language").isNotNull())).groupBy("_t_text").agg(by_language))
    joined = df.join(latest, df[text_col] == latest["_t_text"], "left").withColumn("_res", F.try_element_at("_by_language", df["language"]))
    pending = pending_translation(F.col("language"), F.col("translated"))
    ok = pending & (F.col("_res.status") == OK)
    refused = pending & (F.col("_res.status") == REFUSED)
    updates = {
        text_col: F.when(ok, F.col("_res.translated_text")).otherwise(F.col(text_col)),
        "language": F.when(ok, F.lit("en")).otherwise(F.col("language")),
        "translated": F.when(ok | refused, F.lit(True)).otherwise(F.col("translated")),
        "original_language": F.when(ok, F.col("language")).otherwise(F.col("original_language")),
    }
    return joined.select(*[updates.get(c, F.col(c)).alias(c) for c in df.columns])
