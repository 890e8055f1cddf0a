"""Term, word and tag statistics for the dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_signals.functions.text import folded_tag, hashtags, terms, whitespace_tokens
from social_signals.operators.keys import small_side


def stop_words(lexicon: DataFrame) -> DataFrame:
    """``(term)``: lexicon tokens of kind 'stop', lower-cased."""
    return lexicon.where(F.col("kind") == "stop").select(F.lower("token").alias("term")).distinct()


def term_occurrences(posts: DataFrame, text_col: str, stop: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per occurrence of a non-stop term: ``(key..., term)``."""
    rows = posts.select(*(key or []), F.explode(terms(text_col)).alias("term"))
    return rows.join(small_side(stop), "term", "left_anti")


def term_counts(posts: DataFrame, text_col: str, stop: DataFrame) -> DataFrame:
    """``(term, frequency)``: occurrences, not documents."""
    return term_occurrences(posts, text_col, stop).groupBy("term").agg(F.count(F.lit(1)).alias("frequency"))


def top_terms(counts: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent terms; ties by term (binary order)."""
    return (counts.orderBy(F.desc("frequency"), F.asc("term")).limit(k)
            .select(F.col("term").alias("Tweet_Term"), F.col("frequency").alias("Term_Frequency")))


def term_map(posts: DataFrame, text_col: str, id_col: str, stop: DataFrame, top: DataFrame) -> DataFrame:
    """One ``(Tweet_ID, Tweet_Term)`` row per occurrence of a top term.

    ``top`` holds at most k rows, so it is broadcast.
    """
    occ = term_occurrences(posts, text_col, stop, [id_col])
    chosen = small_side(top.select(F.col("Tweet_Term").alias("term")))
    return occ.join(chosen, "term", "left_semi").select(F.col(id_col).alias("Tweet_ID"),
                                                        F.col("term").alias("Tweet_Term"))


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """``(Word, Counter)`` over whitespace tokens, case and punctuation kept."""
    return (df.select(F.explode(whitespace_tokens(text_col)).alias("Word"))
            .groupBy("Word").agg(F.count(F.lit(1)).alias("Counter")))


def folded_tags(text_col: str) -> F.Column:
    """Distinct tags of a text, lower-cased, trailing punctuation removed."""
    folded = F.transform(hashtags(text_col), folded_tag)
    return F.array_distinct(F.filter(folded, lambda t: t != F.lit("")))


def daily_tag_items(items: DataFrame, text_col: str, time_col: str, source: str) -> DataFrame:
    """``(day, tag, source)`` once per item carrying the tag."""
    return items.select(F.to_date(time_col).alias("day"), F.explode(folded_tags(text_col)).alias("tag"),
                        F.lit(source).alias("source"))
