"""Searches over posts: tracked keywords and accounts, phrases, periods, threads.

Keyword matching is an equi-join, not a scan per keyword: each item's
distinct terms are exploded and joined to the (small, size-checked) table
of keyword terms; an item matches a keyword when it holds all of the
keyword's terms, which a count per (item, keyword) decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_signals.functions.text import terms
from social_signals.operators.keys import small_side
from social_signals.operators.normalize import roster_handles


def keyword_terms(watch_keywords: DataFrame, group: str | None = None) -> DataFrame:
    """``(keyword_filter, canonical, term, n_terms)`` per distinct keyword term.

    The filter is the trimmed, lower-cased keyword; the canonical name is the
    keyword's overloaded value when set, else the filter. Keywords without a
    term match nothing.
    """
    kw = watch_keywords
    if group is not None:
        kw = kw.where(F.col("keyword_group") == group)
    kw = kw.select(F.lower(F.trim("keyword")).alias("keyword_filter"),
                   F.coalesce(F.col("overloaded"), F.lower(F.trim("keyword"))).alias("canonical"),
                   F.array_distinct(terms(F.trim("keyword"))).alias("kw_terms")).distinct()
    return (kw.where(F.size("kw_terms") > 0)
            .select("keyword_filter", "canonical", F.size("kw_terms").alias("n_terms"),
                    F.explode("kw_terms").alias("term")))


def item_terms(items: DataFrame, key: list[str], text_col: str) -> DataFrame:
    """``(key..., term)``: the distinct terms of each item's text."""
    return items.select(*key, F.explode(F.array_distinct(terms(text_col))).alias("term"))


def match_keywords(items: DataFrame, key: list[str], text_col: str, watch_keywords: DataFrame,
                   group: str | None = None) -> DataFrame:
    """``(key..., keyword_filter, canonical)`` for every keyword an item holds."""
    kt = small_side(keyword_terms(watch_keywords, group))
    hits = item_terms(items, key, text_col).join(kt, "term")
    return (hits.groupBy(*key, "keyword_filter", "canonical", "n_terms")
            .agg(F.count(F.lit(1)).alias("found"))
            .where(F.col("found") == F.col("n_terms"))
            .select(*key, "keyword_filter", "canonical"))


def match_accounts(items: DataFrame, key: list[str], user_col: str, watch_accounts: DataFrame,
                   group: str | None = None) -> DataFrame:
    """``(key..., search_filter)`` for items written by a tracked account."""
    roster = roster_handles(watch_accounts, "social")
    if group is not None:
        roster = roster.where(F.col("account_group") == group)
    roster = small_side(roster.select("handle").distinct())
    hits = items.join(roster, F.lower(items[user_col]) == roster["handle"])
    return hits.select(*key, F.concat(F.lit("from:"), F.col("handle")).alias("search_filter"))


def phrase_in(text: Column, phrase: str) -> Column:
    """True when the phrase's terms occur consecutively, in order, in the text's terms.

    Terms never contain a space, so joining both term lists with single
    spaces and padding them turns the test into a substring test.
    """
    padded = F.concat(F.lit(" "), F.array_join(terms(text), " "), F.lit(" "))
    wanted = F.concat(F.lit(" "), F.array_join(terms(F.lit(phrase)), " "), F.lit(" "))
    return padded.contains(wanted)


def all_terms_in(text: Column, query: str) -> Column:
    """True when every term of ``query`` is among the text's terms."""
    return F.size(F.array_except(terms(F.lit(query)), terms(text))) == 0


def in_range(ts: Column, since: dt.datetime, until: dt.datetime) -> Column:
    """Half-open range ``[since, until)``; null falls outside."""
    return F.coalesce((ts >= F.lit(since)) & (ts < F.lit(until)), F.lit(False))


def in_lookback(ts: Column, as_of: dt.datetime, last_days: int) -> Column:
    """From midnight ``last_days`` days before ``as_of`` up to ``as_of`` (excluded)."""
    start = dt.datetime.combine((as_of - dt.timedelta(days=last_days)).date(), dt.time(), as_of.tzinfo)
    return in_range(ts, start, as_of)


def filter_links(df: DataFrame, user_col: str, links_col: str,
                 exclude: tuple[str, ...] = ("wiki", "User:")) -> DataFrame:
    """Distinct ``(user, link)`` pairs from per-user link lists.

    ``links_col`` is an array of structs with a ``link`` field; links that
    contain one of ``exclude`` (case-sensitive) are dropped, as are nulls.
    """
    flat = df.select(F.col(user_col).alias(user_col), F.explode(links_col).alias("_l")) \
        .select(user_col, F.col("_l.link").alias("link"))
    keep = F.col("link").isNotNull()
    for word in exclude:
        keep = keep & ~F.col("link").contains(word)
    return flat.where(keep).distinct()


def split_threads(posts: DataFrame, id_col: str = "id",
                  conversation_col: str = "conversation_id") -> tuple[DataFrame, DataFrame]:
    """``(roots, replies)``: a root is its own conversation; all else replies."""
    root = F.coalesce(F.col(conversation_col) == F.col(id_col), F.lit(False))
    return posts.where(root), posts.where(~root)


def union_sources(parts: list[tuple[str, DataFrame, list[str], str, str]]) -> DataFrame:
    """Several tables as one input: ``(source, item, text, time)`` rows.

    Each part is ``(source name, table, key columns, text column, time
    column)``; the item id is the key as JSON text, so keys of any shape fit.
    """
    out = None
    for source, df, key, text, time in parts:
        rows = df.select(F.lit(source).alias("source"), F.to_json(F.struct(*key)).alias("item"),
                         F.col(text).alias("text"), F.col(time).alias("time"))
        out = rows if out is None else out.unionByName(rows)
    return out
