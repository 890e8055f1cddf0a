"""Text column expressions: whitespace tokens, hashtags, terms, labels.

All of them stay JVM-side. Spark has no Unicode compatibility normalisation
function; it is called through ``reflect`` on the ICU library that Spark
ships, and only for texts that contain a non-ASCII character (ASCII text is
already NFKC). Where ICU is not on the class path, an Arrow-batched pandas
UDF does the same for those texts.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whitespace token: a maximal run of characters that are not Unicode white
# space nor the four ASCII separators \x1c-\x1f (which also split words).
NOT_SPACE = r"[^\s\x1c-\x1f]"
TOKEN_PATTERN = r"(?U)" + NOT_SPACE + "+"
# A tag is a token that starts with '#'; group 1 is the token minus that '#'.
HASHTAG_PATTERN = r"(?U)(?<!" + NOT_SPACE + r")#(" + NOT_SPACE + r"*)"
# A term is a maximal run of Unicode letters, digits and underscore.
TERM_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters, case and punctuation kept."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def hashtags(text: Column | str) -> Column:
    """Whitespace tokens that start with '#', minus that one '#'.

    Distinct, sorted, empty tags dropped; case and trailing punctuation are
    kept, so '##x' gives '#x' and '#Run' differs from '#run'. Null text gives
    an empty list.
    """
    tags = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(HASHTAG_PATTERN), 1)
    return F.array_sort(F.array_distinct(F.filter(tags, lambda t: t != F.lit(""))))


def folded_tag(tag: Column) -> Column:
    """A tag lower-cased with its trailing punctuation removed."""
    return F.regexp_replace(F.lower(tag), r"\p{P}+$", "")


def _nfkc_strip(value: str | None) -> str | None:
    if value is None:
        return None
    normal = unicodedata.normalize("NFKC", value)
    if normal == value:
        return value
    return "".join(ch for ch in normal if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _nfkc_batch(texts: pd.Series) -> pd.Series:
    return texts.map(_nfkc_strip, na_action="ignore")


# ICU's static NFC/NFKC composition: compose(text, compat=True) is NFKC.
ICU_NORMALIZER, ICU_COMPOSE = "com.ibm.icu.text.Normalizer", "compose"


@functools.cache
def combining_marks_pattern() -> str:
    """A regex class of every code point with a non-zero canonical combining
    class, built from the Unicode database as ranges."""
    ranges, start, prev = [], None, None
    for cp in range(0x110000):
        if unicodedata.combining(chr(cp)):
            if start is None:
                start = cp
            prev = cp
        elif start is not None:
            ranges.append((start, prev))
            start = None
    if start is not None:
        ranges.append((start, prev))
    return "[" + "".join(f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}"
                         for a, b in ranges) + "]"


@functools.cache
def _icu_available(application_id: str) -> bool:
    spark = SparkSession.getActiveSession()
    probe = F.reflect(F.lit(ICU_NORMALIZER), F.lit(ICU_COMPOSE), F.lit("\uff41"), F.lit(True))
    try:
        return spark.range(1).select(probe.alias("n")).first()["n"] == "a"
    except Exception:
        return False


def _nfkc_jvm(c: Column) -> Column:
    normal = F.reflect(F.lit(ICU_NORMALIZER), F.lit(ICU_COMPOSE), c, F.lit(True))
    stripped = F.when(normal == c, c).otherwise(F.regexp_replace(normal, combining_marks_pattern(), ""))
    return F.when(c.isNotNull(), stripped)


def compatibility_normalized(text: Column | str) -> Column:
    """NFKC; combining marks are dropped only when NFKC changed the text.

    Only texts with a non-ASCII character are normalised; the others pass
    through unchanged (and a null stays null).
    """
    c = _col(text)
    non_ascii = F.octet_length(c) != F.length(c)
    spark = SparkSession.getActiveSession()
    if spark is not None and _icu_available(spark.sparkContext.applicationId):
        return F.when(non_ascii, _nfkc_jvm(c)).otherwise(c)
    return F.coalesce(_nfkc_batch(F.when(non_ascii, c)), c)


def terms(text: Column | str) -> Column:
    """Normalised terms: NFKC text, lower-cased, runs of letters, digits, '_'."""
    normal = F.lower(compatibility_normalized(text))
    return F.regexp_extract_all(normal, F.lit(TERM_PATTERN), 0)


def ascii_terms(text: Column | str) -> Column:
    """``terms`` for text known to need no normalisation (no Python step)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_PATTERN), 0)


def sentiment_label(compound: Column | str) -> Column:
    """'Positive' at 0.05 or more, 'Negative' at -0.05 or less, else 'Neutral'."""
    c = _col(compound)
    return (F.when(c >= 0.05, F.lit("Positive"))
            .when(c <= -0.05, F.lit("Negative"))
            .when(c.isNotNull(), F.lit("Neutral")))


def utf8_bytes(text: Column | str) -> Column:
    return F.octet_length(_col(text))


def blank(c: Column | str, is_text: bool = True) -> Column:
    """Null, or (for text) an empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit("")) if is_text else c.isNull()
