"""The legacy text form of stored tables and its inverse.

Older stores keep scores as text with '-1' for "not scored", booleans as
'1'/'0' and epoch numbers as decimal text. ``to_legacy`` and ``from_legacy``
convert whole columns; the round trip must give the typed values back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_signals.schemas import SCORE_COLUMNS

UNSCORED = "-1"


def score_to_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(UNSCORED))


def flag_to_text(c: Column) -> Column:
    return F.when(c, F.lit("1")).when(~c, F.lit("0"))


def text_to_flag(c: Column) -> Column:
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))


def scores_from_text(cols: list[Column]) -> list[Column]:
    """Four score texts back to doubles: all four '-1' mean unscored."""
    unscored = F.lit(True)
    for c in cols:
        unscored = unscored & (c == UNSCORED)
    return [F.when(~unscored, c.try_cast("double")) for c in cols]


# An escape in a quoted text as Python writes it, without half characters (surrogates).
_HEX = "[0-9a-fA-F]"
_ESCAPE = (rf"\\(?:x{_HEX}{{2}}|u(?![dD][89a-fA-F]){_HEX}{{4}}|U0010{_HEX}{{4}}"
           rf"|U000(?!0[dD][89a-fA-F]){_HEX}{{5}}|[0-7]{{1,3}}|[^xuUN0-7])")
_QUOTED = "|".join(rf"{q}[^{q}\\\n]*+(?:{_ESCAPE}[^{q}\\\n]*+)*+{q}" for q in "'\"")
_LIST = r'^\s*\[\s*(?:""\s*(?:,\s*""\s*)*+,?\s*)?\]\s*$'
_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_SECONDS = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _plain(piece: Column) -> Column:
    """The character an escape stands for; any other text unchanged."""
    code = F.when(piece.rlike(r"^\\[0-7]"), F.conv(F.substr(piece, F.lit(2)), 8, 16)).otherwise(F.substr(piece, F.lit(3)))
    wide = F.decode(F.unhex(F.substr(piece, F.lit(3))), "UTF-32")
    return (F.when(piece.rlike(r"^\\U"), wide)
            .when(piece.rlike(r"^\\[xu0-7]"), F.decode(F.unhex(F.lpad(code, 4, "0")), "UTF-16BE"))
            .when(piece.rlike(r"^\\[ntrabfv]"), F.translate(F.substr(piece, F.lit(2)), "ntrabfv", "\n\t\r\a\b\f\v"))
            .when(piece.rlike(r"^\\['\"\\]"), F.substr(piece, F.lit(2)))
            .when(piece == "\\\n", F.lit("")).otherwise(piece))


def texts_from_list(c: Column) -> Column:
    """A list of strings in Python notation as an array; null if it is not one.

    Commas, brackets and quotes inside a string belong to it.
    """
    def content(quoted: Column) -> Column:
        inside = F.substr(quoted, F.lit(2), F.length(quoted) - 2)
        pieces = F.regexp_extract_all(inside, F.lit(rf"{_ESCAPE}|[^\\]++"), F.lit(0))
        return F.when(F.contains(inside, F.lit("\\")), F.array_join(F.transform(pieces, _plain), "")).otherwise(inside)
    is_list = F.regexp_replace(c, _QUOTED, '""').rlike(_LIST)
    return F.when(is_list, F.transform(F.regexp_extract_all(c, F.lit(_QUOTED), F.lit(0)), content))


def typed_posts(legacy: DataFrame) -> DataFrame:
    """The old, mostly textual posts table with typed columns, row by row.

    A text that does not follow its column's form becomes null, and
    ``unreadable`` lists the names of such columns, sorted. Four scores of
    '-1' mean unscored; 'None' is an unknown flag. Tags are distinct, sorted
    and not empty. Nulls stay null, repeated rows stay.
    """
    unscored = F.coalesce(F.concat_ws(" ", *SCORE_COLUMNS) == " ".join([UNSCORED] * len(SCORE_COLUMNS)), F.lit(False))
    tags = F.array_sort(F.array_distinct(F.filter(texts_from_list(F.col("hashtags")), lambda tag: tag != "")))
    typed, absent = {"hashtags": tags}, {}
    for name in SCORE_COLUMNS:
        typed[name] = F.when(~unscored & F.col(name).rlike(_NUMBER), F.col(name).try_cast("double"))
        absent[name] = unscored
    for name in ("retrieved_date", "created_at"):
        typed[name] = F.when(F.col(name).rlike(_SECONDS), F.col(name).try_cast("timestamp"))
    for name in ("contains_url", "references_other_tweets", "possibly_sensitive"):
        typed[name] = F.when(F.col(name) == "True", F.lit(True)).when(F.col(name) == "False", F.lit(False))
        absent[name] = F.col(name) == "None"
    failed = [F.when(F.col(name).isNotNull() & value.isNull() & ~absent.get(name, F.lit(False)), F.lit(name))
              for name, value in sorted(typed.items())]
    kept = ["twitter_handle", "tweet", *SCORE_COLUMNS, "retrieved_date", "hashtags", "created_at", "contains_url",
            "references_other_tweets", "possibly_sensitive", "device", "language", "num_rts", "num_likes", "num_replies",
            "num_quotes", "tweet_id"]
    return legacy.select(*[typed.get(c, F.col(c)).alias(c) for c in kept], F.array_compact(F.array(*failed)).alias("unreadable"))


def chat_round_trip(live: DataFrame) -> DataFrame:
    """Legacy columns of ``live_chat`` and whether converting back is exact."""
    legacy = live.select(
        "streamer", "message_id",
        F.col("timestamp").cast("string").alias("timestamp"),
        *[score_to_text(F.col(c)).alias(c) for c in SCORE_COLUMNS],
        flag_to_text(F.col("author_is_moderator")).alias("author_is_moderator"),
        flag_to_text(F.col("translated")).alias("translated"),
        F.col("timestamp").alias("_ts"), F.col("author_is_moderator").alias("_mod"),
        F.col("translated").alias("_tr"), *[F.col(c).alias(f"_{c}") for c in SCORE_COLUMNS])
    back_scores = scores_from_text([F.col(c) for c in SCORE_COLUMNS])
    same = (F.col("timestamp").try_cast("long").eqNullSafe(F.col("_ts"))
            & text_to_flag(F.col("author_is_moderator")).eqNullSafe(F.col("_mod"))
            & text_to_flag(F.col("translated")).eqNullSafe(F.col("_tr")))
    for c, back in zip(SCORE_COLUMNS, back_scores):
        same = same & back.eqNullSafe(F.col(f"_{c}"))
    return legacy.select("streamer", "message_id", "timestamp", *SCORE_COLUMNS, "author_is_moderator",
                         "translated", same.alias("round_trip"))
