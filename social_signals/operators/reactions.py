"""Packed message reactions: ``emoji (n),emoji (n)`` into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_signals.operators.keys import small_side

# A well-formed piece (trimmed): the emoji, one space, then a count in brackets.
PIECE_PATTERN = r"(?s)^(.*) \((\d+)\)$"


def reaction_pieces(messages: DataFrame, id_col: str = "id", col: str = "reactions",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``(msgid, position, piece)``: trimmed non-empty pieces split on runs of commas.

    Columns named in ``keep`` are carried from each message to its pieces.
    """
    pieces = F.filter(F.transform(F.split(F.col(col), ",+", -1), lambda p: F.trim(p)), lambda p: p != F.lit(""))
    return (messages.where(F.col(col).isNotNull())
            .select(F.col(id_col).alias("msgid"), *keep, F.posexplode(pieces).alias("pos", "piece"))
            .select("msgid", *keep, (F.col("pos") + 1).cast("int").alias("position"), "piece"))


def parse_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces plus ``emoji``, ``counter`` and ``well_formed``."""
    emoji = F.trim(F.regexp_extract("piece", PIECE_PATTERN, 1))
    digits = F.regexp_extract("piece", PIECE_PATTERN, 2)
    counter = F.when(digits != "", digits.try_cast("long"))
    ok = F.col("piece").rlike(PIECE_PATTERN) & (emoji != "") & counter.isNotNull()
    return pieces.select("*", emoji.alias("emoji"), counter.alias("counter"), ok.alias("well_formed"))


def name_emoji(reactions: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Adds ``emoji_translated``: the emoji's known name, else the emoji itself."""
    names = small_side(lexicon.where(F.col("kind") == "emoji")
                       .groupBy(F.col("token").alias("_emoji")).agg(F.min("label").alias("_label")))
    joined = reactions.join(names, reactions["emoji"] == names["_emoji"], "left")
    return joined.select(*reactions.columns, F.coalesce("_label", "emoji").alias("emoji_translated"))
