"""Rule-based lexicon sentiment scoring as a Spark job.

The method follows the published VADER rules (Hutto and Gilbert, ICWSM
2014): each whitespace token takes its valence from a lexicon, adjusted for
ALL-CAPS emphasis in mixed-case text, for degree words and negations among
the three preceding tokens, for a contrastive 'but', and for exclamation
marks. The compound score is ``s / sqrt(s*s + ALPHA)``; the positive,
neutral and negative shares split the positive mass, the negative mass and
the count of neutral tokens and sum to 1.

Texts are scored once each: every token is exploded together with its three
predecessors, the lexicon is joined as a broadcast side of checked size, and
tokens without a valence drop out before anything is shuffled. What is worked out
per text is joined by a shuffle, never sent through the driver. The sums are
exact integers (micro-units), so a score never depends on the order in which
partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_signals.functions.text import whitespace_tokens
from social_signals.operators.keys import small_side

# Rule constants of the published method, kept as parameters.
CAPS_BOOST = 0.733
NEGATION_SCALAR = -0.74
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
ALPHA = 15.0
# Degree words lose strength with distance: the 2nd and 3rd preceding token.
DISTANCE_DAMPING = (1.0, 0.95, 0.9)

SCALE = 1_000_000  # valences are summed as integer micro-units
SCORES = ("sentiment", "how_positive", "how_neutral", "how_negative")


def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """One row per lower-cased token: valence, booster step, negation flag."""
    tok = F.lower(F.trim(F.col("token")))
    return (lexicon.where(F.col("kind").isin("valence", "booster", "negation"))
            .groupBy(tok.alias("word"))
            .agg(F.max(F.when(F.col("kind") == "valence", F.col("weight"))).alias("valence"),
                 F.max(F.when(F.col("kind") == "booster", F.col("weight"))).alias("booster"),
                 F.max(F.col("kind") == "negation").alias("negation")))


def scoring_tables(lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words with a valence, and the words that change the valence of others; for many calls, prepare them once."""
    entries = lexicon_table(lexicon)
    return (small_side(entries.where("valence <> 0").select("word", "valence")),
            small_side(entries.where("booster is not null or negation").select("word", "booster", "negation")))


def _in_context(word: Column, at: Column) -> Column:
    """A token with its side of the first 'but' and its three predecessors."""
    before = [(f"{name}{n}", F.get(f"_{field}", at - n)) for n in (1, 2, 3) for name, field in (("w", "words"), ("u", "upper"))]
    return F.struct(word.alias("word"), F.get("_upper", at).alias("u0"), F.signum(at - F.col("_but")).alias("side"),
                    *[value.alias(name) for name, value in before])


def score_texts(texts: DataFrame, lexicon: DataFrame | tuple[DataFrame, DataFrame], text_col: str = "text") -> DataFrame:
    """Scores of each distinct non-null text: ``text_col`` plus the four scores.

    ``texts`` may hold repeats; each text is scored once. ``lexicon`` is the
    lexicon or its ``scoring_tables``.
    """
    distinct = (texts.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull())
                .distinct()
                .withColumn("_k1", F.xxhash64("_text"))
                .withColumn("_k2", F.xxhash64(F.lit("s"), "_text")))
    valences, context = lexicon if isinstance(lexicon, tuple) else scoring_tables(lexicon)
    texts = distinct.withColumn("_tokens", whitespace_tokens("_text"))
    texts = texts.select("_text", "_k1", "_k2",
                         F.transform("_tokens", lambda t: F.regexp_replace(F.lower(t), r"^\p{P}+|\p{P}+$", "")).alias("_words"),
                         F.transform("_tokens", lambda t: t.rlike(r"\p{Lu}") & ~t.rlike(r"\p{Ll}")).alias("_upper"))
    # Each token carries its context: whether the text mixes cases, where it
    # stands to the first 'but' (null without one), and its three predecessors.
    mixed = F.array_contains("_upper", True) & F.array_contains("_upper", False)
    but = F.array_position("_words", "but")
    texts = texts.withColumn("_mixed", mixed).withColumn("_but", F.when(but > 0, but - 1))
    tokens = (texts.select("_k1", "_k2", "_mixed", F.explode(F.transform("_words", _in_context)).alias("t"))
              .select("_k1", "_k2", "_mixed", "t.*"))
    tokens = tokens.join(valences, "word")
    for n in (1, 2, 3):
        renamed = [F.col("word").alias(f"w{n}"), F.col("booster").alias(f"b{n}"), F.col("negation").alias(f"n{n}")]
        tokens = tokens.join(context.select(*renamed), f"w{n}", "left")

    v = F.col("valence")
    caps = F.when(F.col("u0") & F.col("_mixed"), F.signum(v) * CAPS_BOOST).otherwise(0.0)
    boost = F.lit(0.0)
    for n, damp in zip((1, 2, 3), DISTANCE_DAMPING):
        step = F.col(f"b{n}") * damp
        step = step + F.when(F.col(f"u{n}") & F.col("_mixed"), F.signum(F.col(f"b{n}")) * CAPS_BOOST).otherwise(0.0)
        boost = boost + F.coalesce(step, F.lit(0.0))
    adjusted = v + caps + F.signum(v) * boost
    negated = F.coalesce("n1", F.lit(False)) | F.coalesce("n2", F.lit(False)) | F.coalesce("n3", F.lit(False))
    adjusted = F.when(negated, adjusted * NEGATION_SCALAR).otherwise(adjusted)
    adjusted = F.when(F.col("side") < 0, adjusted * BUT_BEFORE).when(F.col("side") > 0, adjusted * BUT_AFTER).otherwise(adjusted)
    micro = F.round(adjusted * SCALE).cast("long")

    sums = (tokens.select("_k1", "_k2", micro.alias("m")).where("m <> 0")
            .groupBy("_k1", "_k2")
            .agg(F.sum("m").alias("s"), F.count(F.lit(1)).alias("felt"),
                 F.sum(F.when(F.col("m") > 0, F.col("m") + SCALE).otherwise(0)).alias("pos"),
                 F.sum(F.when(F.col("m") < 0, -F.col("m") + SCALE).otherwise(0)).alias("neg")))

    bangs = F.least(F.length("_text") - F.length(F.regexp_replace("_text", "!", "")), F.lit(EXCLAMATION_MAX))
    scored = distinct.select("_text", "_k1", "_k2", (bangs * int(EXCLAMATION_STEP * SCALE)).alias("ep"),
                             F.size(whitespace_tokens("_text")).alias("tokens")) \
        .join(sums.hint("merge"), ["_k1", "_k2"], "left")
    s = F.coalesce(F.col("s"), F.lit(0))
    s = F.when(s > 0, s + F.col("ep")).when(s < 0, s - F.col("ep")).otherwise(s) / SCALE
    pos = F.coalesce(F.col("pos"), F.lit(0)).cast("double")
    neg = F.coalesce(F.col("neg"), F.lit(0)).cast("double")
    neu = ((F.col("tokens") - F.coalesce(F.col("felt"), F.lit(0))) * SCALE).cast("double")
    pos, neg = (F.when(pos > neg, pos + F.col("ep")).otherwise(pos),
                F.when(neg > pos, neg + F.col("ep")).otherwise(neg))
    total = pos + neg + neu
    compound = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s / F.sqrt(s * s + F.lit(ALPHA))))
    return scored.select(
        F.col("_text").alias(text_col),
        F.round(compound, 4).alias("sentiment"),
        F.when(total > 0, F.round(pos / total, 4)).otherwise(0.0).alias("how_positive"),
        F.when(total > 0, F.round(neu / total, 4)).otherwise(1.0).alias("how_neutral"),
        F.when(total > 0, F.round(neg / total, 4)).otherwise(0.0).alias("how_negative"),
    )


def with_scores(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """``df`` plus the four scores of its ``text_col``; null text scores null."""
    scored = score_texts(df.select(F.col(text_col).alias("_scored_text")), lexicon, "_scored_text")
    out = df.join(scored, df[text_col] == scored["_scored_text"], "left")
    return out.drop("_scored_text")
