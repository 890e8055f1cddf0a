"""Character n-gram language identification as a Spark job.

Profiles are fitted by an aggregate over labelled text (Dunning, "Statistical
Identification of Language", 1994): each word of letters, lower-cased and
padded with a space on both sides, yields its 1-, 2- and 3-grams; every
label gets an add-one smoothed log-probability for every n-gram of the
vocabulary. A text takes the label that maximises the summed log-probability
of its n-grams; log-probabilities are integers (micro-units), so the sums,
and hence the answers, do not depend on row order or partitioning. Ties go to
the smaller label. A text with no letter, or none of whose n-grams was ever
seen, is ``UNKNOWN``.

A profile holds one row per n-gram with the log-probabilities of all labels, so
a text's n-grams are looked up once and their sums are combined before the only
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_signals.operators.keys import small_side

UNKNOWN = "UNKNOWN"
SCALE = 1_000_000
WORD_PATTERN = r"\p{L}+"


@dataclass(frozen=True)
class Profile:
    """Sorted labels and, per n-gram, an array with one log-probability per label."""

    labels: list[str]
    table: DataFrame | None


def _ngrams(word: Column) -> Column:
    """1-, 2- and 3-grams of a word padded with a space on both sides.

    Overlapping 2- and 3-grams come from a look-ahead capture, so the whole
    list is built by native regular expressions (no per-element lambda).
    """
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    return F.concat(F.regexp_extract_all(word, F.lit("(.)"), 1),
                    F.regexp_extract_all(padded, F.lit("(?=(..))"), 1),
                    F.regexp_extract_all(padded, F.lit("(?=(...))"), 1))


def _words(df: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(WORD_PATTERN), 0)
    return df.select(*keys, F.explode(words).alias("word"))


def fit_profiles(labelled: DataFrame, text_col: str = "text", label_col: str = "lang") -> Profile:
    """The log-probability of every n-gram of the vocabulary under every label.

    ``logp`` is the smoothed log-probability in micro-units (a long). The
    labelled text is read once: its n-gram counts are checkpointed, and the
    label list, vocabulary size and per-label totals (all small) come from
    them. The returned profile is checkpointed too, so detection never
    re-reads the training text.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("lang")) \
        .where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = (_words(rows, ["lang"], "text").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
              .select("lang", "n", F.explode(_ngrams(F.col("word"))).alias("ngram"))
              .groupBy("ngram", "lang").agg(F.sum("n").alias("c"))).checkpoint()
    # One small job: the total per label and,
    # in a row with no label, the vocabulary size.
    per_label = counts.groupBy("lang").agg(F.sum("c").alias("v"))
    vocab_row = counts.agg(F.count_distinct("ngram").alias("v")).select(F.lit(None).cast("string").alias("lang"), "v")
    stats = per_label.unionByName(vocab_row).collect()
    totals = {r["lang"]: r["v"] for r in stats if r["lang"] is not None}
    vocab = next(r["v"] for r in stats if r["lang"] is None)
    labels = sorted(totals)
    by_gram = counts.groupBy("ngram").agg(F.map_from_entries(F.collect_list(F.struct("lang", "c"))).alias("m"))
    logp = [F.round(F.log((F.coalesce(F.try_element_at("m", F.lit(lang)), F.lit(0)) + 1)
                          / F.lit(float(totals[lang] + vocab))) * SCALE).cast("long") for lang in labels]
    return Profile(labels, by_gram.select("ngram", F.array(*logp).alias("logp")).checkpoint() if labels else None)


def detect(df: DataFrame, profile: Profile, key: str, text_col: str,
           out_col: str = "language") -> DataFrame:
    """``(key, out_col)`` for every row of ``df``: the most likely label.

    ``key`` must identify rows of ``df`` (for instance a text itself). Inside
    the job each key travels as a pair of 64-bit hashes, so shuffled n-gram
    and score rows never carry a long text; the keys are joined back once at
    the end, by a shuffle, as a broadcast would pass every text's result through the driver. A null key is never detected, and without any label every text is
    ``UNKNOWN``.
    """
    if not profile.labels:
        return df.select(key, F.lit(UNKNOWN).alias(out_col)).distinct()
    hashes = [F.xxhash64(F.col(key)).alias("_h1"), F.xxhash64(F.lit("detect"), F.col(key)).alias("_h2")]
    texts = df.where(F.col(text_col).isNotNull() & F.col(key).isNotNull()) \
        .select(*hashes, F.col(text_col).alias("_text"))
    grams = _words(texts, ["_h1", "_h2"], "_text").select("_h1", "_h2", F.explode(_ngrams(F.col("word"))).alias("ngram"))
    sums = [F.sum(F.get("logp", F.lit(i))).alias(f"s{i}") for i in range(len(profile.labels))]
    scores = grams.join(small_side(profile.table), "ngram").groupBy("_h1", "_h2").agg(*sums)
    # The first of equal scores belongs to the smaller label.
    totals = F.array(*[F.col(f"s{i}") for i in range(len(profile.labels))])
    label = F.array_position(totals, F.array_max(totals)).cast("int")
    best = scores.select("_h1", "_h2", F.element_at(F.array(*map(F.lit, profile.labels)), label).alias("_best"))
    keys = df.select(key).distinct().select(key, *hashes)
    return (keys.join(best.hint("merge"), ["_h1", "_h2"], "left")
            .select(key, F.coalesce(F.col("_best"), F.lit(UNKNOWN)).alias(out_col)))
