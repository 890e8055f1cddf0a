"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is the bytes it should contribute over the bytes it
has. Each document draws its number of copies from a Poisson distribution with
that mean, by inverting the distribution at a uniform number hashed from the
document, so the same input always gives the same mixture and no step needs to
know what others drew. The copies are then shuffled over all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.llm.common import free_name, read_table
from social_signals.operators.keys import small_side

# Larger means are drawn as a sum of parts of at most this mean, for which a
# table of 80 counts covers all but 1e-30 of the distribution.
PART_MEAN = 16
TABLE = 80


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, temperature: float = 0.5,
                     growth: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """Per source: the mean number of copies (``_rate``) that gives it its weight.

    Without ``weights``, a source weighs its bytes to the power ``temperature``,
    which lifts small sources and damps large ones. A source missing from
    ``weights`` weighs nothing. The mixture has ``growth`` times the bytes of
    ``docs``. Each row counts one byte besides its text.
    """
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("double").alias("_bytes"))
    weight = F.pow("_bytes", F.lit(temperature))
    if weights is not None:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("_source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    sizes = sizes.withColumn("_weight", weight)
    total = sizes.agg(F.sum("_bytes").alias("bytes"), F.sum("_weight").alias("weight")).first()
    rate = F.col("_weight") / F.lit(total.weight or 1.0) * F.lit((total.bytes or 0.0) * growth) / F.col("_bytes")
    return sizes.select("_source", rate.alias("_rate"))


def _distribution(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson distribution."""
    log_factorial = lambda k: F.aggregate(F.sequence(F.lit(1), F.greatest(k, F.lit(1))), F.lit(0.0), lambda a, i: a + F.log(i.cast("double")))
    mass = F.transform(F.sequence(F.lit(0), F.lit(TABLE)), lambda k: F.exp(k * F.log(mean) - mean - log_factorial(k)))
    return F.transform(F.sequence(F.lit(1), F.lit(TABLE)), lambda k: F.aggregate(F.slice(mass, F.lit(1), k), F.lit(0.0), lambda a, p: a + p))


def mix_sources(docs: DataFrame, rates: DataFrame, source: str = "source", doc_id: str = "doc_id",
                text: str = "text", seed: int = 17, copy: str = "copy") -> DataFrame:
    """``docs`` repeated by their sources' rates, in random order, with the copy's number from 1.

    The draw depends on the seed, doc_id and text, so identical rows are
    repeated alike; documents that draw 0 are absent. Null is a source like any
    other. A column already named ``copy`` is replaced; all others stay, whatever
    their names.
    """
    own, parts, table, key, copies, order = (free_name(docs, stem) for stem in ("source", "parts", "table", "key", "copies", "order"))
    count = F.greatest(F.ceil(F.col("_rate") / PART_MEAN), F.lit(1)).cast("int")
    tables = small_side(rates.where("_rate > 0").select(F.col("_source").alias(own), count.alias(parts), _distribution(F.col("_rate") / count).alias(table)))
    uniform = lambda part: F.xxhash64(F.col(key), part).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    drawn = F.aggregate(F.sequence(F.lit(1), F.col(parts)), F.lit(0),
                        lambda n, part: n + F.size(F.filter(table, lambda p: p <= uniform(part))))
    mixed = (docs.withColumn(key, F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))).join(tables, F.col(source).eqNullSafe(F.col(own)))
             .withColumn(copies, drawn).where(F.col(copies) > 0)
             .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))))
    kept = [F.col(f"`{c}`") for c in docs.drop(copy).columns]
    return mixed.select(*kept, copy, F.xxhash64(key, copy).alias(order)).repartition(order).sortWithinPartitions(order).drop(order)


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents, repeated so that sources weigh the square root of their bytes."""
    docs = read_table(spark, base, "documents")
    return mix_sources(docs, repetition_rates(docs))
