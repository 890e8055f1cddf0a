"""Documents to training shards: filter, de-duplicate, decontaminate, mix, shard.

Each stage takes the session, the documents its predecessor kept and the folder
of input tables. ``run`` stores every stage's result as Parquet below
``spark.checkpoint.dir`` and hands the next stage what it reads back. Stages that
read texts in Python limit the session's batches; ``run`` lifts that limit again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from social_signals.llm.common import BATCH_BYTES, free_name, limit_batches, read_table, written

SHARDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity cut; the classifier learns from the labelled ones."""
    limit_batches(spark)
    model = toxicity.fit_on(docs, read_table(spark, sf_dir, "labels"), toxicity.learnable())
    score = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, model, to=score).where(F.col(score) < toxicity.CUT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    limit_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    limit_batches(spark)
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated to their sources' target weights, in random order."""
    return mixing.mix_sources(docs, mixing.repetition_rates(docs), copy=free_name(docs, "copy")).select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard."""
    return sharding.shard_by_size(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, own = read_table(spark, sf_dir, "documents"), spark.conf.get(BATCH_BYTES, None)
    try:
        for name, stage in STAGES:
            docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    finally:
        if own is None:
            spark.conf.unset(BATCH_BYTES)
    return docs
