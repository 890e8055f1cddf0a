"""Standing tables: they live on between runs, and a run only adds what is new.

A standing table is a folder of Parquet files that runs append to. Next to its
own columns every row holds two 64-bit hashes of its key. To find out which rows
of a batch are new, a run reads only these hashes. The batch's keys are sent to
them, so the stored rows are neither shuffled nor rewritten, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.operators.keys import small_side

HASHES = ("_key_1", "_key_2")


def key_hashes(key: tuple[str, ...]) -> list[Column]:
    """Two hashes of a key; a null differs from every value and keeps its place."""
    parts = [part for c in key for part in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(*parts).alias(HASHES[0]), F.xxhash64(F.lit("second"), *parts).alias(HASHES[1])]


@dataclass(frozen=True)
class Added:
    """What one load did to a standing table."""

    added: int
    refused: int
    total: int


@dataclass(frozen=True)
class StandingTable:
    """A table at ``folder`` that holds one row per ``key``."""

    spark: SparkSession
    folder: str
    key: tuple[str, ...]

    def exists(self) -> bool:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(self.folder).drop(*HASHES)

    def count(self) -> int:
        return self.spark.read.parquet(self.folder).count() if self.exists() else 0

    def new_rows(self, batch: DataFrame) -> DataFrame:
        """The rows of ``batch`` whose key isn't stored."""
        if not self.exists():
            return batch
        hashed = batch.select("*", *key_hashes(self.key))
        stored = self.spark.read.schema(", ".join(f"{h} long" for h in HASHES)).parquet(self.folder)
        known = stored.join(small_side(hashed.select(*HASHES)), list(HASHES), "left_semi")
        return hashed.join(known, list(HASHES), "left_anti").select(*batch.columns)

    def append(self, rows: DataFrame) -> None:
        """Add rows that are known to be new."""
        rows.select("*", *key_hashes(self.key)).write.mode("append").parquet(self.folder)

    def add(self, batch: DataFrame, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Added:
        """Add the rows of ``batch`` with new keys, completed by ``finish``; stored rows never change.

        ``batch`` holds one row per key and should be stored itself, as it is
        read more than once. If the write is cut off nothing is added, and the
        load can be repeated.
        """
        before, offered = self.count(), batch.count()
        self.append(finish(self.new_rows(batch)))
        total = self.count()
        return Added(total - before, offered - (total - before), total)
