"""Helpers shared by the corpus operators: words, stored tables, row picks."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.session import run_folder
from social_signals.sources.tables import table_path

# Digits, letters a-z and every byte of a non-ASCII character belong to words;
# A-Z become a-z; any other byte becomes a space.
_WORD_BYTES = bytes(
    b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256))

# Bytes of one text that are split into words at a time.
_SLICE = 1 << 20

# Bytes of rows that Spark hands to Python at a time.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def word_slices(text: bytes | None) -> Iterator[list[bytes]]:
    """The lower-cased words of a UTF-8 text, in lists of about a megabyte of text."""
    clean = (text or b"").translate(_WORD_BYTES)
    start = 0
    while start < len(clean):
        end = clean.find(b" ", start + _SLICE)
        end = len(clean) if end < 0 else end
        yield clean[start:end].split()
        start = end


def word_hashes(text: bytes | None) -> np.ndarray:
    """One 32-bit hash per word of a UTF-8 text."""
    parts = [np.fromiter(map(crc32, words), np.uint32, len(words)) for words in word_slices(text)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def mix64(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` doesn't have yet, in any case of letters."""
    taken = {c.lower() for c in df.columns}
    name = f"_{stem}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def utf8(column: str) -> Column:
    """A text column as bytes, which Arrow hands to Python without decoding."""
    return F.col(column).cast("string").cast("binary")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """An input table at ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python four megabytes at a time, unless the session has a limit of its own.

    Otherwise Spark counts 10,000 rows a batch, and long texts fill the memory of every worker.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored once below ``spark.checkpoint.dir`` and read back."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def id_remainder(column: str, modulus: int) -> Column:
    """crc32 of an id's decimal text, modulo ``modulus``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % modulus, F.lit(-1))
