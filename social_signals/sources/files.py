"""File sinks and sources: quoted CSV exports, JSON archives, routed folders."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.session import LISTING_PARALLELISM, run_folder

# Fields keep their leading and trailing white space in both directions.
CSV_OPTIONS = {"header": "true", "quoteAll": "true", "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_READ_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Writes of one routed batch that run at the same time.
LANES = 8

# What opening a file costs, in bytes that could be read in the same time.
OPEN_COST = "spark.sql.files.openCostInBytes"


def _flat(df: DataFrame) -> DataFrame:
    """Nested columns become JSON text, which CSV can hold."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> tuple[str, str]:
    """UTF-8 CSV with a header and every field quoted; no index column.

    Texts such as 'NA', 'null' or 'None' are written as text. Returns the
    path and the DDL schema to read the files back with.
    """
    flat = _flat(df)
    flat.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path, flat.schema.toDDL()


def read_csv(spark: SparkSession, paths: str | list[str], schema: str | T.StructType) -> DataFrame:
    """Headed CSV files (quotes and newlines inside fields survive)."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(paths)


def csv_headers(spark: SparkSession, path: str) -> DataFrame:
    """``(file, header)``: the first line of every CSV file below ``path``.

    Only splits that start at byte 0 of their file can hold a header; inside
    a task rows arrive in file order, so the row with the smallest
    ``monotonically_increasing_id`` of such a split is the file's first line.
    """
    lines = (spark.read.text(path)
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("file"), "value",
                     F.monotonically_increasing_id().alias("_pos")))
    return lines.groupBy("file").agg(F.min_by("value", "_pos").alias("header"))


def concat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every CSV file below ``path``, aligned by column name.

    Files are grouped by header; each group is one scan; groups are unioned
    by name, a column missing from a group being null. Duplicates are kept.
    """
    groups = (csv_headers(spark, path).groupBy("header")
              .agg(F.sort_array(F.collect_list("file")).alias("files")).collect())
    parts = []
    for g in sorted(groups, key=lambda r: r["header"]):
        names = next(csv.reader([g["header"]]))
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        parts.append(read_csv(spark, g["files"], schema))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def clustered(df: DataFrame, by: list[str]) -> DataFrame:
    """Rows of one folder brought together before a partitioned write.

    A rebalance on the folder columns into the session's shuffle partitions
    gives most folders a single file and keeps the writes parallel;
    adaptive execution splits a folder too large for one task, so a hot
    folder does not become one straggling task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.hint("rebalance", n, *by)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Settings to list and read thousands of small files, for as long as the block runs.

    Spark lists every folder in a task of its own and counts each file it opens
    as 4 MB, so a task reads only a few. Here a core lists its share of the
    folders in one task, and a file counts as 64 KiB. Large files are split as before.
    """
    own = {key: spark.conf.get(key) for key in (LISTING_PARALLELISM, OPEN_COST)}
    spark.conf.set(LISTING_PARALLELISM, str(min(int(own[LISTING_PARALLELISM]), spark.sparkContext.defaultParallelism)))
    spark.conf.set(OPEN_COST, "64k")
    try:
        yield
    finally:
        for key, value in own.items():
            spark.conf.set(key, value)


def archive_raw(df: DataFrame, path: str, by: list[str]) -> None:
    """Raw rows as JSON lines, one folder per value of ``by`` (nulls included)."""
    clustered(df, by).write.mode("overwrite").partitionBy(*by).json(path)


def write_routed(df: DataFrame, path: str, by: list[str], fmt: str = "parquet", lanes: int = LANES) -> None:
    """Write ``df`` into ``by`` folders, replacing only the folders it holds.

    A dynamic overwrite moves its folders into place one after another, which
    takes longer than the write itself when there are many. So the folders are
    dealt into ``lanes``, each overwritten by a write of its own at the same
    time. The rows are stored by lane first and each lane reads only its own.
    """
    spark, lane = df.sparkSession, "_lane"
    while lane in df.columns:
        lane = f"_{lane}"
    folder = run_folder(spark, "routed-lanes")
    dealt = df.withColumn(lane, F.pmod(F.xxhash64(*by), F.lit(lanes)).cast("int"))
    dealt.write.partitionBy(lane).parquet(folder)
    stored = spark.read.schema(dealt.schema).parquet(folder)

    def write(n: int) -> None:
        (clustered(stored.where(F.col(lane) == n).drop(lane), by).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*by).format(fmt).save(path))

    with ThreadPoolExecutor(lanes) as pool:
        list(pool.map(write, range(lanes)))


def read_post_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Archived scraped posts: JSON lines, or JSON arrays with ``multi_line``."""
    from social_signals.schemas import SCRAPED_POSTS
    return spark.read.schema(SCRAPED_POSTS).option("multiLine", str(multi_line).lower()).json(path)


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved API response files ``<handle>_<yyyyMMdd>.json`` as ``api_responses`` rows.

    Each file holds one response object; ``file_name`` comes from the file's
    metadata and ``retrieved_at`` from its modification time.
    """
    from social_signals.schemas import API_RESPONSES
    body = T.StructType([f for f in API_RESPONSES.fields if f.name in ("meta", "data")])
    raw = spark.read.schema(body).option("multiLine", "true").json(path)
    return raw.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("retrieved_at"), "meta", "data")


def append_table(df: DataFrame, location: str, fmt: str = "parquet") -> None:
    """Append rows to a table folder (after validation and insert-if-new)."""
    df.write.mode("append").format(fmt).save(location)
