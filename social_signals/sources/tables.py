"""Scans of the landed input tables.

Each input lives at ``<base>/<name>.parquet`` (a file or a folder of files)
and is read with its declared schema. Several loads keep "the first row in
table order", so a scan can carry ``_ord``: the file path and the row's
index inside that file. Comparing ``_ord`` gives file order, then row order,
independent of how Spark splits or schedules the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals import schemas

ORDER = "_ord"

# Inputs of long texts, whose scans feed CPU-heavy text work (n-grams).
TEXT_HEAVY = frozenset({"documents"})


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def order_column() -> Column:
    """Table order of a parquet row: (file path, row index within the file)."""
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def read_input(spark: SparkSession, base: str, name: str, ordered: bool = False,
               columns: list[str] | None = None) -> DataFrame:
    """Scan input ``name`` with its declared schema.

    ``columns`` prunes the scan; ``ordered`` adds the ``_ord`` column. An
    input of long texts that scans in fewer splits than there are cores is
    spread over the cores (see ``spread``).
    """
    schema = schemas.INPUTS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(base, name))
    cols = [F.col(c) for c in (columns or df.columns)]
    if ordered:
        cols.append(order_column().alias(ORDER))
    scan = df.select(*cols)
    return spread(scan) if name in TEXT_HEAVY else scan


def spread(scan: DataFrame) -> DataFrame:
    """A table scan over at least as many partitions as the cluster has cores.

    Text work (regular expressions, n-grams, validation) is CPU-bound; a
    table stored as a few large row groups scans in a few tasks, so it is
    redistributed round-robin first. A scan that already has enough splits,
    as large tables do, is left alone. Only call it on plain scans: their
    split count is known without running anything.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() < cores:
        return scan.repartition(cores * 2)
    return scan
