"""Keyed loads: first row per key, insert-if-new, gap-free ids, small sides.

"First in table order" is an aggregate (``min_by`` over the ``_ord`` column),
not a window, so Spark combines copies map-side before the shuffle and a key
with millions of redelivered copies never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.sources.tables import ORDER

# Side tables larger than this (in rows or estimated bytes) are joined with a
# shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def first_per_key(df: DataFrame, keys: list[str], order: Column | str = ORDER) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``order``.

    Null key values form their own group. The order column is kept.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, order_col).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]))


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def insert_new(target: DataFrame, batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Idempotent load: rows of ``batch`` whose key is not stored yet.

    ``batch`` must hold one row per key already. Returns ``(new_rows,
    new_table)``; stored rows never change, so loading twice adds nothing.
    """
    stored = target.select(*keys).distinct()
    new_rows = batch.join(stored, null_safe_on(batch, stored, keys), "left_anti")
    return new_rows, target.unionByName(new_rows.select(*target.columns))


def row_bytes(df: DataFrame) -> Column:
    """An estimate of a row's size: text and binary lengths, nested values as
    JSON, eight bytes for any other value, plus a fixed row overhead."""
    sizes = [F.lit(16)]
    for field in df.schema.fields:
        c = df[field.name]
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    return reduce(lambda a, b: a + b, sizes)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
               max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it is proven to be small.

    One bounded job reads at most ``max_rows + 1`` rows and sums their
    estimated size; the side is broadcast only when it holds at most
    ``max_rows`` rows and ``max_bytes`` bytes. A larger side is returned
    unmarked and joined by shuffle.
    """
    head = df.limit(max_rows + 1)
    stats = head.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(head)).alias("bytes")).first()
    if stats["rows"] <= max_rows and (stats["bytes"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df


def assign_ids(df: DataFrame, order: list[Column], bucket: list[Column],
               first_id: int = 1, id_col: str = "id") -> DataFrame:
    """Gap-free ids ``first_id, first_id + 1, ...`` following ``order``.

    ``bucket`` must be a prefix of ``order`` (for instance the file name and a
    block of line numbers). Rows are numbered inside each bucket in parallel;
    a running sum over the small table of bucket sizes gives each bucket its
    offset, so no step ever sorts the whole table in one task.
    """
    names = [f"_b{i}" for i in range(len(bucket))]
    with_bucket = df.select("*", *[b.alias(n) for b, n in zip(bucket, names)])
    in_bucket = Window.partitionBy(*names).orderBy(*order)
    ranked = with_bucket.withColumn("_rank", F.row_number().over(in_bucket))
    sizes = with_bucket.groupBy(*names).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(*[F.col(n).asc_nulls_first() for n in names]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(*names, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = ranked.join(small_side(offsets), null_safe_on(ranked, offsets, names))
    return joined.select(
        (F.lit(first_id) + F.col("_offset") + F.col("_rank") - 1).alias(id_col),
        *[ranked[c] for c in df.columns])


def next_id(df: DataFrame, first_id: int = 1) -> DataFrame:
    """One row: the next free id after numbering ``df`` from ``first_id``."""
    return df.agg((F.lit(first_id) + F.count(F.lit(1))).alias("next_id"))

