"""Sharding documents by best-fit-decreasing bin packing.

Groups of equal texts are never split. Taken from the largest to the smallest,
each enters the shard with the least room that still holds it, found in a
balanced tree; the smallest capacity that needs no more than the wanted number
of shards is used, so shards come out nearly equal.

Groups of one size are interchangeable, so the packing sees each size once, with
the number of its groups. That list grows at most with the square root of the
corpus: n different sizes take up at least n * n / 2 bytes.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_signals.llm.common import free_name, read_table, written
from social_signals.operators.keys import small_side


class _Node:
    __slots__ = ("key", "rank", "left", "right")

    def __init__(self, key: tuple[int, int], rank: float):
        self.key, self.rank, self.left, self.right = key, rank, None, None


def _split(node: _Node | None, key: tuple[int, int]) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, rest = _split(node.right, key)
        return node, rest
    rest, node.left = _split(node.left, key)
    return rest, node


def _join(a: _Node | None, b: _Node | None) -> _Node | None:
    if a is None or b is None:
        return a or b
    if a.rank > b.rank:
        a.right = _join(a.right, b)
        return a
    b.left = _join(a, b.left)
    return b


def pack(runs: list[tuple[int, int]], capacity: int, most: int | None = None) -> list[tuple[int, int, int]] | None:
    """Where groups go: (size, bin, number of groups), in the order of packing.

    ``runs`` holds sizes with their numbers of groups, the largest size first.
    Bins are kept in a tree ordered by room and balanced by random ranks. The
    tightest bin that holds a group stays the tightest for the next one of that
    size, so it takes as many as fit. A size above the capacity gets a bin of
    its own. None if more than ``most`` bins are needed.
    """
    rng, tree, bins, out = random.Random(0), None, 0, []
    for size, count in runs:
        while count:
            tight, fits = _split(tree, (size, -1))
            if fits is None:
                room, number, bins = max(capacity, size), bins, bins + 1
                if most is not None and bins > most:
                    return None
            else:
                first = fits
                while first.left is not None:
                    first = first.left
                (room, number) = first.key
                fits = _split(fits, (room, number + 1))[1]
            taken = min(count, room // size)
            count -= taken
            tree = _join(tight, fits)
            low, high = _split(tree, (room - taken * size, number))
            tree = _join(_join(low, _Node((room - taken * size, number), rng.random())), high)
            out.append((size, number, taken))
    return out


def pack_evenly(runs: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """``pack`` with the least capacity, to a ten-thousandth, that needs at most ``shards`` bins.

    A group that outweighs an even share of what is left has a bin of its own.
    """
    runs, alone, total = list(runs), [], sum(size * count for size, count in runs)
    while len(alone) < shards - 1 and runs and runs[0][0] * (shards - len(alone)) > total:
        size, count = runs[0]
        runs[:1] = [(size, count - 1)] if count > 1 else []
        alone.append((size, len(alone), 1))
        total -= size
    left = shards - len(alone)
    low, high, best = max(1, -(-total // left)), max(1, total), []
    width = step = max(1, low // 10_000)
    while low <= high:  # widen from the ideal size, then halve the gap
        middle = min(low + width, high)
        packed = pack(runs, middle, left)
        if packed is not None:
            best, high = packed, middle - step
            width = max((high - low) // 2, 0)
        else:
            low, width = middle + 1, width * 2
    return alone + [(size, number + len(alone), count) for size, number, count in best]


def place_groups(rows: DataFrame, shards: int) -> DataFrame:
    """The shard of every group: key, shard; ``rows`` gives the key and size of each row."""
    groups = with_slots(rows.groupBy("key").agg(F.sum("size").alias("size")), "size", "place")
    runs = sorted(map(tuple, groups.groupBy("size").agg(F.count(F.lit(1))).collect()), reverse=True)
    spans, first, before = [], 0, None
    for size, shard, count in pack_evenly(runs, shards):
        first = first if size == before else 0
        spans.append((size, first, first + count, shard))
        first, before = first + count, size
    spans = small_side(rows.sparkSession.createDataFrame(spans, "size long, first long, last long, shard int"))
    return groups.join(spans, "size").where("place >= first and place < last").select("key", "shard")


def text_key(text: str) -> Column:
    """Equal for equal texts; a null text counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def text_size(text: str) -> Column:
    """The UTF-8 length of a text, 0 for null, plus 1."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_by_size(docs: DataFrame, shards: int, text: str = "text", to: str = "shard") -> DataFrame:
    """``docs`` with the shard (0 to ``shards`` - 1) of each row in column ``to``.

    A row's size is the UTF-8 length of its text plus 1. Equal texts share a
    shard, null counting as empty, so a text that outweighs a shard makes its
    shard larger than the rest. A column already named ``to`` is replaced; all
    others stay, whatever their names.
    """
    placed = place_groups(docs.select(text_key(text).alias("key"), text_size(text).alias("size")), shards)
    key, own = free_name(docs, "key"), free_name(docs, "own")
    return (docs.withColumn(key, text_key(text)).join(placed.select(F.col("key").alias(key), F.col("shard").alias(own)), key)
            .select(*[F.col(f"`{c}`") for c in docs.columns if c != to], F.col(own).alias(to)))


def with_slots(rows: DataFrame, shard: str = "shard", to: str = "slot") -> DataFrame:
    """``rows`` numbered from 0 without gaps inside each shard.

    The rows are stored first; each file numbers its rows of a shard, after the
    rows of that shard in earlier files.
    """
    file, row, offset, place = (free_name(rows, stem) for stem in ("file", "row", "offset", "place"))
    stored = written(rows, "shards")
    stored = stored.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
    sizes = stored.groupBy(shard, file).agg(F.count(F.lit(1)).alias(place))
    earlier = Window.partitionBy(shard).orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    offsets = small_side(sizes.select(shard, file, F.coalesce(F.sum(place).over(earlier), F.lit(0)).alias(offset)))
    inside = F.row_number().over(Window.partitionBy(shard, file).orderBy(row))
    return stored.withColumn(place, inside).join(offsets, [shard, file]).select(
        *[F.col(f"`{c}`") for c in rows.columns], (F.col(offset) + F.col(place) - 1).alias(to))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    rows = read_table(spark, base, "documents").select(
        "doc_id", text_size("text").alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), text_key("text").alias("key"))
    placed = rows.join(place_groups(rows, 8), "key").select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard")
    return with_slots(placed).withColumn("grown_shard", F.lit(None).cast("int"))
