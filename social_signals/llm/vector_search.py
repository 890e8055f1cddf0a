"""Exact top-k search by inner product over a bit-sliced index.

Vector components become integers, and the index stores them column by column
and bit by bit: one bitmap over a block of rows for each bit of each component.
A query adds the slices with bitmap arithmetic, weighted by its own bits, which
gives the score of every row of the block as slices again. Walking these from
the most significant slice down narrows the rows to the best k; rows that tie
at the boundary are resolved by their ids. No score is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_signals.llm.common import read_table, written

SCALE = 1024
# Rows of one index block, and queries answered against a block at a time.
BLOCK_ROWS = 8192
QUERY_ROWS = 512


def quantised(vector: str) -> Column:
    """floor(1024 x) of each component; null if the vector is null, empty or has a null or non-finite one."""
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    return F.when(F.coalesce(usable, F.lit(False)), whole)


def slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps [component, bit, word] of ``values`` [row, component] above each component's least value."""
    least = values.min(0)
    above = (values - least).T.astype(np.uint64)
    bits = max(1, int(above.max()).bit_length())
    padded = np.zeros((above.shape[0], -(-above.shape[1] // 64) * 64), np.uint64)
    padded[:, :above.shape[1]] = above
    planes = [np.packbits((padded >> np.uint64(b) & np.uint64(1)).astype(np.uint8), axis=1, bitorder="little").view(np.uint64)
              for b in range(bits)]
    return np.stack(planes, 1), least


def _add(sums: list[list[np.ndarray]], weight: int, plane: np.ndarray) -> None:
    """Add a bitmap of the given weight: three bitmaps of one weight become one, and one of the next."""
    while True:
        while len(sums) <= weight:
            sums.append([])
        sums[weight].append(plane)
        if len(sums[weight]) < 3:
            return
        a, b, c = sums[weight]
        either = a ^ b
        sums[weight] = [either ^ c]
        plane, weight = (a & b) | (either & c), weight + 1


def scores(planes: np.ndarray, least: np.ndarray, queries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Score slices [query, word], least significant first, and what to add to each query's scores.

    A negative weight counts the complement of its component, so only sums occur.
    """
    bits = planes.shape[1]
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    size, negative = np.abs(queries), queries < 0
    sums: list[list[np.ndarray]] = []
    for d in range(queries.shape[1]):
        flip = np.where(negative[:, d], ones, np.uint64(0))[:, None]
        use = [(j, np.where(size[:, d] >> j & 1, ones, np.uint64(0))[:, None]) for j in range(int(size[:, d].max()).bit_length())]
        for b in range(bits):
            plane = planes[d, b] ^ flip
            for j, mask in use:
                _add(sums, b + j, plane & mask)
    out, weight, empty = [], 0, np.zeros((len(queries), planes.shape[2]), np.uint64)
    while weight < len(sums):  # at most two bitmaps of a weight are left: carry them up
        if len(sums[weight]) == 2:
            a, b = sums[weight]
            sums[weight] = [a ^ b]
            _add(sums, weight + 1, a & b)
        out.append(sums[weight][0] if sums[weight] else empty)
        weight += 1
    offset = (queries * least).sum(1) - (size * negative).sum(1) * ((1 << bits) - 1)
    return out, offset


def _count(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(rows).sum(1, dtype=np.int64)


def best_rows(score: list[np.ndarray], valid: np.ndarray, k: int) -> np.ndarray:
    """Bitmap of the rows that are among the k best of each query, with all that tie for the last place."""
    sure, open_ = np.zeros_like(valid), valid.copy()
    for plane in reversed(score):
        high = open_ & plane
        many = (_count(sure | high) >= k)[:, None]
        sure = np.where(many, sure, sure | high)
        open_ = np.where(many, high, open_ & ~plane)
    return sure | open_


def search_block(ids: np.ndarray, planes: np.ndarray, least: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of a block for each query: query ids, row ids, scores."""
    score, offset = scores(planes, least, queries)
    rows = np.zeros(planes.shape[2] * 64, np.uint8)
    rows[:len(ids)] = 1
    valid = np.repeat(np.packbits(rows, bitorder="little").view(np.uint64)[None], len(queries), 0)
    order = np.argsort(ids, kind="stable")
    low, high = np.searchsorted(ids[order], query_ids), np.searchsorted(ids[order], query_ids, side="right")
    for q in np.flatnonzero(high > low):
        for row in order[low[q]:high[q]]:
            valid[q, row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
    chosen = np.unpackbits(best_rows(score, valid, k).view(np.uint8), axis=1, bitorder="little")
    q, row = np.nonzero(chosen)
    total = offset[q].copy()
    for weight, plane in enumerate(score):
        total += (plane[q, row // 64] >> (row % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << weight
    found = ids[row]
    order = np.lexsort((found, -total, q))
    q, found, total = q[order], found[order], total[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[place < k]], found[place < k], total[place < k]


INDEX = "part int, ids binary, planes binary, least binary, dims int"


def build_index(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per block of at most ``BLOCK_ROWS`` usable vectors, as bitmaps.

    Vectors without an id or with unusable components are left out. Vectors of
    different lengths are kept in different blocks.
    """
    usable = vectors.select(F.col(vec_id).cast("long").alias("id"), quantised(vector).alias("v")).where("id is not null and v is not null")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def packed(dims: int, full: bool) -> Iterator[pa.RecordBatch]:
            ids, values = (np.concatenate(x) for x in zip(*waiting[dims]))
            while len(ids) >= (BLOCK_ROWS if full else 1):
                planes, least = slices(values[:BLOCK_ROWS])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([0], pa.int32()), "ids": [ids[:BLOCK_ROWS].tobytes()], "planes": [planes.tobytes()],
                    "least": [least.tobytes()], "dims": pa.array([dims], pa.int32())})
                ids, values = ids[BLOCK_ROWS:], values[BLOCK_ROWS:]
            waiting[dims] = [(ids, values)]

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            lengths, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(lengths)
            for dims in np.unique(lengths):
                own = np.flatnonzero(lengths == dims)
                values = flat[(ends[own] - dims)[:, None] + np.arange(dims)]
                waiting.setdefault(int(dims), []).append((ids[own], values))
                if sum(len(x[0]) for x in waiting[int(dims)]) >= BLOCK_ROWS:
                    yield from packed(int(dims), True)
        for dims in waiting:
            yield from packed(dims, False)

    return usable.mapInArrow(blocks, INDEX)


def search(index: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` best rows of the index: query_id, rank (from 1), vec_id, score.

    Ties go to the smaller id. Rows with the query's own id are no candidates;
    neither are vectors of another length. Queries are dealt into groups of
    about ``QUERY_ROWS``, and every group meets every block of the index.
    """
    asked = queries.select(F.col(vec_id).cast("long").alias("id"), quantised(vector).alias("v")).where("id is not null and v is not null")
    asked = asked.dropDuplicates(["id"])
    groups = max(1, -(-asked.count() // QUERY_ROWS))
    batches = (asked.groupBy(F.size("v").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"))
               .agg(F.collect_list(F.struct("id", "v")).alias("queries")))
    met = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).join(batches, ["part", "dims"])

    def answers(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in range(batch.num_rows):
                ids, planes, least, own = (batch.column(n)[row] for n in ("ids", "planes", "least", "queries"))
                ids, least = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(least.as_py(), np.int64)
                planes = np.frombuffer(planes.as_py(), np.uint64).reshape(len(least), -1, -(-len(ids) // 64))
                own = own.values
                vectors = own.field("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(least))
                found = search_block(ids, planes, least, own.field("id").to_numpy(), vectors, k)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    near = met.select("ids", "planes", "least", "queries").repartition(F.xxhash64("ids", F.col("queries")[0]["id"])).mapInArrow(
        answers, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, base, "embeddings")
    index = written(build_index(vectors), "vector-index")
    return search(index, vectors.where("vec_id % 100 = 0"))
