"""Prefix trie of conversations: which openings are shared, by how many, and what sharing saves.

Conversations are sorted by their turns. Neighbours in that order share a longest
common prefix (LCP), and a prefix's members are a stretch in which no LCP is
shorter than it. Every task builds a sparse table of range minima over the LCPs
of its stretch. Each candidate prefix then finds both ends of its members by
binary search, on its own and without a stack.

Stretches are cut anywhere, so a prefix at a cut is found once on each side. The
parts of one prefix are merged afterwards; an opening that a third of all
conversations share has one part per cut, not one per conversation. A turn
travels as a 16-byte digest, its text doesn't.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from social_signals.llm.common import mix64, written

# Conversations of one stretch: bounds a task's arrays and the ids that a part carries.
STRETCH = 4096
WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
# Stands after every prefix that begins at the same conversation.
AFTER_ALL = 2**31 - 1
PARTS = ("node binary, parent binary, depth int, conv_id long, n_convs long, n_ended long, "
         "first long, last long, words long, ended string")
NODES = "node binary, parent binary, depth int, conv_id long, n_convs long, leaf long, first long, last long, saved long, ends_sha256 string"


def packed_turns(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, packed (16 bytes a turn, in order), words per turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    one = F.struct("turn", F.md5(F.concat(F.md5(role), text)).alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), one.alias("one"))
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["one"].dataType)))
    listed = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("packed"), F.col("turns.words").alias("words"))


def common_prefixes(keys: np.ndarray, start: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it."""
    owner = np.repeat(np.arange(len(depth)), depth)
    step = np.arange(len(keys)) - start[owner]
    before = np.maximum(owner - 1, 0)
    inside = (owner > 0) & (step < depth[before])
    same = inside & (keys[np.where(inside, start[before] + step, 0)] == keys).all(axis=1)
    lcp = depth.copy()
    lcp[:1] = 0
    np.minimum.at(lcp, owner, np.where(same, AFTER_ALL, step))
    return lcp


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Row k holds the least of the 2**k values from each place on."""
    rows = [values]
    while 2 ** len(rows) <= len(values):
        half = 2 ** (len(rows) - 1)
        rows.append(np.minimum(rows[-1][:-half], rows[-1][half:]))
    return rows


def least(table: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least value of each range, both ends included."""
    level = np.frexp(right - left + 1)[1] - 1
    out = np.empty(len(left), table[0].dtype)
    for k in np.unique(level):
        at = level == k
        out[at] = np.minimum(table[k][left[at]], table[k][right[at] - 2 ** k + 1])
    return out


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last conversation that share the first ``depth`` turns of conversation ``at``.

    ``table`` is the sparse table of the LCPs. Both ends are binary searches:
    a step of 2**k is taken if no LCP in it is below the depth.
    """
    n, left, right = len(table[0]), at.copy(), at.copy()
    for k in range(len(table) - 1, -1, -1):
        reach = 2 ** k
        last = len(table[k]) - 1
        ok = (right + reach < n) & (table[k][np.minimum(right + 1, last)] >= depth)
        right = np.where(ok, right + reach, right)
        ok = (left - reach >= 0) & (table[k][np.clip(left - reach + 1, 0, last)] >= depth)
        left = np.where(ok, left - reach, left)
    return left, right


def prefix_parts(ids: np.ndarray, places: np.ndarray, packed: list[bytes], words: list[np.ndarray]) -> pd.DataFrame:
    """One row per different prefix of sorted conversations, the empty one included."""
    depth = np.fromiter((len(p) // 16 for p in packed), np.int64, len(packed))
    start = np.cumsum(depth) - depth
    keys = np.frombuffer(b"".join(packed), np.uint64).reshape(-1, 2)
    lcp = common_prefixes(keys, start, depth)
    table, smallest = sparse_table(lcp), sparse_table(ids)
    # Candidates: each whole conversation and what it shares with the one before. A prefix
    # between two candidates has the members of the longer one.
    everyone = np.arange(len(ids))
    at, deep = np.concatenate([everyone, everyone[1:]]), np.concatenate([depth, lcp[1:]])
    left, right = extents(table, at[deep > 0], deep[deep > 0])
    found = np.unique(np.stack([left, right, deep[deep > 0]], axis=1), axis=0)
    left, right, deep = found[:, 0], found[:, 1], found[:, 2]
    above = np.maximum(lcp[left], np.append(lcp, 0)[right + 1])
    # Conversations that end here are equal and come first among the members.
    run_ends = np.flatnonzero(np.append(lcp[1:] < np.maximum(depth[1:], depth[:-1]), True))
    ended = np.where(depth[left] == deep, run_ends[np.searchsorted(run_ends, left)] - left + 1, 0)

    # A prefix is named by the sum of its digests, each mixed with its position.
    position = np.arange(len(keys)) - np.repeat(start, depth)
    total = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(mix64(keys + (position[:, None] + 1).astype(np.uint64)), axis=0, dtype=np.uint64)])
    count = deep - above
    one = np.repeat(np.arange(len(deep)), count)
    level = above[one] + 1 + np.arange(len(one)) - np.repeat(np.cumsum(count) - count, count)
    base = start[left[one]]
    name = (total[base + level] - total[base]).tobytes()
    parent = (total[base + level - 1] - total[base]).tobytes()
    flat = np.concatenate(words).astype(np.int64) if len(keys) else np.zeros(0, np.int64)
    last = level == deep[one]
    n_ended = np.where(last, ended[one], 0)
    texts = [",".join(map(str, ids[a:a + e].tolist())) if e else None for a, e in zip(left[one].tolist(), n_ended.tolist())]
    rows = pd.DataFrame({
        "node": [name[i:i + 16] for i in range(0, len(name), 16)], "parent": [parent[i:i + 16] for i in range(0, len(parent), 16)],
        "depth": level, "conv_id": least(smallest, left, right)[one], "n_convs": (right - left + 1)[one], "n_ended": n_ended,
        "first": places[left[one]], "last": places[right[one]], "words": flat[base + level - 1] if len(one) else level, "ended": texts})
    empty = int((depth == 0).sum())
    root = pd.DataFrame({"node": [ROOT], "parent": [None], "depth": [0], "conv_id": [ids.min()], "n_convs": [len(ids)], "n_ended": [empty],
                         "first": [places[0]], "last": [places[-1]], "words": [0], "ended": [",".join(map(str, ids[:empty].tolist())) or None]})
    return pd.concat([root, rows]) if len(rows) else root


def stretch_parts(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``prefix_parts`` of sorted conversations, ``size`` at a time."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), size):
                part = batch.iloc[i:i + size]
                yield prefix_parts(part["conv_id"].to_numpy(np.int64), part["place"].to_numpy(np.int64), list(part["packed"]), list(part["words"]))

    return parts


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole prefixes from their parts, which arrive together and in order."""
    node, digest = None, None

    def done() -> tuple:
        key, parent, depth, conv_id, convs, ended, first, last, words = node
        return key, parent, depth, conv_id, convs, int(ended == convs), first, last, (convs - 1) * words, digest.hexdigest()

    for batch in batches:
        out = []
        for key, parent, depth, conv_id, convs, ended, first, last, words, text in batch.itertuples(index=False, name=None):
            if node is not None and node[0] == key:
                node = [key, parent, depth, min(node[3], conv_id), node[4] + convs, node[5] + ended, node[6], last, words]
                if text and node[5] > ended:
                    digest.update(b",")
            else:
                if node is not None:
                    out.append(done())
                node, digest = [key, parent, depth, conv_id, convs, ended, first, last, words], hashlib.sha256()
            if text:
                digest.update(text.encode())
        yield pd.DataFrame(out, columns=[c.split()[0] for c in NODES.split(", ")])
    if node is not None:
        yield pd.DataFrame([done()], columns=[c.split()[0] for c in NODES.split(", ")])


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """node, n_leaves and saved_tokens: sums over all prefixes that continue a prefix, itself included.

    In the order of first member and depth, these prefixes follow it without a
    gap up to its last member. So a sum is the difference of two running sums,
    taken within blocks and shifted by the sums of the blocks before.
    """
    ends = nodes.select(F.lit(None).cast("binary").alias("node"), F.col("last").alias("first"), F.lit(AFTER_ALL).alias("depth"),
                        F.lit(None).cast("long").alias("last"), F.lit(0).cast("long").alias("leaf"), F.lit(0).cast("long").alias("saved")).distinct()
    rows = nodes.select("node", "first", "depth", "last", "leaf", "saved").union(ends).withColumn("block", F.shiftright("first", 33))
    blocks = rows.groupBy("block").agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = blocks.select("block", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("leaves", "tokens")])
    so_far = Window.partitionBy("block").orderBy("first", "depth").rowsBetween(Window.unboundedPreceding, 0)
    sums = rows.select("*", F.sum("leaf").over(so_far).alias("leaf_sum"), F.sum("saved").over(so_far).alias("saved_sum")).join(shifts, "block")
    sums = written(sums.select("node", "first", "last", (F.col("leaves") + F.col("leaf_sum")).alias("leaves"), (F.col("tokens") + F.col("saved_sum")).alias("tokens"),
                               "leaf", "saved"), "prefix-sums")
    ends = sums.where("node is null").select(F.col("first").alias("last"), F.col("leaves").alias("all_leaves"), F.col("tokens").alias("all_tokens"))
    return sums.where("node is not null").join(ends, "last").select(
        "node", (F.col("all_leaves") - F.col("leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("all_tokens") - F.col("tokens") + F.col("saved")).alias("saved_tokens"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """Every different opening of the conversations in ``turns`` (conv_id, turn, role, text).

    One row per opening of d turns, from d = 0: conv_id (the smallest member),
    depth, parent_conv_id, n_convs, n_children, n_leaves (openings below that
    nobody continues), saved_tokens (words that need no second pass if every
    shared opening is processed once) and ends_sha256, the hash of the ascending
    ids of the conversations that end here.

    Turns are ordered by ``turn``, null first; equal numbers by a digest of their
    content. A null role or text counts as empty, and a repeated row as a further
    turn. Rows without a conv_id are left out. ``ids`` may name conversations
    without turns; they end at the root. Other columns play no part. Without
    conversations there are no rows.
    """
    conversations = written(packed_turns(turns, ids), "conversations")
    ordered = conversations.repartitionByRange("packed", "conv_id").sortWithinPartitions("packed", "conv_id") \
        .withColumn("place", F.monotonically_increasing_id())
    parts = ordered.select("conv_id", "place", "packed", "words").mapInPandas(stretch_parts(stretch), PARTS)
    nodes = written(parts.repartition("node").sortWithinPartitions("node", "first").mapInPandas(_merged, NODES), "prefixes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_subtree_sums(nodes), "node").join(children, "node", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens", "ends_sha256"))
