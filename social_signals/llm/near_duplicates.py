"""Near-duplicate texts by probability-weighted MinHash, banding and verification.

Every text's five-word shingles, weighted by how often they occur, send out a
Poisson process of arrivals; each arrival picks one of the signature's slots,
and a slot keeps the shingle that arrived first. Drawing stops once no further
arrival can be the first anywhere. Two texts agree in a slot with the
probability Jaccard similarity of their weighted shingles. Texts that agree in
a band of slots are compared with the bucket's best-connected text. The texts of
buckets that still hold unconnected ones are then joined by prefix filter, which
finds every similar pair: shingles are put in one order, rare ones first, and
two similar texts share one of their first shingles. Shingles that stand in one
text only come first of all and link nothing. A link is kept if the texts
share at least ``SIMILARITY`` of their distinct shingles. Linked texts form
classes.

Equal texts are one node from the start, so a text copied many times costs no
more than a single one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.llm.common import mix64, read_table, utf8, word_hashes, written
from social_signals.operators.keys import BROADCAST_ROW_LIMIT, small_side

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 share at least one band with probability 0.9998.
BANDS, ROWS = 16, 4


def shingles(text: bytes | None) -> np.ndarray:
    """A hash per run of five words; a shorter text is one shingle, a wordless one has none."""
    words = word_hashes(text).astype(np.uint64)
    count = len(words) - SHINGLE_WORDS + 1
    if count < 1:
        words, count = np.concatenate([words, np.zeros(SHINGLE_WORDS - len(words), np.uint64)]), int(len(words) > 0)
    out = np.zeros(count, np.uint64)
    for j in range(SHINGLE_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[j:j + count] + np.uint64(1)
    return mix64(out)


def signature(keys: np.ndarray, weights: np.ndarray, slots: int = BANDS * ROWS) -> np.ndarray:
    """The key that arrives first in each slot."""
    first, owner = np.full(slots, np.inf), np.zeros(slots, np.uint64)
    time, turn = np.zeros(len(keys)), 0
    while len(keys):
        turn += 1
        draw = mix64(keys + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0 ** -53) / weights
        slot = (mix64(draw) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        owner[slot[won]] = keys[won]
        going = time < first.max()
        keys, weights, time = keys[going], weights[going], time[going]
    return owner


def band_keys(text: bytes | None) -> np.ndarray:
    """One 64-bit key per band; none for a wordless text."""
    keys, counts = np.unique(shingles(text), return_counts=True)
    if not len(keys):
        return np.zeros(0, np.int64)
    bands = signature(keys, 1 + np.log(counts)).reshape(BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for j in range(ROWS):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + bands[:, j])
    return out.view(np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([band_keys(t) for t in batch], dtype="object")


@F.pandas_udf(T.BinaryType())
def _shingle_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([np.unique(shingles(t).astype(np.uint32)).tobytes() for t in batch], dtype="object")


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _shingle_list(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series([np.frombuffer(one, np.int32) for one in batch], dtype="object")


def jaccard(a: bytes, b: bytes) -> float:
    """Similarity of two stored sets of 32-bit shingle hashes."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, len(x) + len(y) - both)


@F.pandas_udf(T.DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([jaccard(x, y) for x, y in zip(a, b)], dtype="float64")


def text_node(text: str = "text") -> Column:
    """Equal texts have equal nodes; a null text counts as an empty one."""
    return F.unhex(F.md5(F.coalesce(utf8(text), F.lit(b""))))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node, root (the smallest node it reaches).

    A root itself has no row. Each turn hooks a node's larger neighbours, then
    its smaller ones, to the smallest of them, until nothing changes; the links
    are written each turn, and their count decides how the next turn joins.
    """
    links, state = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), None
    while True:
        few = state is not None and 2 * state[0] <= BROADCAST_ROW_LIMIT
        side = F.broadcast if few else lambda table: table
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(side(least), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(side(least), "a").where("b <> m")
        links = written(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                        .union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, node (equal texts), class_id, class_node.

    ``class_id`` is the smallest doc_id of the class and ``class_node`` the text
    that carries it. Null and empty texts are one class, repeated rows are
    copies, and other columns play no part. An empty table gives an empty one.
    """
    rows = written(docs.select(F.col(doc_id).alias("doc_id"), text_node(text).alias("node"), _bands(utf8(text)).alias("bands")), "bands")
    members = rows.select("node", F.explode("bands").alias("bucket")).distinct()
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = written(members.join(sizes, "bucket"), "buckets")
    nodes = rows.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    roots = _link(docs, doc_id, text, members, nodes)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "node"))
    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = named.groupBy("root").agg(best.alias("best"))
    named = named.join(classes, "root").select("node", F.col("best.doc_id").alias("class_id"), F.col("best.node").alias("class_node"))
    return rows.select("doc_id", "node").join(named, "node").select("doc_id", "node", "class_id", "class_node")


def _link(docs: DataFrame, doc_id: str, text: str, members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Verified links of texts that share a bucket, as components (node, root)."""
    wanted = members.select("node").distinct().join(nodes, "node")
    keyed = docs.select(F.col(doc_id).alias("id"), text_node(text).alias("own"), utf8(text).alias("text"))
    wanted = small_side(wanted)
    found = keyed.join(wanted, (F.col("own") == F.col("node")) & F.col("id").eqNullSafe(F.col("doc_id")), "left_semi")
    sets = written(found.select(F.col("own").alias("node"), _shingle_set("text").alias("set")).dropDuplicates(["node"]), "shingles")
    degree = members.groupBy("node").agg(F.sum("size").alias("degree"))
    leaders = members.join(degree, "node").groupBy("bucket").agg(F.max_by("node", F.struct("degree", "node")).alias("leader"))
    pairs = members.join(leaders, "bucket").where("node <> leader").select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
    roots = components(_similar(pairs.distinct(), sets))
    placed = members.select("bucket", "node").join(small_side(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    open_texts = placed.join(apart, "bucket", "left_semi").select("node", "root").distinct()
    links = _similar(_candidates(written(open_texts.join(sets, "node"), "open")), sets)
    if links.isEmpty():
        return roots
    # A text without a row in roots is its own root, so links of texts and links to roots make up the whole graph.
    return components(links.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts that are similar enough, compared exactly."""
    pairs = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("sa")), "a")
    pairs = pairs.join(sets.select(F.col("node").alias("b"), F.col("set").alias("sb")), "b")
    return written(pairs.where(_similarity("sa", "sb") >= SIMILARITY).select("a", "b"), "links")


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``texts`` (node, root, set) that can be similar and have different roots; no similar pair is missing.

    Texts of x and y shingles are similar if they share at least 4/9 (x + y).
    So from the first shingle they share, in an order common to all texts, both
    have at least as many left. For the longer text it is among the first
    fifth, for the shorter one among the first ninth.
    """
    size = (F.length("set") / 4).cast("int").alias("size")
    rows = written(texts.select("node", "root", size, F.explode(_shingle_list("set")).alias("shingle")), "open-shingles")
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    # Counted from the frequent end, so that shingles of one text only need no row.
    from_end = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle")))
    firsts = rows.join(shared, "shingle").select("node", "root", "size", "shingle", (F.col("size") - from_end).alias("place"))
    firsts = written(firsts.where("5 * place <= size"), "shingles")
    # Texts of a shingle's largest component are not paired with each other.
    parts = firsts.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
    tops = parts.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("top"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    firsts = firsts.join(tops.select("shingle", "top"), "shingle").withColumn("apart", F.col("root") != F.col("top"))
    short = firsts.where("9 * place <= size").select("shingle", "apart", *[F.col(c).alias(f"short_{c}") for c in ("node", "root", "size", "place")])
    long = firsts.withColumn("apart", F.explode(F.when(F.col("apart"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))))
    left = F.least(F.col("size") - F.col("place"), F.col("short_size") - F.col("short_place"))
    fits = (F.col("short_size") <= F.col("size")) & (F.col("short_root") != F.col("root")) & (9 * left >= 4 * (F.col("size") + F.col("short_size")))
    pairs = short.join(long, (short["shingle"] == long["shingle"]) & (short["apart"] == long["apart"]) & fits)
    return pairs.select(F.least("node", "short_node").alias("a"), F.greatest("node", "short_node").alias("b")).distinct()


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near-duplicates: the smallest id's.

    Of identical rows one stays. The columns are those of ``docs``.
    """
    classes = near_duplicate_classes(docs, doc_id, text)
    keeps = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("node") == F.col("class_node"))
    counted = written(classes.groupBy("doc_id", "node").agg(F.count(F.lit(1)).alias("rows"), F.first(keeps).alias("keeps"))
                      .where("rows > 1 or not keeps"), "dropped")
    # The columns of docs travel as one, so that none of them can clash with those added here.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"), text_node(text).alias("own"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("own") == F.col("node"))
    kept = keyed.join(small_side(counted), same, "left_anti").select("row.*")
    repeated = counted.where("keeps")
    if repeated.isEmpty():
        return kept
    one = keyed.join(small_side(repeated), same, "left_semi").dropDuplicates(["id", "own"]).select("row.*")
    return kept.unionByName(one)


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's class of near-duplicates: doc_id, class_id, is_first."""
    classes = near_duplicate_classes(read_table(spark, base, "documents"))
    first = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("node") == F.col("class_node"))
    return classes.select("doc_id", "class_id", first.alias("is_first"))
