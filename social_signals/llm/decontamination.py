"""Benchmark decontamination by binary search in suffix arrays of the corpus.

Each batch of documents is one shard. Its words become vocabulary numbers of
the benchmark (0 for a word no benchmark item uses), and its suffixes are
sorted into a suffix array; suffixes that meet a foreign word before the
shortest benchmark window ends can match nothing and are left out. Every
benchmark suffix is then found by binary search, which gives the place of each
verbatim match. Overlapping matches join into the longest matching stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.llm.common import free_name, read_table, utf8, word_slices, written

WINDOW = 13
# Suffixes sorted at a time, and benchmark words searched for at a time.
SHARD_SUFFIXES = 1 << 19
BLOCK_WORDS = 2_000_000

MATCHES = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("items", T.ArrayType(T.StringType()))])


@dataclass
class Windows:
    """Distinct benchmark windows: sorted keys, their upper ends and lengths, and who uses them."""

    vocabulary: dict[bytes, int]
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    first_user: np.ndarray
    users: np.ndarray
    items: list[str]


def _keys(ids: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(ids, dtype=">u4").view(f"S{4 * WINDOW}").ravel()


def index_items(items: list[tuple[str, list[bytes]]]) -> Windows:
    """Every window of ``WINDOW`` words of each item; a shorter item is one window."""
    vocabulary: dict[bytes, int] = {}
    rows, lengths, users = [], [], []
    for n, (_, words) in enumerate(items):
        ids = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], np.uint32)
        length = min(WINDOW, len(ids))
        windows = np.lib.stride_tricks.sliding_window_view(ids, length)
        rows.append(np.pad(windows, ((0, 0), (0, WINDOW - length))))
        lengths += [length] * len(windows)
        users += [n] * len(windows)
    low = np.vstack(rows)
    keys, where = np.unique(_keys(low), return_inverse=True)
    pairs = np.unique(where.ravel() * len(items) + np.array(users))
    one = np.zeros(len(keys), np.int64)
    one[where.ravel()] = np.arange(len(low))
    length = np.array(lengths)[one]
    high = np.where(np.arange(WINDOW) < length[:, None], low[one], np.uint32(0xFFFFFFFF))
    return Windows(vocabulary, keys, _keys(high), length, np.searchsorted(pairs // len(items), np.arange(len(keys) + 1)),
                   pairs % len(items), [i for i, _ in items])


def find_matches(texts: list[bytes | None], windows: Windows) -> list[tuple[int, np.ndarray, np.ndarray, list[str]]]:
    """Per text: its word count, the starts and ends of its matching stretches, and the items found."""
    get = windows.vocabulary.get
    parts, counts = [], np.zeros(len(texts), np.int64)
    gap = np.zeros(1, np.uint32)
    for n, text in enumerate(texts):
        for words in word_slices(text):
            parts.append(np.fromiter(map(get, words, repeat(0)), np.uint32, len(words)))
            counts[n] += len(words)
        parts.append(gap)
    ids = np.concatenate([*parts, np.zeros(WINDOW, np.uint32)])
    begins = np.concatenate([[0], np.cumsum(counts + 1)])
    foreign = np.flatnonzero(ids == 0)
    known = np.flatnonzero(ids)
    run = foreign[np.searchsorted(foreign, known)] - known
    candidates = known[run >= windows.length.min()]
    suffixes = np.lib.stride_tricks.sliding_window_view(ids, WINDOW)
    cover = np.zeros(len(ids) + 1, np.int64)
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(candidates), SHARD_SUFFIXES):
        shard = candidates[at:at + SHARD_SUFFIXES]
        keys = _keys(suffixes[shard])
        order = np.argsort(keys, kind="stable")
        keys, places = keys[order], shard[order]
        low, high = np.searchsorted(keys, windows.low), np.searchsorted(keys, windows.high, side="right")
        hit = np.flatnonzero(high > low)
        for w in hit:
            own = places[low[w]:high[w]]
            np.add.at(cover, own, 1)
            np.add.at(cover, own + windows.length[w], -1)
            where = np.unique(np.searchsorted(begins, own, side="right") - 1)
            users = windows.users[windows.first_user[w]:windows.first_user[w + 1]]
            found.append((where[:, None] * len(windows.items) + users).ravel())
    inside = np.diff(np.concatenate([[0], (np.cumsum(cover) > 0).astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
    pairs = np.unique(np.concatenate(found))
    owner, item = pairs // len(windows.items), pairs % len(windows.items)
    s, i = np.searchsorted(starts, begins), np.searchsorted(owner, np.arange(len(texts) + 1))
    return [(int(counts[n]), starts[s[n]:s[n + 1]] - begins[n], ends[s[n]:s[n + 1]] - begins[n],
             sorted({windows.items[k] for k in item[i[n]:i[n + 1]]})) for n in range(len(texts))]


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Windows]:
    """The benchmark's items, ``BLOCK_WORDS`` words at a time."""
    items, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), utf8(text)).toLocalIterator():
        words = [w for part in word_slices(row[1]) for w in part]
        if words:
            items.append((row[0] or "", words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield index_items(items)
            items, size = [], 0
    if items:
        yield index_items(items)


def _matcher(shared: Broadcast):
    @F.pandas_udf(MATCHES)
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(find_matches(list(batch), shared.value), columns=MATCHES.names)
    return matched


def with_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", to: str = "matches",
                 item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``to``: n_words, starts, ends, items.

    ``starts`` and ``ends`` (exclusive) are word positions of the stretches
    that occur verbatim in the benchmark; ``items`` are the sorted ids of the
    items found, an item without an id being ''. A null, empty or wordless text
    has no words; wordless items match nothing. A benchmark larger than one
    block is searched block by block, with the matches joined.
    """
    found = None
    for number, block in enumerate(_blocks(benchmark, item_id, item_text)):
        matched = _matcher(docs.sparkSession.sparkContext.broadcast(block))
        if found is None:
            found = docs.withColumn(to, matched(utf8(text)))
            continue
        found = written(found.withColumn("_more", matched(utf8(text))), f"matches-{number}")
        both = [F.concat(f"{to}.{c}", f"_more.{c}") for c in ("starts", "ends")]
        found = found.withColumn(to, F.struct(
            F.col(f"{to}.n_words"), *_merge(*both), F.array_sort(F.array_union(f"{to}.items", "_more.items")).alias("items"))).drop("_more")
    if found is None:
        none = F.array().cast("array<bigint>")
        words = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), ""))
        found = docs.withColumn(to, F.struct(words.cast("long").alias("n_words"), none.alias("starts"), none.alias("ends"),
                                             F.array().cast("array<string>").alias("items")))
    return found


def _merge(starts: Column, ends: Column) -> tuple[Column, Column]:
    """Overlapping or touching stretches joined into the longest ones."""
    spans = F.array_sort(F.arrays_zip(starts.alias("s"), ends.alias("e")))
    joined = F.aggregate(spans, F.array().cast("array<struct<s:bigint,e:bigint>>"), lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["e"] >= x["s"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["s"].alias("s"), F.greatest(F.element_at(done, -1)["e"], x["e"]).alias("e")))))
        .otherwise(F.concat(done, F.array(F.struct(x["s"].alias("s"), x["e"].alias("e"))))))
    return F.transform(joined, lambda x: x["s"]).alias("starts"), F.transform(joined, lambda x: x["e"]).alias("ends")


def hit_words(matches: str = "matches") -> Column:
    """How many words of a document lie in matching stretches."""
    return F.aggregate(F.zip_with(f"{matches}.starts", f"{matches}.ends", lambda s, e: e - s), F.lit(0).cast("long"), lambda a, x: a + x)


def is_contaminated(matches: str = "matches") -> Column:
    """At least a twentieth of the document's words occur verbatim in the benchmark."""
    return (hit_words(matches) > 0) & (20 * hit_words(matches) >= F.col(f"{matches}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, columns unchanged."""
    matches = free_name(docs, "matches")
    return with_matches(docs, benchmark, to=matches).where(~is_contaminated(matches)).select(*docs.columns)


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Every document's overlap with the benchmark, as counts and a digest of the items found."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = with_matches(docs, read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", F.col("matches.n_words").alias("n_words"), hit_words().alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "matches.items"), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
        F.coalesce(F.array_max(F.zip_with("matches.starts", "matches.ends", lambda s, e: e - s)), F.lit(0)).alias("longest_match"))
