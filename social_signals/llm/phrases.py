"""Phrase collocations per language, mined with a sample and its negative border.

After Toivonen: a sample of the texts proposes phrases that may be frequent. One
pass over all texts then counts these phrases and their negative border, that
is, every phrase that isn't proposed although both phrases one word shorter are.
A border phrase that proves frequent shows that the sample missed something. A
further pass then counts only what such phrases let in, and what that lets in,
so no frequent phrase is missing, whatever the sample was.

These passes count 64-bit hashes, which are small to shuffle. The last pass counts
the phrases themselves, but only those whose hash was frequent, so the counts
are exact. Sets of phrases are held as bitmaps of fixed size. Phrases may share a
bit; then some infrequent ones are counted too, and the result is the same.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from social_signals.llm.common import mix64, read_table, utf8, written

MIN_COUNT, LONGEST, TOP = 100, 5, 2000
# A phrase that occurs 100 times occurs 12.5 times in the sample on average.
SAMPLE_SHARE, SAMPLE_COUNT = 1 / 8, 3
# A phrase is dropped if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 100
# The bitmap has 2**25 bits (4 MiB), which Spark's bitmap functions build in parts of 32,768.
BITS, PART_BITS = 25, 32768
# Bytes of text that are split into words at a time.
SLICE = 1 << 18
# Hashes that are counted together before they leave a task.
TOGETHER = 1 << 20

_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_CLEAN = bytes(0x0A if b in _SEPARATORS else 0x20 if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(length, base, np.uint64)]), dtype=np.uint64)
                 for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def slices(texts: list[bytes]) -> Iterator[bytes]:
    """Texts in lower case with one space between words and a line for each piece, in slices that end with a piece."""
    clean = b"\n".join(texts).translate(_CLEAN)
    start = 0
    while start < len(clean):
        end = clean.find(b"\n", start + SLICE)
        end = len(clean) if end < 0 else end
        part = clean[start:end]
        yield b"\n".join(b" ".join(p.split()) for p in part.split(b"\n")) if b"  " in part else part
        start = end + 1


def split_words(clean: bytes, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, piece number and hash of every word of a slice."""
    data = np.frombuffer(clean, np.uint8)
    letter = np.concatenate([[False], (data != 0x20) & (data != 0x0A), [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _powers(max(2 * SLICE, 1 << len(data).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[data] * up[:len(data)], dtype=np.uint64)])
    codes = mix64((total[end] - total[start]) * down[start] + np.uint64(seed))
    return start, end, np.cumsum(data == 0x0A)[start] if len(data) else start, codes


def _held(bitmap: np.ndarray, codes: np.ndarray) -> np.ndarray:
    place = (codes >> np.uint64(64 - BITS)).astype(np.int64)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def admitted(words: np.ndarray, piece: np.ndarray, proposed: np.ndarray, before: np.ndarray | None, longest: int) -> Iterator[np.ndarray]:
    """Per length from 2: the hashes of phrases whose two shorter phrases are proposed.

    Given the bitmap ``before`` of an earlier pass, only phrases that it didn't
    let in count, and each of them lets in longer ones at once.
    """
    codes, fresh = words, np.zeros(len(words), bool)
    for size in range(2, longest + 1):
        if len(codes) < 2:
            return
        let = _held(proposed, codes) | fresh
        fresh = let[:-1] & let[1:] & (piece[:len(codes) - 1] == piece[size - 1:])
        if before is not None:
            old = _held(before, codes)
            fresh &= ~(old[:-1] & old[1:])
        codes = longer(codes, words, size)
        yield codes[fresh]
        if before is None:
            fresh = np.zeros(len(codes), bool)


def longer(codes: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """The hashes of phrases of ``size`` words from those of one word less."""
    return mix64(codes[:-1] * np.uint64(_BASE) + words[size - 1:])


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, int, bytes]]:
    """Slices of the batch's texts with their language and its number; short texts share a slice."""
    waiting: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}

    def taken(lang: str) -> Iterator[tuple[str, int, bytes]]:
        seed = int.from_bytes(lang.encode()[:8].ljust(8, b"\0"), "little")
        size[lang] = 0
        return ((lang, seed, clean) for clean in slices(waiting.pop(lang)))

    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        waiting.setdefault(lang, []).append(text.as_py())
        size[lang] = size.get(lang, 0) + len(waiting[lang][-1])
        if size[lang] >= SLICE:
            yield from taken(lang)
    for lang in list(waiting):
        yield from taken(lang)


def _hash_counter(sizes: range, proposed, before=None) -> Callable:
    """Counts the hashes of the phrases that are let in, of the given lengths."""
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["code", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for _, seed, clean in _by_language(batch):
                _, _, piece, words = split_words(clean, seed)
                groups = [words, *admitted(words, piece, proposed.value, before and before.value, sizes[-1])]
                waiting += [codes for size, codes in enumerate(groups, 1) if size in sizes]
                held += sum(len(codes) for size, codes in enumerate(groups, 1) if size in sizes)
                if held >= TOGETHER:
                    yield counted(waiting)
                    waiting, held = waiting[:1], 0
        yield counted(waiting)

    return count


def _phrase_counter(frequent, longest: int) -> Callable:
    """Counts phrases whose hash is frequent, and all words of a language as its phrase of no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, seed, clean in _by_language(batch):
                start, end, piece, words = split_words(clean, seed)
                phrase, sizes, counts, codes = [b""], [0], [len(words)], words
                for size in range(1, min(longest, len(words)) + 1):
                    codes = codes if size == 1 else longer(codes, words, size)
                    at = np.flatnonzero(_held(frequent.value, codes) & (piece[:len(codes)] == piece[size - 1:]))
                    _, first, n = np.unique(codes[at], return_index=True, return_counts=True)
                    phrase += [clean[i:j] for i, j in zip(start[at[first]].tolist(), end[at[first] + size - 1].tolist())]
                    sizes += [size] * len(n)
                    counts += n.tolist()
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), pa.array(phrase, pa.binary()), pa.array(sizes, pa.int32()),
                                                  pa.array(counts, pa.int64())], ["lang", "phrase", "size", "n"])

    return count


def _bitmap(codes: DataFrame) -> np.ndarray:
    """The bitmap of a table of phrase hashes; its parts, not the phrases, come to the driver."""
    place = F.shiftrightunsigned("code", 64 - BITS) + 1
    parts = codes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << BITS) // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        out[(part - 1) * PART_BITS // 8:part * PART_BITS // 8] = np.frombuffer(bits, np.uint8)
    return out


def frequent_hashes(texts: DataFrame, sizes: range, least: int, proposed: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The bitmap of the hashes that occur ``least`` times among the phrases let in."""
    sent = [None if bitmap is None else texts.sparkSession.sparkContext.broadcast(bitmap) for bitmap in (proposed, before)]
    counts = texts.mapInArrow(_hash_counter(sizes, *sent), "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    found = _bitmap(counts.where(F.col("n") >= least))
    for bitmap in filter(None, sent):
        bitmap.destroy()
    return found


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, longest: int = LONGEST,
                     share: float = SAMPLE_SHARE, least: int = SAMPLE_COUNT) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times in its language: lang, phrase, size, n.

    The row of size 0 holds the number of all words of the language. A null
    language counts as ``und``, a null text as empty, and each repeated row
    again. Other columns play no part. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(utf8(text), F.lit(b"")).alias("text"))
    sample, proposed = written(texts.sample(share, 17), "phrase-sample"), np.zeros((1 << BITS) // 8, np.uint8)
    for size in range(1, longest + 1):
        proposed |= frequent_hashes(sample, range(size, size + 1), least, proposed)
    frequent = frequent_hashes(texts, range(1, longest + 1), min_count, proposed)
    if (frequent & ~proposed).any():
        frequent |= frequent_hashes(texts, range(2, longest + 1), min_count, proposed | frequent, proposed)
    sent = docs.sparkSession.sparkContext.broadcast(frequent)
    rows = texts.mapInArrow(_phrase_counter(sent, longest), "lang string, phrase binary, size int, n long")
    counts = rows.groupBy("lang", "phrase").agg(F.min("size").alias("size"), F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))
    found = written(counts.withColumn("phrase", F.col("phrase").cast("string")), "phrases")
    sent.destroy()
    return found


def cut_score(a: str, n: str, left: str, right: str) -> F.Column:
    """floor(1000 * a * n / (left * right)), exact beyond 64 bits."""
    wide = "cast({} as decimal(38,0))"
    return F.expr(f"({wide.format(a)} * {n} * 1000) div ({wide.format(left)} * {right})")


def collocations(phrases: DataFrame, top: int = TOP, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The phrases of two words and more that hold together most firmly, ranked per language.

    ``phrases`` is a table of ``frequent_phrases``. A phrase's score is that of
    its weakest cut in two: how many times more often the parts stand together
    than by chance, in thousandths. A phrase inside a longer one that occurs as
    often is left out.
    """
    known = phrases.where("size > 0").select("lang", "phrase", "size", F.col("n").alias("a"))
    long = known.where("size > 1")
    shorter = F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")
    covers = long.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = long.join(covers, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    cuts = kept.select("lang", "phrase", "size", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k")) \
        .withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)), ["lang", part])
    words = phrases.where("size = 0").select("lang", F.col("n").alias("n"))
    scored = cuts.join(F.broadcast(words), "lang").withColumn("score", cut_score("a", "n", "l", "r"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", "n", "score"), F.struct("score", "k")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"))


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The firmest phrases of the documents, up to 2,000 per language."""
    return collocations(frequent_phrases(read_table(spark, base, "documents")))
