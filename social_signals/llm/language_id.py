"""Language identification by compression with one dictionary per language.

A text compresses best with a dictionary of its own language. Each language's
dictionary is raw text (zstandard "raw content"), taken from labelled
documents. A text is compressed piece by piece, so that each piece leans on the
dictionary and not on what came before; the language with the fewest bytes in
all wins, and a win by a narrow margin is flagged as rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.llm.common import id_remainder, read_table, utf8

UNKNOWN = "und"
# Training reads at most this many documents per language, whole ones, and
# keeps at most this many bytes of them.
TRAINING_DOCUMENTS = 100
DICTIONARY_BYTES = 112 * 1024
PIECE = 2048
# Matches from four bytes on are searched for in depth: short common letter
# runs tell languages apart, and the fast presets skip them.
SEARCH = {"window_log": 18, "hash_log": 17, "chain_log": 17, "search_log": 3, "min_match": 4, "target_length": 16,
          "strategy": zstandard.STRATEGY_GREEDY, "write_content_size": False, "write_dict_id": False}
# A win by less than this share of the runner-up's bytes is rejected.
MARGIN = 0.02

GUESS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                      T.StructField("accepted", T.BooleanType())])


def training_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """At most ``TRAINING_DOCUMENTS`` documents of each language, by a hash of their id.

    The ranking sees ids only; Spark limits it per language before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (docs.where(learn & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "lang")
              .withColumn("_rank", rank).where(F.col("_rank") <= TRAINING_DOCUMENTS).select("doc_id", "lang").distinct())
    return docs.select("doc_id", "lang", F.lower("text").cast("binary").alias("text")).join(chosen, ["doc_id", "lang"])


def dictionaries(rows: list[tuple[str, bytes | None]]) -> dict[str, bytes]:
    """Whole texts of each language, joined while they fit; at least the shortest one."""
    texts = defaultdict(set)
    for lang, text in rows:
        if text:
            texts[lang].add(bytes(text))
    out = {}
    for lang, own in sorted(texts.items()):
        parts, size = [], 0
        for text in sorted(own, key=lambda t: (len(t), t)):
            if not parts or size + len(text) <= DICTIONARY_BYTES:
                parts.append(text)
                size += len(text) + 1
        out[lang] = b"\n".join(reversed(parts))
    return out


def compressors(content: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    """A compressor per language, its dictionary digested once."""
    search, out = zstandard.ZstdCompressionParameters(**SEARCH), {}
    for lang, data in content.items():
        own = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(compression_params=search)
        out[lang] = zstandard.ZstdCompressor(dict_data=own, compression_params=search)
    return out


def guess(text: bytes, languages: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    """The language that needs the fewest bytes (ties: the first name), how sure, and whether by a clear margin."""
    pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
    sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in languages.items())
    best, lang = sizes[0]
    score = 1 / sum(2.0 ** max(-60.0, (best - size) / 4) for size, _ in sizes)
    return lang, score, len(sizes) == 1 or sizes[1][0] - best >= MARGIN * sizes[1][0]


def _guesser(shared: Broadcast):
    @F.pandas_udf(GUESS)
    def guessed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages = compressors(shared.value)
        for batch in batches:
            yield pd.DataFrame([(UNKNOWN, 0.0, False) if t is None or not languages else guess(t, languages) for t in batch],
                               columns=GUESS.names)
    return guessed


def with_language(docs: DataFrame, content: dict[str, bytes], text: str = "text", to: str = "language") -> DataFrame:
    """``docs`` with a struct column ``to``: lang, score (0 to 1), accepted.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned. A column already named ``to`` is replaced.
    """
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.lower(text).cast("binary"))
    return docs.withColumn(to, _guesser(docs.sparkSession.sparkContext.broadcast(content))(lettered))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from the documents that are not held out."""
    docs = read_table(spark, base, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    content = dictionaries([(r.lang, r.text) for r in training_texts(docs, ~held_out).collect()])
    found = with_language(docs.select("doc_id", "text"), content)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"))
