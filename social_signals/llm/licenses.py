"""License notices found by MinHash over overlapping text windows.

A window is four consecutive five-word shingles, and a new one starts every
second word. Each band keeps the smallest of the window's shingle hashes under
one hash function; a window that shares a band with a template window retrieves
that template. A window that holds even one shingle of a template has a Jaccard
similarity of at least 1/7 to one of its windows, or 1/4 to a template of one
shingle, and a notice of s shingles lies in several windows, so a missed notice
is rare (below 1 in 1,000). Every retrieved template is then compared exactly:
the share of its shingles that stand around the window must reach
``CONTAINMENT``. All of this is built-in column functions in one pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.llm.common import read_table

SHINGLE_WORDS = 5
WINDOW_SHINGLES = 4
STEP = 2
BANDS = 24
CONTAINMENT = 0.8

# Notices that commonly stand in documents and source files.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "LGPL-2.1": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-3.0": ["under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
}

# Notices of one family differ in a word or two. Of each pair, one phrase must stand there as it is.
NAMING = {
    "GPL-2.0": [("the GNU General Public License",), ("General Public License version 2", "either version 2 of the")],
    "GPL-3.0": [("the GNU General Public License",), ("General Public License version 3", "either version 3 of the")],
    "LGPL-2.1": [("the GNU Lesser General Public",), ("either version 2.1 of",)],
    "LGPL-3.0": [("the GNU Lesser General Public",), ("either version 3 of the",)],
    "AGPL-3.0": [("the GNU Affero General Public",), ("either version 3 of the",)],
}


def words_of(text: Column) -> Column:
    """Lower-cased words; every character that is neither ASCII letter or digit nor beyond ASCII separates them."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingles(words: Column) -> Column:
    """A hash for every run of five words, in text order; none for a shorter text."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS))
    return F.coalesce(F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(SHINGLE_WORDS)])),
                      F.array().cast("array<bigint>"))


def _windows(table: DataFrame) -> DataFrame:
    """A row per window of column ``shingles`` and band: the window's start and
    the least of its hashes after flipping the band's fixed bits (``band``).

    Outer explodes keep Spark from hashing the text a second time to filter out
    what has no window; such rows have a null band, which joins nothing.
    """
    starts = F.when(F.size("shingles") > 0, F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(STEP)))
    flips = F.array(*[F.lit(int(flip)) for flip in np.random.default_rng(3).integers(-(1 << 63), 1 << 63, BANDS, np.int64)])
    opened = table.withColumn("start", F.explode_outer(starts)).withColumn("flip", F.explode_outer(flips))
    least = F.least(*[F.get("shingles", F.col("start") + j).bitwiseXOR(F.col("flip")) for j in range(WINDOW_SHINGLES)])
    return opened.select(*table.columns, "start", least.alias("band"))


def _naming(license: str) -> Column:
    """Hashes of the phrases that name a license: of each inner array, one must be found."""
    hashed = lambda phrase: F.xxhash64(*[F.lit(word) for word in phrase.lower().replace(".", " ").split()])
    groups = [F.array(*[hashed(phrase) for phrase in phrases]) for phrases in NAMING.get(license, [])]
    return F.array(*groups).cast("array<array<bigint>>")


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document id and license found: doc_id, license, containment, first_word.

    ``containment`` is the best share of a template's shingles found in one
    place and ``first_word`` the position of the first window that shows it.
    Null, empty and short texts have no license; rows that repeat an id count
    as one document; a template of fewer than five words matches nothing. A
    notice of a family in ``NAMING`` counts only if it names the version.
    """
    known = [(name, notice) for name, notices in (templates or TEMPLATES).items() for notice in notices]
    listed = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(notice).alias("notice"), _naming(name).alias("naming")) for name, notice in known])
    table = docs.sparkSession.range(1).select(F.inline(listed)).withColumn("words", words_of(F.col("notice"))).where(F.size("words") >= SHINGLE_WORDS)
    table = table.select("license", "naming", _shingles(F.col("words")).alias("shingles"))
    known_bands = _windows(table).select("band", F.struct("license", "naming", "shingles").alias("t")).distinct()
    windows = _windows(docs.select(F.col(doc_id).alias("doc_id"), words_of(F.col(text)).alias("words")).select("doc_id", _shingles(F.col("words")).alias("shingles")))
    # The templates are a short list in the code, so they are broadcast.
    found = windows.join(F.broadcast(known_bands), "band")
    size = F.size("t.shingles")
    around = F.slice("shingles", F.greatest(F.col("start") - size, F.lit(0)) + 1, 2 * size + WINDOW_SHINGLES)
    share = F.size(F.array_intersect("t.shingles", around)) / F.size(F.array_distinct("t.shingles"))
    # No lambda here: it would end code generation, and each window's row would be copied with all its text's shingles.
    named = (F.size("t.naming") == 0) | F.arrays_overlap(F.get("t.naming", 0), around) & F.arrays_overlap(F.get("t.naming", 1), around)
    return (found.where(named).select("doc_id", F.col("t.license").alias("license"), share.alias("containment"), "start")
            .where(F.col("containment") >= CONTAINMENT).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("start").alias("first_word")))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The license notices of all documents."""
    return find_licenses(read_table(spark, base, "documents"))
