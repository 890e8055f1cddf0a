"""Phrase collocations against plain counting of all word runs."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pytest

from social_signals.llm import phrases


def plain_counts(rows, longest=5):
    """Occurrences of every phrase per language, and the number of words."""
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for i in range(len(found)):
                for size in range(1, longest + 1):
                    if i + size <= len(found):
                        counts[lang or "und", tuple(found[i:i + size])] += 1
    return counts, words


def plain_collocations(rows, min_count, top):
    counts, words = plain_counts(rows)
    best = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) > 1 and a >= min_count:
            cuts = []
            for k in range(1, len(phrase)):
                left, right = counts[lang, phrase[:k]], counts[lang, phrase[k:]]
                cuts.append((1000 * a * words[lang] // (left * right), k, left, right))
            best[lang, phrase] = a, min(cuts)

    def inside(lang, phrase, a):
        return any(other == lang and len(longer) > len(phrase) and b >= a and any(longer[i:i + len(phrase)] == phrase for i in range(len(longer)))
                   for (other, longer), (b, _) in best.items())

    out = []
    for lang in words:
        kept = [(-cut[0], -a, " ".join(p).encode(), cut) for (at, p), (a, cut) in best.items() if at == lang and not inside(lang, p, a)]
        out += [(lang, rank, p.decode(), -a, cut[2], cut[3], words[lang], cut[0]) for rank, (_, a, p, cut) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


# Made-up texts of few words, so that phrases recur; with odd spaces, separators and letters.
def texts(seed, count=400):
    draw = random.Random(seed)
    vocabulary = ["New", "York", "city", "the", "a", "café", "Été", "x-y", "_"]
    rows = [(draw.choice(["en", "fr", None, "und"]), "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"])
                                                          for _ in range(draw.randrange(12)))) for _ in range(count)]
    return rows + [("en", None), ("en", ""), ("fr", " .. \n")] + [("en", "one two three four five six")] * 30


@pytest.mark.parametrize("share,least", [(0.5, 2), (0.05, 4), (0.0, 1)])
def test_equals_plain_counting_however_bad_the_sample(spark, share, least):
    rows = texts(3)
    table = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as n", "2 as phrase", "3 as code", "4 as size")
    found = phrases.collocations(phrases.frequent_phrases(table, min_count=12, share=share, least=least), top=25)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 12, 25)


def test_documents_as_registered(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = duckdb.sql(f"select lang, text from '{base}/documents.parquet'").fetchall()
    assert sorted(map(tuple, phrases.document_phrases(spark, base).collect())) == plain_collocations(rows, 100, 2000)


def test_scores_beyond_64_bits_and_an_empty_table(spark):
    a, n, left, right = 9_000_000_000_123, 7_000_000_000_000_017, 9_100_000_000_001, 9_300_000_000_007
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").select(phrases.cut_score("a", "n", "l", "r")).first()
    assert row[0] == 1000 * a * n // (left * right)
    assert phrases.collocations(phrases.frequent_phrases(spark.createDataFrame([], "lang string, text string"))).count() == 0


def test_a_text_longer_than_a_slice(spark):
    text = "left right " * 300_000 + ". " + "left right. " * 5
    found = phrases.frequent_phrases(spark.createDataFrame([("en", text)], "lang string, text string"), longest=2)
    assert {(r.phrase, r.n) for r in found.collect()} == {("", 600_010), ("left", 300_005), ("right", 300_005), ("left right", 300_005), ("right left", 299_999)}
