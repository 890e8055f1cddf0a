"""Decontamination, near-duplicates, mixing and sharding against plain versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from social_signals.llm import decontamination, mixing, near_duplicates, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string"


def sentence(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice("ab cd éf gh ij kl mn op qr st uv wx yz".split()) + str(rng.randrange(90)) for _ in range(count))


def table(spark, texts, source="s"):
    return spark.createDataFrame([(n, t, None, source, None, "x") for n, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: plain ones, copies, near copies, null, empty, wordless, short and very long ones."""
    rng = random.Random(1)
    base = [sentence(rng, 120) for _ in range(12)]
    near = [" ".join(w if n != 60 + k else "changed" for n, w in enumerate(base[0].split())) for k in range(6)]
    long = sentence(rng, 150_000)
    return [*base, base[1], base[1], *near, None, "", " ?! ", "one two", "One, two!", long, long + " end"]


def test_matches_equal_a_plain_search(spark, corpus):
    rng = random.Random(2)
    first, second = corpus[3].split(), corpus[4].split()
    items = [("a", " ".join(first[10:40])), ("b", " ".join(second[:13]).upper()), ("c", "One  two"), ("d", sentence(rng, 30)),
             ("e", None), ("f", "..."), ("a", " ".join(first[30:50])), (None, " ".join(second[50:70]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or ""))
    windows = defaultdict(set)
    for name, text in items:
        words = split(text)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[at:at + 13])].add(name or "")
    lengths = {len(w) for w in windows}
    rows = decontamination.with_matches(table(spark, corpus), benchmark).withColumn("hit", decontamination.hit_words()).collect()
    assert len(rows) == len(corpus)
    for row in rows:
        words, hit, found = split(row.text), set(), set()
        for size in lengths:
            for at in range(len(words) - size + 1):
                if users := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    found |= users
        assert (row.matches.n_words, row.hit, set(row.matches["items"])) == (len(words), len(hit), found)
        assert {n for a, b in zip(row.matches.starts, row.matches.ends) for n in range(a, b)} == hit


def test_blocks_of_a_large_benchmark_join(spark, corpus, monkeypatch):
    words = corpus[3].split()
    benchmark = spark.createDataFrame([(1, " ".join(words[10:40])), (2, " ".join(words[30:60])), (3, " ".join(words[80:95]))], "item_id long, text string")
    docs = table(spark, corpus[:6])
    whole = sorted(map(str, decontamination.with_matches(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 20)
    assert sorted(map(str, decontamination.with_matches(docs, benchmark).collect())) == whole


def test_empty_benchmark_and_empty_documents(spark, corpus):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = decontamination.with_matches(table(spark, corpus[:3] + [None]), none).collect()
    assert [(r.matches.n_words, r.matches["items"]) for r in sorted(rows, key=lambda r: r.doc_id)] == [(120, []), (120, []), (120, []), (0, [])]
    benchmark = spark.createDataFrame([(1, corpus[3])], "item_id long, text string")
    assert decontamination.drop_contaminated(table(spark, []), benchmark).collect() == []
    assert {r.doc_id for r in decontamination.drop_contaminated(table(spark, corpus[:6]), benchmark).collect()} == {0, 1, 2, 4, 5}


def plain_classes(texts):
    """Connected components of texts whose five-word shingles have a Jaccard similarity of 0.8."""
    sets = [frozenset(near_duplicates.shingles((t or "").encode()).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            same = (texts[a] or "") == (texts[b] or "")
            if same or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def test_classes_equal_all_pairs(spark, corpus):
    rows = near_duplicates.near_duplicate_classes(table(spark, corpus)).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(plain_classes(corpus)))


def test_no_link_is_lost_among_many_texts_that_share_a_passage(spark):
    """A family that drifts word by word, strangers that only share its passage, and texts close to one member."""
    shared = " ".join(f"shared{n}" for n in range(80))
    family = [f"{shared} " + " ".join(f"drift{n + j}" for j in range(30)) for n in range(60)]
    strangers = [f"{shared} " + " ".join(f"own{n}x{j}" for j in range(30)) for n in range(60)]
    close = [family[n].rsplit(" ", 12)[0] + " " + " ".join(f"new{n}x{j}" for j in range(10)) for n in range(0, 60, 6)]
    texts = family + strangers + close
    rows = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(plain_classes(texts)))


def test_every_near_copy_is_found_among_many_texts_that_share_most_words(spark):
    """Pairs just above the limit, whose texts share three quarters of their words with all others."""
    shared = " ".join(f"shared{n}" for n in range(154))
    texts = []
    for n in range(1500):
        own = [f"own{n}x{j}" for j in range(46)]
        texts += [f"{shared} " + " ".join(own), f"{shared} " + " ".join(own[:28] + [f"new{n}x{j}" for j in range(18)])]
    rows = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {n: n - n % 2 for n in range(len(texts))}


def test_one_document_of_each_class_stays(spark, corpus):
    docs = table(spark, corpus)
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id = 5")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_classes(corpus)))
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0
    same = spark.createDataFrame([(None, "a b", None, None, None, None)] * 3, SCHEMA)
    assert near_duplicates.drop_near_duplicates(same).count() == 1


def test_columns_with_any_name_stay(spark, corpus):
    docs = table(spark, corpus).selectExpr("*", "1 as row", "2 as own", "3 as node", "4 as _text", "5 as keeps", "6 as id")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {tuple(r)[-6:] for r in kept.collect()} == {(1, 2, 3, 4, 5, 6)}


def test_signatures_estimate_weighted_similarity():
    keys = near_duplicates.mix64(np.arange(1, 61, dtype=np.uint64))
    one, two = np.ones(60), np.ones(60)
    two[:20] = 3.0
    share = lambda a, b: np.mean(near_duplicates.signature(keys, a, 8192) == near_duplicates.signature(keys, b, 8192))
    want = sum(1 / sum(max(a / x, b / y) for a, b in zip(one, two)) for x, y in zip(one, two))
    assert share(one, one) == 1 and abs(share(one, two) - want) < 0.03


def test_mixture_meets_its_weights(spark):
    rng = random.Random(3)
    rows = [(n, "w" * rng.randrange(5, 60), "en", "big" if n % 3 else rng.choice(["small", None]), 0, "x") for n in range(6000)]
    docs = spark.createDataFrame([*rows, (None, None, None, "gone", None, None)], SCHEMA)
    rates = mixing.repetition_rates(docs, {"big": 1, "small": 2, None: 1})
    mixed = mixing.mix_sources(docs, rates).collect()
    size = Counter()
    for r in mixed:
        size[r.source] += len(r.text) + 1
    total = sum(len(r[1]) + 1 for r in rows)
    assert set(size) == {"big", "small", None}
    assert abs(size["big"] / total - 0.25) < 0.03 and abs(size["small"] / total - 0.5) < 0.03 and abs(size[None] / total - 0.25) < 0.03
    copies = Counter((r.doc_id, r.copy) for r in mixed)
    assert max(copies.values()) == 1
    drawn = Counter(r.doc_id for r in mixed)
    assert all(max(c for d, c in copies if d == doc) == drawn[doc] for doc in list(drawn)[:50])
    assert mixed == mixing.mix_sources(docs, rates).collect()


def test_counts_follow_the_poisson_distribution(spark):
    docs = table(spark, [f"t{n}" for n in range(8000)])
    for mean in (0.7, 40.0):
        rates = spark.createDataFrame([("s", mean)], "_source string, _rate double")
        counts = Counter(r.doc_id for r in mixing.mix_sources(docs, rates).select("doc_id").collect())
        drawn = np.array([counts[n] for n in range(8000)])
        assert abs(drawn.mean() - mean) < 5 * (mean / 8000) ** 0.5 and abs(drawn.var() / mean - 1) < 0.1


def test_mixing_keeps_columns_of_any_name(spark):
    docs = table(spark, [f"t{n}" for n in range(50)]).selectExpr("*", "1 as _key", "2 as _source", "3 as _rate", "4 as _parts", "5 as _order", "6 as _copies")
    mixed = mixing.mix_sources(docs, mixing.repetition_rates(docs))
    assert mixed.columns == [*docs.columns, "copy"] and {tuple(r)[6:12] for r in mixed.collect()} == {(1, 2, 3, 4, 5, 6)}


def test_mixing_nothing(spark):
    docs = table(spark, [])
    assert mixing.mix_sources(docs, mixing.repetition_rates(docs)).collect() == []


def plain_best_fit(sizes, capacity):
    bins, out = [], []
    for size in sizes:
        fit = min((n for n in range(len(bins)) if bins[n] >= size), key=lambda n: (bins[n], n), default=None)
        if fit is None:
            bins.append(max(capacity, size))
            fit = len(bins) - 1
        bins[fit] -= size
        out.append(fit)
    return out


def test_packing_equals_a_linear_search():
    rng = random.Random(4)
    for _ in range(60):
        sizes = sorted((rng.randrange(1, 50) for _ in range(rng.randrange(120))), reverse=True)
        packed = sharding.pack(sorted(Counter(sizes).items(), reverse=True), 60)
        assert [number for _, number, count in packed for _ in range(count)] == plain_best_fit(sizes, 60)


def test_every_group_is_packed_by_its_size(spark):
    rng = random.Random(6)
    sizes = [rng.choice([3, 3, 3, 7, 20, rng.randrange(1, 90)]) for _ in range(700)]
    rows = spark.createDataFrame(list(enumerate(sizes)), "key long, size long")
    placed = {r.key: r.shard for r in sharding.place_groups(rows, 5).collect()}
    packed = sharding.pack_evenly(sorted(Counter(sizes).items(), reverse=True), 5)
    assert len(placed) == len(sizes)
    assert Counter((sizes[k], s) for k, s in placed.items()) == sum((Counter({(size, n): count}) for size, n, count in packed), Counter())


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(5)
    texts = ["x" * rng.randrange(400) + str(n % 900) for n in range(3000)] + [None, ""] + ["copied text"] * 200
    placed = sharding.with_slots(sharding.shard_by_size(table(spark, texts), 4)).collect()
    assert len(placed) == len(texts)
    sizes, homes, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in placed:
        sizes[r.shard] += len(r.text or "") + 1
        homes[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) <= 1.01 * min(sizes.values())
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sharding_keeps_columns_of_any_name(spark):
    docs = table(spark, ["a", "b b", None, "a"]).selectExpr("*", "1 as _key", "2 as _own", "3 as key", "4 as size", "5 as _file", "6 as _place", "7 as _group", "8 as `a.b`")
    placed = sharding.with_slots(sharding.shard_by_size(docs, 2))
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert [tuple(r)[6:14] for r in placed.collect()] == [(1, 2, 3, 4, 5, 6, 7, 8)] * 4


def test_one_text_larger_than_a_shard_stands_alone(spark):
    placed = sharding.shard_by_size(table(spark, ["y" * 10_000] + ["z" * 10 + str(n) for n in range(300)]), 3).collect()
    alone = next(r.shard for r in placed if r.doc_id == 0)
    assert [r.doc_id for r in placed if r.shard == alone] == [0] and len({r.shard for r in placed}) == 3
    assert sharding.shard_by_size(table(spark, []), 3).collect() == []
