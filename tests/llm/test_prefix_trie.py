"""The prefix trie against a plain dictionary of prefixes."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from social_signals.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(turns, ids=()):
    """All rows of the trie, from every prefix of every conversation."""
    whole = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            whole.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: [t[2:] for t in sorted(rows)] for c, rows in whole.items()}
    members = {}
    for conv, rows in whole.items():
        for d in range(len(rows) + 1):
            members.setdefault(tuple(rows[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        leaves = sum(not any(len(m) == len(n) + 1 and m[:-1] == n for m in below) for n in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def found(spark, turns, ids=None, stretch=prefix_trie.STRETCH, **columns):
    table = spark.createDataFrame(turns, TURNS)
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_trie(table.selectExpr("*", *columns.values()), listed, stretch).collect()), key=repr)


@pytest.mark.parametrize("stretch", [3, 4096])
def test_equals_brute_force_on_shared_repeated_and_odd_conversations(spark, stretch):
    # Made-up turns of few different texts, so that openings and whole conversations recur.
    draw = random.Random(stretch)
    rows = [(conv, turn, draw.choice(["user", "bot", None]), draw.choice(["a b", "a", "", None, "x y \t z"]))
            for conv in range(60) for turn in range(draw.choice([0, 1, 2, 3, 3, 4]))]
    rows += [(100 + c, t, "user", "same words here") for c in range(40) for t in range(3)]
    rows += [(200, None, "user", "first"), (200, 0, "user", "second"), (201, 0, "user", "again"), (201, 0, "user", "again"), (None, 1, "user", "lost")]
    ids = [*range(60), 300]
    assert found(spark, rows, ids, stretch) == brute_force(rows, ids)


def test_long_conversation_empty_table_and_clashing_columns(spark):
    # Made-up: a conversation of 700 turns and a copy that ends early.
    rows = [(c, t, "user", f"word {t} " * 3) for c, n in ((1, 700), (2, 650)) for t in range(n)]
    trie = found(spark, rows, node="'n' as node", place="1 as place", packed="2 as packed")
    assert len(trie) == 701 and {r[3] for r in trie if r[1] <= 650} == {2} and {r[3] for r in trie if r[1] > 650} == {1}
    assert next(r for r in trie if r[1] == 0)[6] == 650 * 6
    assert found(spark, []) == []


def test_extents_equal_a_scan():
    rng = np.random.default_rng(5)
    lcp = rng.integers(0, 5, 200)
    table = prefix_trie.sparse_table(lcp)
    at, depth = np.repeat(np.arange(200), 4), np.tile(np.arange(1, 5), 200)
    left, right = prefix_trie.extents(table, at, depth)
    for i, d, a, b in zip(at, depth, left, right):
        lo, hi = i, i
        while lo > 0 and lcp[lo] >= d:
            lo -= 1
        while hi + 1 < 200 and lcp[hi + 1] >= d:
            hi += 1
        assert (a, b) == (lo, hi)
