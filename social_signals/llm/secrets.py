"""Secret scanning: fixed patterns plus a linear-chain conditional random field.

Three patterns find assigned credentials, access keys and long hexadecimal
strings. A conditional random field then tags every white-space token of the
whole text as the beginning, the inside or the outside of a secret, from its
shape, its neighbouring words and features of the file, and adds what the
patterns do not cover. It learns from a bounded sample of texts: from the values
that the patterns find there, and from composed secrets and look-alikes (addresses,
versions, times, file sums, product names) set between the texts' own words. In
half of the examples the neighbouring words are hidden, so that a secret is also
known by its shape alone.

Decoding is exact Viterbi. Most tokens lie in no stretch that could score better as
a secret than left outside, so the path is only computed for the stretches between
such tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.llm.common import read_table

# Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
KINDS = [p[0] for p in PATTERNS] + ["learned"]
# Faster than trying each position: where a hexadecimal string can lie at all.
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")

BEGIN, INSIDE, OUTSIDE = range(3)
TRAINING_TEXTS = 4000
EXAMPLES = 6000
WINDOW = 24
WORDS = 4096

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))

_BYTE = np.arange(256)
_DIGIT = ((_BYTE >= 48) & (_BYTE <= 57)).astype(np.int32)
_UPPER = ((_BYTE >= 65) & (_BYTE <= 90)).astype(np.int32)
_LOWER = ((_BYTE >= 97) & (_BYTE <= 122)).astype(np.int32)
_MARK = np.isin(_BYTE, list(b"=:\"'+/_-")).astype(np.int32)
_CLASS = (_DIGIT + 2 * _UPPER + 3 * _LOWER).astype(np.int8)
_DOT, _HYPHEN = np.isin(_BYTE, list(b".:/@,")).astype(np.int32), (_BYTE == 45).astype(np.int32)
_SPACE = np.isin(_BYTE, list(b" \t\n\r\x0b\x0c"))
# A token's word number is the sum of one fixed number per lower-cased byte.
_LETTER = np.random.default_rng(11).integers(0, 1 << 20, 256).astype(np.int32)
_LETTER[65:91] = _LETTER[97:123]


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """The patterns' matches that are long enough, by start, then kind."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        pattern = _LONG_HEX if kind == "hex" else pattern
        found += [(m.start(), order, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(KINDS[order], start, end) for start, order, end in sorted(found)]


def tokens(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the white-space tokens, and five feature numbers for each:
    shape, previous word, next word, file, and how letters, digits and punctuation mix."""
    values = np.frombuffer(data, np.uint8)
    edge = np.diff(np.concatenate([[0], (~_SPACE[values]).astype(np.int8), [0]]))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return starts, ends, np.zeros((0, 5), np.int64)
    total = lambda table: np.add.reduceat(table[values], starts)
    length, digits, upper, lower = ends - starts, total(_DIGIT), total(_UPPER), total(_LOWER)
    shape = np.searchsorted([4, 8, 12, 16, 20, 32], length, side="right")
    shape = shape * 4 + np.searchsorted([1e-9, 0.2, 0.7], digits / length, side="right")
    shape = (shape * 2 + (upper > 1)) * 2 + (lower > 0)
    shape = shape * 2 + (total(_MARK) > 0)
    words = (total(_LETTER) - _LETTER[32] * (np.diff(np.append(starts, len(values))) - length)) % (WORDS - 1) + 1
    classes = _CLASS[values]
    turns = np.zeros(len(values), np.int32)
    turns[1:] = (classes[1:] != classes[:-1]) & (classes[1:] > 0) & (classes[:-1] > 0)
    mix = np.searchsorted([3, 6, 8, 11, 15], np.add.reduceat(turns, starts), side="right")
    features = np.zeros((len(starts), 5), np.int64)
    features[:, 0] = shape
    features[1:, 1] = words[:-1]
    features[:-1, 2] = words[1:]
    features[:, 3] = np.searchsorted([0.02, 0.2], (digits > 0).mean(), side="right")
    features[:, 4] = (mix * 3 + np.minimum(total(_DOT), 2)) * 3 + np.minimum(total(_HYPHEN), 2)
    return starts, ends, features


SHAPES = 7 * 4 * 8
MIXES = 6 * 3 * 3

_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
_ANY = _DIGITS + _LETTERS + _LETTERS.upper()
# Words that often stand before a secret or before a look-alike, and beginnings that issuers give their keys.
SECRET_LEADS = "key key: credentials: login pwd pwd: passphrase: passcode bearer authorization: auth: pass: private signing client_secret: pin:".split()
OTHER_LEADS = "from host version build at on order invoice id: request see file sum: checksum: etag: call part no. model commit".split()
KEY_BEGINNINGS = ["", "", "", "", "ghp_", "sk_live_", "xoxb-", "glpat-", "AIza", "npm_"]


def composed_secret(rng: np.random.Generator) -> list[str]:
    """An invented secret: one random token, or a key written in groups."""
    draw = lambda letters, n: "".join(rng.choice(list(letters), n))
    if rng.random() < 0.15:
        return [draw(_ANY, 8) for _ in range(rng.integers(3, 6))]
    letters = _ANY + ["", "", "+/", "-_", "!#$%&*"][rng.integers(5)] if rng.random() < 0.7 else _DIGITS + _LETTERS
    token = KEY_BEGINNINGS[rng.integers(len(KEY_BEGINNINGS))] + draw(letters, rng.integers(14, 48))
    return [["{}", "{}", '"{}"', "'{}',", "{}."][rng.integers(5)].format(token)]


def composed_other(rng: np.random.Generator) -> list[str]:
    """An invented token that looks like a secret but is none."""
    draw = lambda letters, n: "".join(rng.choice(list(letters), n))
    number = lambda top: str(rng.integers(top))
    word = lambda: draw(_LETTERS, rng.integers(3, 10))
    kinds = (lambda: ".".join(number(256) for _ in range(4)) + ["", f":{number(9999)}"][rng.integers(2)],
             lambda: f"v{number(30)}.{number(30)}.{number(99)}-rc{number(9)}",
             lambda: f"2024-0{rng.integers(1, 10)}-1{number(10)}T1{number(10)}:3{number(10)}:00Z",
             lambda: "-".join(draw("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)),
             lambda: draw("0123456789ABCDEF", [32, 40, 64][rng.integers(3)]),
             lambda: f"https://{word()}.example.com/{word()}/{word()}-{word()}?id={number(99999)}",
             lambda: f"/usr/{word()}/{word()}{number(9)}.{draw(_LETTERS, 2)}",
             lambda: f"{word()}.{word()}{number(99)}@{word()}.example",
             lambda: draw(_DIGITS, rng.integers(5, 20)),
             lambda: "+" + "-".join(draw(_DIGITS, n) for n in (2, 3, 7)),
             lambda: f"{draw(_LETTERS.upper(), 3)}-{draw(_DIGITS, 5)}-{draw(_LETTERS.upper(), 2)}",
             lambda: word() + "".join(word().capitalize() for _ in range(rng.integers(1, 4))),
             lambda: word()[:5] + word()[:6].capitalize() + number(2100),
             lambda: word()[:5].capitalize() + word()[:6].capitalize() + number(30) + "".join(word()[:5].capitalize() for _ in range(rng.integers(3))),
             lambda: "-".join(word() for _ in range(rng.integers(2, 5))),
             lambda: word() + word() + word())
    return [["{}", "{}", "{},", "({})", "{}!!"][rng.integers(5)].format(kinds[rng.integers(len(kinds))]())]


@dataclass
class Field:
    """Weights of the random field: one table per feature, and tag-to-tag scores."""

    tables: list[np.ndarray]
    transition: np.ndarray

    def emission(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[..., k]] for k, table in enumerate(self.tables))


def _tags(text: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The tokens' tags by the patterns: the first token of each value found begins a secret."""
    tags = np.full(len(starts), OUTSIDE)
    for kind, start, end in pattern_spans(text):
        start = PATTERNS[0][1].match(text, start).start(1) if kind == "assign" else start
        a = len(text[:start].encode())
        own = np.flatnonzero((starts < a + len(text[start:end].encode())) & (ends > a))
        tags[own], tags[own[0]] = INSIDE, BEGIN
    return tags


def _composed(rng: np.random.Generator, words: list[str], file: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of ``WINDOW`` tokens: a text's own words around a composed secret or look-alike."""
    secret = rng.random() < 0.5
    new = composed_secret(rng) if secret else composed_other(rng)
    leads = SECRET_LEADS if secret == (rng.random() < 0.9) else OTHER_LEADS
    lead = [leads[rng.integers(len(leads))]] if rng.random() < 0.7 else []
    rest = WINDOW - len(lead) - len(new)
    first, at = rng.integers(len(words) - rest + 1), rng.integers(rest + 1)
    line = " ".join([*words[first:first + at], *lead, *new, *words[first + at:first + rest]])
    starts, ends, features = tokens(line.encode())
    features[:, 3] = file
    tags = _tags(line, starts, ends)
    if secret:
        at += len(lead)
        tags[at:at + len(new)], tags[at] = INSIDE, BEGIN
    return features, tags


def fit(texts: list[str], rounds: int = 120, rate: float = 0.3) -> Field:
    """Maximum likelihood on windows of ``WINDOW`` tokens: around the patterns' finds, elsewhere in the texts, and composed ones."""
    rng = np.random.default_rng(5)
    rows, tags, known = [], [], []
    for text in texts:
        starts, ends, features = tokens(text.encode())
        if len(starts) < WINDOW:
            continue
        gold = _tags(text, starts, ends)
        for at in [*np.flatnonzero(gold == BEGIN)[:8], *rng.integers(len(starts), size=2)]:
            at = int(np.clip(at - rng.integers(WINDOW), 0, len(starts) - WINDOW))
            rows.append(features[at:at + WINDOW].copy())
            tags.append(gold[at:at + WINDOW])
        at = rng.integers(len(starts) - WINDOW + 1)
        known.append((text.encode()[starts[at]:ends[at + WINDOW - 1]].decode(), features[0, 3]))
    for n in range(EXAMPLES if known else 0):
        excerpt, file = known[n % len(known)]
        features, gold = _composed(rng, re.split(r"[ \t\n\r\x0b\x0c]+", excerpt), file)
        rows.append(features)
        tags.append(gold)
    for row in rows[::2]:
        row[:, 1:3] = 0
    field = Field([np.zeros((n, 3)) for n in (SHAPES, WORDS, WORDS, 3, MIXES)], np.zeros((3, 3)))
    field.tables[0][:, OUTSIDE] = 8.0
    if not rows:
        return field
    field.tables[0][:, OUTSIDE] = 1.0
    x, y = np.array(rows), np.eye(3)[np.array(tags)]
    sums = [np.full(t.shape, 1e-3) for t in [*field.tables, field.transition]]
    for _ in range(rounds):
        states, pairs = _marginals(field.emission(x), field.transition)
        step = (y - states).reshape(-1, 3) / len(x)
        grads = []
        for k, table in enumerate(field.tables):
            own = x[..., k].ravel()
            grads.append(np.stack([np.bincount(own, step[:, s], len(table)) for s in range(3)], 1) - 1e-4 * table)
        grads.append((np.einsum("nta,ntb->ab", y[:, :-1], y[:, 1:]) - pairs) / len(x) - 1e-4 * field.transition)
        for weights, grad, total in zip([*field.tables, field.transition], grads, sums):
            total += grad ** 2
            weights += rate * grad / np.sqrt(total)
    # A secret has a beginning.
    field.transition[OUTSIDE, INSIDE] = -50.0
    return field


def _marginals(emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of each token, and expected tag pairs, by forward and backward sums."""
    length = emission.shape[1]
    # By token, tag and window, so that every step works on whole rows of memory.
    weight = np.exp(emission - emission.max(-1, keepdims=True)).transpose(1, 2, 0).copy()
    move, ahead, back = np.exp(transition), np.empty_like(weight), np.ones_like(weight)
    ahead[0] = weight[0]
    for t in range(1, length):
        ahead[t] = (move.T @ ahead[t - 1]) * weight[t]
        ahead[t] /= ahead[t].sum(0)
    pairs = np.zeros((3, 3))
    for t in range(length - 2, -1, -1):
        after = weight[t + 1] * back[t + 1]
        back[t] = move @ after
        pairs += move * ((ahead[t] / (ahead[t] * back[t]).sum(0)) @ after.T)
        back[t] /= back[t].sum(0)
    states = ahead * back
    return (states / states.sum(1, keepdims=True)).transpose(2, 0, 1), pairs


def viterbi(emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """The best tags of one token sequence."""
    score, back = emission[0], []
    for row in emission[1:]:
        options = score[:, None] + transition
        back.append(options.argmax(0))
        score = options.max(0) + row
    tags = [int(score.argmax())]
    for choice in reversed(back):
        tags.append(int(choice[tags[-1]]))
    return np.array(tags[::-1])


def decode(emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """``viterbi``, computed only where a secret can lie.

    On the best path no stretch of a secret scores less than the same stretch
    left outside. So a token is outside if every stretch around it would lose,
    even with the best moves between tags. Running sums tell this for all tokens at once.
    """
    if not len(emission):
        return np.zeros(0, np.int64)
    gain = transition - transition[OUTSIDE, OUTSIDE]
    inner = gain[:OUTSIDE, :OUTSIDE].max()
    ends = max(gain[OUTSIDE, :OUTSIDE].max(), 0) + max(gain[:OUTSIDE, OUTSIDE].max(), 0)
    total = np.concatenate([[0.0], np.cumsum(emission[:, :OUTSIDE].max(-1) - emission[:, OUTSIDE] + inner)])
    best = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
    # The allowance covers rounding in the running sums.
    sure = best + ends - inner < -1e-9 * (1 + np.abs(total).max())
    tags = np.full(len(emission), OUTSIDE)
    edge = np.diff(np.concatenate([[0], (~sure).astype(np.int8), [0]]))
    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        low, high = max(0, a - 1), min(len(emission), b + 1)
        part = emission[low:high].copy()
        if a:
            part[0, :OUTSIDE] = -np.inf
        if b < len(emission):
            part[-1, :OUTSIDE] = -np.inf
        tags[low:high] = viterbi(part, transition)
    return tags


def find_secrets(text: str | None, field: Field) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) in code points: the patterns', and learned ones that overlap none of them."""
    text = text or ""
    found = pattern_spans(text)
    data = text.encode()
    starts, ends, features = tokens(data)
    if not len(starts):
        return found
    tags = decode(field.emission(features), field.transition)
    inside = np.flatnonzero(tags != OUTSIDE)
    if not len(inside):
        return found
    begins = inside[(tags[inside] == BEGIN) | np.concatenate([[True], np.diff(inside) > 1])]
    learned = []
    for n in begins:
        last = n
        while last + 1 < len(tags) and tags[last + 1] == INSIDE:
            last += 1
        start = len(data[:starts[n]].decode())
        end = start + len(data[starts[n]:ends[last]].decode())
        if all(end <= a or start >= b for _, a, b in found):
            learned.append(("learned", start, end))
    return sorted(found + learned, key=lambda s: (s[1], KINDS.index(s[0])))


def _finder(shared: Broadcast):
    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, shared.value)] for t in batch], dtype="object")
    return spans


def with_secrets(docs: DataFrame, field: Field, text: str = "text", to: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``to`` of spans: kind, start, end (exclusive), in code points.

    A null or empty text has none. A column already named ``to`` is replaced.
    """
    return docs.withColumn(to, _finder(docs.sparkSession.sparkContext.broadcast(field))(F.col(text)))


def fit_on(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Field:
    """Fit on at most ``TRAINING_TEXTS`` texts, chosen by a hash of their id."""
    chosen = docs.select(doc_id).where(F.col(doc_id).isNotNull()).distinct().orderBy(F.xxhash64(doc_id), doc_id).limit(TRAINING_TEXTS)
    rows = docs.where(F.col(text).isNotNull()).select(doc_id, text).join(F.broadcast(chosen), doc_id).select(text).collect()
    return fit(sorted(r[0] for r in rows))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = with_secrets(docs, fit_on(docs))
    line = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda s: s["kind"] != "learned")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(line(fixed), 256).alias("base_sha256"), line(F.col("secrets")).alias("spans"))
