"""Toxicity scores from a small convolutional text classifier.

Words are hashed into an embedding table, filters of several widths slide over
the whole text, and the strongest response of each filter feeds a logistic
output. A word's vector is the sum of two hashed vectors, one for the word and
one for its first letters, so rare inflected forms share what their stem has
taught. The network learns from every labelled text: Spark counts the words, each
part of the texts trains a copy of the network in numpy, and the copies' changes
are averaged, for a few rounds. Its decision threshold is calibrated per language; the language is guessed from
the text alone, so a score depends on nothing but the text.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from social_signals.llm.common import id_remainder, read_table, utf8, word_slices, written

BUCKETS = 1 << 16
STEM_BYTES = 4
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 8
CUT = 0.7
# Words that pass through the filters at a time.
BLOCK = 1 << 15

# Texts that train one copy of the network, and how often the copies are averaged.
PART_TEXTS = 2048
ROUNDS = 2
# Texts passed through training in all, if there are few.
STEPS = 40_000
# Averages are sums of whole numbers of this unit, the same in any order.
UNIT = 2.0 ** -32


@dataclass
class Model:
    """Weights: ``embedding`` (words, then stems), ``filters`` per width, output layer,
    per-word language evidence and per-language thresholds."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    intercept: float
    languages: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.full(1, 0.5))


def encode(text: bytes | None) -> np.ndarray:
    """Two table rows per word: the word's and its stem's."""
    parts = []
    for words in word_slices(text):
        ids = np.empty((len(words), 2), np.int32)
        ids[:, 0] = np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS
        stems = [w[:STEM_BYTES] for w in words]
        ids[:, 1] = np.fromiter(map(crc32, stems), np.uint32, len(words)) % BUCKETS + BUCKETS
        parts.append(ids)
    return np.concatenate(parts) if parts else np.zeros((0, 2), np.int32)


def _windows(ids: np.ndarray, width: int) -> np.ndarray:
    """Start positions of the windows of a text; a short text has one."""
    return np.arange(max(1, len(ids) - width + 1))


def _pooled(model: Model, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response to a text, and where it is."""
    best = np.full(FILTERS * len(WIDTHS), -np.inf, np.float32)
    place = np.zeros(FILTERS * len(WIDTHS), np.int64)
    longest = max(WIDTHS)
    for start in range(0, max(1, len(ids)), BLOCK):
        block = ids[start:start + BLOCK + longest - 1]
        vectors = model.embedding[block[:, 0]] + model.embedding[block[:, 1]]
        if len(vectors) < longest:
            vectors = np.vstack([vectors, np.zeros((longest - len(vectors), SIZE), np.float32)])
        for k, width in enumerate(WIDTHS):
            count = len(_windows(block, width))
            out = sum(vectors[j:j + count] @ model.filters[k][j] for j in range(width))
            top = out.argmax(0)
            value = out[top, np.arange(FILTERS)]
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            better = value > best[part]
            best[part] = np.where(better, value, best[part])
            place[part] = np.where(better, top + start, place[part])
    return best + model.bias, place


def _probability(model: Model, features: np.ndarray) -> float:
    z = float(np.maximum(features, 0) @ model.output + model.intercept)
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _language(model: Model, ids: np.ndarray) -> int:
    """The language whose training texts explain the words best."""
    return int(model.languages[ids[:, 0]].sum(0).argmax()) if len(ids) else 0


def fit(texts: list[bytes | None], labels: list[int], languages: list[str | None],
        steps: int = STEPS, rate: float = 0.1, seed: int = 7) -> Model:
    """Train on a few labelled texts at hand; a fifth of them is kept back to calibrate the thresholds.

    Without a text of either class every score is the share of toxic labels.
    """
    rng = np.random.default_rng(seed)
    encoded, y = [encode(t) for t in texts], np.asarray(labels, np.int64)
    names = sorted({x for x in languages if x is not None})
    by_label, by_language = _word_counts(zip(encoded, labels, languages))
    model = _started(by_label, [by_language[n] for n in names], np.bincount(y, minlength=2), rng)
    if 0 < y.sum() < len(y):
        order = rng.permutation(len(y))
        held, used = order[: len(y) // 5], order[len(y) // 5:]
        _train(model, encoded, y, _class_weight(y, y.mean()), used, _passes(len(used), steps), rate, rng)
        held = held if 0 < y[held].sum() < len(held) else order
        rated = np.array([_rated(model, encoded[n]) for n in held])
        model.thresholds = _thresholds(rated[:, 0], rated[:, 1], y[held], np.ones(len(held)), max(1, len(names)))
    return model


def _passes(texts: int, steps: int = STEPS) -> int:
    """How often training goes through its texts: about ``steps`` texts in all, in 6 to 40 passes."""
    return min(40, max(6, steps // max(1, texts)))


def _class_weight(y: np.ndarray, prior: float) -> np.ndarray:
    return np.where(y == 1, 0.5 / prior, 0.5 / (1 - prior)) ** 0.5


def _word_counts(rows: Iterator[tuple[np.ndarray, int, str | None]]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Per label, the texts that hold a word or stem; per language, the occurrences of each word."""
    by_label, by_language = np.zeros((2, 2 * BUCKETS), np.int64), {}
    for ids, label, language in rows:
        by_label[int(label), np.unique(ids)] += 1
        if language is not None:
            by_language.setdefault(language, np.zeros(BUCKETS, np.int64))
            np.add.at(by_language[language], ids[:, 0], 1)
    return by_label, by_language


def _started(by_label: np.ndarray, by_language: list[np.ndarray], sizes: np.ndarray, rng: np.random.Generator) -> Model:
    """The network before training. ``sizes``: the number of clean and of toxic texts."""
    evidence = np.stack(by_language or [np.zeros(BUCKETS)], 1).astype(np.float32) + 1
    model = Model(
        embedding=rng.normal(0, 0.05, (2 * BUCKETS, SIZE)).astype(np.float32),
        filters=[rng.normal(0, 0.5, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS],
        bias=np.zeros(FILTERS * len(WIDTHS), np.float32),
        output=np.abs(rng.normal(0, 0.3, FILTERS * len(WIDTHS))) * np.tile([1, -1], FILTERS * len(WIDTHS) // 2),
        intercept=0.0,
        languages=np.log(evidence / evidence.sum(0)),
        thresholds=np.full(evidence.shape[1], 0.5))
    model.embedding[by_label.sum(0) == 0] = 0
    prior = float(sizes[1] / max(1, sizes.sum()))
    if prior in (0.0, 1.0):
        model.output[:] = 0
        model.intercept = 30.0 * (1 if prior else -1)
        return model
    model.intercept = float(np.log(prior / (1 - prior)))
    # The first dimension starts as each word's shrunken log-odds of being toxic,
    # and every filter reads it with the sign of its output weight.
    model.embedding[:, 0] = _log_odds(by_label, prior)
    for k, filters in enumerate(model.filters):
        filters[:, 0] = np.abs(filters[:, 0]) * np.sign(model.output[k * FILTERS:(k + 1) * FILTERS])
    return model


def _log_odds(counts: np.ndarray, prior: float, strength: float = 10.0) -> np.ndarray:
    return np.log((counts[1] + strength * prior) / (counts[0] + strength * (1 - prior)) * (1 - prior) / prior)


def _train(model: Model, encoded: list[np.ndarray], y: np.ndarray, weight: np.ndarray, used: np.ndarray,
           epochs: int, rate: float, rng: np.random.Generator) -> None:
    """Stochastic gradient steps with per-weight rates; only the pooled windows carry a gradient."""
    sums = {"e": np.full(model.embedding.shape, 1e-2, np.float32), "o": np.full(model.output.shape, 1e-2),
            "b": np.full(model.bias.shape, 1e-2), "i": 1e-2,
            "f": [np.full(f.shape, 1e-2, np.float32) for f in model.filters]}
    for _ in range(epochs):
        for n in rng.permutation(used):
            ids = encoded[n]
            if not len(ids):
                continue
            features, place = _pooled(model, ids)
            error = (_probability(model, features) - y[n]) * weight[n]
            if abs(error) < 1e-3:
                continue
            active = features > 0
            back = error * model.output * active
            grad = error * np.maximum(features, 0) + 1e-4 * model.output
            sums["o"] += grad ** 2
            model.output -= rate * grad / np.sqrt(sums["o"])
            sums["b"] += back ** 2
            model.bias -= (rate * back / np.sqrt(sums["b"])).astype(np.float32)
            sums["i"] += error ** 2
            model.intercept -= rate * error / np.sqrt(sums["i"])
            for k, width in enumerate(WIDTHS):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                g = back[part].astype(np.float32)
                for j in range(width):
                    at = place[part] + j
                    inside = (at < len(ids)) & (g != 0)
                    if not inside.any():
                        continue
                    rows = ids[at[inside]]
                    vectors = model.embedding[rows[:, 0]] + model.embedding[rows[:, 1]]
                    to_filter = vectors.T * g[inside]
                    to_vector = model.filters[k][j][:, inside].T * g[inside, None]
                    total = sums["f"][k][j][:, inside] + to_filter ** 2
                    sums["f"][k][j][:, inside] = total
                    model.filters[k][j][:, inside] -= rate * to_filter / np.sqrt(total)
                    for column in (0, 1):
                        np.add.at(sums["e"], rows[:, column], to_vector ** 2)
                        np.add.at(model.embedding, rows[:, column],
                                  -rate * to_vector / np.sqrt(sums["e"][rows[:, column]]))


def _rated(model: Model, ids: np.ndarray) -> tuple[float, int]:
    """A text's probability of being toxic, and its language."""
    return _probability(model, _pooled(model, ids)[0]), _language(model, ids)


def _thresholds(p: np.ndarray, language: np.ndarray, toxic: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
    """Per language, the probability that separates the classes with the fewest errors; each entry stands for ``texts`` texts.

    Of cuts within one error of the best, the one nearest to a half is taken,
    so a single mislabelled text moves no threshold. A language with fewer than five texts of either class takes the common threshold.
    """
    def best(own: np.ndarray) -> float:
        values, at = np.unique(-p[own], return_inverse=True)
        bad, good = (np.bincount(at, texts[own] * (toxic[own] == label), len(values)) for label in (1, 0))
        errors = np.concatenate([[bad.sum()], bad.sum() - np.cumsum(bad) + np.cumsum(good)])
        edges = np.concatenate([[1.0], -(values[:-1] + values[1:]) / 2, [0.0]])
        near = edges[errors <= errors.min() + 1]
        return float(np.clip(near[np.abs(near - 0.5).argmin()], 0.02, 0.98))

    out = np.full(count, best(np.full(len(p), True)))
    for k in range(count):
        own = language == k
        if min(texts[own & (toxic == label)].sum() for label in (0, 1)) >= 5:
            out[k] = best(own)
    return out


def score(model: Model, text: bytes | None) -> float:
    """0 to 1; the text's language threshold lies at ``CUT``. A text without words scores 0."""
    ids = encode(text)
    if not len(ids):
        return 0.0
    p, t = _probability(model, _pooled(model, ids)[0]), model.thresholds[_language(model, ids)]
    return CUT * p / t if p < t else CUT + (1 - CUT) * (p - t) / (1 - t)


@F.pandas_udf(T.BinaryType())
def _packed(texts: pd.Series) -> pd.Series:
    """``encode`` in four bytes a word."""
    return pd.Series([(encode(t) - [0, BUCKETS]).astype(np.uint16).tobytes() for t in texts], dtype="object")


def _unpacked(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint16).reshape(-1, 2).astype(np.int32) + np.array([0, BUCKETS], np.int32)


def labelled_texts(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """Every text with a label to learn from, stored in parts of about ``PART_TEXTS``: part, held, words, toxic, lang.

    A fifth is ``held`` back from training to calibrate the thresholds.
    """
    chosen = labels.where(learn & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    parts = chosen.count() // PART_TEXTS + 1
    words = docs.where(learn).select("doc_id", _packed(utf8("text")).alias("words"), "lang")
    mixed = F.xxhash64("doc_id", "words")
    rows = words.join(chosen.hint("merge"), "doc_id").select(F.pmod(mixed, F.lit(parts)).cast("int").alias("part"), (F.pmod(F.xxhash64(mixed), F.lit(5)) == 0).alias("held"),
                                               "words", F.col("toxic").cast("int").alias("toxic"), "lang", mixed.alias("at"))
    return written(rows.repartition(parts, "part").sortWithinPartitions("part", "at", "toxic", "lang").drop("at"), "toxicity-texts")


def _counted(texts: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """``_word_counts`` over all texts, the languages by name."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_label, by_language = _word_counts((_unpacked(w), t, x) for b in batches for w, t, x in zip(b["words"], b["toxic"], b["lang"]))
        for label, language, counts in [(0, None, by_label[0]), (1, None, by_label[1]), *[(2, x, c) for x, c in by_language.items()]]:
            at = np.flatnonzero(counts)
            yield pd.DataFrame({"label": label, "lang": pd.Series([language] * len(at), dtype="object"), "word": at, "n": counts[at]})

    found = (texts.select("words", "toxic", "lang").mapInPandas(count, "label int, lang string, word long, n long")
             .groupBy("label", "lang", "word").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    by_label = np.zeros((2, 2 * BUCKETS), np.int64)
    own = found[found["label"] < 2]
    by_label[own["label"], own["word"]] = own["n"]
    by_language = [np.bincount(rows["word"], rows["n"], BUCKETS) for _, rows in found[found["label"] == 2].groupby("lang", sort=True)]
    return by_label, by_language


def _weights(model: Model) -> np.ndarray:
    """All trained weights, in rows as long as an embedding."""
    flat = np.concatenate([w.ravel() for w in (model.embedding, *model.filters, model.bias, model.output, np.array([model.intercept]))])
    return np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)


def _changed(model: Model, change: np.ndarray) -> Model:
    """``model`` with ``change`` added to its ``_weights``."""
    arrays = (model.embedding, *model.filters, model.bias, model.output)
    flat = (_weights(model) + change).ravel()
    pieces = np.split(flat, np.cumsum([w.size for w in arrays]))
    embedding, *filters, bias, output = (p.reshape(w.shape).astype(w.dtype) for p, w in zip(pieces, arrays))
    return Model(embedding, filters, bias, output, float(pieces[-1][0]), model.languages, model.thresholds)


def _trained(texts: DataFrame, model: Model, prior: float, passes: int, rate: float) -> Model:
    """One round: every part trains its own copy, and each row of weights moves by the mean change of the copies that changed it."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    columns = [f"w{i}" for i in range(SIZE)]

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for b in batches for row in zip(b["part"], b["words"], b["toxic"]))
        for part, own in groupby(rows, lambda row: row[0]):
            own, copied = list(own), copy.deepcopy(shared.value)
            y = np.array([toxic for _, _, toxic in own])
            _train(copied, [_unpacked(words) for _, words, _ in own], y, _class_weight(y, prior), np.arange(len(y)), passes, rate, np.random.default_rng(part))
            change = np.rint((_weights(copied).astype(np.float64) - _weights(shared.value)) / UNIT).astype(np.int64)
            at = np.flatnonzero(change.any(1))
            yield pd.DataFrame(change[at], columns=columns).assign(at=at)

    sums = [F.sum(c).alias(c) for c in columns]
    found = (texts.where("not held").select("part", "words", "toxic").mapInPandas(train, ", ".join(f"{c} long" for c in [*columns, "at"]))
             .groupBy("at").agg(*sums, F.count(F.lit(1)).alias("copies")).toArrow().to_pandas())
    change = np.zeros(_weights(model).shape)
    change[found["at"]] = found[columns].to_numpy() * UNIT / found[["copies"]].to_numpy()
    return _changed(model, change)


def _calibrated(texts: DataFrame, model: Model) -> np.ndarray:
    """The thresholds by all ``texts``, their probabilities rounded to four places."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rated = np.array([_rated(shared.value, _unpacked(w)) for w in batch["words"]]).reshape(-1, 2)
            yield pd.DataFrame({"p": np.rint(rated[:, 0] * 10_000), "language": rated[:, 1], "toxic": batch["toxic"].to_numpy()}).astype("int64")

    found = (texts.select("words", "toxic").mapInPandas(rate, "p long, language long, toxic long")
             .groupBy("p", "language", "toxic").count().toArrow().to_pandas())
    return _thresholds(found["p"].to_numpy() / 10_000, found["language"].to_numpy(), found["toxic"].to_numpy(), found["count"].to_numpy(), len(model.thresholds))


def fit_on(docs: DataFrame, labels: DataFrame, learn: Column, rate: float = 0.1, seed: int = 7) -> Model:
    """Fit on every text of ``docs`` that has a label to learn from; the driver gets only counts and weights."""
    texts = labelled_texts(docs, labels, learn)
    sizes = np.zeros((2, 2), np.int64)
    for row in texts.groupBy("held", "toxic").count().collect():
        sizes[int(row["held"]), row["toxic"]] = row["count"]
    model = _started(*_counted(texts), sizes.sum(0), np.random.default_rng(seed))
    if not sizes.sum(0).all():
        return model
    prior = float(sizes[:, 1].sum() / sizes.sum())
    for _ in range(ROUNDS):
        model = _trained(texts, model, prior, -(-_passes(int(sizes[0].sum())) // ROUNDS), rate)
    model.thresholds = _calibrated(texts.where("held") if sizes[1].all() else texts, model)
    return model


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``docs`` with the toxicity of every whole text in column ``to``.

    A null, empty or wordless text scores 0. A column already named ``to`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([score(shared.value, t) for t in batch], dtype="float64")

    return docs.withColumn(to, scored(utf8(text)))


def learnable(column: str = "doc_id") -> Column:
    """Rows whose labels may be learned from; the rest are held out."""
    return id_remainder(column, 3) != 1


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_on(docs, labels, learnable()), to="score")
    return scored.select("doc_id", (~learnable()).alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"))
