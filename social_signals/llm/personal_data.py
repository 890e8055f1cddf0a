"""Personal data in texts: fixed formats, plus candidates that boosted trees judge.

E-mail addresses, IP addresses, card numbers and phone numbers in their plain
form are found by their patterns. People write them in other ways too, so
generous generators propose further, also overlapping, spans: numbers with any
separators, addresses with "(at)" and "dot", groups joined by colons. Gradient
boosted trees judge each one by its format and the words before it. A proposal
is taken if its score reaches the threshold of its kind.

There are no labelled spans to learn from. The trees learn from examples that are
composed here from number formats and introducing words, among them look-alikes
such as order numbers, times and versions.

All of it is column expressions over one row, so nothing is shuffled. The fitted
trees become such an expression too.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from social_signals.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")

# Each pattern finds what the plain form finds, without going over a long run twice.
# The hint beside it is quick, and holds for every text with a match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@[A-Za-z0-9-]"
IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", r"[0-9]\.[0-9]++\.[0-9]"
CARD = r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){11,18}(?![\x20-]?[0-9])", r"[0-9](?:[\x20-]?[0-9]){11}"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Generators: what they match may be personal data of the kinds they name.
NUMBER = (r"[+(0-9](?<![\p{L}0-9.,:/-][+(0-9])(?:(?<=[0-9])|[0-9])(?:[\x20()./-]{0,2}[0-9]){6,18}(?![\p{L}0-9])", r"[0-9](?:[\x20()./-]{0,2}[0-9]){6}")
_AT, _DOT = r"(?:\x20?[(\[](?:at|@)[)\]]\x20?|\x20(?:at|AT|@)\x20)", r"(?:\x20?[(\[](?:dot|\.)[)\]]\x20?|\x20(?:dot|DOT|\.)\x20|\.)"
SPELLED = (rf"[A-Za-z0-9._%+-](?<![A-Za-z0-9._%+-]{{2}})[A-Za-z0-9._%+-]{{0,63}}+{_AT}[A-Za-z0-9-]{{1,63}}(?:{_DOT}[A-Za-z0-9-]{{2,63}}){{1,4}}",
           rf"{_AT}[A-Za-z0-9-]{{1,63}}{_DOT}[A-Za-z0-9-]")
COLONS = r"(?<![\p{L}0-9:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\p{L}0-9:])", ":[0-9A-Fa-f]{0,4}:"
GENERATORS = ((NUMBER, ("card", "phone")), (SPELLED, ("email",)), (COLONS, ("ip",)))

# Words that introduce each kind, and words that introduce look-alikes, in English, French, Spanish and German.
CUES = {
    "email": r"(?i)mail|contact|write|reach|correo|courriel|adress|address|escrib|schreib|écri",
    "ip": r"(?i)\bip\b|ipv6|\bhost|server|client|login|logged|visitor|address|adresse|dirección",
    "card": r"(?i)card|visa|credit|debit|amex|karte|carte|tarjeta|\bpay|kredit",
    "phone": r"(?i)phone|\btel|mobile|\bcell|\bcall|whatsapp|\bring\b|\bfax|\btext me|\bsms|anruf|handy|portable|teléfono|móvil|llama|appel",
}
OTHER_CUES = (r"(?i)order|invoice|isbn|issn|version|build|\bref|track|total|serial|ticket|\bno\.|number of|part|date|time|score|rate|price|"
              r"commande|facture|pedido|factura|bestell|rechnung|\bid\b|code|mac\b")
BEFORE, AFTER = 32, 4

EXAMPLES, PRECISION = 12_000, 0.95
TREES, DEPTH, RATE = 20, 4, 0.4
FEATURES = ("kind", "digits", "groups", "longest", "opened", "dotted", "luhn", "cue", "other", "marks", "hex", "double", "joined")


@dataclass(frozen=True)
class Judge:
    """Boosted trees, and the least score of each kind.

    A tree is a full binary one, level by level: in ``feature``, ``most`` and
    ``value``. A row goes left where its feature is at most ``most``.
    """

    trees: list[dict[str, list]]
    thresholds: dict[str, float]


def located(text: Column, pattern: str, hint: str) -> Column:
    """The matches of a pattern as (start, end, found, before, after), in code points, the end excluded."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern, -1)
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int,found:string,before:string,after:string>>")

    def add(done: Column, hit: Column, gaps: Column) -> Column:
        place = F.size(done["out"]) + 1
        gap = F.element_at(gaps, place)
        start = done["at"] + F.length(gap)
        one = F.struct(start.alias("start"), (start + F.length(hit)).alias("end"), hit.alias("found"), F.right(gap, F.lit(BEFORE)).alias("before"),
                       F.left(F.element_at(gaps, place + 1), F.lit(AFTER)).alias("after"))
        return F.struct((start + F.length(hit)).alias("at"), F.concat(done["out"], F.array(one)).alias("out"))

    # An array of one element binds the gaps, so that they are computed once.
    walk = F.transform(F.array(gaps), lambda g: F.aggregate(hits, F.struct(F.lit(0).alias("at"), none.alias("out")),
                                                            lambda done, hit: add(done, hit, g), lambda done: done["out"]))
    return F.when(text.rlike(hint), walk[0]).otherwise(none)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_card_check(found: Column) -> Column:
    return F.call_function("luhn_check", digits(found))


def holds(kind: str) -> Callable[[Column], Column]:
    """Whether a match of the kind's pattern is personal data."""
    tests = {"email": lambda found: F.lit(True), "ip": lambda found: found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"), "card": passes_card_check,
             "phone": lambda found: F.length(digits(found)).between(9, 15)}
    return lambda s: tests[kind](s["found"])


def plain_spans(text: Column) -> Column:
    """Personal data in its plain form: an array of (start, place of the kind, kind, end, score)."""
    return F.concat(*[F.transform(F.filter(located(text, *pattern), holds(kind)), plain_span(kind)) for kind, pattern in PATTERNS.items()])


def plain_span(kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end"), F.lit(1.0).alias("score"))


def features(s: Column, kind: str) -> Column:
    """What the trees see of a proposed span: its format and the words before it."""
    found, groups = s["found"], F.regexp_extract_all(s["found"], F.lit("[0-9A-Za-z]+"), 0)
    flag = lambda c: c.cast("double")
    number = F.length(digits(found)).cast("double")
    values = {
        "kind": F.lit(float(KINDS.index(kind))), "digits": number, "groups": F.size(groups).cast("double"),
        "longest": F.array_max(F.transform(groups, F.length)).cast("double"), "opened": flag(found.rlike(r"^(?:[+(]|00)")), "dotted": flag(found.rlike("[./]")),
        "luhn": flag(passes_card_check(found)) if kind == "card" else F.lit(0.0), "cue": flag(s["before"].rlike(CUES[kind])), "other": flag(s["before"].rlike(OTHER_CUES)),
        "marks": F.size(F.regexp_extract_all(found, F.lit(r"(?i)[(\[](?:at|@|dot|\.)[)\]]|\x20dot\x20"), 0)).cast("double"), "hex": flag(found.rlike("[A-Fa-f]")),
        "double": flag(found.contains("::")), "joined": flag(s["after"].rlike(r"^(?:[%€$£°]|\x20?(?:[kKmM][gmB]|[€$£]))"))}
    return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(KINDS.index(kind)).alias("place"), F.lit(kind).alias("kind"),
                    F.array(*[values[name] for name in FEATURES]).alias("features"))


def proposals(text: Column) -> Column:
    """All spans that the generators propose, with their features; a number is proposed once as each kind."""
    def seen_as(kinds: tuple[str, ...]) -> Callable[[Column], Column]:
        return lambda s: F.array(*[features(s, kind) for kind in kinds])

    return F.flatten(F.concat(*[F.transform(located(text, *pattern), seen_as(kinds)) for pattern, kinds in GENERATORS]))


# Formats for composed examples: # is a digit, h a hexadecimal one, w a word. Each line: kind, label, formats, introductions.
# The label "luhn" stands for 1 if the digits pass the card check, else 0.
_PHONES = ("###-###-####", "(###) ###-####", "### ### ####", "###.###.####", "0## ### ####", "0### ######", "00## ### #######", "## ## ## ## ##", "###/#######")
_CARDS = ("####.####.####.####", "####/####/####/####", "####  ####  ####  ####", "#### - #### - #### - ####", "####.######.#####")
_PHONE_WORDS = ("call me on ", "phone: ", "my mobile is ", "tel. ", "fax ", "whatsapp ", "teléfono ", "appelez ", "Handy ", "ring ", "cell ")
_OTHER_WORDS = ("order ", "invoice no. ", "ISBN ", "build ", "ref ", "tracking ", "serial ", "ticket ", "part ", "Rechnung ", "commande ", "pedido ", "code ")
_NOTHING = ("the ", "we saw ", "and then ", "que la ", "und ", "")
COMPOSED = (
    ("phone", "1", _PHONES, _PHONE_WORDS), ("phone", "1", ("(###) ###-####",), _NOTHING),
    ("phone", "0", (*_PHONES, "##########", "####-##-####"), _OTHER_WORDS),
    ("phone", "0", ("########", "##########", "### ### ###", "####-##-## ##", "#.###.###", "################", "####.####.####.####"), _NOTHING),
    ("card", "luhn", _CARDS, ("card ", "visa ", "my credit card is ", "Karte ", "carte ", "tarjeta ")), ("card", "luhn", _CARDS, _NOTHING),
    ("card", "0", (*_CARDS, "################", "#############"), _OTHER_WORDS), ("card", "0", _PHONES, _PHONE_WORDS + _NOTHING),
    ("email", "1", ("w (at) w (dot) com", "w [at] w.org", "w at w dot net", "w.w(at)w.de", "w @ w . com", "w (at) w.fr"), ("mail me: ", "contact ", "write to ", *_NOTHING)),
    ("email", "1", ("w at w.com", "w at w.org"), ("my e-mail is ", "mail ", "courriel ")),
    ("email", "0", ("w at w.www", "w at w.w", "w at w.com"), ("we met ", "look ", "the price of ", *_NOTHING)),
    ("ip", "1", ("hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh", "hhhh:hhh::hhhh", "hhhh:hhhh:hhhh::h", "hhhh::hhhh:hhhh"), ("ip ", "host ", "login from ", *_NOTHING)),
    ("ip", "0", ("##:##:##", "#:##:##", "hh:hh:hh:hh:hh:hh", "##:##:##:##", "#:#:#"), ("at ", "time ", "MAC ", "score ", *_NOTHING)),
)


def composed_examples(spark: SparkSession, count: int = EXAMPLES) -> DataFrame:
    """Made-up sentences with one span each: text, name (the kind) and label."""
    pick = lambda items, seed: F.element_at(items, (F.rand(seed) * F.size(items)).cast("int") + 1)
    kinds = F.array(*[F.struct(F.lit(kind).alias("name"), F.lit(label).alias("label"), F.array(*map(F.lit, formats)).alias("formats"),
                               F.array(*map(F.lit, words)).alias("words")) for kind, label, formats, words in COMPOSED])
    drawn = spark.range(0, count, 1, 4).select("id", F.element_at(kinds, (F.col("id") % len(COMPOSED)).cast("int") + 1).alias("e"))
    drawn = drawn.select("id", "e.name", "e.label", pick(F.col("e.formats"), 1).alias("format"), pick(F.col("e.words"), 2).alias("word"))
    source = F.sha2(F.col("id").cast("string"), 256)
    number = F.translate(source, "abcdef", "273946")
    words = F.translate(source, "0123456789", "klmnoprstu")
    fill = F.transform(F.split("format", ""), lambda c, i: F.when(c == "#", F.substring(number, i + 1, F.lit(1))).when(c == "h", F.substring(source, i + 1, F.lit(1)))
                       .when(c == "w", F.substring(words, i * 3 + 1, F.lit(5))).otherwise(c))
    filled = drawn.select("id", "name", "label", "word", F.array_join(fill, "").alias("found"))
    label = F.when(F.col("label") == "luhn", passes_card_check(F.col("found")).cast("double")).otherwise(F.expr("try_cast(label as double)"))
    return filled.select("id", "name", label.alias("label"), F.concat("word", "found", F.lit(" today")).alias("text"))


def grow(tree: dict[str, list], at: int, x: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> None:
    """Fill the node ``at`` and those below it: each split lowers the loss most."""
    tree["value"][at] = float(slope.sum() / (curve.sum() + 1))
    if 2 * at + 2 >= len(tree["value"]):
        return
    best = 0.0
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        value, left, below = x[order, j], np.cumsum(slope[order])[:-1], np.cumsum(curve[order])[:-1]
        gain = left ** 2 / (below + 1) + (slope.sum() - left) ** 2 / (curve.sum() - below + 1) - slope.sum() ** 2 / (curve.sum() + 1)
        gain = np.where(value[:-1] < value[1:], gain, 0)
        if len(gain) and gain.max() > best + 1e-9:
            best, tree["feature"][at], tree["most"][at] = gain.max(), j, float(value[gain.argmax()])
    goes_left = x[:, tree["feature"][at]] <= tree["most"][at] if best else np.ones(len(x), bool)
    for child, rows in ((2 * at + 1, goes_left), (2 * at + 2, ~goes_left)):
        grow(tree, child, x[rows], slope[rows], curve[rows])


def boosted(x: np.ndarray, y: np.ndarray) -> list[dict[str, list]]:
    """Trees whose sum is the log-odds of ``y``; each one corrects those before it."""
    trees, margin, size = [], np.zeros(len(y)), 2 ** (DEPTH + 1) - 1
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        tree = {"feature": [0] * size, "most": [float(2 ** 31)] * size, "value": [0.0] * size}
        grow(tree, 0, x, y - chance, chance * (1 - chance))
        tree["value"] = [RATE * v for v in tree["value"]]
        trees.append(tree)
        margin += margins([tree], x)
    return trees


def margins(trees: list[dict[str, list]], x: np.ndarray) -> np.ndarray:
    total = np.zeros(len(x))
    for tree in trees:
        at = np.zeros(len(x), int)
        for _ in range(DEPTH):
            at = 2 * at + np.where(x[np.arange(len(x)), np.take(tree["feature"], at)] <= np.take(tree["most"], at), 1, 2)
        total += np.take(tree["value"], at)
    return total


def fit_judge(spark: SparkSession, count: int = EXAMPLES) -> Judge:
    """Trees fitted on three quarters of ``count`` composed examples, thresholds on the rest.

    A kind's threshold is the lowest from 0.5 at which ``PRECISION`` of the proposals taken are right.
    """
    rows = composed_examples(spark, count).select("id", "name", "label", F.explode(proposals(F.col("text"))).alias("p")).where("name = p.kind")
    rows = rows.select("id", "name", "label", "p.features").collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    kind, held = np.array([r["name"] for r in rows]), np.array([r["id"] % 4 == 3 for r in rows])
    trees = boosted(x[~held], y[~held])
    score = 1 / (1 + np.exp(-margins(trees, x)))
    thresholds = {}
    for name in KINDS:
        taken = {step / 20: y[held & (kind == name) & (score >= step / 20)] for step in range(10, 20)}
        thresholds[name] = min((t for t, right in taken.items() if len(right) and right.mean() >= PRECISION), default=1.0)
    return Judge(trees, thresholds)


def tree_score(trees: list[dict[str, list]], values: Column) -> Column:
    """The probability for an array of features, as a column expression; the way down is the same for all trees."""
    nodes = F.from_json(F.lit(json.dumps(trees)), "array<struct<feature:array<int>,most:array<double>,value:array<double>>>")
    levels = F.array(*[F.lit(0)] * DEPTH)
    down = lambda tree: F.aggregate(levels, F.lit(0), lambda at, _: 2 * at + F.when(F.get(values, F.get(tree["feature"], at)) <= F.get(tree["most"], at), 1).otherwise(2))
    return 1 / (1 + F.exp(-F.aggregate(nodes, F.lit(0.0), lambda total, tree: total + F.get(tree["value"], down(tree)))))


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def find_personal_data(docs: DataFrame, judge: Judge, text: str = "text", to: str = "personal_data") -> DataFrame:
    """``docs`` with a column ``to``: the personal data in ``text``, in order of its start.

    Each span has start, place (of its kind in ``KINDS``), kind, end (excluded)
    and score, which is 1 for a plain form. Positions count code points. A
    learned span never overlaps a plain one; of overlapping learned spans the
    best stays, the first one if equal. A null or empty text has none. Repeated
    rows and all other columns stay as they are, whatever their names; a column
    named ``to`` is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != to.lower()]).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("row", plain_spans(F.col("text")).alias("plain"), proposals(F.col("text")).alias("proposed"))
    least = F.create_map(*[F.lit(x) for pair in judge.thresholds.items() for x in pair])
    judged = F.transform("proposed", lambda p: F.struct(p["start"].alias("start"), p["place"].alias("place"), p["kind"].alias("kind"), p["end"].alias("end"),
                                                        tree_score(judge.trees, p["features"]).alias("score")))
    rows = rows.select("row", "plain", F.filter(judged, lambda p: p["score"] >= least[p["kind"]]).alias("taken"))
    rows = rows.select("row", "plain", F.filter("taken", lambda p: ~F.exists("plain", lambda b: _overlap(p, b))).alias("taken"))
    better = lambda a, b: (a["score"] > b["score"]) | ((a["score"] == b["score"]) & (F.struct(a["start"], a["place"], a["end"]) < F.struct(b["start"], b["place"], b["end"])))
    best = F.filter("taken", lambda p: ~F.exists("taken", lambda o: _overlap(p, o) & better(o, p)))
    return rows.select("row", F.array_sort(F.concat("plain", best)).alias("spans")).select("row.*", F.col("spans").alias(to))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def is_kind(kind: str) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == kind


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: plain finds per kind, their digest, and all spans."""
    found = find_personal_data(read_table(spark, base, "documents").select("doc_id", "text"), fit_judge(spark))
    plain = found.select("doc_id", "personal_data", F.filter("personal_data", lambda s: s["score"] == 1.0).alias("plain"))
    counts = [F.size(F.filter("plain", is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return plain.select("doc_id", *counts, F.sha2(listed(F.col("plain")), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
