"""Personal data: plain forms against Python's expressions, learned ones on sentences not composed for training."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from social_signals.llm import personal_data

# The plain forms as they are defined; all values below are made up for the test.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain_spans(text):
    out = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": all(int(p) <= 255 for p in re.findall("[0-9]+", m.group())), "card": 12 <= len(digits) <= 19 and luhn(digits),
                    "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(s for *_, s in sorted(out))


@pytest.fixture(scope="module")
def judge(spark):
    return personal_data.fit_judge(spark)


def test_plain_forms_equal_their_definition(spark, data_root):
    draw = random.Random(4)
    parts = ["a", "b.c", "@", "@x.yz", ".", "_", "%", "+", "+49", " ", "-", "(30)", "1", "12", "255", "256", "0", "1.2.3.4", "4111 1111 1111 1111", "4111111111111111", "é", "😀", "\n"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(25))) for _ in range(3000)]
    texts += [None, "", "9" * 4000, "a" * 5000 + "@b.c", "1 " * 3000, "+1" * 500]
    texts += [r[0] for r in duckdb.sql(f"select text from '{data_root}/sf0.001/documents.parquet'").fetchall()]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    spans = personal_data.listed(F.array_sort(personal_data.plain_spans(F.coalesce("text", F.lit("")))))
    for row in table.select("i", spans.alias("spans")).collect():
        assert row.spans == plain_spans(texts[row.i]), texts[row.i]


def test_learned_finds_on_new_sentences(spark, judge):
    # Made-up sentences whose wording the composed examples don't use.
    wanted = {
        "You can phone 555-867-5309 tonight": "phone:14:26", "Please write to jane.roe (at) example (dot) org soon": "email:16:47",
        "She paid with card 4111.1111.1111.1111 there": "card:19:38", "our server sits at 2001:0db8:85a3:0000:0000:8a2e:0370:7334 now": "ip:19:58",
        "Mobile is (020) 555-0173, ask for Tom": "phone:10:24"}
    others = ["order 555-867-5309 has shipped", "the bus leaves at 12:30:45 sharp", "ISBN 978-3-16-148410-0 is sold out", "we met at lunch. Then we left", "serial 4111.1111.1111.1111",
              "a total of 1.234.567 people", "version 10.20.30 of it", "on 2024-01-31 10:20 it rained"]
    table = spark.createDataFrame([(t,) for t in [*wanted, *others]], "text string")
    found = {r.text: r.spans for r in personal_data.find_personal_data(table, judge).select("text", personal_data.listed(F.col("personal_data")).alias("spans")).collect()}
    assert {t: found[t] for t in wanted} == wanted
    assert [t for t in others if found[t]] == []


def test_all_columns_and_rows_stay(spark, judge):
    rows = [(1, "x@y.zz", 7, "p"), (1, "x@y.zz", 7, "p"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "row int, text string, plain int, taken string")
    found = personal_data.find_personal_data(table, judge)
    assert found.columns == ["row", "text", "plain", "taken", "personal_data"]
    assert sorted((tuple(r)[:4] for r in found.collect()), key=repr) == sorted(rows, key=repr)
    assert personal_data.find_personal_data(table.limit(0), judge).count() == 0


def test_documents_as_registered(spark, small):
    texts = dict(duckdb.sql(f"select doc_id, text from '{small}/documents.parquet'").fetchall())
    rows = personal_data.document_personal_data(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        plain = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [plain.count(kind + ":") for kind in personal_data.KINDS]
        assert set(filter(None, plain.split(","))) <= set(r.spans.split(","))
