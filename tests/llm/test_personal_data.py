"""Personal data spans against a plain Python reading of the same rules.

All addresses and numbers here are made up for the tests.
"""

import hashlib
import re
import time

import pytest

from carteira.llm import personal_data
from carteira.llm.queries import personal_data_spans


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def n_digits(s):
    return len(re.sub("[^0-9]", "", s))


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= n_digits(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n_digits(m) <= 15),
}


def plain_spans(text):
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, (pattern, check) in PLAIN.items()
        for m in re.finditer(pattern, text or "") if check(m[0])
    ]


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_base_spans_match_plain_python(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in personal_data_spans(spark, folder).collect():
        expected = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert r["n_email"] == sum(s.startswith("email") for s in expected)
        assert r["n_phone"] == sum(s.startswith("phone") for s in expected)


TRICKY = [
    None, "", "🙂 a@b.co, a@b.c@d.e x@y.z%w@v.u", "1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1 1.2.3", "+1 (743) 555-3824 +12 34",
    "4111 1111-1111 1111 4111111111111112", "@@@ a@b @b.c a@.b a@-.-", "+1-2-3-4-5-6-7-8-9-0 (1)", "a@b.co " * 400,
]


def test_tricky_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TRICKY)), "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        found = [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["spans"] if s["kind"] in PLAIN]
        assert found == plain_spans(r["text"]), r["text"] and r["text"][:50]


def test_very_long_runs_end_soon(spark):
    docs = spark.createDataFrame([("9" * 200_000,), ("a." * 100_000,), ("+" + "1 " * 50_000,), ("A1" * 80_000,)], "text string")
    assert [r["spans"] for r in personal_data.find_personal_data(docs).collect()] == [[]] * 4


def test_account_numbers_need_their_checksum_and_other_numbers_a_context(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00 ok", "DE88 3704 0044 0532 0130 00", "ssn 123-45-6789", "part 123-45-6789"]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, spans string")
    spans = [[(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["kind"] in ("iban", "ssn")]
             for r in personal_data.find_personal_data(docs).collect()]
    assert spans == [[("iban", 5, 32)], [], [("ssn", 4, 15)], []]


@pytest.mark.parametrize("number", ["DE89 3704 0044 0532 0130 00", "FR1420041010050500013M02606", "NO93 8601 1117 947"])
@pytest.mark.parametrize("after", [" BIC COBADEFF", " Please pay", " 12 EUR", ", thanks", ""])
def test_account_numbers_end_where_their_country_says(spark, number, after):
    docs = spark.createDataFrame([(f"RE12 {number}{after}",)], "text string")
    spans = personal_data.find_personal_data(docs).first()["spans"]
    assert [(s["start"], s["end"]) for s in spans if s["kind"] == "iban"] == [(5, 5 + len(number))]


def test_many_spans_in_one_text_end_soon(spark):
    # made-up addresses
    text = " ".join(f"a{i}@b.example" for i in range(20_000))
    start = time.monotonic()
    spans = personal_data.find_personal_data(spark.createDataFrame([(text, "x")], "text string, spans string")).first()["spans"]
    assert time.monotonic() - start < 30
    found = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
    assert [(s["start"], s["end"]) for s in spans if s["kind"] == "email"] == found
