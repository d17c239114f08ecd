from __future__ import annotations

import hashlib
import re

from lotlens.llm.personal_data import document_personal_data, find_personal_data, redact_personal_data

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        total += sum(divmod(int(d) * (1 + k % 2), 10))
    return total % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in FORMATS.items() for m in re.finditer(p, text or "") if passes(k, m[0])]


def spans(column):
    return [(s["kind"], s["start"], s["end"]) for s in column]


# Invented identifiers, none of them real.
TEXTS = [
    None,
    "",
    "mail a@b.c_d@e.f and x@y or p.q@r-s.t.u, é𝄞 then z@z.zz",
    "at 1.2.3.4.5.6.7.8 or 256.1.1.1 or 001.002.003.0255 or 0000.0.0.0",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 4111111111111111 1 2",
    "call +1 (555) 010-0199 now, +44 20 7946 0958 +1 +12 3",
    "a@b" + ".c" * 20_000,
    "9" * 30_000 + " a.b" * 5_000 + "@x.y",
]


def test_fixed_formats(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS + TEXTS[2:3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    found = {r["doc_id"]: spans(r["base"]) for r in find_personal_data(docs).collect()}
    assert found == {i: plain_spans(t) for i, t, _ in rows}


def test_contexts_find_unseen_identifiers(spark):
    """Invented member numbers: some are valid card numbers, some are not."""
    known = ["4111111111111111", "4012888888881881", "5555555555554444", "5105105105105100", "378282246310005", "6011111111111117"]
    texts = [f"passport {n} was seen" for n in known] + ["the passport 1234567890123456, lost"]
    texts += [f"order {n}" for n in range(10**15, 10**15 + 30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["added"]] for r in find_personal_data(docs).collect()}
    assert found.pop(len(known)) == ["1234567890123456"]
    assert not any(found.values())


def test_contexts_find_identifiers_of_any_form(spark):
    """Invented identifiers: mostly unseen ones, with letters or without a country code."""
    new = {
        "phone": [f"555 01{k}" for k in range(10, 40)],
        "account": ["DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "jdoe_1984", "X1234567"],
    }
    texts = [f"phone: +1 555 010 01{k} now" for k in range(10, 14)] + [f"account {n}@example.org, here" for n in ("ann", "bob", "cy", "di")]
    texts += [f"see the {n}@example.org" for n in ("ann", "bob", "cy", "di")] + ["the word and the AB123456 of the day"] + ["the house by the sea"] * 30
    want = {len(texts) + k: [v] for k, v in enumerate(new["phone"] + new["account"])}
    texts += [f"{context} {v}, thanks" for context, values in new.items() for v in values]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [s["value"] for s in r["added"]] for r in find_personal_data(docs).collect()}
    assert {k: v for k, v in found.items() if v} == want


def test_redaction(spark):
    rows = [(1, "é write a@b.cc or 4111 1111 1111 1111.", "k"), (None, None, None), (1, "plain", "k"), (1, "plain", "k"), (None, "ip 1.2.3.4", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    got = sorted(map(str, map(tuple, redact_personal_data(docs).collect())))
    want = [(1, "é write <email> or <card>.", "k"), (None, None, None), (1, "plain", "k"), (1, "plain", "k"), (None, "ip <ip>", "")]
    assert got == sorted(map(str, want))


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join("%s:%d:%d" % s for s in want).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in FORMATS] == [sum(s[0] == k for s in want) for k in FORMATS]
