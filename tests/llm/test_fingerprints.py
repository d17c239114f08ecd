from __future__ import annotations

import hashlib

from lotlens.llm import fingerprints as fp


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def check(rows, texts, slack):
    """Edits exactly, likenesses against the true share of common shingles."""
    ids, errors = sorted(texts), []
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts) == len(got)
    seen = {}
    for i, next_ in zip(ids, ids[1:] + ids[:1]):
        text, other, r = texts[i], texts[next_], got[i]
        cut = len(text) // 4
        edited = text[: len(text) - cut] + other[:cut]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert seen.setdefault(text, r["fingerprint"]) == r["fingerprint"] and len(r["fingerprint"]) == fp.BINS * fp.BITS // 4
        errors += [abs(r["near_edited"] - jaccard(text, edited)), abs(r["near_next"] - jaccard(text, other))]
    assert sum(errors) / len(errors) < slack and max(errors) < 0.25


def test_documents_in_many_ranges(spark, sf001, monkeypatch):
    monkeypatch.setattr(fp, "RANGE_CHARS", 150_000)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    check(fp.document_fingerprints(spark, sf001).collect(), texts, 0.02)


def test_odd_rows(spark):
    texts = {3: "", 5: "One", 9: "a b c d e", 10: "A  b\nc d E", 11: "é𝄞x " * 3000, 40: "same text here", 41: "same text here"}
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], "doc_id long, text string, codes string, key int")
    check(fp.edited_fingerprints(docs).collect(), texts, 0.05)
    nulls = spark.createDataFrame([(None, None), (None, None), (1, "x")], "doc_id long, text string")
    assert fp.edited_fingerprints(nulls).count() == 3
    assert fp.edited_fingerprints(nulls.limit(0)).count() == 0
