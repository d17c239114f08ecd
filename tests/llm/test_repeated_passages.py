from __future__ import annotations

import hashlib
import random

import numpy as np

from lotlens.llm.repeated_passages import document_repeats, earlier_holders, earlier_holders_in_parts, gram_hashes, remove_repeats, stretches


def plain(texts, length=50):
    """Removed bytes, runs and the rest, by looking up every string of 50 bytes."""
    seen, out = {}, {}
    raws = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(raws):
        for k in range(len(raws[i]) - length + 1):
            seen.setdefault(raws[i][k : k + length], i)
    for i, raw in raws.items():
        gone = bytearray(len(raw))
        for k in range(len(raw) - length + 1):
            if seen[raw[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out[i] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g))
    return out


def test_random_texts(spark):
    """Made-up texts that share passages of lengths around the limit."""
    rng = random.Random(4)
    draw = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [draw(rng.choice([20, 45, 48, 49, 50, 51, 70, 200])) for _ in range(12)]
    texts = ["".join(rng.choice(shared) if rng.random() < 0.4 else draw(rng.randint(0, 60)) for _ in range(rng.randint(0, 9))) for _ in range(150)]
    texts += [None, "", "a" * 70_000, "a" * 49, "a" * 50, texts[3], texts[3]]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int, kept string")
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(docs).collect()}
    assert got == plain(dict(enumerate(texts)))


def test_odd_tables(spark):
    long = "one passage that is certainly longer than fifty bytes, twice"
    docs = spark.createDataFrame([(None, long), (2, long), (2, long), (None, None)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeats(docs).collect()) == [(0, 0), (0, len(long)), (2, 0), (2, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_documents(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    want = plain(texts)
    rows = document_repeats(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, removed, runs, kept = want[r["doc_id"]]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (n, removed, runs, hashlib.sha256(kept).hexdigest())


def test_large_shards_give_the_same():
    rng = np.random.default_rng(6)
    passages = rng.integers(0, 256, (40, 80), np.uint8)
    raw, ids = passages[rng.integers(0, 40, 500)].ravel(), rng.integers(0, 90, 500)
    sizes = np.full(500, 80)
    want = earlier_holders(raw, sizes, ids)
    assert want.any() and (want == earlier_holders_in_parts(raw, sizes, ids, 50_000)).all()


def test_a_common_phrase_does_not_gather_texts():
    """Places that share a short phrase only must not meet, or one shard would grow with the corpus."""
    letters = np.random.default_rng(7).integers(97, 123, (1200, 52), np.uint8)
    letters[:, 40:] = np.frombuffer(b" one of the ", np.uint8)
    least = stretches(gram_hashes(letters.ravel()), np.array([0, letters.size]))[2]
    assert len(least) > 1200 and len(np.unique(least)) == len(least)
