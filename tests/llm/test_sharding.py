from __future__ import annotations

import zlib

from lotlens.llm.sharding import balanced_shards, document_shards

SCHEMA = "doc_id long, text string, shard string, size string"


def check(rows, n_shards, texts):
    sizes = {}
    for r in rows:
        sizes.setdefault(r["shard"], []).append(r)
    assert all(0 <= s < n_shards for s in sizes)
    for part in sizes.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))
    weights = [len((t or "").encode()) + 1 for t in texts]
    assert sorted(r["size"] for r in rows) == sorted(weights)
    target = sum(weights) / n_shards
    for s in range(n_shards):
        assert abs(sum(r["size"] for r in sizes.get(s, [])) - target) <= max(weights)
    ordered = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    ids = [r["doc_id"] for r in ordered]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_odd_rows(spark):
    """Null ids and texts, repeated rows, one very long text and columns that clash."""
    texts = ["a", None, "", "é" * 40, "b" * 500, "same", "same", "x", "y"]
    ids = [5, 2, 3, None, 9, 7, 7, 1, None]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in zip(ids, texts)], SCHEMA)
    check(balanced_shards(docs, 3).collect(), 3, texts)


def test_empty_table(spark):
    assert balanced_shards(spark.createDataFrame([], SCHEMA), 3).count() == 0


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = document_shards(spark, sf001).collect()
    check(rows, 8, list(texts.values()))
    assert all(r["text_crc32"] == zlib.crc32(texts[r["doc_id"]].encode()) for r in rows)
