from __future__ import annotations

import os
import zlib

from lotlens.llm.quality import document_quality, keep_good_texts, quality_scores
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    """Labels of documents that were not learned from, at sf0.1."""
    folder = os.path.join(data_root(), "sf0.1")
    rows = {r["doc_id"]: r for r in document_quality(spark, folder).collect()}
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 for i, r in rows.items())
    tested = [(rows[i]["score"], q, rows[i]["predicted"]) for i, q in labels.items() if rows[i]["held_out"]]
    good, bad = ([s for s, q, _ in tested if q == k] for k in (1, 0))
    auc = sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)
    right = sum(q == p for _, q, p in tested) / len(tested)
    kept = sum(p for _, q, p in tested if q == 1) / len(good)
    print(f"auc {auc:.4f}, right {right:.4f}, good texts kept {kept:.4f}")
    assert auc > 0.97 and right > 0.95 and kept > 0.98


def test_odd_rows(spark):
    rows = [(1, "Some good text here.", "c"), (2, None, "c"), (3, "", None), (None, "x " * 100_000, "c"), (1, "Some good text here.", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (None, 1)], "doc_id long, quality int")
    assert quality_scores(docs, labels).count() == 5
    kept = keep_good_texts(docs, labels.limit(0))
    assert kept.columns == docs.columns and kept.count() == 5
    assert quality_scores(docs.limit(0), labels).count() == 0
