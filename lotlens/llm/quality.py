"""Text quality by nearest-neighbour voting in a latent space.

A text is described by how often each run of three character kinds occurs and
by how much it repeats itself, whatever its language. A bounded sample of
labelled texts gives weights and the main latent directions; its vectors are
sent to every task. There each document is compared with all of them, as blocks
of exact cosine products, and the labels vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.blocks import id_and_text, remainder, row_blocks, text_bytes
from lotlens.llm.words import UNSPACED, word_hashes
from lotlens.sources.tables import read_table

#: Labelled texts that vote, at most: a hashed sample of all, whatever their number.
VOTERS = 4096
DIRECTIONS = 64
#: Documents whose id leaves this remainder are never learned from.
FOLDS, HELD_OUT = 5, 0
KEEP = 0.3
#: Texts described at a time; each takes about 1,700 numbers.
BLOCK_ROWS = 500

KINDS = 12
KIND = np.full(256, 11, np.uint8)  # other signs
for number, characters in enumerate([b" ", b"\n\r\t\v\f", bytes(range(97, 123)) + bytes(range(128, 256)), bytes(range(65, 91)), b"0123456789", b".", b",", b"!?", b"|", b"#$%&*@", b"\"'()-:;"]):
    KIND[list(characters)] = number


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; zeros for an empty one."""
    raw, ends = text_bytes(texts)
    n = len(ends) - 1
    kind = KIND[raw].astype(np.int64)
    row = np.repeat(np.arange(n), np.diff(ends))
    runs = (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]
    whole = row[:-2] == row[2:]
    counts = np.bincount(row[:-2][whole] * KINDS**3 + runs[whole], minlength=n * KINDS**3).reshape(n, -1)
    shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    words, firsts = word_hashes(raw, ends, UNSPACED)
    text = np.repeat(np.arange(n), np.diff(firsts))
    sizes = np.maximum(np.diff(firsts), 1)
    again = np.bincount(text[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])], minlength=n) / sizes
    # Different words, told apart by 40 bits of their hashes.
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (words >> np.uint64(24)))
    distinct = np.bincount((keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]] >> np.uint64(40)).astype(np.int64), minlength=n)
    fresh = np.where(np.diff(firsts) > 0, distinct / np.minimum(sizes, 400), 0)
    return np.column_stack([shares, np.sqrt(again), np.minimum(fresh, 1)]).astype(np.float32)


@dataclass
class Voters:
    """Labelled vectors and the way to them."""

    weights: np.ndarray  # features to latent directions
    vectors: np.ndarray
    labels: np.ndarray

    def score(self, texts: pa.Array, sharpness: float = 60.0) -> np.ndarray:
        """Mean label, each weighted by the exponential of its cosine."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        cosines = latent(features(texts), self.weights) @ self.vectors.T
        votes = np.exp((cosines - cosines.max(axis=1, keepdims=True)) * sharpness)
        return np.clip((votes @ self.labels) / votes.sum(axis=1), 0, 1).astype(np.float64)


def latent(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = rows @ weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> Voters:
    """Vectors of up to VOTERS labelled texts, none of them held out."""
    sample = (
        labels.where(F.col(label).isNotNull() & (remainder(F.col(id_col), FOLDS) != HELD_OUT))
        .select(F.col(id_col).alias("doc_id"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(VOTERS)
    )

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, rows=BLOCK_ROWS):
            yield pa.record_batch({"label": block.column("label"), "features": pa.array([r.tobytes() for r in features(block.column("text"))], pa.binary())})

    rows = id_and_text(docs, id_col, text_col).join(F.broadcast(sample), "doc_id").mapInArrow(describe, "label double, features binary").collect()
    if not rows:
        return Voters(np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    found = np.stack([np.frombuffer(r["features"], np.float32) for r in rows])
    # Features that few texts have count for more.
    rarity = 1 + np.log((1 + len(found)) / (1 + (found > 0).sum(axis=0)))
    spread = (found * rarity).T @ (found * rarity)
    _, directions = np.linalg.eigh(spread.astype(np.float64))
    weights = (rarity[:, None] * directions[:, -DIRECTIONS:]).astype(np.float32)
    return Voters(weights, latent(found, weights), np.array([r["label"] for r in rows], np.float32))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher: better) of every row. Null and empty
    texts are scored as a text without characters; without labels all score 0.5."""
    voters = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id_col=id_col, text_col=text_col))
    rows = id_and_text(docs, id_col, text_col)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, rows=BLOCK_ROWS):
            yield pa.record_batch({"doc_id": block.column("doc_id"), "score": voters.value.score(block.column("text"))})

    return rows.mapInArrow(vote, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that score at least KEEP."""
    voters = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, id_col=id_col, text_col=text_col))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches, text_col, rows=BLOCK_ROWS):
            yield block.filter(pa.array(voters.value.score(block.column(text_col)) >= KEEP))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, with the held-out ones marked."""
    scores = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", (remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
