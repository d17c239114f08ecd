"""Exact k-means over vectors of whole numbers, with a vector-approximation file.

Every vector is also kept as a few bits for each component: the cell of a fixed
grid that the component falls into. For one centroid, a table lookup per cell
gives the least and the greatest distance that any vector in these cells can
have. Only centroids whose intervals overlap the best one are compared with the
full vector. All distances are whole numbers, so results do not depend on how
the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.paths import ensure_checkpoint_dir
from lotlens.sources.tables import read_table

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
#: Components beyond this size would not leave room for a squared distance in 64 bits.
LARGEST = 2.0**19
CELLS = 16  # 4 bits; two components share a byte
BLOCK_ROWS = 4096


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """``vec_id, vector`` of the vectors with the right number of finite
    components, each turned into floor(SCALE * x)."""
    usable = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= LARGEST), F.lit(False)))
    return vectors.where((F.size(vector_col) == dimensions) & usable).select(
        F.col(id_col).alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"),
    )


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def grid(vectors: DataFrame, dimensions: int) -> np.ndarray | None:
    """The CELLS + 1 limits of each component's cells: narrow around the mean,
    the outer ones reaching to the least and greatest value of all vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = 0, None
        for block in blocks(batches):
            values = matrix(block.column("vector"), dimensions).astype(float)
            part = [values.sum(axis=0), (values**2).sum(axis=0), values.min(axis=0), values.max(axis=0)]
            rows += len(values)
            found = part if found is None else [found[0] + part[0], found[1] + part[1], np.minimum(found[2], part[2]), np.maximum(found[3], part[3])]
        if found is not None:
            yield pa.record_batch([pa.array(range(dimensions)), pa.array([rows] * dimensions), *map(pa.array, found)], ["d", "n", "total", "squares", "least", "greatest"])

    parts = vectors.select("vector").mapInArrow(moments, "d long, n long, total double, squares double, least double, greatest double")
    found = parts.groupBy("d").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("least"), F.max("greatest")).orderBy("d").collect()
    if not found:
        return None
    _, n, total, squares, least, greatest = np.array(found).T
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean**2, 0))
    inner = np.floor(mean[:, None] + spread[:, None] * np.linspace(-2, 2, CELLS - 1))
    return np.column_stack([least, np.clip(inner, least[:, None], greatest[:, None]), greatest]).astype(np.int64)


def with_cells(vectors: DataFrame, limits: np.ndarray) -> DataFrame:
    """Adds ``cells``, the cell numbers of each vector, two to a byte."""

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            values = matrix(block.column("vector"), len(limits))
            cells = np.stack([np.searchsorted(row[1:-1], values[:, d], side="right") for d, row in enumerate(limits)], axis=1)
            if cells.shape[1] % 2:
                cells = np.column_stack([cells, np.zeros(len(cells), np.int64)])
            packed = (cells[:, ::2] * CELLS + cells[:, 1::2]).astype(np.uint8)
            yield pa.record_batch([*block.columns, pa.array([row.tobytes() for row in packed], pa.binary())], [*block.schema.names, "cells"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(approximate, f"vec_id {id_type}, vector array<int>, cells binary")


@dataclass
class Nearest:
    """Finds the nearest centroid of vectors by their cells first."""

    limits: np.ndarray
    centroids: np.ndarray

    def __post_init__(self) -> None:
        low, high = self.limits[:, :-1, None], self.limits[:, 1:, None]
        center = self.centroids.T[:, None, :]
        least = np.maximum(np.maximum(low - center, center - high), 0) ** 2
        greatest = np.maximum(np.abs(low - center), np.abs(high - center)) ** 2
        self.least, self.greatest = self.by_byte(least), self.by_byte(greatest)

    @staticmethod
    def by_byte(table: np.ndarray) -> np.ndarray:
        """Sums for both components of a byte: byte position, byte, centroid."""
        if len(table) % 2:
            table = np.concatenate([table, np.zeros_like(table[:1])])
        return (table[::2, :, None] + table[1::2, None, :]).reshape(len(table) // 2, CELLS * CELLS, -1)

    def find(self, block: pa.RecordBatch) -> np.ndarray:
        """The number of each vector's nearest centroid; the smaller one on ties."""
        cells = np.frombuffer(b"".join(block.column("cells").to_pylist()), np.uint8).reshape(block.num_rows, -1)
        least = sum(table[cells[:, i]] for i, table in enumerate(self.least))
        greatest = sum(table[cells[:, i]] for i, table in enumerate(self.greatest))
        possible = least <= greatest.min(axis=1, keepdims=True)
        nearest = possible.argmax(axis=1)
        open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
        if len(open_rows):
            full = matrix(block.column("vector").take(pa.array(open_rows)), len(self.limits))
            row, center = np.nonzero(possible[open_rows])
            exact = np.full((len(open_rows), len(self.centroids)), np.iinfo(np.int64).max)
            exact[row, center] = ((full[row] - self.centroids[center]) ** 2).sum(axis=1)
            nearest[open_rows] = exact.argmin(axis=1)
        return nearest


def moved(approximated: DataFrame, limits: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of its vectors."""
    dimensions = len(limits)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(limits, centroids)
        totals, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for block in blocks(batches):
            found = nearest.find(block)
            order = np.argsort(found, kind="stable")
            present, firsts = np.unique(found[order], return_index=True)
            totals[present] += np.add.reduceat(matrix(block.column("vector"), dimensions)[order], firsts)
            counts += np.bincount(found, minlength=len(centroids))
        present = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(present), pa.array(counts[present]), pa.array(list(totals[present]), pa.list_(pa.int64()))], ["cluster", "n", "totals"])

    parts = approximated.select("vector", "cells").mapInArrow(sums, "cluster long, n long, totals array<long>")
    each = [F.sum(F.col("totals")[d].cast("decimal(38,0)")).alias(f"d{d}") for d in range(dimensions)]
    result = centroids.copy()
    for cluster, n, *totals in parts.groupBy("cluster").agg(F.sum("n"), *each).collect():  # a row for each centroid
        result[cluster] = [int(total) // n for total in totals]
    return result


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Clusters of vectors: vec_id, cluster, distance (squared), cluster_inertia,
    inertia and centroid_sha256 (of the final centroid's components as text).

    Vectors of another length, with null or non-finite components, or with
    components beyond +-2**19 are left out. The vectors whose seeded id hash is
    smallest are the first centroids, equal ids in the order of their vectors;
    with fewer vectors there are fewer centroids. Repeated rows each count and
    are each returned; an empty cluster keeps its centroid. Without usable
    vectors there are no rows.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    whole = whole_vectors(vectors, id_col, vector_col, dimensions)
    id_type = whole.schema["vec_id"].dataType.simpleString()
    limits = grid(whole, dimensions)
    if limits is None:
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    approximated = with_cells(whole, limits).checkpoint()
    seeded = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = approximated.select(seeded.alias("hash"), "vector").orderBy("hash", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64)
    for _ in range(rounds):
        centroids = moved(approximated, limits, centroids)

    found = approximated.mapInArrow(assigner(limits, centroids), f"vec_id {id_type}, cluster int, distance long").checkpoint()
    hashes = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    per_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        F.broadcast(spark.createDataFrame(hashes, "cluster int, centroid_sha256 string")), "cluster"
    )
    total = found.agg(F.sum("distance").alias("inertia"))
    return (
        found.join(F.broadcast(per_cluster), "cluster")  # a row for each centroid
        .withColumn("inertia", total.scalar())
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    )


def assigner(limits: np.ndarray, centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(limits, centroids)
        for block in blocks(batches):
            found = nearest.find(block)
            distance = ((matrix(block.column("vector"), len(limits)) - centroids[found]) ** 2).sum(axis=1)
            yield pa.record_batch([block.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return assign


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the document embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
