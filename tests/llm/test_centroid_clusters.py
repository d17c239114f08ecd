from __future__ import annotations

import hashlib
import math
import random

import pytest

from lotlens.llm.centroid_clusters import cluster_vectors, embedding_clusters


def plain_clusters(rows, k, rounds, dimensions):
    """The same clusters by comparing every vector with every centroid."""
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {}
    for _, d, n in found:
        inertia[n] = inertia.get(n, 0) + d
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, inertia[n], sum(inertia.values()), names[n]) for i, d, n in found)


@pytest.mark.parametrize("dimensions", [3, 8])
def test_matches_plain_clusters(spark, dimensions):
    """Ties, repeated rows, far outliers, and vectors that cannot be used."""
    rng = random.Random(dimensions)
    rows = [(i, [float(rng.choice([rng.gauss(0, 1), rng.randint(-2, 2), 1e5 if rng.random() < 0.01 else 0])) for _ in range(dimensions)]) for i in range(300)]
    rows += rows[:20] + [(1000 + i, rows[5][1]) for i in range(80)]
    rows += [(900, None), (901, []), (902, [1.0] * (dimensions + 1)), (903, [float("nan")] * dimensions), (904, [None] * dimensions), (905, [float("inf")] * dimensions)]
    table = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], "vec_id long, embedding array<double>, cells string, distance string")
    got = cluster_vectors(table, clusters=7, rounds=3, dimensions=dimensions).collect()
    assert sorted(map(tuple, got)) == plain_clusters(rows, 7, 3, dimensions)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema), dimensions=2).collect() == []
    got = cluster_vectors(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.0, 1.0])], schema), dimensions=2).collect()
    assert [r["distance"] for r in got] == [0, 0] and len({r["cluster"] for r in got}) == 2


def test_embeddings(spark, sf0001):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_clusters(spark, sf0001).collect())) == plain_clusters(rows, 40, 5, 64)
