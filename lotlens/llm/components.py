"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of an edge.

    ``edges`` has a and b. Large-star and small-star steps take turns: each
    node passes its smallest neighbour on to its larger, then to its smaller
    neighbours, until every edge leads to a smallest node. No node's neighbours
    are gathered in one place.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = F.least("a", F.min("b").over(Window.partitionBy("a")))
        large = both.withColumn("least", least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.withColumn("least", F.min("b").over(Window.partitionBy("a")))
        edges = (
            small.select("a", F.col("least").alias("b"))
            .unionByName(small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
        state = new
