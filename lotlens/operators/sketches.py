"""Approximate frequent terms per group with a bounded counting error.

For very large inputs the exact top words need every distinct (group, word)
pair shuffled and counted. Spark's ``approx_top_k`` keeps a bounded number of
words per group and task instead, so what is shuffled depends on the number of
groups, not on the vocabulary or the data volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.operators.aggregates import term_frequency, top_terms
from lotlens.sources.sinks import materialize


def tracked_words(error: float) -> int:
    """Words to keep per group for counts that are at most ``error / 2`` times
    the group's words too high: the sketch overcounts by up to 3.5 divided by
    its table size, of which three quarters are used.

    Half the allowed error is needed because the sketch leaves out words that
    could be overcounts altogether; any word beyond ``error`` is then safe.
    """
    return math.ceil(0.75 * 3.5 / (error / 2))


def approx_top_terms(tokens: DataFrame, keys: Sequence[str], k: int = 3, error: float = 0.001, term: str = "term") -> DataFrame:
    """About the ``k`` most frequent terms per group.

    ``tokens`` has one row per occurrence. Returns ``keys, rank, term,
    est_freq`` with ``f <= est_freq <= f + error * N`` for a term that occurs
    ``f`` times among the group's ``N``. Every term that occurs over
    ``error * N`` times more often than the true ``k``-th is reported, and none
    that falls short of it by more. Groups in which the sketch finds no ``k``
    terms, because they have fewer or all are equally rare, are counted exactly.
    """
    sketch = F.expr(f"approx_top_k(`{term}`, {k}, {max(k, tracked_words(error))})")
    found = materialize(tokens.groupBy(*keys).agg(sketch.alias("_top")))  # k terms per group
    columns = [*keys, "rank", F.col(term), "est_freq"]
    full = found.where(F.size("_top") == k).select(*keys, F.posexplode("_top").alias("_at", "_item"))
    full = full.select(*keys, (F.col("_at") + 1).alias("rank"), F.col("_item.item").alias(term), F.col("_item.count").alias("est_freq"))

    short = found.where(F.size("_top") < k).select(*[F.col(key).alias(f"_{key}") for key in keys])
    same_group = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    exact = top_terms(term_frequency(tokens.join(short, same_group, "left_semi"), keys, term), keys, k)
    return full.unionByName(exact.select(*keys, F.col("rank").cast("int").alias("rank"), term, F.col("freq").alias("est_freq"))).select(*columns)
