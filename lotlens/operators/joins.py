"""Joining group statistics to their ranked words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_stats_terms(stats: DataFrame, terms: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Attach per-group words to per-group statistics on ``keys``.

    ``how='left'`` keeps groups that have no words (their word columns are
    NULL); ``how='inner'`` drops them. NULL keys never match. Both sides
    hold one row per group, already partitioned by the group keys when they
    come from aggregations on those keys, so the join adds no shuffle of raw
    rows.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    return stats.join(terms, list(keys), how)
