"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

SPREAD_CONF = "spark.lotlens.spreadPartitions"


def spread_over_cores(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the rows out to ``partitions`` partitions before heavy work per row.

    A scan gets one task per file split, so a table stored as a few large row
    groups is tokenized by a few tasks while the other cores idle. Where that
    is known of a table, set the number here or for the whole session in
    ``spark.lotlens.spreadPartitions``. Without either the rows stay where
    they are, and nothing is shuffled.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SPREAD_CONF, "0"))
    return df.repartition(partitions) if partitions else df
