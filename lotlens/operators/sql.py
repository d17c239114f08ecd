"""Running SQL over named intermediate results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_views(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name and run
    ``query`` over them. Views are inlined into one plan, so Catalyst
    optimises the SQL together with the DataFrames behind it."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
