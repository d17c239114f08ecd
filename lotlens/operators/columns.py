"""Column selection, casting and ordering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, cols: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select columns, renaming with a ``{source: target}`` mapping."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.select(*cols)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types; values that do not convert become
    NULL instead of failing the job (Spark's ANSI casts would throw)."""
    return df.withColumns({name: F.col(name).try_cast(dtype) for name, dtype in types.items()})


def order_by_keys(df: DataFrame, keys: Sequence[str], nulls_first: bool = True) -> DataFrame:
    """Sort a report by its keys, ascending, strings by code point."""
    return df.orderBy(*[F.col(k).asc_nulls_first() if nulls_first else F.col(k).asc_nulls_last() for k in keys])
