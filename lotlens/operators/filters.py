"""Row filters over listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotlens.functions.keys import is_blank
from lotlens.functions.numbers import is_number, is_positive, starts_with_digit


def all_of(conditions: Sequence[Column]) -> Column:
    """AND of conditions (TRUE for none)."""
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def present(cols: Sequence[str], numeric: Sequence[str] = ()) -> Column:
    """Every column not NULL, and the ``numeric`` ones also not NaN."""
    return all_of([F.col(c).isNotNull() for c in cols] + [is_number(c) for c in numeric])


def drop_nulls(df: DataFrame, cols: Sequence[str], numeric: Sequence[str] = ()) -> DataFrame:
    """Drop rows with NULL in any of ``cols`` or NULL/NaN in any of ``numeric``.

    Blank text counts as present.
    """
    return df.where(present(cols, numeric))


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows where every listed measure is a number above zero."""
    return df.where(all_of([is_positive(c) for c in cols]))


def drop_blank_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose key is NULL or empty once white space is trimmed."""
    return df.where(all_of([~is_blank(c) for c in cols]))


def filter_numeric_text(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose text (or a number's text form) starts with a digit."""
    return df.where(F.coalesce(starts_with_digit(F.col(col).cast("string")), F.lit(False)))
