"""Long-to-wide reshaping of per-band measures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band_columns(
    band: str,
    labels: Sequence[str],
    measures: Sequence[str],
    name: str = "{measure}__{label}",
) -> list[Column]:
    """Aggregate expressions taking each measure of each band label into its
    own column (``max`` over the band's single row, NULL without one)."""
    return [
        F.max(F.when(F.col(band) == F.lit(label), F.col(m))).alias(name.format(measure=m, label=label))
        for label in labels
        for m in measures
    ]


def pivot_bands(
    df: DataFrame,
    keys: Sequence[str],
    band: str,
    labels: Sequence[str],
    measures: Sequence[str],
    name: str = "{measure}__{label}",
) -> DataFrame:
    """One row per ``keys`` with a column per (label, measure).

    The input must hold at most one row per (keys, band); the labels are
    given, so Spark does not scan the data to discover them. Missing bands
    give NULL.
    """
    return df.groupBy(*keys).agg(*band_columns(band, labels, measures, name))


def fill_missing_bands(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the given columns with fill values (``0``, ``0.0``,
    ``''``), for outputs that write an empty band as zeros or blanks."""
    cols: dict[str, Column] = {name: F.coalesce(F.col(name), F.lit(value)) for name, value in fills.items()}
    return df.withColumns(cols)
