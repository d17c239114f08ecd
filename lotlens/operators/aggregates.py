"""Grouped aggregations, word frequencies and top-k per group.

Every aggregation here is a ``groupBy().agg()`` or a window, so Spark
combines partial results on the map side before the shuffle: a key that
holds a third of all rows costs one partial row per task, not a third of the
data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.functions.numbers import round_half_up


def group_count(df: DataFrame, keys: Sequence[str], name: str = "num_auto") -> DataFrame:
    """Rows per group, duplicates included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_min_max(df: DataFrame, keys: Sequence[str], col: str, prefix: str | None = None) -> DataFrame:
    """Lowest and highest value per group (NULLs ignored)."""
    p = prefix if prefix is not None else col
    return df.groupBy(*keys).agg(F.min(col).alias(f"min_{p}"), F.max(col).alias(f"max_{p}"))


def group_avg(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None, scale: int | None = None) -> DataFrame:
    """Mean per group over non-NULL values, optionally rounded half-up."""
    return df.groupBy(*keys).agg(round_half_up(F.avg(col), scale).alias(name or f"avg_{col}"))


def group_distinct_set(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Distinct non-NULL values per group as an ascending array.

    Values are first reduced to distinct (group, value) pairs with a plain
    hash aggregate, so the collecting step only sees one row per distinct
    value and never a whole group's rows.
    """
    distinct = df.where(F.col(col).isNotNull()).select(*keys, col).distinct()
    return distinct.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(name or f"{col}_set"))


def price_year_summary(
    df: DataFrame,
    keys: Sequence[str],
    price: str = "price",
    year: str = "year",
    count_name: str = "num_auto",
    mean_scale: int | None = 2,
    price_type: str | None = None,
) -> DataFrame:
    """Per group: row count, lowest, highest and mean price, ascending years.

    Two steps keep the heavy step a code-generated hash aggregate: first per
    (group, year) the count, sum, min and max; then per group the totals and
    the list of years, whose input is at most one row per distinct year.
    Rows with a NULL year are expected to be filtered out by the caller.
    """
    return summary_from_per_year(per_year_price_stats(df, keys, price, year), keys, year, count_name, mean_scale, price_type)


def per_year_price_stats(df: DataFrame, keys: Sequence[str], price: str = "price", year: str = "year") -> DataFrame:
    """Per (group, year): ``_n`` rows, price ``_sum``, ``_min`` and ``_max``."""
    return df.groupBy(*keys, year).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(price).cast("double")).alias("_sum"),
        F.min(price).alias("_min"),
        F.max(price).alias("_max"),
    )


def summary_from_per_year(
    per_year: DataFrame,
    keys: Sequence[str],
    year: str = "year",
    count_name: str = "num_auto",
    mean_scale: int | None = 2,
    price_type: str | None = None,
) -> DataFrame:
    """Roll per-year price statistics up to one row per group, with the
    years as an ascending array (one input row per distinct year)."""
    out = per_year.groupBy(*keys).agg(
        F.sum("_n").alias(count_name),
        F.min("_min").alias("min_price"),
        F.max("_max").alias("max_price"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_price"),
        F.sort_array(F.collect_list(year)).alias("years_present"),
    )
    out = out.withColumn("avg_price", round_half_up("avg_price", mean_scale))
    if price_type is not None:
        out = out.withColumn("min_price", F.col("min_price").cast(price_type)).withColumn(
            "max_price", F.col("max_price").cast(price_type)
        )
    return out


def term_frequency(tokens: DataFrame, keys: Sequence[str], term: str = "term", name: str = "freq") -> DataFrame:
    """Occurrences of each term per group; repeats within a text all count."""
    return tokens.groupBy(*keys, term).agg(F.count(F.lit(1)).alias(name))


def rank_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank: str = "rank",
) -> DataFrame:
    """Number the rows of each group 1, 2, 3, ... in ``order``; ties get
    distinct numbers, so ``order`` should end with a unique tie-break."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int = 3,
    rank: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group, the first in ``order``; ties never widen
    the result.

    ``row_number() <= k`` lets Spark insert a group limit on both sides of
    the shuffle, so each task forwards at most ``k`` rows per group.
    """
    return rank_in_group(df, keys, order, rank).where(F.col(rank) <= k)


def top_terms(
    freq: DataFrame,
    keys: Sequence[str],
    k: int = 3,
    term: str = "term",
    count: str = "freq",
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` most frequent terms per group, by count descending and then
    term in code-point order, with their rank."""
    return top_k_per_group(freq, keys, [F.col(count).desc(), F.col(term).asc()], k, rank)


def collect_ranked(
    df: DataFrame,
    keys: Sequence[str],
    rank: str = "rank",
    value: str = "term",
    name: str = "top_terms",
) -> DataFrame:
    """Gather each group's ranked values into one list in rank order.

    Groups hold at most ``k`` rows once limited; the sort makes the order
    independent of the shuffle.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(value).alias("v"))))
    return df.groupBy(*keys).agg(F.transform(ordered, lambda x: x["v"]).alias(name))


def total_check(summary: DataFrame, count_col: str = "num_auto", name: str = "total_vehicles") -> DataFrame:
    """Sum of the group counts, to reconcile a report with its input."""
    return summary.agg(F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias(name))


def single_row(*parts: DataFrame) -> DataFrame:
    """Put the columns of several one-row results side by side in one row.

    Each part is a global aggregate with distinct column names; they are
    stacked and folded with ``first(ignorenulls)``, which needs no join.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    names = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in names])
