"""Writers: header CSV folders and delimited text folders.

Writes replace earlier output at the same location (Spark's overwrite
mode), as a rerun of a report should. CSV output quotes with ``"`` and
escapes an embedded quote by doubling it, the dialect the line readers
expect; Spark's default backslash escape would shift fields for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.paths import ensure_checkpoint_dir


def csv_sink(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite", **options: str) -> None:
    """Write a header CSV folder. Array columns must be rendered as text first.

    Values are written as they are: Spark's writer would otherwise trim
    leading and trailing white space, so a padded make such as ``' ford'``
    would read back as another key. Empty strings are written quoted (``""``)
    and read back as empty strings, while NULL stays an empty field.
    """
    writer = (
        df.write.mode(mode)
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.csv(path)


def text_sink(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column DataFrame of text lines as a text folder."""
    lines.write.mode(mode).text(path)


def delimited_lines(
    df: DataFrame,
    fields: Sequence[Column],
    sep: str = ",",
    header: Sequence[str] | None = None,
    ordered_by: Sequence[Column] | None = None,
    name: str = "value",
) -> DataFrame:
    """Render rows as unquoted delimited text lines.

    ``fields`` are text columns; NULL becomes an empty field (``concat_ws``
    alone would skip it and shift the later fields). With ``header`` a line
    of names comes first, once. With ``ordered_by`` the lines are sorted, so
    a text write keeps the order across its part files; the header sorts
    before every row.
    """
    line = F.concat_ws(sep, *[F.coalesce(f.cast("string"), F.lit("")) for f in fields])
    if ordered_by is None:
        body = df.select(line.alias(name))
        if header is None:
            return body
        head = df.sparkSession.range(1).select(F.lit(sep.join(header)).alias(name))
        return head.unionByName(body)
    keyed = df.select(F.lit(1).alias("_part"), *[c.alias(f"_k{i}") for i, c in enumerate(ordered_by)], line.alias(name))
    if header is not None:
        head = df.sparkSession.range(1).select(
            F.lit(0).alias("_part"),
            *[F.lit(None).cast(keyed.schema[f"_k{i}"].dataType).alias(f"_k{i}") for i in range(len(ordered_by))],
            F.lit(sep.join(header)).alias(name),
        )
        keyed = head.unionByName(keyed)
    keys = ["_part"] + [f"_k{i}" for i in range(len(ordered_by))]
    return keyed.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).select(name)


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing earlier output) and
    read it back: a columnar, splittable copy that later steps can scan
    with column pruning instead of recomputing ``df``."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def delimited_text_sink(
    df: DataFrame,
    path: str,
    fields: Sequence[Column],
    sep: str = ",",
    header: Sequence[str] | None = None,
    ordered_by: Sequence[Column] | None = None,
) -> None:
    """Write rows as unquoted ``sep``-separated text lines (see
    :func:`delimited_lines`), replacing earlier output at ``path``. A key
    field such as ``MAKE::MODEL`` is one of the ``fields``."""
    text_sink(delimited_lines(df, fields, sep=sep, header=header, ordered_by=ordered_by), path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep the result in the shared checkpoint folder.

    Later actions (a write, then the caller's collect) read the saved result
    instead of recomputing the plan from the source tables. The lineage is
    cut, so losing an executor later does not recompute the report.
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    return df.checkpoint(eager=True)
