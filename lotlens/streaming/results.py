"""Result tables that streaming queries replace while others read them.

A result lies in two slots that are written in turn. Only when a slot is
complete does a line in the ``_finished`` log point to it. So a reader, also
after a stop in the middle of a write, always finds the last complete result,
and repeating an unfinished replacement does no harm.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession


def _last(spark: SparkSession, folder: str) -> Row | None:
    try:
        log = spark.read.schema("number long, slot int").parquet(f"{folder}/_finished")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return log.orderBy("number", ascending=False).first()


def replace_result(result: DataFrame, folder: str) -> None:
    """Write ``result`` to the unused slot, then make it the current one."""
    spark = result.sparkSession
    last = _last(spark, folder)
    number, slot = (last["number"] + 1, 1 - last["slot"]) if last else (0, 0)
    result.write.mode("overwrite").parquet(f"{folder}/slot_{slot}")
    spark.createDataFrame([(number, slot)], "number long, slot int").coalesce(1).write.mode("append").parquet(f"{folder}/_finished")


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """The last complete result in ``folder``."""
    last = _last(spark, folder)
    if last is None:
        raise FileNotFoundError(f"no finished result in {folder}")
    return spark.read.parquet(f"{folder}/slot_{last['slot']}")
