"""Loading an export that was written carelessly.

In such files a quote may stand anywhere and quoted text may never end, so
quotes cannot tell where a record ends. Vehicle numbers can: every record
starts on a new line with one. Each record is then read on its own, and those
that still make no sense go to a quarantine table, with their place and text,
for somebody to look at.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.numbers import parse_double, parse_integer
from lotlens.paths import output_path
from lotlens.sources.lines import DEFAULT_CHUNK_LINES, positional_fields, started_records
from lotlens.sources.schema import FIELD_POSITIONS, LISTING_FIELD_COUNT
from lotlens.sources.sinks import materialize
from lotlens.sources.tables import DAMAGED_LINES, read_table

log = logging.getLogger(__name__)

VEHICLE_NUMBER_FIRST = "^[A-Z0-9]{17},"
TEXT_FIELDS = ["make_name", "model_name", "description"]


def salvaged_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Every record of the export with its place, its text and, if it cannot be
    used, the first reason: too few ``fields``, no finite ``price`` or no whole
    ``year``.

    Returns ``file_name, line_number, record, reject_reason, make_name,
    model_name, price, year, description``; the fields of rejected records are
    NULL, as are empty ones. An empty export has no records.
    """
    records = started_records(lines, VEHICLE_NUMBER_FIRST, chunk_lines)
    picked = {name: FIELD_POSITIONS[name] for name in [*TEXT_FIELDS, "price", "year"]}
    fields = positional_fields(records, picked, keep=["file_name", "line_number", "record"])
    price, year = parse_double("price", finite_only=True), parse_integer("year", "int")
    reason = F.when(F.col("n_fields") < LISTING_FIELD_COUNT, "fields").when(price.isNull(), "price").when(year.isNull(), "year")
    checked = fields.select("*", reason.alias("reject_reason"), price.alias("number"), year.alias("whole"))

    def accepted(value):
        return F.when(F.col("reject_reason").isNull(), value)

    texts = {name: accepted(F.when(F.col(name) != "", F.col(name))).alias(name) for name in TEXT_FIELDS}
    return checked.select(
        "file_name", "line_number", "record", "reject_reason", texts["make_name"], texts["model_name"],
        accepted(F.col("number")).alias("price"), accepted(F.col("whole")).alias("year"), texts["description"],
    )


def salvage_damaged_export_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load ``damaged_lines``: the usable listings go to ``accepted``, the
    others to ``quarantine`` with place, reason and original text, and the
    numbers of both to ``counts`` and the log. All three are replaced by a
    later run. Returns every record without its text.
    """
    base = output_dir or output_path(spark, "salvage_damaged_export")
    records = materialize(salvaged_records(read_table(spark, data_dir, DAMAGED_LINES)))
    fine = F.col("reject_reason").isNull()
    records.where(fine).drop("record", "reject_reason").write.mode("overwrite").parquet(f"{base}/accepted")
    records.where(~fine).select("file_name", "line_number", "reject_reason", "record").write.mode("overwrite").parquet(f"{base}/quarantine")
    counts = records.agg(F.count_if(fine).alias("accepted_records"), F.count_if(~fine).alias("rejected_records"))
    accepted, rejected = counts.first()
    spark.createDataFrame([(accepted, rejected)], counts.schema).write.mode("overwrite").parquet(f"{base}/counts")
    log.info("damaged export: %d records accepted, %d rejected", accepted, rejected)
    return records.drop("record")
