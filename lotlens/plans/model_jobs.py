"""Runnable model-report jobs over a data folder.

Each job takes a session and the folder holding the listing tables, reads
``car_listings`` and returns the report as a DataFrame. Jobs whose output is
also a file write it below the session's output root (see
:mod:`lotlens.paths`) and return the saved result, so the report is
computed once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.render import join_array
from lotlens.operators.aggregates import single_row, total_check
from lotlens.operators.filters import present
from lotlens.operators.partitioning import spread_over_cores
from lotlens.paths import output_path
from lotlens.plans.clean import clean_listings
from lotlens.plans.model_report import model_price_summary, model_years
from lotlens.sources.sinks import csv_sink, materialize, stage_parquet
from lotlens.sources.tables import CAR_LISTINGS, read_table

log = logging.getLogger(__name__)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAR_LISTINGS)


def write_model_report(report: DataFrame, path: str, years_col: str = "years_present") -> None:
    """Header CSV with the years joined by ``|``."""
    rendered = report.withColumn(years_col, join_array(years_col, "|")) if dict(report.dtypes)[years_col].startswith("array") else report
    csv_sink(rendered, path)


def model_price_summary_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The model report over ``car_listings``, saved as a header CSV folder."""
    report = materialize(model_price_summary(listings(spark, data_dir)))
    write_model_report(report, output_dir or output_path(spark, "model_price_summary"))
    return report


def model_report_job_for(preset: str):
    """A job running the model report under ``preset``."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return model_price_summary(listings(spark, data_dir), preset)

    job.__name__ = f"model_price_summary_{preset}_job"
    job.__doc__ = f"The model report over car_listings under the {preset!r} preset."
    return job


model_price_summary_mapreduce_job = model_report_job_for("mapreduce")
model_price_summary_hive_job = model_report_job_for("hive")
model_price_summary_rdd_job = model_report_job_for("rdd")


def model_price_summary_sql_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The model report under the ``sql`` preset (unrounded mean, ``;``-joined
    years), saved as header CSV with an audit beside it: the rows before and
    after dropping missing values and the reconciling total."""
    base = output_dir or output_path(spark, "model_price_summary_sql")
    df = listings(spark, data_dir)
    counts = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("input_rows"),
        F.count_if(present(["make_name", "model_name", "price", "year"], ["price"])).cast("bigint").alias("kept_rows"),
    )
    report = materialize(model_price_summary(df, "sql"))
    audit = materialize(single_row(counts, total_check(report, "count")))
    totals = audit.first()
    log.info(
        "model report (sql rules): %d rows read, %d after dropping missing values, total_vehicles=%d",
        totals["input_rows"],
        totals["kept_rows"],
        totals["total_vehicles"],
    )
    csv_sink(report, f"{base}/report")
    csv_sink(audit, f"{base}/audit")
    return report


def model_year_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct model years per make and model."""
    return model_years(listings(spark, data_dir))


def model_summary_total_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: summed report counts, valid rows counted directly, all rows.

    The first two must agree; a difference means the report lost or invented
    rows.
    """
    df = listings(spark, data_dir)
    direct = df.agg(
        F.count_if(present(["make_name", "model_name", "price", "year"], ["price"])).cast("bigint").alias("valid_rows"),
        F.count(F.lit(1)).cast("bigint").alias("input_rows"),
    )
    total = total_check(model_price_summary(df, order=False))
    return single_row(total, direct).select("total_vehicles", "valid_rows", "input_rows")


def cleaned_model_price_summary_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, float_type: str = "double") -> DataFrame:
    """The full preparation flow: clean the listings, save the cleaned set, then
    report on the saved set and save the report as header CSV."""
    base = output_dir or output_path(spark, "cleaned_model_price_summary" if float_type == "double" else "cleaned_float32_model_summary")
    cleaned_path = f"{base}/cars_full"
    cleaned = stage_parquet(spread_over_cores(clean_listings(listings(spark, data_dir), float_type=float_type)), cleaned_path)
    report = materialize(model_price_summary(cleaned, price_type="float" if float_type == "float" else None))
    write_model_report(report, f"{base}/report")
    return report


def cleaned_float32_model_summary_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The full preparation flow with 32-bit narrowing of the measures."""
    return cleaned_model_price_summary_job(spark, data_dir, output_dir, float_type="float")

