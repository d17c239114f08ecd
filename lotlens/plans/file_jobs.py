"""Jobs over folders of exported CSV files: the dataframe versions of both
reports, and type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.paths import output_path
from lotlens.plans.band_report import band_report
from lotlens.plans.model_jobs import write_model_report
from lotlens.plans.model_report import model_price_summary
from lotlens.sources.csv import csv_scan_infer, csv_scan_typed
from lotlens.sources.sinks import csv_sink, materialize


def csv_scan_infer_job(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The export files read with column types inferred from the data."""
    return csv_scan_infer(spark, csv_dir)


def csv_model_price_summary_job(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """The model report over export files read with the declared schema,
    saved as header CSV."""
    report = materialize(model_price_summary(csv_scan_typed(spark, csv_dir)))
    write_model_report(report, output_dir or output_path(spark, "csv_model_price_summary"))
    return report


def csv_band_report_job(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """The band report over export files read with the declared schema,
    saved as header CSV."""
    report = materialize(band_report(csv_scan_typed(spark, csv_dir), spread=True))
    csv_sink(report, output_dir or output_path(spark, "csv_band_report"))
    return report
