"""Runnable streaming jobs over the ``listing_feed`` of a data folder.

Each job runs its streaming query over everything that has arrived (then
stops) and returns the result table. Progress and results live below the
session's output root, keyed by the feed's location, so running a job
again resumes from where it stopped instead of counting rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotlens.paths import output_path, source_tag
from lotlens.sources.tables import LISTING_FEED, table_stream_path
from lotlens.streaming.feed import (
    stream_band_report,
    stream_band_report_by_delivery,
    stream_clean_listings,
    stream_current_listings,
    stream_model_price_summary,
)
from lotlens.streaming.results import read_result


def _locations(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    source = table_stream_path(data_dir, LISTING_FEED)
    base = output_path(spark, "streams", name, source_tag(source))
    return source, f"{base}/result", f"{base}/checkpoint"


def stream_clean_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned feed rows, appended as they arrive."""
    source, result, checkpoint = _locations(spark, data_dir, "clean_listings")
    stream_clean_listings(spark, source, result, checkpoint)
    return spark.read.parquet(result)


def stream_model_price_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model report kept current over the feed."""
    source, result, checkpoint = _locations(spark, data_dir, "model_price_summary")
    stream_model_price_summary(spark, source, result, checkpoint)
    return read_result(spark, result).orderBy("make_name", "model_name")


def stream_band_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band report kept current over the feed."""
    source, result, checkpoint = _locations(spark, data_dir, "band_report")
    stream_band_report(spark, source, result, checkpoint)
    return read_result(spark, f"{result}/report").orderBy("city", "year")


def stream_current_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing of the feed as it stands now."""
    source, result, checkpoint = _locations(spark, data_dir, "current_listings")
    stream_current_listings(spark, source, result, checkpoint)
    return read_result(spark, result)


def stream_band_report_by_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band report as it stood after each day's delivery."""
    source, result, checkpoint = _locations(spark, data_dir, "band_report_by_delivery")
    stream_band_report_by_delivery(spark, source, result, checkpoint)
    return read_result(spark, f"{result}/report")
