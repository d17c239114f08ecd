"""Runnable jobs over a data folder: the band report and its variants and
building blocks, the cleaning and replication flows, the text renderings of
both reports, the size ladder with the reports and timings over it, and the
approximate top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.bands import BAND_LABELS
from lotlens.functions.render import double_text, integer_text, sanitize_delimiter
from lotlens.operators.partitioning import spread_over_cores
from lotlens.operators.replicate import replicate
from lotlens.operators.sketches import approx_top_terms
from lotlens.paths import output_path, source_tag
from lotlens.plans.band_report import (
    BAND_GROUP,
    band_report,
    band_statistics,
    band_stats_with_terms,
    band_term_frequency,
    band_tokens,
    band_top_terms,
    banded_rows,
    top_terms_per_band,
)
from lotlens.plans.clean import clean_listings
from lotlens.plans.ladder import ladder_band_report, ladder_model_summary, size_ladder
from lotlens.plans.model_report import model_price_summary
from lotlens.sources.sinks import csv_sink, delimited_lines, materialize, stage_parquet, text_sink
from lotlens.sources.tables import CAR_LISTINGS, read_table


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAR_LISTINGS)


def band_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The band report over ``car_listings``, saved as a header CSV folder."""
    report = materialize(band_report(listings(spark, data_dir), spread=True))
    csv_sink(report, output_dir or output_path(spark, "band_report"))
    return report


def band_report_job_for(preset: str):
    """A job running the band report under ``preset``."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return band_report(listings(spark, data_dir), preset, spread=True)

    job.__name__ = f"band_report_{preset}_job"
    job.__doc__ = f"The band report over car_listings under the {preset!r} preset."
    return job


def band_report_mapreduce_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The band report over car_listings under the ``mapreduce`` preset, saved
    as a header line and comma-joined lines in order."""
    report = materialize(band_report(listings(spark, data_dir), "mapreduce", spread=True))
    lines = band_report_text_lines(report, prefix="", sanitize=False, ordered=True)
    text_sink(lines, output_dir or output_path(spark, "band_report_mapreduce"))
    return report


band_report_hive_job = band_report_job_for("hive")
band_report_rdd_job = band_report_job_for("rdd")
band_report_sql_job = band_report_job_for("sql")


def band_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (city, year, fascia): listings and mean days on market."""
    return band_statistics(banded_rows(listings(spark, data_dir), spread=True)).select(
        *BAND_GROUP, F.col("num_auto").cast("bigint"), F.col("avg_days").cast("double")
    )


def term_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (city, year, fascia, term): occurrences of the word."""
    return band_term_frequency(banded_rows(listings(spark, data_dir), spread=True))


def top_terms_ranked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent words of every band, one row per word and rank."""
    return band_top_terms(banded_rows(listings(spark, data_dir), spread=True)).select(*BAND_GROUP, "rank", "term", F.col("freq").cast("bigint"))


def top_terms_per_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent words of every band with words, as a list."""
    return top_terms_per_band(listings(spark, data_dir), spread=True)


def band_stats_with_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band statistics with their top words; bands without words kept."""
    return band_stats_with_terms(listings(spark, data_dir), spread=True)


def band_stats_with_terms_inner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band statistics with their top words; only bands that have words."""
    return band_stats_with_terms(listings(spark, data_dir), keep_wordless=False, spread=True)


def cleaned_band_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, float_type: str = "double") -> DataFrame:
    """The full preparation flow: clean the listings, save the cleaned set, then
    report on the saved set (rows without a city are left out by the report)
    and save the report as header CSV."""
    base = output_dir or output_path(spark, "cleaned_band_report" if float_type == "double" else "cleaned_float32_band_report")
    cleaned_path = f"{base}/cars_full"
    cleaned = stage_parquet(spread_over_cores(clean_listings(listings(spark, data_dir), float_type=float_type)), cleaned_path)
    report = materialize(band_report(cleaned, spread=True))
    csv_sink(report, f"{base}/report")
    return report


def cleaned_float32_band_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The full preparation flow with 32-bit narrowing of the measures."""
    return cleaned_band_report_job(spark, data_dir, output_dir, float_type="float")


def replicated_dataset(spark: SparkSession, data_dir: str, times: int = 5, output_dir: str | None = None) -> DataFrame:
    """The cleaned listings repeated ``times`` times, saved once and read back."""
    path = output_dir or output_path(spark, f"cars_full_x{times}", source_tag(data_dir))
    return stage_parquet(replicate(spread_over_cores(clean_listings(listings(spark, data_dir))), times), path)


def replicated_model_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark workload: the model report over the five-fold cleaned set.

    The report is computed here, so a later call that writes the set anew
    leaves it as it is.
    """
    return materialize(model_price_summary(replicated_dataset(spark, data_dir, 5)))


def replicated_band_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark workload: the band report over the five-fold cleaned set.

    The copies are made inside the plan (one scan, five rows out per row
    read), so only the report's five columns are read and copied. Rows are
    spread over the cores before they are copied.
    """
    return band_report(replicate(spread_over_cores(clean_listings(listings(spark, data_dir))), 5))


def model_summary_text_lines(report: DataFrame) -> DataFrame:
    """Tab-separated lines ``MAKE::MODEL, count, min, max, mean, years``."""
    fields = [
        F.concat(F.col("make_name"), F.lit("::"), F.col("model_name")),
        integer_text("num_auto"),
        double_text("min_price"),
        double_text("max_price"),
        double_text("avg_price"),
        F.array_join(F.transform("years_present", lambda y: y.cast("string")), "|"),
    ]
    return delimited_lines(report, fields, sep="\t")


def model_summary_text_lines_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The normalised model report as tab-separated text lines, saved as a
    text folder."""
    lines = materialize(model_summary_text_lines(model_price_summary(listings(spark, data_dir), "mapreduce", order=False)))
    text_sink(lines, output_dir or output_path(spark, "model_summary_text_lines"))
    return lines


def band_report_text_lines(report: DataFrame, prefix: str = "fascia_", sanitize: bool = True, ordered: bool = False) -> DataFrame:
    """Header plus one unquoted comma-separated line per report row.

    NULL becomes an empty field; means use their shortest decimal form; with
    ``sanitize`` commas inside the word fields become spaces (a comma inside
    the city is written as it is).
    """
    header = ["city", "year"]
    fields = [F.col("city"), integer_text("year")]
    for b in BAND_LABELS:
        header += [f"num_auto_{prefix}{b}", f"avg_days_{prefix}{b}", f"top3_term_{prefix}{b}"]
        words = F.col(f"top3_term_{prefix}{b}")
        fields += [
            integer_text(f"num_auto_{prefix}{b}"),
            double_text(f"avg_days_{prefix}{b}"),
            sanitize_delimiter(words) if sanitize else words,
        ]
    order = [F.col("city"), F.col("year")] if ordered else None
    return delimited_lines(report, fields, sep=",", header=header, ordered_by=order)


def band_report_text_lines_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The band report under the ``rdd`` preset as unquoted comma-separated
    lines with a header, saved as a text folder."""
    lines = materialize(band_report_text_lines(band_report(listings(spark, data_dir), "rdd", spread=True)))
    text_sink(lines, output_dir or output_path(spark, "band_report_text_lines"))
    return lines


def band_report_mapreduce_text_lines_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The band report under the ``mapreduce`` preset as a header line and
    comma-joined lines ordered by city and year, empty bands zero-filled,
    saved as one ordered text folder."""
    report = band_report(listings(spark, data_dir), "mapreduce", order=False, spread=True)
    lines = materialize(band_report_text_lines(report, prefix="", sanitize=False, ordered=True))
    text_sink(lines, output_dir or output_path(spark, "band_report_mapreduce_text_lines"))
    return lines


def size_ladder_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the eight graded datasets from the cleaned listings; one row
    per dataset with the number of rows written."""
    return size_ladder(spark, listings(spark, data_dir), output_dir or output_path(spark, "ladder", "size_ladder", source_tag(data_dir)))


def ladder_model_summary_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the ladder, then run the model report over each dataset."""
    folder = output_dir or output_path(spark, "ladder", "model_summary", source_tag(data_dir))
    size_ladder(spark, listings(spark, data_dir), folder)
    return ladder_model_summary(spark, folder)


def ladder_band_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the ladder, then run the band report over each dataset."""
    folder = output_dir or output_path(spark, "ladder", "band_report", source_tag(data_dir))
    size_ladder(spark, listings(spark, data_dir), folder)
    return ladder_band_report(spark, folder)


def approx_band_top_terms_job(spark: SparkSession, data_dir: str, error: float = 0.001) -> DataFrame:
    """Approximate top three words per band, each count overestimated by at
    most ``error`` times the band's word count."""
    return approx_top_terms(band_tokens(banded_rows(listings(spark, data_dir), spread=True)), BAND_GROUP, k=3, error=error)
