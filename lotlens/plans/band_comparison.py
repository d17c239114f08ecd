"""The band report's rule sets side by side.

The four presets ``mapreduce``, ``hive``, ``rdd`` and ``sql`` read cities,
prices and words differently, so their reports disagree here and there. This
comparison shows for which cities, years and price bands.

The listings are scanned once: every listing is handed to each rule set that
counts it, and one aggregation counts rows and words for all of them. The
counts are saved, and each report is completed from its share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.bands import BAND_LABELS
from lotlens.operators.partitioning import spread_over_cores
from lotlens.plans.band_report import BAND_GROUP, BAND_PRESETS, band_report_from_counts, banding, count_terms, row_terms
from lotlens.sources.sinks import materialize
from lotlens.sources.tables import CAR_LISTINGS, read_table

VERSIONS = ("mapreduce", "hive", "rdd", "sql")


def version_counts(listings: DataFrame) -> DataFrame:
    """Row and word counts of every version, from one scan of the listings."""
    readings = []
    for version in VERSIONS:
        counted, city, band = banding(version)
        terms = row_terms(BAND_PRESETS[version].get("tokenizer", "words"))
        readings.append(F.when(counted, F.struct(F.lit(version).alias("version"), city, "year", band, "daysonmarket", terms.alias("terms"))))
    rows = spread_over_cores(listings.select("city", "year", "price", "daysonmarket", "description"))
    read = rows.select(F.explode(F.filter(F.array(*readings), lambda r: r.isNotNull())).alias("row")).select("row.*")
    return count_terms(read, ["version", *BAND_GROUP])


def one_row_per_band(report: DataFrame, version: str) -> DataFrame:
    """``city, year, band, version, num_auto, avg_days, top3_term`` of the bands
    that the report counts listings in."""
    measures = report.columns[2:]
    bands = [
        F.struct(F.lit(band).alias("band"), *[F.col(measures[3 * i + j]).alias(name) for j, name in enumerate(("num_auto", "avg_days", "top3_term"))])
        for i, band in enumerate(BAND_LABELS)
    ]
    rows = report.select("city", "year", F.lit(version).alias("version"), F.explode(F.array(*bands)).alias("b"))
    return rows.select("city", "year", "version", "b.*").where("num_auto > 0")


def compare_band_reports(listings: DataFrame) -> DataFrame:
    """One row per (city, year, band) in which at least one version counts a
    listing, with each version's count, mean days and top words as it reports
    them (0 and NULLs where it counts none), and whether all counts agree.

    Cities and years are matched as the versions give them; a missing one
    matches only a missing one, and an empty city is a value of its own.
    """
    counts = materialize(version_counts(listings))
    reports = [
        one_row_per_band(band_report_from_counts(counts.where(F.col("version") == v).drop("version"), v, order=False), v) for v in VERSIONS
    ]
    measures = []
    for v in VERSIONS:
        own = F.col("version") == v
        measures += [
            F.coalesce(F.max(F.when(own, F.col("num_auto"))), F.lit(0)).alias(f"num_auto_{v}"),
            F.max(F.when(own, F.col("avg_days"))).alias(f"avg_days_{v}"),
            F.max(F.when(own, F.col("top3_term"))).alias(f"top3_term_{v}"),
        ]
    compared = reduce(DataFrame.unionByName, reports).groupBy("city", "year", "band").agg(*measures)
    first, *others = [F.col(f"num_auto_{v}") for v in VERSIONS]
    return compared.withColumn("same_count", reduce(lambda a, b: a & b, [first == other for other in others]))


def band_report_version_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four versions of the band report over ``car_listings``, compared."""
    return compare_band_reports(read_table(spark, data_dir, CAR_LISTINGS))
