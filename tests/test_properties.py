"""Laws the reports obey on the odd tables (nulls, repeated rows and keys):
cleaning is idempotent, the partition layout changes nothing, and group
counts add up to the rows kept."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lotlens.functions.numbers import is_number
from lotlens.plans.band_report import band_report, band_statistics, band_term_frequency, banded_rows
from lotlens.plans.model_report import model_price_summary


@pytest.fixture(scope="module")
def listings(spark, odd):
    return spark.read.parquet(os.path.join(odd, "car_listings.parquet"))


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("preset", [None, "mapreduce", "hive", "rdd", "sql"])
def test_partition_layout_changes_nothing(listings, preset):
    base = band_report(listings, preset, order=False)
    spread = band_report(listings.repartition(7, "description"), preset, order=False)
    assert same_rows(base, spread)
    model = model_price_summary(listings, preset, order=False)
    model_spread = model_price_summary(listings.repartition(5), preset, order=False)
    assert same_rows(model, model_spread)


def test_group_counts_add_up(listings):
    kept = listings.where(F.col("city").isNotNull() & F.col("year").isNotNull() & is_number("price")).count()
    stats = band_statistics(banded_rows(listings))
    assert stats.agg(F.sum("num_auto")).first()[0] == kept
    report = band_report(listings)
    total = report.agg(*[F.sum(f"num_auto_fascia_{b}") for b in ("bassa", "media", "alta")]).first()
    assert sum(v or 0 for v in total) == kept
    valid = listings.where(
        F.col("make_name").isNotNull() & F.col("model_name").isNotNull() & F.col("year").isNotNull() & is_number("price")
    ).count()
    assert model_price_summary(listings).agg(F.sum("num_auto")).first()[0] == valid


def test_word_counts_add_up(listings):
    rows = banded_rows(listings)
    words = rows.select(F.size(F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{N}_]+"), 0)).alias("n"))
    total = words.agg(F.sum(F.coalesce("n", F.lit(0)))).first()[0]
    assert band_term_frequency(rows).agg(F.sum("freq")).first()[0] == total


def test_single_pass_counts_match_separate_aggregations(listings):
    from lotlens.plans.band_report import band_counts, band_top_terms, stats_from_counts, top_terms_from_counts

    rows = banded_rows(listings)
    counts = band_counts(rows)
    assert same_rows(stats_from_counts(counts), band_statistics(rows))
    assert same_rows(top_terms_from_counts(counts), band_top_terms(rows))
