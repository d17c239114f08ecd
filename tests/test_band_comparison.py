from __future__ import annotations

import pytest

from lotlens.functions.bands import BAND_LABELS
from lotlens.plans import band_jobs
from lotlens.plans.band_comparison import VERSIONS, band_report_version_comparison_job, compare_band_reports, version_counts

JOBS = {v: getattr(band_jobs, f"band_report_{v}_job") for v in VERSIONS}


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_matches_the_separate_reports(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    expected = {}
    for version, job in JOBS.items():
        for row in job(spark, folder).collect():
            for i, band in enumerate(BAND_LABELS):
                measures = tuple(row)[2 + 3 * i : 5 + 3 * i]
                if measures[0]:
                    expected.setdefault((row["city"], row["year"], band), {})[version] = measures
    got = band_report_version_comparison_job(spark, folder).collect()
    assert len(got) == len(expected)
    for row in got:
        versions = expected[row["city"], row["year"], row["band"]]
        for v in VERSIONS:
            count, days, words = versions.get(v, (0, None, None))
            assert (row[f"num_auto_{v}"], row[f"avg_days_{v}"], row[f"top3_term_{v}"]) == (count, days, words)
        assert row["same_count"] == (len({versions.get(v, (0,))[0] for v in VERSIONS}) == 1)
    assert sum(row["num_auto_sql"] for row in got) == spark.read.parquet(f"{folder}/car_listings.parquet").count()


def test_listings_are_scanned_once(spark, odd):
    counts = version_counts(spark.read.parquet(f"{odd}/car_listings.parquet"))
    assert counts._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_no_listings(spark):
    none = spark.createDataFrame([], "city string, year int, price double, daysonmarket bigint, description string, band string")
    assert compare_band_reports(none).collect() == []
