"""Streaming jobs: results after several arrivals and a restart equal the
batch jobs over everything delivered."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lotlens.plans.band_report import band_report
from lotlens.streaming.results import read_result, replace_result


def split_feed(spark, sf001, folder, parts=3):
    """Write the feed as ``parts`` files by arrival order; return their paths
    (written to a staging folder, to be moved into the stream's folder)."""
    feed = spark.read.parquet(os.path.join(sf001, "listing_feed.parquet"))
    staged = []
    bounds = feed.select(F.percentile_approx("arrived_at", [i / parts for i in range(1, parts)]).alias("q")).first()["q"]
    edges = [None, *bounds, None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("arrived_at") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("arrived_at") <= F.lit(edges[i + 1]))
        path = os.path.join(folder, f"stage-{i}")
        feed.where(cond).coalesce(1).write.parquet(path)
        staged.append(path)
    return feed, staged


def deliver(staged_path, source_dir, i):
    for name in os.listdir(staged_path):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staged_path, name), os.path.join(source_dir, f"delivery-{i}.parquet"))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_ranked_matches_full_recount(spark):
    from lotlens.operators.aggregates import top_k_per_group
    from lotlens.streaming.feed import COUNT_COLUMNS, merge_ranked

    schema = "city string, year int, fascia string, term string, n long, days_sum long, days_n long"
    # Running totals after two deliveries; "d" climbs into the top three
    # and "b" ties with "c", so the tie-break by word decides.
    first = [("X", 2020, "bassa", None, 4, 40, 4), ("X", 2020, "bassa", "a", 5, None, 0), ("X", 2020, "bassa", "b", 3, None, 0),
             ("X", 2020, "bassa", "c", 3, None, 0), ("X", 2020, "bassa", "d", 1, None, 0), ("Y", 2019, "alta", None, 1, None, 0)]
    changed = [("X", 2020, "bassa", None, 7, 70, 7), ("X", 2020, "bassa", "d", 6, None, 0), ("X", 2020, "bassa", "c", 4, None, 0),
               ("Z", 2021, "media", "w", 1, None, 0), ("Z", 2021, "media", None, 1, 3, 1)]
    previous = merge_ranked(None, spark.createDataFrame(first, schema), 3)
    merged = merge_ranked(previous, spark.createDataFrame(changed, schema), 3)
    totals = {(r[0], r[1], r[2], r[3]): r for r in first}
    totals.update({(r[0], r[1], r[2], r[3]): r for r in changed})
    full = spark.createDataFrame(list(totals.values()), schema)
    order = [F.col("term").isNull().desc(), F.col("n").desc(), F.col("term").asc()]
    expected = top_k_per_group(full, ["city", "year", "fascia"], order, 4, rank="_pos").select(*COUNT_COLUMNS)
    assert same_rows(merged, expected)
    words = [r["term"] for r in merged.where("city = 'X'").orderBy(F.col("n").desc(), "term").collect() if r["term"]]
    assert words == ["d", "a", "c"]


def test_replayed_batch_gives_the_same_report(spark, sf001):
    from lotlens.plans.band_report import band_counts, band_report, banded_rows
    from lotlens.streaming.feed import merge_band_batch

    feed = spark.read.parquet(os.path.join(sf001, "listing_feed.parquet"))
    cut = feed.select(F.percentile_approx("arrived_at", 0.5)).first()[0]
    early = feed.where(F.col("arrived_at") <= F.lit(cut))
    # Running totals as the state store reports them after each batch: the
    # second batch carries the new totals of every key it changed.
    first = band_counts(banded_rows(early))
    totals = band_counts(banded_rows(feed))
    changed = totals.exceptAll(first)
    result = tempfile.mkdtemp(prefix="lotlens-merge-")
    merge_band_batch(first, 0, result)
    merge_band_batch(changed, 1, result)
    merge_band_batch(changed, 1, result)
    got = read_result(spark, f"{result}/report")
    assert same_rows(got, band_report(feed, order=False))
