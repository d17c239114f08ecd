"""Streams that keep current listings and one report per delivery."""

from __future__ import annotations

import math
import os
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from lotlens.plans.band_report import band_report
from lotlens.streaming.deliveries import delivery_counts, delivery_day, delivery_reports
from lotlens.streaming.feed import FEED_SCHEMA, current_listings, stream_band_report_by_delivery, stream_current_listings
from lotlens.streaming.results import read_result, replace_result


def listings(seed: int, n: int = 400):
    """Made-up deliveries over six days: repeated rows, relistings, ties in
    arrival, missing and odd values."""
    rng = random.Random(seed)
    start = datetime(2020, 9, 1, 22, tzinfo=timezone.utc)
    rows = []
    for _ in range(n):
        i = rng.randint(1, n // 4)
        arrived = start + timedelta(hours=6 * rng.randint(0, 22))
        price = rng.choice([None, float("nan"), -5.0, 0.0, 9000.0, 19999.99, 20000.0, 50000.0, 61000.0])
        text = rng.choice([None, "", " ".join(rng.choices(["Clean", "car", "new", "a-b", "ß", "città", *"vwxyz"], k=rng.randint(1, 12)))])
        city, year = rng.choice([None, "Rome", "Rome", " Rome", ""]), rng.choice([None, 2018, 2019])
        rows.append((i, f"MADEUP{i}", arrived, rng.choice([None, "2020-08-01"]), "Ford", rng.choice([None, "", "Ka"]), city, year, price, rng.choice([None, 3, 8]), None, 0.0, text))
    return rows + rng.sample(rows, n // 10)


def rising(value):
    """Order of values: missing first, NaN last."""
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, value)
    return (1, value.encode() if isinstance(value, str) else value)


@pytest.mark.parametrize("seed", range(3))
def test_current_listings(spark, seed):
    rows = listings(seed)
    expected = {}
    for row in rows:
        key = (row[2], [rising(v) for v in row[1:2] + row[3:]])
        if row[0] not in expected or key > expected[row[0]][0]:
            expected[row[0]] = (key, row)
    got = current_listings(spark.createDataFrame(rows, FEED_SCHEMA).repartition(5))
    assert got.columns == FEED_SCHEMA.names
    wanted = spark.createDataFrame([row for _, row in expected.values()], FEED_SCHEMA)
    assert got.count() == wanted.count() and got.exceptAll(wanted).count() == 0


@pytest.mark.parametrize("seed", range(3))
def test_every_day_has_the_report_of_its_time(spark, seed):
    feed = spark.createDataFrame(listings(seed), FEED_SCHEMA).withColumn("day", delivery_day()).cache()
    reports = delivery_reports(delivery_counts(feed)).cache()
    days = [r["day"] for r in feed.select("day").distinct().orderBy("day").collect()]
    assert days[0] == date(2020, 9, 1) and len(days) >= 6
    for day in days:
        then = band_report(feed.where(F.col("day") <= day), order=False)
        own = reports.where(F.col("delivery_day") == day).drop("delivery_day")
        assert own.columns == then.columns
        assert own.exceptAll(then).count() == then.exceptAll(own).count() == 0
    assert {r["delivery_day"] for r in reports.collect()} <= set(days)


def test_days_without_countable_rows(spark):
    """They repeat the report of the day before; without rows there are no reports."""
    row = (1, "MADEUP1", datetime(2020, 9, 1, tzinfo=timezone.utc), None, None, None, "Rome", 2018, 9000.0, 3, None, None, "car")
    later = (2, "MADEUP2", datetime(2020, 9, 4, tzinfo=timezone.utc), *[None] * 10)
    got = delivery_reports(delivery_counts(spark.createDataFrame([row, later], FEED_SCHEMA))).orderBy("delivery_day").collect()
    assert [(r["delivery_day"].day, r["city"], r["num_auto_fascia_bassa"], r["top3_term_fascia_bassa"]) for r in got] == [(1, "Rome", 1, "car"), (4, "Rome", 1, "car")]
    assert delivery_reports(delivery_counts(spark.createDataFrame([], FEED_SCHEMA))).collect() == []


def test_streams_after_a_stop_and_late_rows(spark, tmp_path):
    """Files in mixed order, one per micro-batch, the last after a restart."""
    feed = spark.createDataFrame(listings(9), FEED_SCHEMA)
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=4)
    source = str(tmp_path / "feed")

    def run():
        for stream, name in ((stream_current_listings, "listings"), (stream_band_report_by_delivery, "reports")):
            stream(spark, f"{source}/*", str(tmp_path / name), str(tmp_path / f"{name}-progress"), max_files_per_trigger=1)

    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{source}/{i}")
        if i:
            run()
    run()
    for got, wanted in (
        (read_result(spark, str(tmp_path / "listings")), current_listings(feed)),
        (read_result(spark, str(tmp_path / "reports" / "report")), delivery_reports(delivery_counts(feed))),
    ):
        assert got.exceptAll(wanted).count() == wanted.exceptAll(got).count() == 0


def test_unfinished_replacement_is_not_seen(spark, tmp_path):
    folder = str(tmp_path / "result")
    with pytest.raises(FileNotFoundError):
        read_result(spark, folder)
    for n in (3, 4, 5):
        replace_result(spark.range(n), folder)
        assert read_result(spark, folder).count() == n
        # A replacement that stops while writing its slot.
        (unused,) = {0, 1} - {int(read_result(spark, folder).inputFiles()[0].split("slot_")[1][0])}
        spark.range(99).write.mode("overwrite").parquet(f"{folder}/slot_{unused}")
        assert read_result(spark, folder).count() == n
    assert os.path.isdir(f"{folder}/_finished")
