"""The band report as it stood after each day's delivery.

What arrived on one day (UTC) is one delivery. The streaming state counts rows
and words per delivery, so a row that is read late still counts for the day on
which it arrived, and corrects that day's report and all later ones.

A report per day needs running totals. A word's total changes only on days on
which the word arrives, and it can be left out from the day on which enough
other words pass it, because totals never fall. So only few words per band and
day are compared, not the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotlens.plans.band_report import BAND_GROUP, band_report_from_counts, banding, count_terms, row_terms

DAY = "delivery_day"


def delivery_day(arrived_at: str = "arrived_at") -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(arrived_at) / 86400).cast("int"))


def delivery_counts(feed: DataFrame) -> DataFrame:
    """Rows and words per delivery, city, year and band. Rows that no report
    counts appear without city, year and band, so that their day is known."""
    counted, city, band = banding()
    rows = feed.select(
        delivery_day().alias(DAY),
        F.when(counted, city).alias("city"),
        F.when(counted, F.col("year")).alias("year"),
        F.when(counted, band).alias("fascia"),
        "daysonmarket",
        F.when(counted, row_terms()).otherwise(F.array(F.lit(None).cast("string"))).alias("terms"),
    )
    return count_terms(rows, [DAY, *BAND_GROUP])


def delivery_reports(counts: DataFrame, k: int = 3) -> DataFrame:
    """For every delivery the report over all rows that arrived until then:
    ``delivery_day`` and the columns of the band report, from
    :func:`delivery_counts`."""
    all_days = counts.agg(F.array_sort(F.collect_set(DAY))).scalar()  # one entry per delivery
    by_day = Window.partitionBy(*BAND_GROUP, "term").orderBy(DAY)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.where(F.col("fascia").isNotNull()).select(
        *BAND_GROUP, "term", DAY, *[F.sum(c).over(so_far).alias(c) for c in ("n", "days_sum", "days_n")], F.lead(DAY).over(by_day).alias("until")
    )
    words = totals.where(F.col("term").isNotNull())

    # The k-th highest total among the words of a delivery: lower ones are out from that day on.
    place = F.row_number().over(Window.partitionBy(*BAND_GROUP, DAY).orderBy(F.desc("n")))
    limits = words.withColumn("place", place).where(F.col("place") == k)
    limits = limits.groupBy(*BAND_GROUP).agg(F.collect_list(F.struct(F.col("n").alias("limit"), DAY)).alias("limits"))
    passed = F.array_min(F.transform(F.filter("limits", lambda x: x["limit"] > F.col("n")), lambda x: x[DAY]))
    words = words.join(limits, list(BAND_GROUP), "left").withColumn("until", F.least("until", passed)).drop("limits")

    rows = totals.where(F.col("term").isNull()).unionByName(words)
    rows = rows.withColumn("days", all_days)
    holds = F.filter("days", lambda day: (day >= F.col(DAY)) & F.coalesce(day < F.col("until"), F.lit(True)))
    # A city of one day's report is a group of its own.
    daily = rows.withColumn("day", F.explode(holds)).withColumn("city", F.struct("day", "city")).drop("day", "days", DAY, "until")
    report = band_report_from_counts(daily, k=k, order=False)
    return report.select(F.col("city.day").alias(DAY), F.col("city.city").alias("city"), *report.columns[1:])
