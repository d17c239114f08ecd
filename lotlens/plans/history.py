"""The history of every listing: each state it has had, and when it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.functions.numbers import is_number
from lotlens.paths import output_path
from lotlens.sources.sinks import materialize
from lotlens.sources.tables import LISTING_FEED, read_table

STATE = ["vin", "listed_date", "make_name", "model_name", "city", "year", "price", "daysonmarket", "horsepower", "engine_displacement", "description"]


def listing_history(feed: DataFrame) -> DataFrame:
    """One row per listing and version, which held from ``valid_from`` up to but
    not including ``valid_to`` (NULL: it still holds).

    A delivery that changes nothing continues a version. Of different rows that
    arrived at the same instant only the greatest counts, compared column by
    column, so neither the order of the rows nor repeated ones matter.
    ``price_change`` is the step from the version before, NULL where either
    price is missing.
    """
    rows = feed.groupBy("listing_id", "arrived_at").agg(F.max(F.struct(*STATE)).alias("state"))
    over_time = Window.partitionBy("listing_id").orderBy("arrived_at")
    versions = rows.withColumn("before", F.lag("state").over(over_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    price, earlier = F.col("state.price"), F.col("before.price")
    columns = [F.col(f"state.{name}") for name in STATE]
    columns.insert(STATE.index("price") + 1, F.when(is_number(price) & is_number(earlier), price - earlier).alias("price_change"))
    return versions.select("listing_id", F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(over_time).alias("valid_to"), *columns)


def listing_history_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The history of all listings of the feed, saved as a Parquet table."""
    history = materialize(listing_history(read_table(spark, data_dir, LISTING_FEED)))
    history.write.mode("overwrite").parquet(output_dir or output_path(spark, "listing_history"))
    return history
