"""Listings as they arrive: cleaning and both reports as streaming queries.

The feed is a folder (or file pattern) of Parquet files that grows as
deliveries arrive. Each job is a Structured Streaming query with a
checkpoint folder, so after a stop it resumes from its saved progress:
every delivered row affects the result exactly once. Late rows count like
any other; no watermark drops them, which is possible because the state is
keyed by catalog values (makes, models, years, cities, words), not by time.

``stream_clean_listings``
    appends kept rows to a Parquet folder (the file sink's log makes the
    appends exactly-once).
``stream_model_price_summary``
    keeps per (make, model, year) the count, price sum, minimum and maximum
    in the state store; after every micro-batch the report is rebuilt from
    that state and replaces the result table.
``stream_current_listings``
    keeps the latest row of every listing in the state store.
``stream_band_report_by_delivery``
    keeps row and word counts per day of arrival, and rebuilds the report of
    every day from them (see :mod:`lotlens.streaming.deliveries`).
``stream_band_report``
    keeps per (city, year, band) the row count and days-on-market sum and
    count, and per (city, year, band, word) the word count. Each micro-batch
    receives only the counts it changed (update output mode) and merges them
    into a small ranked table holding each band's statistics and top words:
    counts only grow, so a word outside a band's top words that did not
    change cannot enter them. The work per micro-batch is proportional to
    the changes plus the number of bands, not to the vocabulary.

Result tables are replaced as :mod:`lotlens.streaming.results` describes, so
readers always find a complete one; :func:`read_result` gives the current one.
Applying a micro-batch again after a failure changes nothing. State lies in
RocksDB unless the session names another store, so it may outgrow the memory
of the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotlens.functions.numbers import is_number
from lotlens.operators.aggregates import per_year_price_stats, summary_from_per_year, top_k_per_group
from lotlens.plans.band_report import BAND_GROUP, band_counts, band_report_from_counts, banded_rows
from lotlens.plans.clean import clean_condition
from lotlens.plans.model_report import KEYS as MODEL_KEYS
from lotlens.streaming.deliveries import delivery_counts, delivery_reports
from lotlens.streaming.results import read_result, replace_result

# Columns of a feed delivery, in stored order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("vin", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("listed_date", T.StringType()),
        T.StructField("make_name", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("daysonmarket", T.LongType()),
        T.StructField("horsepower", T.DoubleType()),
        T.StructField("engine_displacement", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame over Parquet files at ``source``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer: DataStreamWriter, available_now: bool, wait: bool) -> StreamingQuery:
    """Start the query; with ``available_now`` it ends once it has read what has arrived."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    chosen = spark.conf.get(STATE_STORE_CONF, None)
    # The query keeps the settings of its start.
    spark.conf.set(STATE_STORE_CONF, chosen or ROCKSDB)
    try:
        query = writer.start()
    finally:
        if not chosen:
            spark.conf.unset(STATE_STORE_CONF)
    if wait and available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def stream_clean_listings(
    spark: SparkSession,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    wait: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the feed rows that pass the cleaning rule to ``output_dir``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    kept = read_feed(spark, source, max_files_per_trigger).where(clean_condition())
    writer = kept.writeStream.format("parquet").option("path", output_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _run(spark, writer, available_now, wait)


def model_state(feed: DataFrame) -> DataFrame:
    """Streaming aggregation per (make, model, year) of the counted rows."""
    rows = feed.where(
        F.col("make_name").isNotNull() & F.col("model_name").isNotNull() & F.col("year").isNotNull() & is_number("price")
    )
    return per_year_price_stats(rows, MODEL_KEYS)


def model_report_from_state(state: DataFrame) -> DataFrame:
    """The model report from per-year state rows."""
    out = summary_from_per_year(state, MODEL_KEYS)
    return out.select(*MODEL_KEYS, F.col("num_auto").cast("bigint"), "min_price", "max_price", "avg_price", "years_present")


def stream_model_price_summary(
    spark: SparkSession,
    source: str,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    wait: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the model report in ``result_dir`` current as the feed grows."""
    state = model_state(read_feed(spark, source, max_files_per_trigger))
    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: replace_result(model_report_from_state(batch), result_dir)
    )
    return _run(spark, writer, available_now, wait)


def band_state(feed: DataFrame, rule: str = "words") -> DataFrame:
    """Streaming aggregation per (city, year, fascia, term): the band
    report's single aggregation (see :func:`band_counts`) kept as state."""
    return band_counts(banded_rows(feed, spread=False), rule)


def band_report_from_state(state: DataFrame, k: int = 3) -> DataFrame:
    """The band report from (city, year, fascia, term) state rows."""
    return band_report_from_counts(state, k=k, order=False)


COUNT_COLUMNS = [*BAND_GROUP, "term", "n", "days_sum", "days_n"]


def merge_ranked(previous: DataFrame | None, changed: DataFrame, k: int = 3) -> DataFrame:
    """Each band's statistics row and top ``k`` words after applying the
    changed counts of one micro-batch to the previous ranked rows.

    A changed count replaces the previous row of the same (band, term).
    Because counts never decrease, the new top ``k`` of a band is among its
    previous top ``k`` and its changed words.
    """
    fresh = changed.select(*COUNT_COLUMNS, F.lit(1).alias("_fresh"))
    rows = fresh if previous is None else fresh.unionByName(previous.select(*COUNT_COLUMNS, F.lit(0).alias("_fresh")))
    newest = Window.partitionBy(*BAND_GROUP, "term").orderBy(F.col("_fresh").desc())
    latest = rows.withColumn("_pick", F.row_number().over(newest)).where(F.col("_pick") == 1)
    order = [F.col("term").isNull().desc(), F.col("n").desc(), F.col("term").asc()]
    return top_k_per_group(latest, BAND_GROUP, order, k + 1, rank="_pos").select(*COUNT_COLUMNS)


def merge_band_batch(batch: DataFrame, batch_id: int, result_dir: str, k: int = 3) -> None:
    """Apply one micro-batch of changed counts to the ranked table in
    ``result_dir`` and replace the report. Changed counts are totals, so
    applying them again (a replay after a failure) changes nothing."""
    session, ranked = batch.sparkSession, f"{result_dir}/ranked"
    previous = read_result(session, ranked) if batch_id > 0 else None
    replace_result(merge_ranked(previous, batch, k), ranked)
    replace_result(band_report_from_counts(read_result(session, ranked), k=k, order=False), f"{result_dir}/report")


def stream_band_report(
    spark: SparkSession,
    source: str,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    wait: bool = True,
    max_files_per_trigger: int | None = None,
    k: int = 3,
) -> StreamingQuery:
    """Keep the band report current as the feed grows.

    ``result_dir`` receives the ranked table in ``ranked`` and the report in
    ``report`` (rebuilt per micro-batch from the ranked table, so its cost is
    bounded by the number of bands).
    """
    state = band_state(read_feed(spark, source, max_files_per_trigger))
    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: merge_band_batch(batch, batch_id, result_dir, k)
    )
    return _run(spark, writer, available_now, wait)


def current_listings(feed: DataFrame) -> DataFrame:
    """The row of each listing that arrived last. Of different rows that arrived
    at the same instant the greatest stands, compared column by column, so
    neither the order of the rows nor repeated ones matter."""
    others = [name for name in FEED_SCHEMA.names if name not in ("listing_id", "arrived_at")]
    latest = feed.groupBy("listing_id").agg(F.max(F.struct("arrived_at", *others)).alias("latest"))
    return latest.select(*["listing_id" if name == "listing_id" else f"latest.{name}" for name in FEED_SCHEMA.names])


def stream_current_listings(
    spark: SparkSession,
    source: str,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    wait: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep a table of all listings as they stand now in ``result_dir``.

    Every micro-batch writes the whole table, so for a large market let
    deliveries gather before each one.
    """
    state = current_listings(read_feed(spark, source, max_files_per_trigger))
    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: replace_result(batch, result_dir)
    )
    return _run(spark, writer, available_now, wait)


def stream_band_report_by_delivery(
    spark: SparkSession,
    source: str,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    wait: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the band report of every delivery day in ``result_dir/report``,
    rebuilt per micro-batch from the counts in ``result_dir/counts``."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        replace_result(batch, f"{result_dir}/counts")
        replace_result(delivery_reports(read_result(session, f"{result_dir}/counts")), f"{result_dir}/report")

    state = delivery_counts(read_feed(spark, source, max_files_per_trigger))
    writer = state.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(replace)
    return _run(spark, writer, available_now, wait)
