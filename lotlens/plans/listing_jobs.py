"""Row-level jobs over ``car_listings``: filters, keys, bands, word rules and
the cleaning audit. Each returns one row per qualifying input row (repeats
stay) or, for audits, one summary row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.functions.bands import price_band
from lotlens.functions.keys import normalize_key
from lotlens.functions.numbers import is_number
from lotlens.functions.text import tokenizer
from lotlens.operators.audit import row_audit
from lotlens.operators.columns import project_columns
from lotlens.operators.filters import drop_blank_keys, drop_nulls, filter_positive
from lotlens.plans.clean import clean_condition
from lotlens.sources.tables import CAR_LISTINGS, read_table


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAR_LISTINGS)


def price_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced listing with its band (both limits belong to the middle band)."""
    df = listings(spark, data_dir).where(is_number("price"))
    return df.select("listing_id", "price", price_band("price").alias("fascia"))


def normalize_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make and model trimmed of white space and upper-cased, per listing."""
    df = listings(spark, data_dir)
    return df.select("listing_id", normalize_key("make_name").alias("make_key"), normalize_key("model_name").alias("model_key"))


def drop_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with make, model, a non-NaN price and a year."""
    df = drop_nulls(listings(spark, data_dir), ["make_name", "model_name", "price", "year"], ["price"])
    return project_columns(df, ["listing_id", "vin", "make_name", "model_name", "price", "year"])


def filter_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose price, horsepower and displacement are all above zero."""
    df = filter_positive(listings(spark, data_dir), ["price", "horsepower", "engine_displacement"])
    return project_columns(df, ["listing_id", "price", "horsepower", "engine_displacement"])


def drop_blank_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose make and model are not blank, keys as stored."""
    return drop_blank_keys(listings(spark, data_dir), ["make_name", "model_name"]).select("listing_id", "make_name", "model_name")


def job_for_rule(rule: str):
    """A job splitting every non-NULL description with word rule ``rule``."""

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        df = listings(spark, data_dir).where(F.col("description").isNotNull())
        return df.select("listing_id", tokenizer(rule)("description").alias("tokens"))

    job.__name__ = f"tokenize_{rule}_job"
    job.__doc__ = f"Listing id and the {rule!r} tokens of each non-NULL description."
    return job


tokenize_words_job = job_for_rule("words")
tokenize_ascii_words_job = job_for_rule("ascii_words")
tokenize_strip_punct_job = job_for_rule("strip_punct")
tokenize_strip_punct_ascii_job = job_for_rule("strip_punct_ascii")


def description_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word occurrence of each banded listing, with its position."""
    df = listings(spark, data_dir)
    kept = df.where(F.col("city").isNotNull() & F.col("year").isNotNull() & is_number("price")).select(
        "listing_id", "city", "year", price_band("price").alias("fascia"), "description"
    )
    tokens = kept.select(
        "listing_id", "city", "year", "fascia", F.posexplode(tokenizer("words")("description")).alias("position", "term")
    )
    return tokens.select("listing_id", "city", "year", "fascia", (F.col("position") + 1).cast("int").alias("position"), "term")


def clean_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings read, kept and dropped by the cleaning rule, in one pass."""
    return row_audit(listings(spark, data_dir), clean_condition(), ("input_rows", "kept_rows", "dropped_rows"))

