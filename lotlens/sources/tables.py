"""Tables stored as Parquet, one folder or file per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The listing tables a data folder holds.
CAR_LISTINGS = "car_listings"
LISTING_LINES = "listing_lines"
LISTING_FEED = "listing_feed"
DAMAGED_LINES = "damaged_lines"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)


def table_stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` for a streaming read.

    The file stream source needs a folder or a pattern; the pattern
    ``<name>.parquet*`` matches both a single Parquet file and a folder whose
    files keep arriving.
    """
    return f"{data_dir.rstrip('/')}/{name}.parquet*"
