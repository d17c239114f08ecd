"""Contiguous shards of near-equal size.

Documents keep their id order. Every range partition reports its total size;
prefix sums over those few totals give each partition its global offset, and
running sums inside the partitions place each document on the corpus-wide
byte axis. The axis is cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotlens.llm.blocks import id_and_text
from lotlens.paths import ensure_checkpoint_dir
from lotlens.sources.tables import read_table


def balanced_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every row, cut by bytes.

    A row weighs its text's UTF-8 bytes plus one (null text: one). It goes to
    the shard in which its middle byte falls, so shards differ from the target
    by less than one document and each holds one run of the id order. Null ids
    come first; repeated rows are placed one after the other. A document that
    outweighs a shard's target may leave a shard empty. An empty table gives
    no rows. Slots count from 0 without gaps in each shard.

    Returns doc_id, size, text_crc32, shard, slot.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    order = ["doc_id", "size", "text_crc32"]
    sizes = (
        id_and_text(docs, id_col, text_col)
        .select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1).alias("size"),
            F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        )
        .repartitionByRange(*order)
        .withColumn("part", F.spark_partition_id())
        # Written once: a second evaluation could cut the ranges elsewhere.
        .checkpoint()
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition, however large the corpus.
    offsets = (
        sizes.groupBy("part")
        .agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
        .select(
            "part",
            F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("part_bytes").over(Window.partitionBy()).alias("total"),
        )
    )
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (F.col("bytes_before") + F.col("running")) - F.col("size")
    placed = (
        sizes.withColumns({"running": F.sum("size").over(inside), "nth": F.count("*").over(inside)})
        .join(offsets, "part")
        .withColumns({
            "shard": F.least(F.lit(n_shards - 1), F.floor(middle / (2 * F.col("total")) * n_shards)).cast("int"),
            "row": F.col("rows_before") + F.col("nth") - 1,
        })
    )
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))  # n_shards rows
    return placed.join(F.broadcast(firsts), "shard").select(*order, "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of near-equal bytes."""
    return balanced_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
