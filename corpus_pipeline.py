"""From raw documents to training tokens, in stages that Spark runs one by one.

Each stage reads what the one before it kept. ``run`` writes every stage's
result as Parquet below the session's shared output folder and goes on from
there, so a lost executor or a later failure costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.byte_bpe import round_trip
from lotlens.llm.decontaminate import decontaminate
from lotlens.llm.jaccard_join import keep_one_of_each_group
from lotlens.llm.personal_data import redact_personal_data
from lotlens.llm.quality import keep_good_texts
from lotlens.paths import output_path
from lotlens.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the
    labelled ones among the given documents."""
    return keep_good_texts(docs, read_table(spark, data_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_each_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, the packed token ids of each text, their number, and the text decoded from them."""
    coded = round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", "tokens", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.decode("decoded", "utf-8").alias("text"))


STAGES = [
    ("good_texts", good_texts),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("without_personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), uuid.uuid4().hex
    for name, stage in STAGES:
        path = output_path(spark, "corpus", folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
