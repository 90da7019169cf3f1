"""From raw documents to a training mix, stage by stage.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept. Between
stages the documents are stored, so a run that was stopped can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontamination, near_duplicates, personal_data, quality_rules, source_mixing
from shopflow.sources.tables import add_version, new_scratch_dir, newest_version, table_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie far from their language and source."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_benchmark(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def no_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by placeholders; `n_chars` follows the new text."""
    return docs.withColumn("text", personal_data.redacted(F.col("text"))).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, and shuffle."""
    return source_mixing.mix_sources(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", no_benchmark),
    ("personal data", no_personal_data),
    ("source mixing", mixed),
]


def run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply all stages to the folder's documents, storing each stage's result for the next.

    Results lie under `root`, by default a new folder. Stages that finished there before are not run again.
    """
    root = root or new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = f"{root}/{name.replace(' ', '-')}"
        docs = spark.read.parquet(newest_version(spark, path) or add_version(stage(spark, docs, data_dir), path))
    return docs
