"""The operators applied to whole tables of a data folder; each job takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import context_tree, decontamination, near_duplicates, personal_data, quality_classifier, quality_rules, repeated_passages, source_mixing, token_counts, url_filters
from shopflow.sources.tables import scratch_root, table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(modulus: int) -> Column:
    """Whether a document is kept from training: a fixed fold by its id's checksum. Null ids are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == 2, F.lit(False))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts, whether it fails the fixed rules, and whether it is kept."""
    scratch_root(spark)
    docs = read(spark, data_dir, "documents")
    counted = docs.select("doc_id", "lang", "source", quality_rules.text_counts(F.col("text")).alias("counts")).checkpoint()
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = quality_rules.judged(counted, quality_rules.limits(counted))
    return judged.select("doc_id", *(F.col(f"counts.{c}") for c in shown), "base_failed", "kept")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed to tempered source weights, in shuffled order."""
    return source_mixing.mix_sources(read(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log chances of each document by word counts and by a context tree, learned from six of seven folds."""
    docs = read(spark, data_dir, "documents")
    scores = context_tree.score(docs, ~held_out(7))
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document."""
    return token_counts.tokens_by_section(read(spark, data_dir, "documents"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow or block verdict on each page's URL, and the rule behind it."""
    rules = spark.createDataFrame(url_filters.RULES, "verdict string, host string, path string")
    return url_filters.judge_urls(read(spark, data_dir, "pages"), rules)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance of being of good quality, learned from the labels of three of four folds."""
    docs = read(spark, data_dir, "documents")
    model = quality_classifier.fit(docs, read(spark, data_dir, "labels"), ~held_out(4))
    scored = docs.select("doc_id", held_out(4).alias("held_out"), quality_classifier.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_classifier.THRESHOLD).cast("int"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, the spans, and a digest of those found by pattern alone."""
    found = read(spark, data_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    kinds = personal_data.BASE_KINDS
    count = [F.size(F.array_remove(F.transform("found", lambda s: F.when(s["kind"] == k, k).otherwise("")), "")).cast("long").alias(f"n_{k}") for k in kinds]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *count, F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the edits between them."""
    return decontamination.benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near-duplicates."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size, how much of it repeats earlier text, and a digest of the rest."""
    cut = repeated_passages.without_repeats(read(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"])
    kept = cut.select("doc_id", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept")
    return kept.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
