"""Per-day, per-event counts maintained while export shards stream in.

Each micro-batch stores its partial counts and its distinct (day, event, user) triples;
the result adds the partial counts and counts distinct users over the triples. Late rows
land on their hit day, so earlier days are updated when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import local_date
from shopflow.operators.events import filter_events
from shopflow.plans.common import job_table
from shopflow.schemas import RAW_EVENT
from shopflow.sources.tables import exists, table_path
from shopflow.streaming.common import file_stream, run_available_now, write_batch


def counted_hits(export: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """What the counts need of each allow-listed export row."""
    return filter_events(export, cfg).select(
        local_date("event_timestamp", cfg.zone).alias("date_ist"), "event_name", "user_pseudo_id"
    )


def count_batch(hits: DataFrame, batch_id: int, counts_table: str, users_table: str) -> None:
    partial = hits.groupBy("date_ist", "event_name").agg(F.count(F.lit(1)).alias("events"))
    write_batch(partial, counts_table, batch_id)
    seen = hits.where(F.col("user_pseudo_id").isNotNull()).distinct()
    write_batch(seen, users_table, batch_id, ("date_ist",))


def event_counts(spark: SparkSession, counts_table: str, users_table: str) -> DataFrame:
    """Current counts: events per (day, event name) and distinct non-NULL users."""
    if not exists(spark, counts_table):
        return spark.createDataFrame([], "date_ist date, event_name string, events bigint, users bigint")
    events = (
        spark.read.parquet(counts_table)
        .groupBy("date_ist", "event_name")
        .agg(F.sum("events").cast("long").alias("events"))
    )
    users = (
        spark.read.parquet(users_table)
        .groupBy("date_ist", "event_name")
        .agg(F.count_distinct("user_pseudo_id").alias("users"))
        if exists(spark, users_table)
        else None
    )
    if users is None:
        return events.withColumn("users", F.lit(0).cast("long"))
    return events.join(users, ["date_ist", "event_name"], "left").select(
        F.col("date_ist").cast("date"),
        "event_name",
        "events",
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
    )


def stream_event_counts(
    spark: SparkSession,
    data_dir: str,
    counts_table: str | None = None,
    users_table: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    cfg: ModelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Stream the folder's export shards into per-day event counts and return the counts."""
    counts_table = counts_table or job_table(spark, data_dir, "event_counts_partial")
    users_table = users_table or job_table(spark, data_dir, "event_counts_users")
    checkpoint = checkpoint or job_table(spark, data_dir, "event_counts_checkpoint")
    stream = file_stream(spark, table_path(data_dir, "raw_events"), RAW_EVENT, files_per_batch)
    # Narrowed before it is cut into batches: a batch reads all columns that its stream has.
    hits = counted_hits(stream, cfg)
    run_available_now(hits, lambda b, i: count_batch(b, i, counts_table, users_table), checkpoint)
    return event_counts(spark, counts_table, users_table)
