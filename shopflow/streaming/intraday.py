"""Stream intraday deliveries into typed export rows, quarantining bad lines and re-deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import local_date
from shopflow.plans.common import job_table
from shopflow.schemas import INTRADAY_LINE, RAW_EVENT
from shopflow.sources.intraday import INGESTED_COLUMNS, earliest_deliveries, first_deliveries, parse_lines
from shopflow.sources.tables import exists, table_path
from shopflow.streaming.common import file_stream, run_available_now, write_batch


INGESTED_SCHEMA = T.StructType([INTRADAY_LINE["line_id"], INTRADAY_LINE["received_at"], *RAW_EVENT.fields])


def ingest_batch(
    spark: SparkSession,
    lines: DataFrame,
    batch_id: int,
    events_table: str,
    quarantine_table: str,
    cfg: ModelConfig = DEFAULT_CONFIG,
) -> None:
    """Parse one micro-batch of delivery lines; append new events, quarantine bad lines.

    Of a payload delivered more than once each batch stores its first delivery; which of them
    counts is decided when reading, so the order of the batches doesn't matter.
    """
    parsed = parse_lines(lines).persist()
    try:
        bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "received_at", "payload", "reason")
        write_batch(bad, quarantine_table, batch_id)
        fresh = first_deliveries(parsed.where(F.col("reason").isNull())).withColumn(
            "date_ist", local_date("event_timestamp", cfg.zone)
        )
        write_batch(fresh, events_table, batch_id, ("date_ist",))
    finally:
        parsed.unpersist()


def ingested_rows(spark: SparkSession, events_table: str) -> DataFrame:
    """The ingested intraday events in export-row form, with their delivery id and time."""
    if not exists(spark, events_table):
        return spark.createDataFrame([], INGESTED_SCHEMA)
    stored = spark.read.parquet(events_table)
    return earliest_deliveries(stored).select(*INGESTED_COLUMNS)


def ingest_intraday_stream(
    spark: SparkSession,
    data_dir: str,
    events_table: str | None = None,
    quarantine_table: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int = 1,
    cfg: ModelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Stream the folder's intraday deliveries into the intraday event table; return its rows.

    Lines are read as a file stream in arrival order (`files_per_batch` files per
    micro-batch). Invalid lines go to the quarantine table with their line id and reason.
    """
    events_table = events_table or job_table(spark, data_dir, "intraday_events")
    quarantine_table = quarantine_table or job_table(spark, data_dir, "intraday_quarantine")
    checkpoint = checkpoint or job_table(spark, data_dir, "intraday_events_checkpoint")
    source = table_path(data_dir, "intraday_lines")
    stream = file_stream(spark, source, INTRADAY_LINE, files_per_batch)
    run_available_now(
        stream,
        lambda batch, batch_id: ingest_batch(spark, batch, batch_id, events_table, quarantine_table, cfg),
        checkpoint,
    )
    return ingested_rows(spark, events_table)
