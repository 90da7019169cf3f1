"""Audit jobs over a data folder's export and stored sessions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import param_value
from shopflow.operators import events as ev
from shopflow.operators import quality as qa
from shopflow.operators import session_ids as si
from shopflow.plans.common import job_table, raw_events, reuse, session_store
from shopflow.plans.models import flat_events, sessions_frame
from shopflow.sources.tables import write_model

# Up to so many hashes (8 bytes each) go to every task, so that export rows needn't be shuffled to meet them.
BROADCAST_HASHES = 2_000_000


def dedupe_raw_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Distinct export rows with copy counts, stored; the removed-row count goes to the log."""
    table = table or job_table(spark, data_dir, "raw_events_deduped")
    raw = raw_events(spark, data_dir)
    repeated = reuse(spark, qa.repeated_hashes(raw), "repeated-hashes")
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    write_model(qa.dedupe_raw_events(raw, repeated), table)
    deduped = spark.read.parquet(table)
    removed = qa.removed_rows(deduped).first()[0] or 0
    logging.getLogger("shopflow").info("dedupe_raw_events removed %d repeated rows", removed)
    return deduped


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.late_event_report(raw_events(spark, data_dir))


def validate_raw_events(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Counts per validation check; rows are stored by whether they are `usable` for sessions, in one pass.

    The partition `usable=false` of the table is the quarantine.
    """
    raw = raw_events(spark, data_dir)
    write_model(raw.withColumn("usable", qa.usable()), table or job_table(spark, data_dir, "raw_events_validated"), ["usable"])
    return qa.validate_raw_events(raw)


def param_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.param_key_inventory(raw_events(spark, data_dir))


def excluded_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.excluded_event_names(raw_events(spark, data_dir))


def audit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.audit_sessions(flat_events(spark, data_dir))


def store_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.store_duplicate_keys(session_store(spark, data_dir))


def store_vs_export_gaps(
    spark: SparkSession,
    data_dir: str,
    date_from: dt.date = dt.date(2025, 9, 1),
    date_to: dt.date = dt.date(2025, 9, 12),
) -> DataFrame:
    """Stored sessions against sessions rebuilt from the export, over the stored dates."""
    in_range = F.col("date_ist").between(F.lit(date_from), F.lit(date_to))
    stored = session_store(spark, data_dir).where(in_range)
    rebuilt = sessions_frame(spark, data_dir).where(in_range)
    return qa.store_vs_export_gaps(stored, rebuilt)


def tracking_alerts(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2025, 9, 8), end: dt.date = dt.date(2025, 9, 28), factor: float = 2
) -> DataFrame:
    """Days on which a tracked event fell silent or jumped."""
    return qa.tracking_alerts(raw_events(spark, data_dir), start, end, factor)


def restore_session_ids(spark: SparkSession, data_dir: str, timeout_minutes: int = 30, table: str | None = None) -> DataFrame:
    """Store the allow-listed export rows with missing session ids restored, and return one row for each of those.

    The stored rows have the columns of the export, so the models can be built from them.
    """
    table = table or job_table(spark, data_dir, "raw_events_restored")
    write_model(si.restore_session_ids(ev.filter_events(raw_events(spark, data_dir)), timeout_minutes), table)
    restored = spark.read.parquet(table).where("restored_from is not null")
    return restored.select(
        F.col("user_pseudo_id").alias("user_id"),
        F.col("event_name").alias("event"),
        F.col("event_timestamp").alias("event_ts"),
        param_value("event_params", si.KEY, "int_value").alias("ga_session_id"),
        "restored_from",
    )
