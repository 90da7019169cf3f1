"""User model: first touch, first-visit flag and the acquisition of each user's first session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.schemas import SESSION_COLUMNS

# Start of the export history (2025-09-01 00:00 Asia/Kolkata) in epoch microseconds.
HISTORY_START = 1756665000000000


def user_rollup(events: DataFrame) -> DataFrame:
    """Per user (NULL is one user): distinct sessions, smallest session id, first touch, first visit."""
    return events.groupBy("user_id").agg(
        F.count_distinct("ga_session_id").alias("total_sessions"),
        F.min("ga_session_id").alias("min_session_id"),
        F.min("user_first_touch_timestamp").alias("first_touch_ts"),
        F.max(F.when(F.col("event") == "first_visit", 1).otherwise(0)).cast("long").alias(
            "first_visit_event_flag"
        ),
    )


def _with_first_session(rollup: DataFrame, sessions: DataFrame) -> DataFrame:
    first = sessions.select(
        "user_id",
        F.col("ga_session_id").alias("min_session_id"),
        "traffic_source",
        "traffic_medium",
        "traffic_name",
        "device_category",
        "session_type",
    )
    return rollup.join(first, ["user_id", "min_session_id"])


def attach_first_session(rollup: DataFrame, sessions: DataFrame) -> DataFrame:
    """Users joined to their smallest-id session; users without that session are dropped."""
    return _with_first_session(rollup, sessions).select(
        "user_id",
        "min_session_id",
        "traffic_source",
        "traffic_medium",
        "traffic_name",
        "device_category",
        "session_type",
    )


def users(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """The user model: one row per user whose smallest session is in `sessions`."""
    return _with_first_session(user_rollup(events), sessions).select(
        "first_touch_ts",
        "first_visit_event_flag",
        "user_id",
        F.col("min_session_id").alias("ga_session_id"),
        "traffic_source",
        "traffic_medium",
        "traffic_name",
        "device_category",
    )


def classify_users(rollup: DataFrame, history_start: int = HISTORY_START) -> DataFrame:
    """'returning', 'new', 'new_inferred' or 'unknown' against the start of the history."""
    touch = F.col("first_touch_ts")
    label = (
        F.when(touch < F.lit(history_start), "returning")
        .when(F.col("first_visit_event_flag") == 1, "new")
        .when(touch.isNotNull(), "new_inferred")
        .otherwise("unknown")
    )
    return rollup.where(F.col("user_id").isNotNull()).select(
        "user_id", "first_touch_ts", "first_visit_event_flag", label.alias("user_class")
    )


def new_users(batch: DataFrame, known: DataFrame, sessions: DataFrame, history_start: int) -> DataFrame:
    """Users of a batch of events without a row in `known`, described by their first stored session.

    The first session is the one with the smallest id. Where its key is stored more than once, the
    row that ends last counts. Users without a stored session are left out.
    """
    described = classify_users(user_rollup(batch), history_start).join(known.select("user_id"), "user_id", "left_anti")
    order = F.struct("ga_session_id", (-F.col("session_end_ts")).alias("_end"), *(c for c in SESSION_COLUMNS if c != "ga_session_id"))
    first = sessions.groupBy("user_id").agg(F.min(order).alias("first"))
    return described.join(first, "user_id").select(
        *described.columns,
        *(f"first.{c}" for c in ("ga_session_id", "traffic_source", "traffic_medium", "traffic_name", "device_category")),
    )
