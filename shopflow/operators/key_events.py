"""Key events of sessions: which events a session had, and the largest value sent with each.

The daily summary holds every allow-listed event name, so any of them can be chosen as a key event
later without reading the export again. Its rows are sets and maxima: days can be summarised in parts,
merged in any order and more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import local_date
from shopflow.functions.params import param_number
from shopflow.operators import events as ev
from shopflow.operators.merge import SESSION_KEY

DAY_KEY = [*SESSION_KEY, "date_ist", "event"]


def merged_days(days: DataFrame) -> DataFrame:
    """One row per session, day and event name, with the largest value."""
    return days.groupBy(*DAY_KEY).agg(F.max("value").alias("value"))


def session_days(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The daily summary of export rows: user_id, ga_session_id, date_ist, event and its largest value.

    Hits without a user or session id belong to no session and are left out.
    """
    hits = ev.filter_events(raw, cfg).select(
        F.col("user_pseudo_id").alias("user_id"),
        ev.param_columns(cfg)["ga_session_id"].alias("ga_session_id"),
        local_date("event_timestamp", cfg.zone).alias("date_ist"),
        F.col("event_name").alias("event"),
        param_number(F.col("event_params"), "value", cfg.session_value_slots).alias("value"),
    )
    return merged_days(hits.dropna(subset=SESSION_KEY))


def key_event_columns(names: Sequence[str]) -> list[str]:
    return [column for name in names for column in (f"session_with_{name}", f"{name}_value")]


def with_key_events(sessions: DataFrame, days: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sessions with a flag and the largest value for each of the events `names`.

    Repeated sessions stay. A session that the summary doesn't know has NULL flags, since nothing can
    be said of it.
    """
    known = []
    for name in names:
        is_event = F.col("event") == F.lit(name)
        known.append(F.max(F.when(is_event, 1).otherwise(0)).cast("long").alias(f"session_with_{name}"))
        known.append(F.max(F.when(is_event, F.col("value"))).alias(f"{name}_value"))
    return sessions.join(days.groupBy(*SESSION_KEY).agg(*known), SESSION_KEY, "left").select(*sessions.columns, *key_event_columns(names))
