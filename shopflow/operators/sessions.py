"""Session model: one row per (user_id, ga_session_id) with attribution, funnel and duration.

The session's first event (earliest by time, then event number) supplies attribution and
context; the funnel flags, step values and end time aggregate over all its events. All of
it is one `groupBy` on the session key, so Spark combines rows map-side before the shuffle
and a very busy session never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import classify_channel, local_date
from shopflow.operators.events import pivot_event_details
from shopflow.schemas import SESSION_COLUMNS

SESSION_KEY = ("user_id", "ga_session_id")
FIRST_EVENT_ORDER = ("event_ts", "event_counter")

_ENTRY_FIELDS = (
    "event",
    "event_counter",
    "event_ts",
    "landing_page",
    "device_category",
    "device_web_info_browser",
    "geo_country",
    "geo_city",
    "geo_region",
    "traffic_source",
    "traffic_medium",
    "traffic_name",
    "ep_source",
    "ep_medium",
    "ep_campaign",
    "ep_campaign_id",
)


def _keyed(details: DataFrame) -> DataFrame:
    return details.where(F.col("user_id").isNotNull() & F.col("ga_session_id").isNotNull())


def _first_event() -> F.Column:
    return F.min_by(F.struct(*_ENTRY_FIELDS), F.struct(*FIRST_EVENT_ORDER)).alias("first")


def _funnel_aggregates(cfg: ModelConfig) -> list[F.Column]:
    cols = [F.max("event_ts").alias("session_max_ts")]
    for flag, value, step in cfg.funnel:
        is_step = F.col("event") == F.lit(step)
        cols.append(F.max(F.when(is_step, 1).otherwise(0)).cast("long").alias(flag))
        if value:
            cols.append(F.max(F.when(is_step, F.col("value"))).alias(value))
    return cols


def first_event_per_session(details: DataFrame) -> DataFrame:
    """Each session's earliest event (by time, then event number) and its time as the start."""
    return (
        _keyed(details)
        .groupBy(*SESSION_KEY)
        .agg(_first_event())
        .select(
            *SESSION_KEY,
            "first.event",
            "first.event_counter",
            "first.landing_page",
            "first.ep_source",
            "first.ep_medium",
            F.col("first.event_ts").alias("session_start_ts"),
        )
    )


def _funnel_columns(cfg: ModelConfig) -> list[str]:
    return [column for flag, value, _ in cfg.funnel for column in (flag, value) if column]


def session_columns(cfg: ModelConfig = DEFAULT_CONFIG) -> list[str]:
    """The session model's columns: the funnel steps of `cfg` stand between end and duration."""
    upto_end = SESSION_COLUMNS[: SESSION_COLUMNS.index("session_end_ts") + 1]
    return [*upto_end, *_funnel_columns(cfg), "session_duration_micros"]


# Column order of the default steps in the funnel report; other steps follow.
FUNNEL_ORDER = (
    "session_with_item_view",
    "session_with_adds_to_cart",
    "session_with_checkouts",
    "session_with_purchase",
    "add_to_cart_value",
    "checkout_value",
    "purchase_value",
)


def session_funnel(details: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per session: last event time, funnel-step flags and the largest value at each step."""
    agg = _keyed(details).groupBy(*SESSION_KEY).agg(*_funnel_aggregates(cfg))
    steps = _funnel_columns(cfg)
    ordered = [c for c in FUNNEL_ORDER if c in steps] + [c for c in steps if c not in FUNNEL_ORDER]
    return agg.select(*SESSION_KEY, "session_max_ts", *ordered)


def sessions_from_details(details: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Session rows from per-event details (the output of `pivot_event_details`)."""
    agg = _keyed(details).groupBy(*SESSION_KEY).agg(_first_event(), *_funnel_aggregates(cfg))
    return _described(agg, F.col("first.event_ts"), cfg, F.col("first.event_counter").alias("event_counter"))


def sessions_from_entries(entries: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Session rows without `event_counter`, from the output of `entry_details`.

    Each task combines its sessions' events before anything is shuffled. The start is an aggregate of its
    own, so that jobs that take only times and funnel steps carry no details along.
    """
    start = F.when(~F.bool_or(F.col("event_ts").isNull()), F.min("event_ts")).alias("start")
    agg = _keyed(entries).groupBy(*SESSION_KEY).agg(F.min("entry").alias("first"), start, *_funnel_aggregates(cfg))
    return _described(agg, F.col("start"), cfg)


def _described(agg: DataFrame, start: F.Column, cfg: ModelConfig, *numbers: F.Column) -> DataFrame:
    """The session model's columns from each session's `first` event and aggregates."""
    return agg.select(
        *SESSION_KEY,
        *numbers,
        F.col("first.event").alias("event"),
        classify_channel("first.ep_source", "first.ep_medium", cfg).alias("session_type"),
        F.col("first.landing_page").alias("landing_page"),
        start.alias("session_start_ts"),
        local_date(start, cfg.zone).alias("date_ist"),
        F.col("first.device_category").alias("device_category"),
        F.col("first.device_web_info_browser").alias("device_web_info_browser"),
        F.col("first.geo_country").alias("country"),
        F.col("first.geo_city").alias("city"),
        F.col("first.geo_region").alias("region"),
        F.col("first.traffic_source").alias("traffic_source"),
        F.col("first.traffic_medium").alias("traffic_medium"),
        F.col("first.traffic_name").alias("traffic_name"),
        F.col("first.ep_source").alias("ep_source"),
        F.col("first.ep_medium").alias("ep_medium"),
        F.col("first.ep_campaign").alias("ep_campaign"),
        F.col("first.ep_campaign_id").alias("ep_campaign_id"),
        F.col("session_max_ts").alias("session_end_ts"),
        *_funnel_columns(cfg),
        (F.col("session_max_ts") - start).alias("session_duration_micros"),
    )


def sessions(events: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The session model over event-model rows: one row per session key, with `session_columns`."""
    return sessions_from_details(pivot_event_details(events, cfg), cfg)
