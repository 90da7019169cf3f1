"""Which campaigns and traffic sources get the credit for sessions and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, TRAFFIC_SOURCES, ModelConfig
from shopflow.functions import param_number
from shopflow.operators import ordered
from shopflow.operators.events import EVENT_ORDER
from shopflow.operators.sessions import SESSION_KEY

CAMPAIGN = ("ep_source", "ep_medium", "ep_campaign")


def attributed_revenue_by_campaign(sessions: DataFrame, lookback_days: int = 30, slice_micros: int = 3_600_000_000) -> DataFrame:
    """Purchases and their value per campaign, under last-touch and first-touch credit.

    Touches are the user's sessions with a campaign, from `lookback_days` before the purchasing
    session up to it. Each purchasing session stands on its user's timeline twice: after the
    touches at its start, where the nearest touch before it is the last one, and before the
    touches at the start of its look-back, where the nearest one after it is the first.
    """
    window = lookback_days * 86_400_000_000
    start, bought = F.col("session_start_ts"), F.col("session_with_purchase") == 1
    place = lambda when, at, kind: F.when(when, F.struct(at.alias("at"), F.lit(kind).alias("kind")))
    places = F.array(place(bought, start - window, 0), place(F.col("ep_campaign").isNotNull(), start, 1), place(bought, start, 2))
    timeline = sessions.select(
        *SESSION_KEY,
        F.coalesce("purchase_value", F.lit(0.0)).alias("worth"),
        F.struct(start.alias("ts"), *CAMPAIGN).alias("touch"),
        F.inline(F.array_compact(places)),
    ).withColumn("is_touch", F.col("kind") == 1)
    sliced = ordered.with_slices(timeline, ["user_id"], "at", slice_micros)
    carries = [("is_touch", "touch", "before", False), ("is_touch", "touch", "after", True)]
    carried = ordered.drop_slices(ordered.carry_marked(sliced, ["at", "kind", "ga_session_id"], carries))
    near = F.when(F.col("kind") == 2, F.col("before")).otherwise(F.col("after"))
    credited = carried.where(F.col("kind") != 1).withColumn("near", near)
    credit = F.when(F.abs(F.col("near.ts") - F.col("at")) <= window, F.col("near"))
    credited = credited.withColumn("credit", credit).select("kind", "worth", *(F.col(f"credit.{c}").alias(c) for c in CAMPAIGN))
    figures = []
    for name, kind in (("last_touch", 2), ("first_touch", 0)):
        own = F.col("kind") == kind
        figures += [F.count_if(own).alias(f"{name}_purchases"), F.sum(F.when(own, F.col("worth")).otherwise(0.0)).alias(f"{name}_revenue")]
    return credited.groupBy(*CAMPAIGN).agg(*figures)


def traffic_source_comparison(events: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions, purchases and revenue by source under each traffic source that the export carries.

    A session's source is that of its first event. Where several events tie for the first, the
    largest (source, medium, campaign) counts, so the figures don't depend on row order.
    """
    fields = ("source", "medium", "campaign")
    bought = F.col("event") == "purchase"
    value = param_number("event_params", "value", cfg.session_value_slots)
    models = [F.struct(*(F.col(p).alias(f) for f, p in zip(fields, paths, strict=True))).alias(m) for m, paths in TRAFFIC_SOURCES.items()]
    rows = events.where(F.col("user_id").isNotNull() & F.col("ga_session_id").isNotNull()).select(
        *SESSION_KEY, *EVENT_ORDER, *models, bought.alias("bought"), F.when(bought, value).alias("value")
    )
    totals = [F.max("bought").alias("bought"), F.max("value").alias("value")]
    tied = rows.groupBy(*SESSION_KEY, *EVENT_ORDER).agg(*(F.max(m).alias(m) for m in TRAFFIC_SOURCES), *totals)
    first = tied.groupBy(*SESSION_KEY).agg(F.min_by(F.struct(*TRAFFIC_SOURCES), F.struct(*EVENT_ORDER)).alias("first"), *totals)
    named = F.array(*(F.struct(F.lit(m).alias("source_model"), *(F.col(f"first.{m}.{f}").alias(f) for f in fields)) for m in TRAFFIC_SOURCES))
    return first.select("bought", "value", F.inline(named)).groupBy("source_model", *fields).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("bought").alias("purchasing_sessions"),
        F.sum(F.coalesce("value", F.lit(0.0))).alias("revenue"),
    )
