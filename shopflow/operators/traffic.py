"""Automated visitors: crawlers, monitors and scripts that load the shop's pages as browsers do."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import local_date


@dataclass(frozen=True)
class TrafficRules:
    """What no person does. A visitor who meets one rule once counts as automated for good."""

    # Pages opened within one slot of time: by default one every 15 seconds for five minutes.
    slot_minutes: int = 5
    pages_per_slot: int = 20
    # Different hours with events within one local day.
    hours_per_day: int = 20
    # Names that crawlers give as their browser, lower-cased.
    browser_pattern: str = r"bot\b|crawl|spider|headless|phantom|lighthouse"


def automated_visitors(events: DataFrame, rules: TrafficRules = TrafficRules(), cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """user_id, reasons, events, first_ts and last_ts of each automated visitor.

    Events are counted by visitor and slot of time first, so a crawler with a large share of all events is spread
    over many tasks. Hits that were delivered twice count once, as people's would otherwise look too fast.
    Events without a user id belong to no visitor.
    """
    slot = F.floor(F.col("event_ts") / F.lit(rules.slot_minutes * 60_000_000))
    browser = F.lower(F.coalesce("device.web_info.browser", "device.browser", F.lit("")))
    opened = F.when(F.col("event") == "page_view", F.struct("event_ts", "page_location"))
    slots = events.where(F.col("user_id").isNotNull()).groupBy("user_id", slot.alias("slot")).agg(
        F.count_distinct(opened).alias("pages"),
        F.count("*").alias("events"),
        F.max(browser.rlike(rules.browser_pattern)).alias("named"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    # A slot counts for the hour it begins in.
    hour = F.floor(F.col("slot") * rules.slot_minutes / 60)
    days = slots.groupBy("user_id", local_date("first_ts", cfg.zone).alias("day")).agg(
        F.count_distinct(hour).alias("hours"),
        F.max("pages").alias("pages"),
        F.sum("events").alias("events"),
        F.max("named").alias("named"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    told = {
        "fast": F.max("pages") >= rules.pages_per_slot,
        "restless": F.max("hours") >= rules.hours_per_day,
        "named": F.max("named"),
    }
    visitors = days.groupBy("user_id").agg(
        F.array_compact(F.array(*(F.when(met, F.lit(reason)) for reason, met in told.items()))).alias("reasons"),
        F.sum("events").alias("events"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return visitors.where(F.size("reasons") > 0)


def people_only(rows: DataFrame, automated: DataFrame) -> DataFrame:
    """Rows of any model with a `user_id`, without those of automated visitors."""
    return rows.join(automated.select("user_id"), "user_id", "left_anti").select(*rows.columns)
