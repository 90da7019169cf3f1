"""Giving events without a usable session id the session they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import param_value
from shopflow.operators import ordered

KEY = "ga_session_id"
# At one moment, events with an id come first, in the order of their ids.
ORDER = ("event_timestamp", "_lacks", "_id")


def _written_id() -> Column:
    """The largest id that was tracked as text instead of as a number."""
    texts = F.transform(F.filter("event_params", lambda p: p["key"] == KEY), lambda p: p["value"]["string_value"])
    return F.array_max(F.transform(texts, lambda t: F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast("long"))))


def restore_session_ids(raw: DataFrame, timeout_minutes: int = 30, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export rows with the session ids that some of them lack, and `restored_from` for those.

    An id comes from the event's own text ('text'), else from the user's latest event with an id up to
    `timeout_minutes` before ('earlier'), else from their next one within that time ('later'), else it stays
    NULL ('none'). Restored ids aren't passed on. The id is added to `event_params`, where models look for it.
    """
    own = param_value("event_params", KEY, "int_value")
    rows = raw.withColumn("_id", own).withColumn("_lacks", own.isNull()).withColumn("_known", F.struct("event_timestamp", "_id")).withColumn("_has", ~F.col("_lacks"))
    sliced = ordered.with_slices(rows, ["user_pseudo_id"], "event_timestamp", cfg.slice_micros)
    near = ordered.drop_slices(ordered.carry_marked(sliced, ORDER, [("_has", "_known", "_before", False), ("_has", "_known", "_after", True)]))
    wait, time, someone = timeout_minutes * 60_000_000, F.col("event_timestamp"), F.col("user_pseudo_id").isNotNull()
    from_ = lambda value, rule: F.struct(value.alias("id"), F.lit(rule).alias("rule"))
    found = (
        F.when(_written_id().isNotNull(), from_(_written_id(), "text"))
        .when(someone & (F.col("_before.event_timestamp") >= time - wait), from_(F.col("_before._id"), "earlier"))
        .when(someone & (F.col("_after.event_timestamp") <= time + wait), from_(F.col("_after._id"), "later"))
        .otherwise(from_(F.lit(None).cast("long"), "none"))
    )
    filled = near.withColumn("_found", F.when(F.col("_lacks"), found))
    slots = F.struct(F.lit(None).cast("string").alias("string_value"), F.col("_found.id").alias("int_value"), *(F.lit(None).cast("double").alias(s) for s in ("float_value", "double_value")))
    added = F.array(F.struct(F.lit(KEY).alias("key"), slots.alias("value")))
    params = F.when(F.col("_found.id").isNotNull(), F.concat(F.coalesce("event_params", F.array().cast(raw.schema["event_params"].dataType)), added)).otherwise(F.col("event_params"))
    return filled.withColumn("event_params", params).select(*raw.columns, F.col("_found.rule").alias("restored_from"))
