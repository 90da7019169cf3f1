"""Carts left without a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions import param_value


def cart_hits(raw: DataFrame) -> DataFrame:
    """What tells an abandoned cart: the cart additions and purchases of known users, a few columns wide."""
    is_add = F.col("event_name") == "add_to_cart"
    return raw.where((is_add | (F.col("event_name") == "purchase")) & F.col("user_pseudo_id").isNotNull()).select(
        "event_name",
        F.col("user_pseudo_id").alias("user_id"),
        param_value("event_params", "ga_session_id", "int_value").alias("ga_session_id"),
        "event_timestamp",
        F.when(is_add, F.col("items.item_id")).alias("item_ids"),
    )


def abandoned_carts(hits: DataFrame, latest: int | None, wait_minutes: int = 60) -> DataFrame:
    """One row per session whose user bought nothing from the last cart addition until the wait was over.

    `latest` is the time of the newest hit of any kind: carts whose wait ends after it are still
    open. Purchases meet carts through slots of time as long as the wait, which then reaches
    into one further slot only. The last purchase of the cart's slot and the first of the next one
    decide, so a user with many carts and purchases never has them paired.
    """
    wait = wait_minutes * 60_000_000
    width = F.lit(wait + 1).cast("long")  # both ends of the wait count
    time = F.col("event_timestamp")
    slot = time - F.pmod(time, width)
    bought = (
        hits.where(F.col("event_name") == "purchase")
        .select("user_id", time, F.explode(F.array(slot, F.try_subtract(slot, width))).alias("slot"))
        .groupBy("user_id", "slot")
        .agg(
            F.max(F.when(time - F.col("slot") < width, time)).alias("last_here"),
            F.min(F.when(time - F.col("slot") >= width, time)).alias("first_after"),
        )
    )
    carts = (
        hits.where((F.col("event_name") == "add_to_cart") & F.col("ga_session_id").isNotNull())
        .select("user_id", "ga_session_id", time, F.explode_outer("item_ids").alias("item_id"))
        .groupBy("user_id", "ga_session_id")
        .agg(F.max(time).alias("cart_ts"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("due_ts", F.try_add("cart_ts", F.lit(wait).cast("long")))
        .where(F.col("due_ts") <= F.lit(latest).cast("long"))
        .withColumn("slot", F.col("cart_ts") - F.pmod("cart_ts", width))
    )
    paid = (F.col("last_here") >= F.col("cart_ts")) | (F.col("first_after") <= F.col("due_ts"))
    return (
        carts.join(bought, ["user_id", "slot"], "left")
        .where(~F.coalesce(paid, F.lit(False)))
        .select("user_id", "ga_session_id", "cart_ts", "due_ts", "item_ids")
    )
