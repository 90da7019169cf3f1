"""Orders: purchase hits grouped into one row per order, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import local_date

ORDER_COLUMNS = (
    "user_id", "transaction_id", "order_ts", "date_ist", "ga_session_id", "session_type",
    "revenue", "revenue_in_usd", "units", "item_ids", "hits",
)


def orders(events: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per order, however often its purchase hit was sent.

    Hits of one user with one transaction id are an order, whatever their times; without an id,
    hits of one user at the same time are. `item_ids` lists the order's distinct products.
    """
    given = F.col("ecommerce.transaction_id")
    hits = events.where(F.col("event") == "purchase").select(
        "user_id",
        "event_ts",
        "ga_session_id",
        F.when(given.rlike(r"\S"), given).alias("transaction_id"),
        "ecommerce",
        F.array_sort(F.array_distinct(F.filter("items.item_id", lambda i: i.isNotNull()))).alias("ids"),
    )
    untold = F.when(F.col("transaction_id").isNull(), F.col("event_ts")).alias("_at")
    grouped = hits.groupBy("user_id", "transaction_id", untold).agg(
        F.min("event_ts").alias("order_ts"),
        F.min("ga_session_id").alias("ga_session_id"),
        F.max("ecommerce.purchase_revenue").alias("revenue"),
        F.max("ecommerce.purchase_revenue_in_usd").alias("revenue_in_usd"),
        F.max("ecommerce.total_item_quantity").alias("units"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("item_ids"),
        F.count(F.lit(1)).alias("hits"),
    )
    return grouped.drop("_at").withColumn("date_ist", local_date("order_ts", cfg.zone))


def with_channel(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders with the channel of the session they were placed in (NULL where it isn't known)."""
    channels = sessions.select("user_id", "ga_session_id", "session_type")
    return orders.join(channels, ["user_id", "ga_session_id"], "left").select(*ORDER_COLUMNS)


def bought_together(orders: DataFrame) -> DataFrame:
    """Pairs of products found in the same order, and how much more often than by chance (`lift`).

    `orders` is read three times and should be stored. Pairs come from each order's own sorted
    list of products, so no join makes them.
    """
    baskets = orders.where(F.size("item_ids") > 0).select("item_ids")
    per_item = baskets.select(F.explode("item_ids").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    firsts = baskets.select("item_ids", F.posexplode("item_ids").alias("at", "item_a"))
    later = F.slice("item_ids", F.col("at") + 2, F.size("item_ids"))
    pairs = firsts.select("item_a", F.explode(later).alias("item_b")).groupBy("item_a", "item_b")
    counts = pairs.agg(F.count(F.lit(1)).alias("orders_both"))
    a = per_item.select(F.col("item").alias("item_a"), F.col("n").alias("orders_a"))
    b = per_item.select(F.col("item").alias("item_b"), F.col("n").alias("orders_b"))
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return counts.join(a, "item_a").join(b, "item_b").select(
        "item_a",
        "item_b",
        "orders_both",
        "orders_a",
        "orders_b",
        (F.col("orders_both") * F.lit(float(baskets.count())) / expected).alias("lift"),
    )
