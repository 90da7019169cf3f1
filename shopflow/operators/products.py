"""Products: what events say of each item, as one row per item id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATEST = ("item_name", "item_brand", "item_category", "price")
PRODUCT_COLUMNS = ("item_id", *LATEST, "item_variants", "ecomm_prodids", "prices", "first_seen_ts", "last_seen_ts")


def _distinct(column: str) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)


def products(events: DataFrame) -> DataFrame:
    """One row per item id in the events' items lists, with its latest details and its price history.

    Name, brand, category and price are each the latest one given, the largest on ties. An advertising id
    belongs to an item when it was sent with that item alone. Events are first combined per item and price, so
    that an item in a large share of all events is spread over as many tasks as it has prices, and each
    task gets partial results only.
    """
    lines = events.select(
        "event_ts",
        F.when(F.size("items") == 1, F.col("ecomm_prodid")).alias("prodid"),
        F.explode("items").alias("item"),
    ).select("event_ts", "prodid", "item.item_id", "item.item_variant", *(f"item.{c}" for c in LATEST))
    given = [F.max(F.when(F.col(c).isNotNull(), F.struct("event_ts", c))).alias(f"_{c}") for c in LATEST]
    by_price = lines.where(F.col("item_id").isNotNull()).groupBy("item_id", "price").agg(
        *given,
        F.collect_set("item_variant").alias("item_variants"),
        F.collect_set("prodid").alias("ecomm_prodids"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    span = F.when(F.col("price").isNotNull(), F.struct("first_ts", "price", "last_ts"))
    per_item = by_price.groupBy("item_id").agg(
        *(F.max(f"_{c}")[c].alias(c) for c in LATEST),
        _distinct("item_variants"),
        _distinct("ecomm_prodids"),
        F.array_sort(F.collect_list(span)).alias("spans"),
        F.min("first_ts").alias("first_seen_ts"),
        F.max("last_ts").alias("last_seen_ts"),
    )
    prices = F.transform("spans", lambda s: F.struct(s["price"].alias("price"), s["first_ts"].alias("first_ts"), s["last_ts"].alias("last_ts")))
    return per_item.withColumn("prices", prices).select(*PRODUCT_COLUMNS)
