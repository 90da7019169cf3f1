"""Order and product jobs over a data folder's export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.operators import orders as od
from shopflow.operators import products as pd
from shopflow.plans.common import job_table, reuse
from shopflow.plans.models import flat_events, unnumbered_sessions
from shopflow.sources.stored import replace_partitions
from shopflow.sources.tables import write_model


def build_orders(spark: SparkSession, data_dir: str, table: str | None = None, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build one row per order with its session, channel, revenue and products, stored by local date."""
    table = table or job_table(spark, data_dir, "orders")
    orders = od.orders(flat_events(spark, data_dir, cfg), cfg)
    write_model(od.with_channel(orders, unnumbered_sessions(spark, data_dir, cfg)), table, ["date_ist"])
    return spark.read.parquet(table).withColumn("date_ist", F.col("date_ist").cast("date")).select(*od.ORDER_COLUMNS)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, with how much more often than by chance."""
    return od.bought_together(reuse(spark, od.orders(flat_events(spark, data_dir)).select("item_ids"), "baskets"))


def build_products(spark: SparkSession, data_dir: str, table: str | None = None, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build one row per product with its current details and price history, and replace the stored products."""
    table = table or job_table(spark, data_dir, "products")
    return replace_partitions(pd.products(flat_events(spark, data_dir, cfg)), table)
