"""List abandoned carts while intraday deliveries stream in, for reminders on the same day.

Each micro-batch stores its cart additions and purchases, a small share of the hits, and the time
of its newest hit. The list is then made anew from all of them, so a late purchase withdraws a
cart and a late addition corrects it, whatever the order of deliveries. Repeated deliveries
change nothing, as the list depends on the first, last and distinct values only.

Batches are stored in groups. What earlier groups hold is packed into one table, so that the number of
files that a list is made from doesn't grow with the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.carts import abandoned_carts, cart_hits
from shopflow.plans.common import job_table
from shopflow.schemas import INTRADAY_LINE
from shopflow.sources.intraday import parse_lines
from shopflow.sources.stored import covers, read_stored, replace_partitions
from shopflow.sources.tables import add_version, exists, remove_own_folder, table_path
from shopflow.streaming.common import BATCH, file_stream, run_available_now, write_batch

HIT = "event_name string, user_id string, ga_session_id bigint, event_timestamp bigint, item_ids array<string>"
# Batches per group.
GROUP = 32


def store_hits(lines: DataFrame, batch_id: int, root: str) -> None:
    """Store one micro-batch's cart additions and purchases, and its newest hit's time in a row without an event."""
    spark = lines.sparkSession
    # A delivered file can be a single split, and parsing is most of the work.
    spread = lines.repartition(spark.sparkContext.defaultParallelism)
    valid = parse_lines(spread).where(F.col("reason").isNull())
    valid = valid.select("event_name", "user_pseudo_id", "event_params", "event_timestamp", "items").persist()
    try:
        newest = valid.agg(F.max("event_timestamp").alias("event_timestamp"))
        hits = cart_hits(valid).coalesce(1).unionByName(newest, allowMissingColumns=True)
        write_batch(hits, f"{root}/hits/{batch_id // GROUP}", batch_id)
    finally:
        valid.unpersist()


def stored_hits(spark: SparkSession, root: str) -> DataFrame:
    """What all batches so far have stored: the packed groups and the one that is being filled."""
    groups = covers(spark, f"{root}/packed").get("groups", 0)
    found = [read_stored(spark, f"{root}/packed")] if groups else []
    if exists(spark, f"{root}/hits/{groups}"):
        found.append(spark.read.schema(HIT).parquet(f"{root}/hits/{groups}").drop(BATCH))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], HIT)


def pack_hits(spark: SparkSession, batch_id: int, root: str) -> None:
    """Before the first batch of a group, pack those before it."""
    groups = batch_id // GROUP
    if covers(spark, f"{root}/packed").get("groups", 0) < groups:
        replace_partitions(stored_hits(spark, root).hint("rebalance"), f"{root}/packed", built_from={"groups": groups})


def current_carts(spark: SparkSession, root: str, wait_minutes: int = 60) -> DataFrame:
    """The carts abandoned by what was delivered so far."""
    hits = stored_hits(spark, root)
    return abandoned_carts(hits, hits.agg(F.max("event_timestamp")).first()[0], wait_minutes)


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, wait_minutes: int = 60, root: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """Stream the folder's intraday deliveries and return the carts abandoned by their end.

    After each micro-batch the current list is the newest version of the table `carts` under
    `root` (see `newest_version`). Of the lists that one run makes, the last two are kept.
    """
    root = root or job_table(spark, data_dir, "abandoned_carts")
    made: list[str] = []

    def handle(lines: DataFrame, batch_id: int) -> None:
        pack_hits(spark, batch_id, root)
        store_hits(lines, batch_id, root)
        made.append(add_version(current_carts(spark, root, wait_minutes), f"{root}/carts"))
        if len(made) > 2:
            remove_own_folder(spark, made.pop(0))

    stream = file_stream(spark, table_path(data_dir, "intraday_lines"), INTRADAY_LINE, files_per_batch)
    run_available_now(stream, handle, f"{root}/hits_checkpoint")
    return current_carts(spark, root, wait_minutes)
