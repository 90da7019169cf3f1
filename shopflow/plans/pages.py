"""Page and visit jobs over a data folder's export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import local_date
from shopflow.operators import events as ev
from shopflow.operators import merge as mg
from shopflow.operators import pages as pg
from shopflow.plans.common import job_table, raw_events
from shopflow.plans.models import columns_frame
from shopflow.plans.session_index import session_index
from shopflow.sources.stored import read_stored, replace_partitions, version
from shopflow.sources.tables import write_model


def page_events(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The numbered events with the columns that the page models need."""
    return columns_frame(spark, data_dir, pg.EVENT_COLUMNS, cfg)


def build_all_pages(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every event with its clean URL, variant, neighbouring pages and navigation flags."""
    return pg.all_pages(page_events(spark, data_dir, cfg), cfg)


def build_events_mapped(
    spark: SparkSession, data_dir: str, table: str | None = None, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every event tagged with its page visit; stored for the downstream visit tables."""
    table = table or job_table(spark, data_dir, "events_mapped")
    write_model(pg.events_mapped(page_events(spark, data_dir, cfg), cfg), table)
    return spark.read.parquet(table).select(*pg.EVENTS_MAPPED_COLUMNS)


def build_unique_pages(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per page visit."""
    return pg.unique_pages(page_events(spark, data_dir, cfg), cfg)


def refresh_pages_incremental(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2025, 9, 12),
    end: dt.date = dt.date(2025, 9, 14),
    table: str | None = None,
    cfg: ModelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rebuild the visits of all sessions that start on the local dates `start` to `end`, and return them.

    Sessions are taken whole, whatever midnight they cross, and their earlier visits in the stored
    table, which is partitioned by the session's first date, are replaced. Rows are read only from
    `start` to the last day that these sessions reach; session starts come from an index beside the
    table, which takes in what was delivered since the last refresh.
    """
    table = table or job_table(spark, data_dir, "visits")
    key = mg.SESSION_KEY
    chosen = session_index(spark, data_dir, f"{table}/sessions", cfg=cfg).where(F.col("session_date").between(F.lit(start), F.lit(end)))
    until = chosen.agg(F.max(local_date("last_ts", cfg.zone))).first()[0] or end
    rows = ev.filter_events(mg.rows_of_days(raw_events(spark, data_dir), start, until, cfg), cfg)
    events = ev.numbered_events(ev.flatten_events(rows, cfg), pg.EVENT_COLUMNS, cfg)
    visits = pg.unique_pages(events.join(chosen.select(*key), key, "left_semi"), cfg)
    fresh = visits.join(chosen.select(*key, "session_date"), key).select(*visits.columns, "session_date")
    touched = None
    if version(spark, table):
        stored = read_stored(spark, table)
        # Late events can give a session another first date than the one it is stored under.
        moved = stored.join(chosen.select(*key), key, "left_semi").select("session_date")
        inside = F.col("session_date").between(F.lit(start), F.lit(end))
        touched = moved.unionByName(stored.where(inside).select("session_date")).distinct()
        kept = stored.where(~inside).join(touched, "session_date", "left_semi").join(chosen.select(*key), key, "left_anti")
        fresh = fresh.unionByName(kept)
    refreshed = replace_partitions(fresh, table, ["session_date"], touched)
    return refreshed.where(F.col("session_date").between(F.lit(start), F.lit(end))).select(*visits.columns)


def canonicalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.canonicalize_urls(page_events(spark, data_dir))


def strip_url(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_events(spark, data_dir)
    urls = ev.extract_params(raw).select(
        "event_timestamp", "user_pseudo_id", "event_name", "page_location", "page_referrer"
    )
    return pg.strip_urls(urls).select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        "page_location",
        "page_location_clean",
        "page_referrer",
        "page_referrer_clean",
    )


def extract_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    from shopflow.functions import extract_variant as variant

    urls = ev.extract_params(raw_events(spark, data_dir))
    return urls.select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        "page_location",
        variant("page_location").alias("variant_id"),
    )


def split_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.split_page_events(build_all_pages(spark, data_dir))


def number_page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.number_page_visits(page_events(spark, data_dir))


def time_on_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.time_on_page(build_unique_pages(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.page_transitions(build_unique_pages(spark, data_dir))


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.order_timeline(pg.events_mapped(page_events(spark, data_dir)))


def order_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.order_visits(build_unique_pages(spark, data_dir))
