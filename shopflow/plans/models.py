"""Model jobs: events, pages, visits, sessions and users over a data folder's export.

The events and sessions models are stored with the version of the export and the configuration they
were built from. Jobs that need them read the stored table while it is current, and build the model otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.operators import events as ev
from shopflow.operators import sessions as ss
from shopflow.plans.common import job_table, raw_events
from shopflow.schemas import EVENTS_ALL_COLUMNS
from shopflow.sources.export import read_event_shards
from shopflow.sources.stored import covers, input_version, read_stored, replace_partitions
from shopflow.sources.tables import table_path


def _built_from(spark: SparkSession, data_dir: str, cfg: ModelConfig) -> dict:
    return {"export": input_version(spark, table_path(data_dir, "raw_events")), "config": repr(cfg)}


def _current(spark: SparkSession, data_dir: str, name: str, cfg: ModelConfig) -> DataFrame | None:
    """The stored model, if it was built from the export as it is now."""
    table = job_table(spark, data_dir, name)
    return read_stored(spark, table) if covers(spark, table) == _built_from(spark, data_dir, cfg) else None


def events_frame(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The event model over the whole export: as stored while that is current, else built anew."""
    stored = _current(spark, data_dir, "events_all", cfg)
    return ev.events_all(raw_events(spark, data_dir), cfg) if stored is None else stored


def columns_frame(spark: SparkSession, data_dir: str, columns: Sequence[str], cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Some columns of the event model, next to `event_counter`: built anew, only these are shuffled."""
    stored = _current(spark, data_dir, "events_all", cfg)
    if stored is not None:
        return stored.select(*columns, "event_counter")
    return ev.numbered_events(flat_events(spark, data_dir, cfg), columns, cfg)


def details_frame(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per-event details of the whole export, from the stored events while those are current."""
    stored = _current(spark, data_dir, "events_all", cfg)
    return ev.event_details(raw_events(spark, data_dir), cfg) if stored is None else ev.pivot_event_details(stored, cfg)


def flat_events(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The event model without event numbers: no shuffle, for jobs that don't need the order."""
    return ev.flatten_events(ev.filter_events(raw_events(spark, data_dir), cfg), cfg)


def sessions_frame(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The session model over the whole export: as stored while that is current, else built anew."""
    stored = _current(spark, data_dir, "sessions", cfg)
    return ss.sessions_from_details(details_frame(spark, data_dir, cfg), cfg) if stored is None else stored


def unnumbered_sessions(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The session model without `event_counter`, for jobs that don't need it: built anew, no event is numbered."""
    stored = _current(spark, data_dir, "sessions", cfg)
    return ss.sessions_from_entries(ev.entry_details(raw_events(spark, data_dir), cfg), cfg) if stored is None else stored.drop("event_counter")


def build_events_all(
    spark: SparkSession, data_dir: str, table: str | None = None, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the event model from the whole export and store it partitioned by local date.

    A rerun replaces the whole table instead of appending to it.
    """
    table = table or job_table(spark, data_dir, "events_all")
    events = ev.events_all(raw_events(spark, data_dir), cfg)
    return replace_partitions(events, table, ["date_ist"], built_from=_built_from(spark, data_dir, cfg), whole=True).select(*EVENTS_ALL_COLUMNS)


def backfill_events_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "20250905",
    end: str = "20250907",
    table: str | None = None,
    cfg: ModelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Rebuild stored events from the export shards `start`..`end` (YYYYMMDD) alone.

    Only the shards in range are read, events are numbered within those rows, and only the
    local dates they produce are replaced in the stored table. Returns the rebuilt rows.
    """
    table = table or job_table(spark, data_dir, "events_backfill")
    rebuilt = ev.events_all(read_event_shards(spark, table_path(data_dir, "raw_events"), start, end), cfg)
    stored = replace_partitions(rebuilt, table, ["date_ist"], built_from={"shards": f"{start}-{end}"})
    # The produced dates lie within a few days of the shard range; the list is tiny.
    dates = [r[0] for r in rebuilt.select("date_ist").distinct().collect()]
    return stored.select(*EVENTS_ALL_COLUMNS).where(F.col("date_ist").isin(dates))


def build_sessions(
    spark: SparkSession, data_dir: str, table: str | None = None, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the session model from the whole export and store it partitioned by local date.

    A configuration with other funnel steps needs a table of its own.
    """
    table = table or job_table(spark, data_dir, "sessions")
    sessions = ss.sessions_from_details(details_frame(spark, data_dir, cfg), cfg)
    return replace_partitions(sessions, table, ["date_ist"], built_from=_built_from(spark, data_dir, cfg), whole=True).select(*ss.session_columns(cfg))


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.filter_events(raw_events(spark, data_dir))


def extract_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.extract_params(raw_events(spark, data_dir))


def extract_numeric_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.extract_numeric_params(raw_events(spark, data_dir))


def event_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_local_date(raw_events(spark, data_dir))


def classify_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classify_pages(raw_events(spark, data_dir))


def classify_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel label of every campaign (source, medium) pair seen in the export, with row counts."""
    return ev.channel_pairs(raw_events(spark, data_dir))


def flag_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flag_referrers(raw_events(spark, data_dir))


def number_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.number_events(raw_events(spark, data_dir))


def unnest_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.unnest_params(raw_events(spark, data_dir))


def flatten_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.flatten_context(raw_events(spark, data_dir))


def pivot_event_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return details_frame(spark, data_dir)


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.explode_items(flat_events(spark, data_dir))


def first_event_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.first_event_per_session(pivot_event_details(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.session_funnel(pivot_event_details(spark, data_dir))


def raw_with_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the daily export plus the intraday deliveries, each payload counted once.

    Intraday lines are parsed with the export schema, invalid lines are skipped and
    re-deliveries collapse to their first delivery, so both sources can feed one event model.
    """
    from shopflow.plans.common import intraday_lines
    from shopflow.schemas import RAW_COLUMNS
    from shopflow.sources.intraday import first_deliveries, parse_lines

    parsed = parse_lines(intraday_lines(spark, data_dir))
    intraday = first_deliveries(parsed.where(F.col("reason").isNull())).select(*RAW_COLUMNS)
    return raw_events(spark, data_dir).select(*RAW_COLUMNS).unionByName(intraday)


def events_with_intraday(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The event model over the daily export plus the intraday deliveries."""
    return ev.events_all(raw_with_intraday(spark, data_dir), cfg)


def sessions_with_intraday(spark: SparkSession, data_dir: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions over the daily export plus the intraday deliveries."""
    return ss.sessions_from_details(ev.event_details(raw_with_intraday(spark, data_dir), cfg), cfg)
