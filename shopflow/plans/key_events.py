"""Stored sessions with freely chosen key events, past sessions included."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.operators import key_events as ke
from shopflow.operators.merge import SESSION_KEY
from shopflow.plans.common import job_table, raw_events, reuse
from shopflow.plans.incremental import AS_OF, upsert_sessions_store
from shopflow.sources.stored import changed_since, covers, read_stored, replace_partitions, version

KEY_EVENTS = ("view_cart", "add_payment_info")


def _date(partition: str) -> dt.date | None:
    return None if partition.startswith("__HIVE") else dt.date.fromisoformat(partition)


def _on(dates: set[dt.date | None]) -> F.Column:
    chosen = F.col("date_ist").isin([d for d in dates if d])
    return chosen | F.col("date_ist").isNull() if None in dates else chosen


def update_session_days(spark: SparkSession, data_dir: str, table: str, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the daily summary of sessions up to date with the export and return it.

    Only shards that are new or have grown since the last call are read, but for their dates, and only the
    days they have hits of are written. If a shard has lost rows, the summary is made anew.
    """
    raw = raw_events(spark, data_dir)
    # One number per daily shard.
    rows = {str(r.event_date): r["count"] for r in raw.groupBy("event_date").count().collect()}
    state = covers(spark, table)
    seen = state.get("shards", {}) if state.get("config") == repr(cfg) else {}
    built_from = {"shards": rows, "config": repr(cfg)}
    if not seen or any(rows.get(shard, 0) < n for shard, n in seen.items()):
        return replace_partitions(ke.session_days(raw, cfg), table, ["date_ist"], built_from=built_from, whole=True)
    grown = [shard for shard, n in rows.items() if n > seen.get(shard, 0)]
    if not grown:
        return read_stored(spark, table)
    fresh = reuse(spark, ke.session_days(raw.where(F.col("event_date").isin(grown)), cfg), "session-days")
    days = {r[0] for r in fresh.select("date_ist").distinct().collect()}
    stored = read_stored(spark, table).where(_on(days))
    return replace_partitions(ke.merged_days(stored.unionByName(fresh)), table, ["date_ist"], built_from=built_from)


def _outdated(spark: SparkSession, sessions: str, summary: str, seen: dict, as_of: dt.date) -> set[dt.date | None]:
    """Dates of stored sessions that changed themselves, or whose sessions had events on days new to the table."""
    dates = {_date(p) for p in changed_since(spark, sessions, seen["sessions"])}
    days = {_date(p) for p in changed_since(spark, summary, seen["summary"])}
    before = dt.date.fromisoformat(seen["as_of"])
    recent = _on(days) | (F.col("date_ist") >= F.lit(before))
    touched = read_stored(spark, summary).where(recent & (F.col("date_ist") < F.lit(as_of))).select(*SESSION_KEY).distinct()
    found = read_stored(spark, sessions).join(touched, SESSION_KEY, "left_semi").select("date_ist").distinct()
    return dates | {r[0] for r in found.collect()}


def add_session_key_events(
    spark: SparkSession,
    data_dir: str,
    as_of=AS_OF,
    key_events: Sequence[str] = KEY_EVENTS,
    table: str | None = None,
    store_path: str | None = None,
    cfg: ModelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add a flag and a value per key event to the stored sessions as of a date, and store the result.

    The sessions are brought up to `as_of` by the incremental merge first. The new columns look at all
    events before that date, whichever run delivered them, so a session that a batch boundary cuts keeps
    the events of both halves, and sessions stored long ago get the columns too. A later run writes only the
    dates whose sessions changed; other key events or an earlier date write the whole table anew.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    if unknown := set(key_events) - set(cfg.events):
        raise ValueError(f"not among the modelled events: {sorted(unknown)}")
    table = table or job_table(spark, data_dir, "sessions_with_key_events")
    store_path = store_path or job_table(spark, data_dir, "session_store")
    sessions = upsert_sessions_store(spark, data_dir, as_of, store_path, cfg=cfg)
    summary = f"{table}-days"
    days = update_session_days(spark, data_dir, summary, cfg).where(F.col("date_ist") < F.lit(as_of))
    seen = covers(spark, table)
    now = {"sessions": version(spark, store_path), "summary": version(spark, summary), "as_of": as_of.isoformat(), "key_events": list(key_events), "config": repr(cfg)}
    if seen == now:
        return read_stored(spark, table)
    same = all(seen.get(k) == now[k] for k in ("key_events", "config")) and seen["as_of"] <= now["as_of"]
    if not same:
        return replace_partitions(ke.with_key_events(sessions, days, key_events), table, ["date_ist"], built_from=now, whole=True)
    dates = _outdated(spark, store_path, summary, seen, as_of)
    touched = spark.createDataFrame([(d,) for d in dates], "date_ist date")
    return replace_partitions(ke.with_key_events(sessions.where(_on(dates)), days, key_events), table, ["date_ist"], touched, now)
