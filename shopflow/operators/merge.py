"""Incremental session refresh: reconcile freshly built sessions with stored ones.

Sessions that cross the batch boundary exist twice: a stored half from the earlier run and
a fresh half from the new batch. The refresh emits a *delta*: fresh sessions the look-back
has never seen, plus one stitched row per fresh/stored pair. `upsert` then applies the
delta to the stored table by key, so reruns never add repeated rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.schemas import (
    SESSION_COLUMNS,
    SESSION_ENTRY_COLUMNS,
    SESSION_FLAG_COLUMNS,
    SESSION_VALUE_COLUMNS,
)

SESSION_KEY = ["user_id", "ga_session_id"]
# Columns a stitched session keeps from the stored half in the default policy.
STORED_WINS = ("session_start_ts", "date_ist", *SESSION_FLAG_COLUMNS, *SESSION_VALUE_COLUMNS)


def lookback_range(as_of: dt.date, cfg: ModelConfig = DEFAULT_CONFIG) -> tuple[dt.date, dt.date]:
    far, near = cfg.lookback_days
    return as_of - dt.timedelta(days=far), as_of - dt.timedelta(days=near)


def recent_range(as_of: dt.date, cfg: ModelConfig = DEFAULT_CONFIG) -> tuple[dt.date, dt.date]:
    return as_of - dt.timedelta(days=cfg.recent_days), as_of - dt.timedelta(days=1)


def lookback_sessions(store: DataFrame, as_of: dt.date, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored sessions dated as_of-4 .. as_of-3: the halves that fresh sessions may continue."""
    lo, hi = lookback_range(as_of, cfg)
    return store.where(F.col("date_ist").between(F.lit(lo), F.lit(hi)))


def recent_events(events: DataFrame, as_of: dt.date, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Event-model rows of the local days as_of-3 .. as_of-1, chosen by hit date."""
    lo, hi = recent_range(as_of, cfg)
    return events.where(F.col("date_ist").between(F.lit(lo), F.lit(hi)))


def day_start(day: dt.date, cfg: ModelConfig = DEFAULT_CONFIG) -> int:
    """Local midnight at the start of `day`, in epoch microseconds."""
    return int(dt.datetime.combine(day, dt.time(), ZoneInfo(cfg.zone)).timestamp()) * 1_000_000


def rows_of_days(raw: DataFrame, first: dt.date, last: dt.date, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export rows hit on the local days `first` .. `last`, by a time range that reaches the scan.

    Event numbers restart each local day, so a model over whole days equals the same days of a
    model over everything.
    """
    begin, end = day_start(first, cfg), day_start(last + dt.timedelta(days=1), cfg)
    return raw.where((F.col("event_timestamp") >= begin) & (F.col("event_timestamp") < end))


def rows_of_dates(raw: DataFrame, days: Sequence[dt.date | None], cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export rows hit on any of the given local days (None: without a time), by time ranges that reach the scan."""
    time, chosen = F.col("event_timestamp"), F.lit(False)
    runs: list[list[dt.date]] = []
    for day in sorted({d for d in days if d}):
        if runs and day - runs[-1][-1] == dt.timedelta(days=1):
            runs[-1].append(day)
        else:
            runs.append([day])
    for run in runs:
        chosen |= (time >= day_start(run[0], cfg)) & (time < day_start(run[-1] + dt.timedelta(days=1), cfg))
    return raw.where(chosen | time.isNull() if None in days else chosen)


def unseen_sessions(fresh: DataFrame, lookback: DataFrame) -> DataFrame:
    """Fresh sessions with no look-back row of the same key."""
    return fresh.join(lookback.select(*SESSION_KEY), SESSION_KEY, "left_anti")


def _pairs(fresh: DataFrame, lookback: DataFrame) -> DataFrame:
    f = fresh.select(*[F.col(c).alias(f"f_{c}") for c in SESSION_COLUMNS])
    s = lookback.select(*[F.col(c).alias(f"s_{c}") for c in SESSION_COLUMNS])
    return f.join(
        s,
        (F.col("f_user_id") == F.col("s_user_id"))
        & (F.col("f_ga_session_id") == F.col("s_ga_session_id")),
    )


def stitch_sessions(fresh: DataFrame, lookback: DataFrame) -> DataFrame:
    """One row per fresh/stored pair: the stored start, date, flags and values win.

    Duration runs from the stored start to the fresh end. A step seen only in the fresh
    half is lost, as the stored row is assumed complete.
    """
    cols = []
    for c in SESSION_COLUMNS:
        if c == "session_duration_micros":
            cols.append((F.col("f_session_end_ts") - F.col("s_session_start_ts")).alias(c))
        elif c in STORED_WINS:
            cols.append(F.col(f"s_{c}").alias(c))
        else:
            cols.append(F.col(f"f_{c}").alias(c))
    return _pairs(fresh, lookback).select(*cols)


def stitch_sessions_combine(fresh: DataFrame, lookback: DataFrame) -> DataFrame:
    """One row per fresh/stored pair keeping both halves' progress.

    Attribution comes from the half that started first (the stored half on ties); end,
    funnel flags and values are the greater of the two halves.
    """
    stored_first = F.col("s_session_start_ts") <= F.col("f_session_start_ts")
    cols = []
    for c in SESSION_COLUMNS:
        if c in SESSION_KEY:
            cols.append(F.col(f"f_{c}").alias(c))
        elif c in SESSION_ENTRY_COLUMNS:
            cols.append(F.when(stored_first, F.col(f"s_{c}")).otherwise(F.col(f"f_{c}")).alias(c))
        elif c == "session_duration_micros":
            continue
        else:
            cols.append(F.greatest(F.col(f"s_{c}"), F.col(f"f_{c}")).alias(c))
    merged = _pairs(fresh, lookback).select(*cols)
    return merged.withColumn(
        "session_duration_micros", F.col("session_end_ts") - F.col("session_start_ts")
    ).select(*SESSION_COLUMNS)


def merge_sessions(fresh: DataFrame, lookback: DataFrame, policy: str = "stored_wins") -> DataFrame:
    """The refresh delta: unseen fresh sessions plus stitched pairs."""
    stitch = stitch_sessions if policy == "stored_wins" else stitch_sessions_combine
    return unseen_sessions(fresh, lookback).unionByName(stitch(fresh, lookback))


def one_row_per_key(delta: DataFrame) -> DataFrame:
    """Keep one delta row per key: latest end, then earliest start, then the smallest row.

    The choice is an aggregation (minimum of an ordering struct), so Spark combines rows
    map-side and a key with many rows never gathers in one task.
    """
    rank = F.struct(
        (-F.col("session_end_ts")).alias("neg_end"),
        F.col("session_start_ts").alias("start"),
        *[F.col(c) for c in SESSION_COLUMNS],
    )
    best = delta.groupBy(*SESSION_KEY).agg(F.min(rank).alias("best"))
    return best.select(*[F.col(f"best.{c}").alias(c) for c in SESSION_COLUMNS])


def upserted(store: DataFrame, delta: DataFrame) -> DataFrame:
    """The stored table after applying `delta` by key (the full new contents)."""
    chosen = one_row_per_key(delta)
    kept = store.join(chosen.select(*SESSION_KEY), SESSION_KEY, "left_anti")
    return kept.select(*SESSION_COLUMNS).unionByName(chosen)


def repaired_sessions(store: DataFrame, rebuilt: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row per session that is stored, or was rebuilt with a date from `start` to `end`.

    Ends, flags and values are the greatest of the session's rows. All else comes from its earliest
    row, a stored one before the rebuilt one. Repairing a repaired table changes nothing.
    """
    rows = store.select(*SESSION_COLUMNS, F.lit(False).alias("_rebuilt")).unionByName(
        rebuilt.select(*SESSION_COLUMNS, F.lit(True).alias("_rebuilt"))
    )
    greatest = ("session_end_ts", *SESSION_FLAG_COLUMNS, *SESSION_VALUE_COLUMNS)
    order = F.struct(F.col("session_start_ts").alias("_start"), "_rebuilt", (-F.col("session_end_ts")).alias("_end"), *SESSION_COLUMNS)
    merged = rows.groupBy(*SESSION_KEY).agg(
        F.min(order).alias("first"),
        F.struct(*(F.max(c).alias(c) for c in greatest)).alias("most"),
        F.max(~F.col("_rebuilt") | F.col("date_ist").between(F.lit(start), F.lit(end))).alias("covered"),
    )
    duration = F.col("most.session_end_ts") - F.col("first.session_start_ts")
    columns = [F.col(f"most.{c}" if c in greatest else f"first.{c}").alias(c) for c in SESSION_COLUMNS[:-1]]
    return merged.where("covered").select(*columns, duration.alias("session_duration_micros"))


def touched_dates(store: DataFrame, delta: DataFrame) -> DataFrame:
    """Dates whose partitions the upsert changes: those of the delta and those its keys were stored under.

    A session id is its start in seconds, so a date's files hold a short range of ids, and the delta's
    range lets the scan skip the files of other dates.
    """
    ids = delta.agg(F.min("ga_session_id"), F.max("ga_session_id")).first()
    moved = store.where(F.col("ga_session_id").between(*map(F.lit, ids))).join(delta.select(*SESSION_KEY).distinct(), SESSION_KEY, "left_semi").select("date_ist")
    return one_row_per_key(delta).select("date_ist").unionByName(moved).distinct()


def touched_partitions(store: DataFrame, delta: DataFrame, dates: Sequence[dt.date | None]) -> DataFrame:
    """New contents of the date partitions `dates` that the upsert changes; no other partition is read."""
    inside = F.col("date_ist").isin([d for d in dates if d])
    kept = store.where(inside | F.col("date_ist").isNull() if None in dates else inside)
    return upserted(kept, delta)
