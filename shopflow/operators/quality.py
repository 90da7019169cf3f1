"""Data-quality audits of the export and of the stored sessions.

Real exports are dirty: repeated rows, late shards, session ids in
the wrong slot, unknown event names. These audits count and set aside such rows so the
models' assumptions can be checked before a refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import local_date, param_value
from shopflow.operators.events import shard_date
from shopflow.operators.merge import rows_of_days
from shopflow.schemas import RAW_COLUMNS, RAW_EVENT, SESSION_COLUMNS


def repeated_hashes(raw: DataFrame) -> DataFrame:
    """The hashes that more than one export row has; only hashes are shuffled to find them."""
    return raw.select(F.xxhash64(*RAW_COLUMNS).alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")


def dedupe_raw_events(raw: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per distinct export row (NULL equal to NULL) with its number of copies.

    A row whose hash no other row has is surely distinct and stays where it is. The others are grouped on
    every column, nested ones included, which combines copies map-side, so a row repeated a huge number
    of times never gathers in one task. `repeated` may give the `repeated_hashes` of these rows.
    """
    repeated = repeated_hashes(raw) if repeated is None else repeated
    hashed = raw.select(*RAW_COLUMNS, F.xxhash64(*RAW_COLUMNS).alias("hash"))
    once = hashed.join(repeated, "hash", "left_anti").select(*RAW_COLUMNS, F.lit(1).cast("long").alias("copies"))
    again = hashed.join(repeated, "hash", "left_semi").groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return once.unionByName(again)


def removed_rows(deduped: DataFrame) -> DataFrame:
    """How many rows deduplication removed (copies beyond the first)."""
    return deduped.agg(F.sum(F.col("copies") - 1).cast("long").alias("removed_rows"))


def _marked(value: Column, dtype: T.DataType) -> Column:
    """A value with a mark at every level that tells whether it is there, since hashes pass over NULLs."""
    parts = [value]
    if isinstance(dtype, T.StructType):
        parts = [_marked(value[f.name], f.dataType) for f in dtype.fields]
    elif isinstance(dtype, T.ArrayType):
        parts = [F.size(value), F.transform(value, lambda v: _marked(v, dtype.elementType))]
    return F.struct(value.isNull(), *parts)


def repeated_rows(raw: DataFrame) -> DataFrame:
    """How many export rows are exact copies beyond the first.

    Rows are told apart by 128 bits of hash, so that these are shuffled instead of whole rows.
    """
    row = F.struct(*(_marked(F.col(f.name), f.dataType) for f in RAW_EVENT.fields))
    hashes = raw.select(*(F.xxhash64(F.lit(seed), row).alias(f"hash{seed}") for seed in (1, 2)))
    return removed_rows(hashes.groupBy("hash1", "hash2").agg(F.count(F.lit(1)).alias("copies")))


def late_event_report(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows per (delivery shard, local hit date), with the delivery lag in days."""
    dated = raw.select(
        "event_date", local_date("event_timestamp", cfg.zone).alias("date_ist"), "user_pseudo_id"
    )
    return dated.groupBy("event_date", "date_ist").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_pseudo_id").alias("late_users")
    ).select(
        "event_date",
        "date_ist",
        F.date_diff(shard_date(), F.col("date_ist")).cast("int").alias("lag_days"),
        "rows",
        "late_users",
    )


def _session_id_entries() -> F.Column:
    return F.filter("event_params", lambda p: p["key"] == F.lit("ga_session_id"))


def validation_flags(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The export with one boolean column per validation check (except repeats)."""
    sid = _session_id_entries()
    return raw.select(
        "*",
        F.col("user_pseudo_id").isNull().alias("null_user"),
        F.coalesce(F.size("event_params") <= 0, F.lit(True)).alias("empty_params"),
        F.coalesce(~F.exists(sid, lambda p: p["value"]["int_value"].isNotNull()), F.lit(True)).alias(
            "missing_session_id"
        ),
        F.coalesce(
            F.exists(
                sid,
                lambda p: p["value"]["int_value"].isNull() & p["value"]["string_value"].isNotNull(),
            ),
            F.lit(False),
        ).alias("session_id_wrong_slot"),
        F.coalesce(F.size(sid) >= 2, F.lit(False)).alias("session_id_repeated"),
        param_value("event_params", "page_location", "string_value").isNull().alias("missing_page_location"),
        (~F.col("event_name").isin(*cfg.events)).alias("unknown_event"),
        F.coalesce(
            local_date("event_timestamp", cfg.zone) != shard_date(), F.lit(True)
        ).alias("late_row"),
    )


CHECKS = (
    "total",
    "null_user",
    "empty_params",
    "missing_session_id",
    "session_id_wrong_slot",
    "session_id_repeated",
    "missing_page_location",
    "unknown_event",
    "late_row",
    "repeated_row",
)


def validate_raw_events(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows failing each of the ten checks; a row counts in every check it fails."""
    flagged = validation_flags(raw, cfg)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count(F.when(F.col(c), F.lit(1))).alias(c) for c in CHECKS[1:-1]],
    )
    per_row = CHECKS[:-1]
    stacked = ", ".join(f"'{c}', `{c}`" for c in per_row)
    rows = counts.select(F.expr(f"stack({len(per_row)}, {stacked}) as (check, rows)"))
    repeats = repeated_rows(raw).select(
        F.lit("repeated_row").alias("check"), F.coalesce(F.col("removed_rows"), F.lit(0)).alias("rows")
    )
    return rows.unionByName(repeats).select("check", F.col("rows").cast("long"))


def usable() -> Column:
    """Whether an export row can be part of a session: it has a user id and an integer session id."""
    has_sid = F.exists(_session_id_entries(), lambda p: p["value"]["int_value"].isNotNull())
    return F.col("user_pseudo_id").isNotNull() & F.coalesce(has_sid, F.lit(False))


def param_key_inventory(raw: DataFrame) -> DataFrame:
    """Per parameter key: rows having it, entries, entries per value slot, rows repeating it.

    Each row is expanded to its distinct keys and measured there, so the only shuffle is
    the final aggregation by key, combined map-side.
    """
    keys = F.array_distinct(F.transform("event_params", lambda p: p["key"]))
    per_key = raw.select("event_params", F.explode(keys).alias("key"))
    entries = F.filter("event_params", lambda p: p["key"].eqNullSafe(F.col("key")))

    def filled(slot: str) -> F.Column:
        return F.size(F.filter(entries, lambda p: p["value"][slot].isNotNull()))

    stats = per_key.select(
        "key",
        F.size(entries).alias("n"),
        filled("string_value").alias("s"),
        filled("int_value").alias("i"),
        filled("float_value").alias("f"),
        filled("double_value").alias("d"),
    )
    return stats.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows_with_key"),
        F.sum("n").cast("long").alias("entries"),
        F.sum("s").cast("long").alias("string_n"),
        F.sum("i").cast("long").alias("int_n"),
        F.sum("f").cast("long").alias("float_n"),
        F.sum("d").cast("long").alias("double_n"),
        F.count(F.when(F.col("n") >= 2, F.lit(1))).alias("rows_repeated"),
    )


def excluded_event_names(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Event names outside the allow-list, with rows and distinct users."""
    return (
        raw.where(~F.col("event_name").isin(*cfg.events))
        .groupBy("event_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_pseudo_id").alias("users"))
    )


def audit_sessions(events: DataFrame) -> DataFrame:
    """Per session: event count and flags for unreliable starts, midnight spans and id gaps."""
    keyed = events.where(F.col("user_id").isNotNull() & F.col("ga_session_id").isNotNull())
    opening = F.col("event").isin("session_start", "first_visit")
    per_session = keyed.groupBy("user_id", "ga_session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.col("event") == "session_start").alias("has_session_start"),
        F.min("event_ts").alias("first_ts"),
        # Smallest (time, not-an-opening-event): false wins at the first instant if any
        # opening event shares it.
        F.min(F.struct("event_ts", ~opening)).alias("first_kind"),
        (F.min("date_ist") != F.max("date_ist")).alias("spans_dates"),
    )
    return per_session.select(
        "user_id",
        "ga_session_id",
        "events",
        "has_session_start",
        F.col("first_kind.col2").alias("starts_with_other"),
        "spans_dates",
        (F.floor(F.col("first_ts") / 1_000_000).cast("long") - F.col("ga_session_id")).alias(
            "id_mismatch_seconds"
        ),
    )


def store_duplicate_keys(store: DataFrame) -> DataFrame:
    """Stored session keys with two or more rows, with distinct-row count and end range."""
    per_row = store.groupBy(*SESSION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("user_id", "ga_session_id")
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("session_end_ts").alias("min_end_ts"),
            F.max("session_end_ts").alias("max_end_ts"),
        )
        .where(F.col("rows") >= 2)
    )


def store_vs_export_gaps(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Per session key on either side: agreement of the stored rows with the rebuilt session."""
    key = ["user_id", "ga_session_id"]
    s = stored.groupBy(*key).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.max("session_end_ts").alias("max_stored_end")
    )
    r = rebuilt.select(*key, F.col("session_end_ts").alias("rebuilt_end"))
    same = (
        stored.select(*key, F.col("session_end_ts").alias("rebuilt_end"))
        .join(r, [*key, "rebuilt_end"], "left_semi")
        .select(*key)
        .distinct()
        .withColumn("_same", F.lit(True))
    )
    j = (
        s.withColumn("_s", F.lit(True))
        .join(r.withColumn("_r", F.lit(True)), key, "full")
        .join(same, key, "left")
    )
    status = (
        F.when(F.col("_r").isNull(), "store_only")
        .when(F.col("_s").isNull(), "export_only")
        .when(F.col("_same"), "same_end")
        .otherwise("end_differs")
    )
    return j.select(
        *key,
        status.alias("status"),
        F.coalesce(F.col("stored_rows"), F.lit(0)).cast("long").alias("stored_rows"),
        (F.col("rebuilt_end") - F.col("max_stored_end")).alias("end_gap_micros"),
    )


def tracking_alerts(raw: DataFrame, start: dt.date, end: dt.date, factor: float = 2, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows per event name and local day from `start` to `end`, next to the median of the seven days before.

    'drop' or 'jump' marks a day that is off by more than `factor` and by more than chance gives rare events.
    Names come from the rows, so a renamed tag falls silent under one name and appears under the other.
    """
    rows = rows_of_days(raw, start - dt.timedelta(days=7), end, cfg)
    daily = rows.groupBy("event_name", local_date("event_timestamp", cfg.zone).alias("day")).agg(F.count("*").alias("n"))
    # A name has one entry a day at most.
    counts = daily.groupBy("event_name").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
    on = lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0).cast("long"))
    dated = counts.select("event_name", "by_day", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_ist"))
    before = F.array_sort(F.transform(F.sequence(F.lit(1), F.lit(7)), lambda k: on(F.date_sub("date_ist", k))))
    measured = dated.select("date_ist", "event_name", on(F.col("date_ist")).alias("events"), F.element_at(before, 4).alias("expected"))
    events, expected = F.col("events"), F.col("expected")
    by_chance = (events - expected) * (events - expected) <= 9 * F.greatest(expected, F.lit(1))
    status = F.when(by_chance, "normal").when(events * factor < expected, "drop").when(events > expected * factor, "jump").otherwise("normal")
    return measured.withColumn("status", status)
