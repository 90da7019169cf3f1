"""All stored models, brought up to date with newly delivered shards of the export.

events_all, all_pages, events_mapped, unique_pages, sessions and users are stored tables (see
`shopflow.sources.stored`). The events table notes the newest shard it covers; each later model notes the
versions of the tables it was built from. A model whose sources haven't changed is left alone. Otherwise
their manifests tell which dates changed, and only the sessions and users with events on these dates
are built again, from the stored events. Only dates whose rows come out different are written.

So hits may be delivered however late, a run may take several shards or the same one again, and a run that
was stopped goes on where it was. The result equals building everything at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import local_date
from shopflow.operators import events as ev
from shopflow.operators import merge as mg
from shopflow.operators import pages as pg
from shopflow.operators import sessions as ss
from shopflow.operators import users as us
from shopflow.plans.common import job_table, raw_events, reuse
from shopflow.plans.session_index import session_index
from shopflow.schemas import SESSION_COLUMNS
from shopflow.sources.stored import changed_since, covers, read_stored, replace_partitions, version

SHARD = "20250916"
MODELS = ("events_all", "all_pages", "events_mapped", "unique_pages", "sessions", "users")
# Each made from the same stored page rows.
PAGE_MODELS = {"all_pages": pg.all_pages_from_stored, "events_mapped": pg.events_mapped_from_stored, "unique_pages": pg.unique_pages_from_stored}
FIRST_SESSION = ("traffic_source", "traffic_medium", "traffic_name", "device_category")


def _group() -> Column:
    """Key that also matches events without a user or session id, which form groups of their own."""
    return F.struct(*mg.SESSION_KEY).alias("_group")


def _days_of(events: DataFrame, column: Column | str = "date_ist") -> list[dt.date | None]:
    """The distinct dates, of which there are few."""
    return [r[0] for r in events.select(column).distinct().collect()]


def _on(days: Sequence[dt.date | None]) -> Column:
    chosen = F.col("date_ist").isin([d for d in days if d])
    return chosen | F.col("date_ist").isNull() if None in days else chosen


def _changed(spark: SparkSession, source: str, table: str, name: str) -> list[dt.date | None]:
    """Dates of `source` that changed since the version `table` was built from."""
    values = changed_since(spark, source, covers(spark, table).get(name, 0))
    return [None if v.startswith("__HIVE") else dt.date.fromisoformat(v) for v in values]


def refresh_events_incremental(
    spark: SparkSession, data_dir: str, shard: str = SHARD, table: str | None = None, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add a newly delivered shard to the stored events and return the rows of the dates it touches.

    These dates are built again from all rows delivered so far, so old and new events are numbered together.
    The first run stores only the dates of its own shard; later ones also take shards in between. A shard older
    than the newest one stored changes nothing.
    """
    table = table or job_table(spark, data_dir, "events_by_shard")
    newest = covers(spark, table).get("shard")
    delivered = raw_events(spark, data_dir).where(F.col("event_date") <= shard)
    hit_on = local_date("event_timestamp", cfg.zone)
    days = _days_of(ev.filter_events(delivered.where(F.col("event_date") == shard), cfg), hit_on)
    if newest and newest > shard:
        return ev.events_all(mg.rows_of_dates(delivered, days, cfg), cfg)
    if newest != shard:
        _take_events(spark, delivered, table, newest, shard, days, cfg)
    return read_stored(spark, table).where(_on(days))


def _take_events(spark: SparkSession, delivered: DataFrame, table: str, newest: str | None, shard: str, days: Sequence, cfg: ModelConfig) -> None:
    """Store the dates `days`, and those of shards since `newest`, as all delivered rows make them."""
    if newest:
        since = delivered.where(F.col("event_date") > newest)
        days = _days_of(ev.filter_events(since, cfg), local_date("event_timestamp", cfg.zone))
    replace_partitions(ev.events_all(mg.rows_of_dates(delivered, days, cfg), cfg), table, ["date_ist"], built_from={"shard": shard})


def _affected_groups(spark: SparkSession, events: str, index: DataFrame, days: Sequence, cfg: ModelConfig) -> tuple[DataFrame, list[dt.date | None]]:
    """The groups that have events on the given days, and all days that these groups reach.

    The index tells which other days a session reaches. Events without a user or session id can go on
    for any time, so those are looked for on all days.
    """
    stored = read_stored(spark, events)
    groups = reuse(spark, stored.where(_on(days)).select(*mg.SESSION_KEY).distinct(), "changed-sessions").select(_group())
    last = local_date("last_ts", cfg.zone)
    reached = index.select(_group(), F.explode(F.sequence("session_date", last)).alias("date_ist")).join(groups, "_group", "left_semi")
    endless = stored.where("user_id is null or ga_session_id is null").select(_group(), "date_ist").join(groups, "_group", "left_semi")
    return groups, list({*days, *_days_of(reached.unionByName(endless))})


def _different_dates(old: DataFrame, new: DataFrame) -> DataFrame:
    """Dates on which two sets of rows differ."""

    def digest(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select("date_ist", F.lit(sign).alias("n"), (F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)") * sign).alias("hash"))

    both = digest(old, -1).unionByName(digest(new, 1)).groupBy("date_ist").agg(F.sum("n").alias("n"), F.sum("hash").alias("hash"))
    return both.where("n <> 0 or hash <> 0").select("date_ist")


def _store_rows(spark: SparkSession, fresh: DataFrame, groups: DataFrame | None, table: str, built_from: dict) -> None:
    """Put `fresh` in the place of the groups' stored rows, writing only dates that come out different."""
    if not version(spark, table):
        replace_partitions(fresh, table, ["date_ist"], built_from=built_from)
        return
    stored = read_stored(spark, table).withColumn("_group", _group())
    different = _days_of(_different_dates(stored.join(groups, "_group", "left_semi").drop("_group"), fresh))
    kept = stored.where(_on(different)).join(groups, "_group", "left_anti").drop("_group")
    touched = spark.createDataFrame([(d,) for d in different], "date_ist date")
    replace_partitions(kept.unionByName(fresh.where(_on(different))), table, ["date_ist"], touched, built_from)


def _update_users(spark: SparkSession, root: str, cfg: ModelConfig) -> None:
    """Merge the users' changed days into what is stored of them, and describe them by their first session.

    First touch, first visit and first session are least or greatest values, so days can be merged in any order
    and more than once.
    """
    state, users, events, sessions = (f"{root}/{t}" for t in ("user_state", "users", "events_all", "sessions"))
    now = {"events_all": version(spark, events), "sessions": version(spark, sessions)}
    if covers(spark, state) != now:
        days = _changed(spark, events, state, "events_all")
        merged = us.user_rollup(read_stored(spark, events).where(_on(days))).drop("total_sessions").where("user_id is not null")
        changed = read_stored(spark, sessions).where(_on(_changed(spark, sessions, state, "sessions")))
        first = mg.one_row_per_key(changed.select(*SESSION_COLUMNS)).select("user_id", F.col("ga_session_id").alias("min_session_id"), F.struct(*FIRST_SESSION).alias("new"))
        if version(spark, state):
            stored = read_stored(spark, state)
            merged = merged.withColumn("first", F.lit(None).cast(stored.schema["first"].dataType)).unionByName(stored)
        else:
            merged = merged.withColumn("first", F.lit(None).cast(first.schema["new"].dataType))
        merged = merged.groupBy("user_id").agg(
            F.min("min_session_id").alias("min_session_id"),
            F.min("first_touch_ts").alias("first_touch_ts"),
            F.max("first_visit_event_flag").alias("first_visit_event_flag"),
            # Of the session with the smallest id, where it is stored already.
            F.min(F.when(F.col("first").isNotNull(), F.struct("min_session_id", "first"))).alias("known"),
        )
        known = F.when(F.col("known.min_session_id") == F.col("min_session_id"), F.col("known.first"))
        described = merged.join(first, ["user_id", "min_session_id"], "left").withColumn("first", F.coalesce("new", known))
        replace_partitions(described.drop("new", "known"), state, built_from=now)
    if covers(spark, users) != {"user_state": version(spark, state)}:
        found = read_stored(spark, state).where("first is not null").withColumnRenamed("min_session_id", "ga_session_id")
        columns = ["first_touch_ts", "first_visit_event_flag", "user_id", "ga_session_id", *(f"first.{c}" for c in FIRST_SESSION)]
        replace_partitions(found.select(*columns), users, built_from={"user_state": version(spark, state)})


def update_all_models(
    spark: SparkSession, data_dir: str, shard: str = SHARD, root: str | None = None, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Bring all stored models up to date with the shards up to `shard`; rows and users per model and date."""
    root = root or job_table(spark, data_dir, "models")
    events = f"{root}/events_all"
    newest = covers(spark, events).get("shard", "")
    if newest < shard:
        delivered = raw_events(spark, data_dir).where(F.col("event_date") <= shard)
        if newest:
            _take_events(spark, delivered, events, newest, shard, (), cfg)
        else:
            replace_partitions(ev.events_all(delivered, cfg), events, ["date_ist"], built_from={"shard": shard})
    index = session_index(spark, data_dir, f"{root}/session_index", max(shard, newest), cfg)
    built_from = {"events_all": version(spark, events)}
    outdated = [name for name in ("sessions", *PAGE_MODELS) if covers(spark, f"{root}/{name}") != built_from]
    # After a stop, the models can cover different versions; the oldest one decides what to build again.
    days = {day for name in outdated for day in _changed(spark, events, f"{root}/{name}", "events_all")}
    if outdated:
        stored, groups = read_stored(spark, events), None
        # Models that aren't stored yet take all events, so there are no groups to look for.
        if any(version(spark, f"{root}/{name}") for name in outdated):
            groups, days = _affected_groups(spark, events, index, list(days), cfg)
            stored = stored.where(_on(days))

        def affected(rows: DataFrame) -> DataFrame:
            return rows if groups is None else rows.withColumn("_group", _group()).join(groups, "_group", "left_semi").drop("_group")

        # Narrowed before they meet the groups, so that no parameter lists are shuffled.
        page_rows = None
        if outdated != ["sessions"]:
            page_rows = pg.stored_pages(affected(stored.select(*pg.EVENT_COLUMNS, "event_counter")), cfg)
        for name in outdated:
            if name == "sessions":
                fresh = ss.sessions_from_details(affected(ev.pivot_event_details(stored, cfg)), cfg)
            else:
                fresh = PAGE_MODELS[name](page_rows)
            _store_rows(spark, reuse(spark, fresh, name), groups, f"{root}/{name}", built_from)
    _update_users(spark, root, cfg)
    return _summary(spark, root)


def _summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct users of each stored model, by date."""
    counts = (F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"))
    found = None
    for name in MODELS:
        table = read_stored(spark, f"{root}/{name}")
        by_date = table.groupBy("date_ist").agg(*counts) if name != "users" else table.agg(*counts).withColumn("date_ist", F.lit(None).cast("date"))
        named = by_date.select(F.lit(name).alias("model"), "date_ist", "rows", "users")
        found = named if found is None else found.unionByName(named)
    return found
