"""An index of when each session begins and ends, kept up to date from new deliveries alone.

Jobs that need whole sessions look up here which days to read, instead of searching the whole export
for a session's first hit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import local_date
from shopflow.operators import events as ev
from shopflow.operators.merge import SESSION_KEY
from shopflow.plans.common import raw_events, reuse
from shopflow.sources.stored import covers, read_stored, replace_partitions, version


def session_index(
    spark: SparkSession, data_dir: str, table: str, through: str | None = None, cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """user_id, ga_session_id, first_ts, last_ts and session_date (of the first hit) per session with both ids.

    Reads the shards delivered since the last call, up to `through` (YYYYMMDD; all if None), however old
    their hits are. The first call reads all shards.
    """
    seen = covers(spark, table).get("shard", "")
    if through and seen >= through:
        return read_stored(spark, table)
    raw = raw_events(spark, data_dir)
    raw = raw.where(F.col("event_date") > seen) if seen else raw
    raw = raw.where(F.col("event_date") <= through) if through else raw
    times = (F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    hits = ev.filter_events(raw, cfg).select(
        "event_date",
        F.col("user_pseudo_id").alias("user_id"),
        ev.param_columns(cfg)["ga_session_id"].alias("ga_session_id"),
        *(F.col("event_timestamp").alias(c) for c in ("first_ts", "last_ts")),
    )
    fresh = reuse(spark, hits.dropna(subset=SESSION_KEY).groupBy(*SESSION_KEY).agg(*times, F.max("event_date").alias("shard")), "session-spans")
    newest = through or fresh.agg(F.max("shard")).first()[0] or seen
    dated = lambda spans: spans.groupBy(*SESSION_KEY).agg(*times).withColumn("session_date", local_date("first_ts", cfg.zone))
    if not version(spark, table):
        return replace_partitions(dated(fresh), table, ["session_date"], built_from={"shard": newest})
    stored = read_stored(spark, table)
    # Session ids grow with time, so the range lets the scan skip most older files.
    ids = fresh.agg(F.min("ga_session_id"), F.max("ga_session_id")).first()
    known = stored.where(F.col("ga_session_id").between(*map(F.lit, ids))).join(fresh.select(*SESSION_KEY), SESSION_KEY, "left_semi")
    columns = [*SESSION_KEY, "first_ts", "last_ts"]
    merged = reuse(spark, dated(fresh.select(*columns).unionByName(known.select(*columns))), "session-spans")
    touched = known.select("session_date").unionByName(merged.select("session_date")).distinct()
    kept = stored.join(touched, "session_date", "left_semi").join(merged.select(*SESSION_KEY), SESSION_KEY, "left_anti")
    return replace_partitions(kept.unionByName(merged), table, ["session_date"], touched, {"shard": newest})
