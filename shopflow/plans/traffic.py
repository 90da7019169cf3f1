"""Sessions and reports of people, without automated visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.operators import reports as rp
from shopflow.operators import traffic as tr
from shopflow.plans.common import job_table, reuse
from shopflow.plans.models import flat_events, sessions_frame
from shopflow.sources.stored import replace_partitions


def exclude_automated_traffic(
    spark: SparkSession, data_dir: str, root: str | None = None, rules: tr.TrafficRules = tr.TrafficRules(), cfg: ModelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Conversion by day and channel from people's sessions, next to the number of sessions left out.

    Stores the `automated_visitors` with the reasons found, for review, and the `sessions` without theirs. Event
    numbers are counted per user, so the remaining sessions are what they would be had the others never come.
    """
    root = root or job_table(spark, data_dir, "people")
    found = replace_partitions(tr.automated_visitors(flat_events(spark, data_dir, cfg), rules, cfg), f"{root}/automated_visitors")
    every = reuse(spark, sessions_frame(spark, data_dir, cfg), "sessions")
    people = replace_partitions(tr.people_only(every, found), f"{root}/sessions", ["date_ist"], whole=True)
    day = ["date_ist", "session_type"]
    left_out = every.join(found.select("user_id"), "user_id", "left_semi").groupBy(*day).agg(F.count("*").alias("automated_sessions"))
    report = rp.channel_conversion_daily(people).join(left_out, day, "full")
    return report.fillna(0, ["sessions", "purchasing_sessions", "revenue", "automated_sessions"])
