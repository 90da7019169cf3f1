"""The refreshed page visits equal the full build's, whatever the ranges and reruns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions import local_date
from shopflow.plans import models, pages
from shopflow.sources.stored import read_stored


def test_refreshed_visits_equal_the_full_build(spark, small, workdir):
    table, days = f"{workdir}/visits", [dt.date(2025, 9, d) for d in (16, 17, 18, 19)]
    key = ["user_id", "ga_session_id"]
    starts = models.flat_events(spark, small).groupBy(*key).agg(local_date(F.min("event_ts"), "Asia/Kolkata").alias("day"))
    full = pages.build_unique_pages(spark, small).join(starts.where(F.col("day").between(days[0], days[3])).select(*key), key, "left_semi")
    expected = sorted(full.select(sorted(full.columns)).collect(), key=str)
    # Adjoining ranges, one of them twice.
    for first, last in ((0, 1), (2, 3), (2, 3)):
        pages.refresh_pages_incremental(spark, small, days[first], days[last], table)
    stored = read_stored(spark, table).drop("session_date")
    assert sorted(stored.select(sorted(stored.columns)).collect(), key=str) == expected
    # Some of these sessions go on after the last day.
    assert any(r.date_ist > days[3] for r in expected)
