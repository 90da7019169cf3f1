"""Stored-table jobs: idempotent reruns, staged upserts, the nightly chain, ranking, scoring."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from shopflow.operators import graph, pages, reports
from shopflow.operators import propensity as pp
from shopflow.operators import sessions as ss
from shopflow.plans import models, quality
from shopflow.plans.models import events_frame
from shopflow.sources.stored import read_stored, replace_partitions, version


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_validation_passes_usable_rows_on(spark, tiny, workdir):
    quality.validate_raw_events(spark, tiny, f"{workdir}/v")
    parts = [spark.read.parquet(f"{workdir}/v/usable={t}").count() for t in ("true", "false")]
    assert min(parts) > 0 and sum(parts) == spark.read.parquet(f"{tiny}/raw_events.parquet").count()


def test_small_days_count_users_exactly(spark):
    days = spark.range(200 * 99).select((F.col("id") % 200).alias("date_ist"), F.concat(F.lit("u"), F.col("id")).alias("user_id"))
    assert reports.approx_daily_users(days).where("users_approx <> 99").count() == 0


def test_duration_quantiles_are_near_the_exact_ranks(spark):
    day = spark.range(100_000).select(F.lit(1).alias("date_ist"), (F.col("id") * 7919 % 100_000).alias("session_duration_micros"))
    got = reports.approx_session_duration_quantiles(day).first()
    assert got.sessions == 100_000
    assert all(abs(value - share * 100_000) <= 20 for value, share in ((got.p50, 0.5), (got.p90, 0.9), (got.p99, 0.99)))


def test_timelines_are_sorted_with_nulls_first(spark):
    rows = [("b", 2, 1), ("a", 1, 9), (None, 5, 5), ("a", 1, 3), ("a", None, 7)]
    hits = spark.createDataFrame(rows, "user_id string, ga_session_id long, event_ts long")
    assert [r.event_ts for r in pages.order_timeline(hits).collect()] == [5, 3, 7, 9, 1]
    visits = hits.withColumnRenamed("event_ts", "page_load_ts")
    assert [r.page_load_ts for r in pages.order_visits(visits).collect()] == [5, 7, 3, 9, 1]


def test_events_rerun_replaces_dates(spark, tiny, workdir):
    table = f"{workdir}/events"
    n1 = models.build_events_all(spark, tiny, table=table).count()
    n2 = models.build_events_all(spark, tiny, table=table).count()
    assert n1 == n2
    before = read_stored(spark, table)
    part = models.backfill_events_range(spark, tiny, "20250905", "20250906", table=table)
    assert part.count() > 0
    dates = [r[0] for r in part.select("date_ist").distinct().collect()]
    others = ~F.col("date_ist").isin(dates)
    assert read_stored(spark, table).where(others).count() == before.where(others).count() > 0
    assert {f for f in read_stored(spark, table).inputFiles() if "2025-09-10" in f} <= set(before.inputFiles())


def test_reports_read_stored_models_only_while_current(spark, tiny, workdir):
    raw = spark.read.parquet(f"{tiny}/raw_events.parquet")
    raw.where("event_date < '20250920'").write.parquet(f"{workdir}/raw_events.parquet")
    built = _rows(models.events_frame(spark, workdir).select("event_ts", "event_counter", "date_ist"))
    assert not any("date_ist=" in f for f in models.events_frame(spark, workdir).inputFiles())
    models.build_events_all(spark, workdir)
    assert all("date_ist=" in f for f in models.events_frame(spark, workdir).inputFiles())
    assert _rows(models.events_frame(spark, workdir).select("event_ts", "event_counter", "date_ist")) == built
    raw.where("event_date = '20250920'").write.mode("append").parquet(f"{workdir}/raw_events.parquet")
    assert models.events_frame(spark, workdir).count() > len(built)


def test_rank_matches_dense_fixed_point(spark):
    # A made-up navigation graph: a cycle, a dangling page and an isolated visit.
    visits = spark.createDataFrame(
        [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", None), (None, "a")],
        "page_location string, next_page_location string",
    )
    got = {r.page_location: (r.rank, r.in_visits) for r in graph.page_rank(visits).collect()}
    names = sorted(got)
    ix = {n: i for i, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for s, d in [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")]:
        w[ix[s], ix[d]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(len(names), 1 / len(names))
    for _ in range(2000):
        r = 0.15 / len(names) + 0.85 * (r @ p + r[out == 0].sum() / len(names))
    assert all(abs(got[n][0] - r[ix[n]]) < 1e-8 for n in names)
    assert abs(sum(v[0] for v in got.values()) - 1.0) < 1e-9
    assert got["b"][1] == 2 and got["e"][1] == 0


def test_rank_settles_in_half_the_iterations_of_plain_repetition(spark):
    # A made-up shop: every page leads home and to two others; plain repetition takes over 100 iterations.
    links = [(k, to) for k in range(40) for to in (0, 3 * k % 40, (k * k + 1) % 40)]
    visits = spark.createDataFrame([(str(a), str(b)) for a, b in links], "page_location string, next_page_location string")
    got = {int(r.page_location): r.rank for r in graph.page_rank(visits, max_iterations=60).collect()}
    p = np.zeros((40, 40))
    for a, b in links:
        p[a, b] += 1 / 3
    want = np.linalg.solve(np.eye(40) - 0.85 * p.T, np.full(40, 0.15 / 40))
    assert max(abs(got[k] - want[k]) for k in range(40)) < 1e-10


def test_propensity_scores_every_session(spark, small):
    events = events_frame(spark, small)
    sessions = ss.sessions(events)
    features = pp.early_features(events, sessions).cache()
    scored, auc = pp.purchase_propensity(features, dt.date(2025, 9, 22))
    assert scored.count() == sessions.count()
    bounds = scored.agg(F.min("purchase_probability"), F.max("purchase_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert auc > 0.55
