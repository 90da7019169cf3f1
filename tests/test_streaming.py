"""Streams: results independent of batching, restarts that neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
from pyspark.sql import functions as F

from shopflow.plans.intraday_sql import ABANDONED_CARTS_SQL, EVENTS_WITH_INTRADAY_SQL, FIRST_DELIVERIES_SQL
from shopflow.plans.models import events_with_intraday, sessions_frame
from shopflow.plans.reports_sql import EVENT_COUNTS_SQL
from shopflow.schemas import INTRADAY_LINE
from shopflow.sources.tables import newest_version
from shopflow.streaming import carts as carts_stream
from shopflow.streaming import counts as counts_stream
from shopflow.streaming.carts import stream_abandoned_carts
from shopflow.streaming.counts import stream_event_counts
from shopflow.streaming.intraday import ingest_intraday_stream
from shopflow.testing import compare


def _shard(spark, tiny, workdir):
    """Copy the export into one folder per delivery shard, as daily exports arrive."""
    raw = spark.read.parquet(os.path.join(tiny, "raw_events.parquet"))
    target = os.path.join(workdir, "shards", "raw_events.parquet")
    raw.repartition("event_date").write.partitionBy("event_date").parquet(target)
    return os.path.join(workdir, "shards")


def _expected_ingest(data_dir):
    """Brute force: parse every line with Python's json and keep first deliveries."""
    rows = duckdb.sql(
        f"SELECT line_id, received_at, payload FROM '{data_dir}/intraday_lines.parquet'"
    ).fetchall()
    best = {}
    for line_id, received, payload in rows:
        try:
            obj = json.loads(payload)
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or obj.get("event_name") is None:
            continue
        ts = obj.get("event_timestamp")
        if isinstance(ts, bool) or not (isinstance(ts, int) or (isinstance(ts, str) and ts.isdigit())):
            continue
        if payload not in best or (received, line_id) < best[payload]:
            best[payload] = (received, line_id)
    return {v[1] for v in best.values()}


def test_ingest_matches_python_parse_and_rerun_adds_nothing(spark, tiny, workdir):
    kw = dict(
        events_table=f"{workdir}/ev", quarantine_table=f"{workdir}/q", checkpoint=f"{workdir}/ck"
    )
    first = {r.line_id for r in ingest_intraday_stream(spark, tiny, **kw).collect()}
    assert first == _expected_ingest(tiny)
    again = ingest_intraday_stream(spark, tiny, **kw)
    assert again.count() == len(first)
    total = spark.read.parquet(os.path.join(tiny, "intraday_lines.parquet")).count()
    quarantined = spark.read.parquet(f"{workdir}/q").count()
    assert 0 < quarantined < total


def test_ingest_keeps_the_earliest_delivery_in_any_order(spark, workdir):
    # Made-up payloads: one delivered twice, and three with text after the object.
    good = '{"event_name":"page_view","event_timestamp":"1759000000000000"}'
    bad = [good + "}", good + ' {"a":1}', good + " junk}"]
    at = [dt.datetime(2025, 9, 29, h) for h in range(6)]
    later, earlier = [(1, "t", at[5], good)], [(2, "t", at[1], good), *((3 + k, "t", at[2], p) for k, p in enumerate(bad))]
    for files in (1, 2):
        folder = f"{workdir}/{files}"
        for k, rows in enumerate((later, earlier)):
            spark.createDataFrame(rows, INTRADAY_LINE).coalesce(1).write.mode("append").parquet(f"{folder}/intraday_lines.parquet")
        kw = dict(events_table=f"{folder}/ev", quarantine_table=f"{folder}/q", checkpoint=f"{folder}/ck")
        got = ingest_intraday_stream(spark, folder, files_per_batch=files, **kw)
        assert [r.line_id for r in got.collect()] == [2]
        assert {r.line_id for r in spark.read.parquet(f"{folder}/q").collect()} == {3, 4, 5}


def test_event_counts_stream_matches_sql(spark, tiny, workdir):
    source = _shard(spark, tiny, workdir)
    kw = dict(counts_table=f"{workdir}/c", users_table=f"{workdir}/u", checkpoint=f"{workdir}/ck")
    counts = stream_event_counts(spark, source, files_per_batch=5, **kw)
    assert compare(counts, EVENT_COUNTS_SQL, tiny)["equal"]
    again = stream_event_counts(spark, source, files_per_batch=5, **kw)
    assert again.agg(F.sum("events")).first()[0] == counts.agg(F.sum("events")).first()[0]


def test_event_count_batches_hold_only_what_is_counted(spark, tiny, workdir, monkeypatch):
    read = []
    monkeypatch.setattr(counts_stream, "count_batch", lambda hits, *_: read.append(hits.columns))
    stream_event_counts(spark, tiny, f"{workdir}/c", f"{workdir}/u", f"{workdir}/ck")
    assert read == [["date_ist", "event_name", "user_pseudo_id"]]


def test_ingest_matches_sql(spark, small, workdir):
    kw = dict(events_table=f"{workdir}/ev", quarantine_table=f"{workdir}/q", checkpoint=f"{workdir}/ck")
    result = compare(ingest_intraday_stream(spark, small, **kw), FIRST_DELIVERIES_SQL, small)
    assert result["equal"], result


def test_events_with_intraday_match_sql(spark, small):
    result = compare(events_with_intraday(spark, small), EVENTS_WITH_INTRADAY_SQL, small)
    assert result["equal"], result


def test_abandoned_carts_match_sql(spark, small, workdir):
    carts = stream_abandoned_carts(spark, small, root=f"{workdir}/carts")
    assert carts.count() > 0
    listed = carts.withColumn("items", F.concat_ws(",", "item_ids"))
    result = compare(listed, ABANDONED_CARTS_SQL, small)
    assert result["equal"], result


def test_late_hits_withdraw_and_correct_listed_carts(spark, workdir):
    # Made-up hits, in minutes after a full hour: carts of three users, then what arrives late.
    start, minute = 1_759_000_000_000_000, 60_000_000

    def line(number, user, name, at, item=None, session="7"):
        hit = {"event_name": name, "event_timestamp": str(start + at * minute), "user_pseudo_id": user}
        hit["event_params"] = [{"key": "ga_session_id", "value": {"int_value": session}}]
        return number, "t", dt.datetime(2025, 9, 29), json.dumps(hit | ({"items": [{"item_id": item}]} if item else {}))

    def deliver(*lines):
        spark.createDataFrame(lines, INTRADAY_LINE).coalesce(1).write.mode("append").parquet(f"{workdir}/intraday_lines.parquet")
        got = _carts(stream_abandoned_carts(spark, workdir, root=f"{workdir}/carts"))
        assert _carts(spark.read.parquet(newest_version(spark, f"{workdir}/carts/carts"))) == got
        return got

    def _carts(df):
        return {r.user_id: ((r.cart_ts - start) // minute, r.item_ids) for r in df.collect()}

    first = [line(1, "a", "add_to_cart", 0, "x"), line(2, "b", "add_to_cart", 1), line(3, "c", "add_to_cart", 2, "z")]
    assert deliver(*first, line(4, "d", "page_view", 61)) == {"a": (0, ["x"]), "b": (1, [])}
    # Bought at the last moment of the wait in another session; one more product; a purchase too late to count.
    late = [line(5, "b", "purchase", 61, session="8"), line(6, "a", "add_to_cart", 1, "w"), line(7, "c", "purchase", 63)]
    assert deliver(*late) == {"a": (1, ["w", "x"]), "c": (2, ["z"])}
    assert deliver(first[0]) == {"a": (1, ["w", "x"]), "c": (2, ["z"])}


def test_carts_are_listed_from_few_files_however_many_batches(spark, small, workdir, monkeypatch):
    monkeypatch.setattr(carts_stream, "GROUP", 3, raising=False)
    lines = spark.read.parquet(os.path.join(small, "intraday_lines.parquet"))
    lines.repartition(8).write.parquet(f"{workdir}/intraday_lines.parquet")
    root, read = f"{workdir}/carts", []

    def listed(hits, *args, made=carts_stream.abandoned_carts):
        read.append(len(hits.inputFiles()))
        return made(hits, *args)

    monkeypatch.setattr(carts_stream, "abandoned_carts", listed)
    streamed = stream_abandoned_carts(spark, workdir, root=root)
    assert sorted(streamed.collect()) == sorted(stream_abandoned_carts(spark, small, root=f"{workdir}/at-once").collect())
    # A batch stores two files at most, and packed groups are one.
    assert len(read) == 11 and max(read) <= 7
