"""Tracking alerts and restored session ids, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from statistics import median

from pyspark.sql import functions as F

from shopflow.functions import local_date
from shopflow.operators import events as ev
from shopflow.operators import session_ids as si
from shopflow.operators import sessions as ss
from shopflow.plans import quality
from shopflow.plans.common import raw_events
from tests.builders import event, param, raw

MINUTE = 60_000_000
T0 = 1757500000000000


def test_alerts_match_plain_counts(spark, tiny):
    start, end = dt.date(2025, 9, 8), dt.date(2025, 9, 28)
    day = local_date("event_timestamp", "Asia/Kolkata").alias("day")
    rows = raw_events(spark, tiny).select("event_name", day).where(F.col("day") <= end).collect()
    n = Counter((r.event_name, r.day) for r in rows)
    got = {(r.event_name, r.date_ist): (r.events, r.expected, r.status) for r in quality.tracking_alerts(spark, tiny, start, end).collect()}
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    assert set(got) == {(name, d) for name, _ in n for d in days}
    for (name, d), (events, expected, status) in got.items():
        assert (events, expected) == (n[name, d], median(n[name, d - dt.timedelta(days=k)] for k in range(1, 8)))
        off = (events - expected) ** 2 > 9 * max(expected, 1)
        assert status == ("drop" if off and events * 2 < expected else "jump" if off and events > expected * 2 else "normal")
    assert {s for *_, s in got.values()} > {"normal"}


def _plain(rows, wait):
    """Each event's restored id and rule, by looking at all events of its user."""
    known = defaultdict(list)
    for r in rows:
        if r.id is not None and r.user_pseudo_id is not None:
            known[r.user_pseudo_id].append((r.event_timestamp, r.id))
    for r in rows:
        if r.id is None:
            texts = [int(p.value.string_value) for p in r.event_params if p.key == "ga_session_id" and (p.value.string_value or "").isdigit()]
            before = [k for k in known[r.user_pseudo_id] if r.event_timestamp - wait <= k[0] <= r.event_timestamp]
            after = [k for k in known[r.user_pseudo_id] if r.event_timestamp < k[0] <= r.event_timestamp + wait]
            found = (max(texts), "text") if texts else (max(before)[1], "earlier") if before else (min(after)[1], "later") if after else (None, "none")
            yield r.user_pseudo_id, r.event_name, r.event_timestamp, *found


def test_restored_ids_match_a_plain_search(spark, small, workdir):
    own = F.array_max(F.transform(F.filter("event_params", lambda p: p["key"] == "ga_session_id"), lambda p: p["value"]["int_value"]))
    rows = ev.filter_events(raw_events(spark, small)).select("user_pseudo_id", "event_name", "event_timestamp", "event_params", own.alias("id")).collect()
    got = quality.restore_session_ids(spark, small, table=f"{workdir}/r")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_plain(rows, 30 * MINUTE), key=str)
    assert spark.read.parquet(f"{workdir}/r").count() == len(rows)


def test_restored_purchase_counts_in_its_session(spark):
    rows = [
        event(T0, session=7), event(T0, session=9),
        event(T0, name="purchase", session=None),  # the larger id at the same moment
        event(T0 + 30 * MINUTE, name="add_to_cart", session=None),
        event(T0 + 30 * MINUTE + 1, name="scroll", session=None),  # one microsecond too late, and nothing follows in time
        event(T0 + 61 * MINUTE, session=11),
        event(T0, user="u2", session=None, name="scroll"), event(T0 + MINUTE, user="u2", session=5), event(T0 + MINUTE, user="u2", session=4),
        event(T0, user=None, session=None), event(T0, user=None, session=3),
        event(T0, user="u3", params=[param("ga_session_id", string="12"), param("ga_session_id", string="9" * 30)]),
    ]
    restored = si.restore_session_ids(raw(spark, rows))
    rules = Counter(r.restored_from for r in restored.collect())
    assert rules == {None: 6, "earlier": 2, "later": 1, "none": 2, "text": 1}
    found = {(r.user_id, r.ga_session_id): r for r in ss.sessions(ev.events_all(restored)).collect()}
    assert found["u1", 9].session_with_purchase == found["u1", 9].session_with_adds_to_cart == 1
    assert found["u2", 4].event == "scroll" and ("u3", 12) in found
