"""Automated visitors are told by what no person does. All visitors are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.operators import events as ev
from shopflow.operators.traffic import automated_visitors, people_only
from shopflow.plans import models, traffic
from shopflow.sources.stored import read_stored
from tests.builders import event, raw

SECOND = 1_000_000
MIDNIGHT = 1_757_442_600 * SECOND  # in the reporting zone


def test_each_rule(spark):
    device = {"category": "desktop", "web_info": {"browser": "ExampleBot", "browser_version": None, "hostname": None}}
    rows = [event(MIDNIGHT + k * 10 * SECOND, user="fast", url=f"https://shop.example/{k}") for k in range(20)]
    rows += [event(MIDNIGHT + k * 20 * SECOND, user="reader", url=f"https://shop.example/{k}") for k in range(60)]
    # One page view that was delivered thirty times.
    rows += [event(MIDNIGHT, user="repeated", url="https://shop.example/")] * 30
    rows += [event(MIDNIGHT + k * 3600 * SECOND, "scroll", user="restless") for k in range(20)]
    # As many hours, but on two days.
    rows += [event(MIDNIGHT + k * 3600 * SECOND, "scroll", user="late") for k in range(12, 32)]
    rows += [event(MIDNIGHT, user="named", device=device), event(MIDNIGHT, user=None, device=device)]
    events = ev.events_all(raw(spark, rows))
    found = automated_visitors(events)
    assert {r.user_id: (r.reasons, r.events) for r in found.collect()} == {
        "fast": (["fast"], 20),
        "restless": (["restless"], 20),
        "named": (["named"], 1),
    }
    assert {r.user_id for r in people_only(events, found).collect()} == {"reader", "repeated", "late", None}


def test_sessions_are_kept_or_counted_as_left_out(spark, small, workdir):
    report = traffic.exclude_automated_traffic(spark, small, workdir)
    kept, left_out = report.agg(F.sum("sessions"), F.sum("automated_sessions")).first()
    sessions, found = models.sessions_frame(spark, small), read_stored(spark, f"{workdir}/automated_visitors")
    assert kept == read_stored(spark, f"{workdir}/sessions").count() and kept + left_out == sessions.count()
    # The busiest visitor of these tables is a crawler; shoppers who buy aren't.
    busiest = sessions.groupBy("user_id").count().orderBy(F.desc("count")).first()[0]
    assert busiest in {r.user_id for r in found.collect()}
    assert not found.join(sessions.where("session_with_purchase = 1"), "user_id").count()
