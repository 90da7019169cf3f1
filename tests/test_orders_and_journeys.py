"""Orders, funnels, searches and attribution on small made-up rows, and the repaired sessions table."""

from __future__ import annotations

import dataclasses
import os
import statistics

from shopflow.config import DEFAULT_CONFIG
from shopflow.operators import events as ev
from shopflow.operators import journeys, orders
from shopflow.operators import sessions as ss
from tests.builders import event, param, raw

MINUTE = 60_000_000
START = 1_757_500_000_000_000


def flat(spark, rows):
    return ev.events_all(raw(spark, rows))


def test_order_sent_twice_counts_once(spark):
    item = {f: None for f in ("item_name", "item_brand", "item_variant", "item_category", "price", "quantity", "item_revenue")}
    ecommerce = {f: None for f in ("total_item_quantity", "purchase_revenue_in_usd", "unique_items")}
    rows = []
    for at, order_id, revenue, ids in ((2, "T1", 5.0, "ba"), (1, "T1", 7.0, "c"), (3, " ", 1.0, "a"), (3, None, 2.0, ""), (4, None, None, "a")):
        row = event(START + at, "purchase", items=[{"item_id": i, **item} for i in ids])
        rows.append(row | {"ecommerce": {"transaction_id": order_id, "purchase_revenue": revenue, **ecommerce}})
    found = orders.orders(flat(spark, rows))
    assert {(r.transaction_id, r.order_ts - START, r.revenue, "".join(r.item_ids), r.hits) for r in found.collect()} == {
        ("T1", 1, 7.0, "abc", 2),
        (None, 3, 2.0, "a", 2),
        (None, 4, None, "a", 1),
    }
    pairs = {(r.item_a, r.item_b): (r.orders_both, r.orders_a, r.lift) for r in orders.bought_together(found).collect()}
    assert pairs == {("a", "b"): (1, 3, 1.0), ("a", "c"): (1, 3, 1.0), ("b", "c"): (1, 1, 3.0)}


def test_funnel_takes_any_steps_in_order(spark):
    names = {1: ("scroll", "search", "purchase"), 2: ("search", "scroll"), 3: ("scroll", "scroll", "search")}
    rows = [event(START + k * MINUTE, name, session=s) for s, listed in names.items() for k, name in enumerate(listed)]
    events = flat(spark, rows)
    progress = journeys.funnel_progress(journeys.funnel_hits(events, ["scroll", "search", "purchase", "click"]), ss.sessions(events), ["scroll", "search", "purchase", "click"])
    found = {r.step: (r.with_event, r.reached, r.step_rate, r.median_micros) for r in journeys.funnel_step_conversion(progress).collect()}
    assert found == {
        "scroll": (3, 3, 1.0, None),
        "search": (3, 2, 2 / 3, 1.5 * MINUTE),
        "purchase": (1, 1, 0.5, MINUTE),
        "click": (0, 0, 0.0, None),
    }


def test_medians_are_exact(spark):
    values = {"odd": [5, 1 << 40, 7], "far": [0, 3, 1 << 30, 1 << 31], "same": [4] * 6, "one": [9]}
    rows = [(k, v) for k, listed in values.items() for v in listed] + [("one", None)]
    found = journeys.medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v").collect()
    assert {r.k: r["median"] for r in found} == {k: statistics.median(v) for k, v in values.items()}


def test_search_terms_share_one_spelling(spark):
    searches = ["Crème  Brûlée", " crème brûlée ", "creme brulee", "  "]
    rows = [event(START + k, "search", session=k, extra=[param("search_term", string=t)]) for k, t in enumerate(searches)]
    rows += [event(START, "view_item", session=0), event(START, "view_item", session=1)]
    found = {r.term: (r.sessions, r.view_sessions) for r in journeys.search_term_performance(flat(spark, rows)).collect()}
    assert found == {"crème brûlée": (2, 1), "creme brulee": (1, 0)}


def test_sessions_take_the_chosen_traffic_source(spark):
    row = event(START, traffic={"source": "first", "medium": None, "name": None}) | {
        "session_traffic_source_last_click": {"manual_campaign": {"source": "last", "medium": None, "campaign_name": None}},
        "collected_traffic_source": {"manual_source": "own", "manual_medium": None, "manual_campaign_name": None, "gclid": None},
    }
    for chosen, source in (("first_touch", "first"), ("last_click", "last"), ("collected", "own")):
        cfg = dataclasses.replace(DEFAULT_CONFIG, traffic=chosen)
        assert ss.sessions(flat(spark, [row]), cfg).first().traffic_source == source


def test_funnel_steps_are_a_setting(spark):
    steps = (("session_with_search", "search_value", "search"), ("session_with_purchase", None, "purchase"))
    cfg = dataclasses.replace(DEFAULT_CONFIG, funnel=steps)
    rows = [event(START), event(START + 1, name="search", extra=[param("value", integer=3)])]
    got = ss.sessions(flat(spark, rows), cfg)
    assert got.columns == ss.session_columns(cfg) and "session_with_item_view" not in got.columns
    row = got.first()
    assert (row.session_with_search, row.search_value, row.session_with_purchase) == (1, 3.0, 0)
