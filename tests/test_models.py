"""Event, page, session and user models on small made-up exports with awkward rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflow.operators import events as ev
from shopflow.operators import merge as mg
from shopflow.operators import pages as pg
from shopflow.operators import sessions as ss
from shopflow.operators import users as us
from shopflow.schemas import EVENTS_ALL_COLUMNS, SESSION, SESSION_COLUMNS
from tests.builders import SHOP, event, param, raw

A, B = f"{SHOP}/a", f"{SHOP}/b"
T0 = 1757500000000000  # 2025-09-10 local


def _pages(spark, rows):
    return pg.all_pages(ev.events_all(raw(spark, rows))).orderBy("event_ts")


def test_events_all_shape_and_repeats(spark):
    rows = [event(T0, url=A), event(T0, url=A), event(T0 + 1, name="Purchase"), event(T0 + 2, params=[])]
    out = ev.events_all(raw(spark, rows))
    assert tuple(out.columns) == EVENTS_ALL_COLUMNS
    assert out.count() == 3  # 'Purchase' is not allow-listed; repeats and empty params stay
    assert sorted(r.event_counter for r in out.collect()) == [1, 2, 3]


def test_numbering_ties_and_midnight_restart(spark):
    midnight = 1757529000000000  # 2025-09-11 00:00 Asia/Kolkata
    rows = [
        event(T0, name="session_start", url=A),
        event(T0, name="page_view", url=A),
        event(midnight - 2, url=A),
        event(midnight + 1, url=B),
    ]
    out = ev.events_all(raw(spark, rows)).orderBy("event_ts", "event").collect()
    assert [(r.event, r.event_counter) for r in out][:2] == [("page_view", 1), ("session_start", 2)]
    assert out[-1].event_counter == 1  # a new local day starts a new count


def test_revisit_and_null_url_visits(spark):
    revisit = _pages(spark, [event(T0 + i, url=u) for i, u in enumerate([A, A, B, A])])
    assert [r.new_page for r in revisit.collect()] == [1, 0, 1, 1]
    nums = pg.number_page_visits(ev.events_all(raw(spark, [event(T0 + i, url=u) for i, u in enumerate([A, A, B, A])])))
    assert [r.page_num for r in nums.orderBy("event_ts").collect()] == [1, 1, 2, 3]
    gaps = _pages(spark, [event(T0 + i, url=u) for i, u in enumerate([A, None, A])]).collect()
    assert [r.new_page for r in gaps] == [1, 1, 1]
    assert [r.landing_page for r in gaps] == [1, 0, 1]
    assert [r.exit_page for r in gaps] == [1, 0, 1]


def test_visits_worked_out_by_hand(spark):
    """Two hits on A, one on B, and A again: three visits, the last of which ends the session."""
    events = ev.events_all(raw(spark, [event(T0 + i, url=u) for i, u in enumerate([A, A, B, A])]))
    visits = pg.unique_pages(events)
    got = visits.select("unique_page_num", "page_location", "page_load_ts", "last_event_ts", "next_page_location", "landing_page", "exit_page")
    want = [(1, A, T0, T0 + 1, B, 1, 0), (2, B, T0 + 2, T0 + 2, A, 0, 0), (3, A, T0 + 3, T0 + 3, None, 0, 1)]
    assert sorted(map(tuple, got.collect())) == want
    mapped = pg.events_mapped(events)
    rows = pg.order_timeline(mapped).select("event_ts", "page_num", "first_event_ts", "last_event_ts").collect()
    assert list(map(tuple, rows)) == [(T0, 1, T0, T0 + 1), (T0 + 1, 1, T0, T0 + 1), (T0 + 2, 2, T0 + 2, T0 + 2), (T0 + 3, 3, T0 + 3, T0 + 3)]
    kinds = pg.split_page_events(pg.all_pages(events)).orderBy("event_ts").select("kind").collect()
    assert [r.kind for r in kinds] == ["new", "repeat", "new", "new"]
    assert [r.unique_page_num for r in pg.order_visits(visits).collect()] == [1, 2, 3]


def test_visit_entry_keeps_null_referrer(spark):
    rows = [event(T0, url=A), event(T0 + 1, url=A, referrer=B)]
    mapped = pg.events_mapped(ev.events_all(raw(spark, rows))).collect()
    assert {r.first_page_ref for r in mapped} == {None}
    visits = pg.unique_pages(ev.events_all(raw(spark, rows))).collect()
    assert len(visits) == 1 and visits[0].last_event_ts == T0 + 1 and visits[0].exit_page == 1


def test_null_session_ids_form_their_own_group(spark):
    rows = [event(T0, session=None, url=A), event(T0 + 1, session=None, url=B), event(T0 + 2, url=A)]
    pages = _pages(spark, rows).collect()
    assert [(r.prev_page, r.next_page) for r in pages] == [(None, B), (A, None), (None, None)]
    assert ss.sessions(ev.events_all(raw(spark, rows))).count() == 1  # NULL ids never make a session


def test_sessions_first_event_funnel_and_channel(spark):
    def value(v):
        return [param("value", dbl=v)]

    rows = [
        event(T0, name="page_view", url=A, extra=[param("source", string="google"), param("medium", string="cpc")]),
        event(T0 + 5, name="purchase", extra=value(10.0)),
        event(T0 + 9, name="purchase", extra=value(30.0)),
        event(T0 + 3, name="view_item", url=B),
    ]
    row = ss.sessions(ev.events_all(raw(spark, rows))).collect()[0]
    assert (row.session_type, row.landing_page, row.event) == ("paid", A, "page_view")
    assert (row.session_with_purchase, row.purchase_value, row.session_with_item_view) == (1, 30.0, 1)
    assert (row.session_with_adds_to_cart, row.add_to_cart_value) == (0, None)
    assert row.session_duration_micros == 9


def test_session_rows_worked_out_by_hand(spark):
    """Two sessions of one user across midnight, and one of another user that only looks at products."""
    midnight = 1757529000000000  # 2025-09-11 00:00 Asia/Kolkata
    phone = {"category": "mobile", "web_info": {"browser": "Firefox"}}
    india = {"country": "India", "region": "Kerala", "city": "Kochi"}
    news = {"name": "(direct)", "medium": "email", "source": "news"}
    tagged = [param(k, string=v) for k, v in (("source", "news"), ("medium", "email"), ("campaign", "autumn"), ("campaign_id", "7"))]
    at = dict(device=phone, geo=india, traffic=news)
    hits = [
        event(midnight - 10, url=A, name="session_start", extra=tagged, **at),
        event(midnight - 10, url=A, name="page_view", **at),
        event(midnight - 4, url=B, name="add_to_cart", extra=[param("value", integer=5)], **at),
        event(midnight + 6, url=B, name="add_to_cart", extra=[param("value", dbl=3.5)], **at),
        event(midnight + 9, url=B, name="begin_checkout", **at),
        event(midnight + 20, session=200, url=B, name="purchase", extra=[param("value", flt=2.0)], **at),
        event(midnight + 30, user="u2", url=B, name="view_item"),
        event(midnight + 31, user="u2", url=A, name="view_item"),
        event(midnight + 99, user="u2", session=None, name="purchase"),
    ]
    rows = {(r.user_id, r.ga_session_id): r.asDict() for r in ss.sessions(ev.events_all(raw(spark, hits))).collect()}
    none = dict.fromkeys(SESSION_COLUMNS)
    steps = dict(session_with_item_view=0, session_with_purchase=0, session_with_adds_to_cart=0, session_with_checkouts=0)
    place = dict(device_category="mobile", device_web_info_browser="Firefox", country="India", region="Kerala", city="Kochi", traffic_name="(direct)", traffic_medium="email", traffic_source="news")
    # The page view sorts before the session start at the same moment, so the tags on the latter don't count.
    first = none | steps | place | dict(user_id="u1", ga_session_id=100, event_counter=1, event="page_view", session_type="organic", landing_page=A, session_start_ts=midnight - 10, date_ist=dt.date(2025, 9, 10))
    first |= dict(session_end_ts=midnight + 9, session_duration_micros=19, session_with_adds_to_cart=1, add_to_cart_value=5.0, session_with_checkouts=1)
    second = none | steps | place | dict(user_id="u1", ga_session_id=200, event_counter=3, event="purchase", session_type="organic", landing_page=B, session_start_ts=midnight + 20, date_ist=dt.date(2025, 9, 11))
    second |= dict(session_end_ts=midnight + 20, session_duration_micros=0, session_with_purchase=1, purchase_value=2.0)
    third = none | steps | dict(user_id="u2", ga_session_id=100, event_counter=1, event="view_item", session_type="organic", landing_page=B, session_start_ts=midnight + 30, date_ist=dt.date(2025, 9, 11))
    third |= dict(session_end_ts=midnight + 31, session_duration_micros=1, session_with_item_view=1)
    assert rows == {("u1", 100): first, ("u1", 200): second, ("u2", 100): third}
    funnel = ss.session_funnel(ev.pivot_event_details(ev.events_all(raw(spark, hits)))).where("user_id = 'u1' and ga_session_id = 100").first()
    assert (funnel.session_max_ts, funnel.session_with_adds_to_cart, funnel.add_to_cart_value) == (midnight + 9, 1, 5.0)
    assert (funnel.session_with_checkouts, funnel.checkout_value, funnel.session_with_purchase) == (1, None, 0)


def _session(spark, **values):
    base = {c: None for c in SESSION_COLUMNS}
    base.update(
        user_id="u1", ga_session_id=1, event_counter=1, event="page_view", session_type="organic",
        session_start_ts=100, date_ist=dt.date(2025, 9, 11), session_end_ts=100,
        session_with_item_view=0, session_with_purchase=0, session_with_adds_to_cart=0,
        session_with_checkouts=0, session_duration_micros=0,
    )
    base.update(values)
    return spark.createDataFrame([tuple(base[c] for c in SESSION_COLUMNS)], SESSION)


def test_stitch_policies(spark):
    stored = _session(spark, session_type="paid", session_start_ts=100, session_end_ts=150)
    fresh = _session(
        spark, session_type="organic", session_start_ts=200, session_end_ts=300,
        session_with_purchase=1, purchase_value=9.0, date_ist=dt.date(2025, 9, 12),
    )
    ref = mg.stitch_sessions(fresh, stored).collect()[0]
    assert (ref.session_type, ref.session_with_purchase, ref.session_duration_micros) == ("organic", 0, 200)
    comb = mg.stitch_sessions_combine(fresh, stored).collect()[0]
    assert (comb.session_type, comb.session_with_purchase, comb.purchase_value) == ("paid", 1, 9.0)
    assert (comb.session_start_ts, comb.session_end_ts, comb.session_duration_micros) == (100, 300, 200)


def test_lookback_dates(spark):
    as_of = dt.date(2025, 9, 15)
    rows = [_session(spark, ga_session_id=d, date_ist=as_of - dt.timedelta(days=d)) for d in (5, 4, 3, 2)]
    store = rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
    assert sorted(r.ga_session_id for r in mg.lookback_sessions(store, as_of).collect()) == [3, 4]


def test_upsert_keeps_one_row_per_delta_key(spark):
    store = _session(spark, session_end_ts=100).unionByName(_session(spark, session_end_ts=100))
    other = _session(spark, ga_session_id=2)
    delta = _session(spark, session_end_ts=120).unionByName(_session(spark, session_end_ts=200))
    out = mg.upserted(store.unionByName(other), delta).collect()
    assert sorted((r.ga_session_id, r.session_end_ts) for r in out) == [(1, 200), (2, 100)]


def test_user_without_stored_first_session_is_dropped(spark):
    rows = [event(T0, session=1, user="a"), event(T0 + 1, session=2, user="a"), event(T0 + 2, session=5, user="b")]
    events = ev.events_all(raw(spark, rows))
    sessions = ss.sessions(events).where(F.col("ga_session_id") != 1)
    assert [r.user_id for r in us.users(events, sessions).collect()] == ["b"]
    classes = us.classify_users(us.user_rollup(events)).collect()
    assert {r.user_class for r in classes} == {"unknown"}


def test_purchase_attribution_window_and_self_credit(spark):
    from shopflow.operators import reports as rp

    day = 86_400_000_000
    # (user, session, start, channel, purchased); made-up sessions around the 30-day edge.
    rows = [
        ("u1", 1, T0, "paid", 0),
        ("u1", 2, T0 + 30 * day, "organic", 1),  # exactly 30 days after the paid touch: credited
        ("u2", 1, T0, "paid", 0),
        ("u2", 2, T0 + 30 * day + 1, "organic", 1),  # one microsecond too late: organic
        ("u3", 1, T0, "paid", 0),
        ("u3", 2, T0 + day, "Internal channel", 1),  # its own channel is the latest touch
        ("u4", 7, T0, "organic", 1),
        ("u4", 8, T0, "paid", 1),  # same start: the larger session id comes later
        (None, 1, T0, "paid", 0),
        (None, 2, T0 + day, "organic", 1),
    ]
    sessions = spark.createDataFrame(
        [(u, s, t, c, p, 10.0 * p, "src", "med", "camp", dt.date(2025, 9, 10)) for u, s, t, c, p in rows],
        "user_id string, ga_session_id long, session_start_ts long, session_type string, "
        "session_with_purchase long, purchase_value double, ep_source string, ep_medium string, "
        "ep_campaign string, date_ist date",
    )
    got = {
        (r.user_id, r.ga_session_id): (r.credited_channel, r.credited_session_id)
        for r in rp.purchase_attribution(sessions).collect()
    }
    assert got == {
        ("u1", 2): ("paid", 1),
        ("u2", 2): ("organic", None),
        ("u3", 2): ("Internal channel", 2),
        ("u4", 7): ("organic", None),
        ("u4", 8): ("paid", 8),
        (None, 2): ("paid", 1),
    }
