"""Jobs over the whole export shuffle the columns they need, not whole export rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shopflow.operators import events as ev
from shopflow.operators import ordered
from shopflow.operators import pages as pg
from shopflow.operators import quality as qa
from shopflow.operators import sessions as ss
from shopflow.plans import common, models, orders, pages, reports
from tests.builders import event, param, raw

T0 = 1757500000000000


def _shuffled(df, capsys):
    """The columns that each shuffle of the plan takes."""
    df.explain("formatted")
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)


@pytest.mark.parametrize(
    "job",
    [
        models.sessions_frame,
        models.details_frame,
        pages.canonicalize_urls,
        reports.device_funnel,
        reports.checkout_abandonment,
        reports.campaign_performance,
        reports.channel_conversion_daily,
    ],
)
def test_parameter_lists_stay_where_they_are(spark, tiny, capsys, job):
    shuffled = _shuffled(job(spark, tiny), capsys)
    assert shuffled and not any("event_params" in columns for columns in shuffled)


def test_details_equal_those_of_the_event_model(spark):
    rows = [event(T0, name, url=f"https://shop.example/{k}") for k, name in enumerate(["scroll", "page_view", "click"])]
    rows += [event(T0, "add_to_cart", params=[]), event(T0 + 1, extra=[param("value", dbl=2.5)]), event(T0, user=None)]
    rows += [event(T0, session=s, extra=[param("source", "news")]) for s in (3, 2, None)]
    got, want = ev.event_details(raw(spark, rows)), ev.pivot_event_details(ev.events_all(raw(spark, rows)))
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_repeats_are_counted_by_hashes_of_whole_rows(spark, capsys):
    source = lambda **given: {"name": None, "medium": None, "source": None} | given
    once = [event(T0, traffic=t) for t in (None, source(), source(medium="a"), source(source="a"), source(medium="a", source=""))]
    once += [event(T0, params=p) for p in ([], [param("a")], [param("a", "")], [param("a"), param(None)], [param(None), param("a")])]
    once += [event(T0, params=[param("v", flt=1.0)]), event(T0, params=[param("v", dbl=1.0)]), event(T0, params=[param("v", integer=1)])]
    repeats = qa.repeated_rows(raw(spark, once + once[2:5] + once[2:3]))
    assert repeats.first()[0] == 4
    assert not any("event_params" in columns for columns in _shuffled(repeats, capsys))
    zeros = raw(spark, [event(T0, params=[param("v", dbl=z)]) for z in (0.0, -0.0)])
    assert qa.repeated_rows(zeros).first()[0] == qa.dedupe_raw_events(zeros).agg(F.sum(F.col("copies") - 1)).first()[0]


@pytest.mark.parametrize(
    "job",
    [
        reports.cohort_retention_weekly,
        orders.build_orders,
        reports.device_funnel,
        reports.checkout_abandonment,
        reports.campaign_performance,
        reports.channel_conversion_daily,
    ],
)
def test_jobs_that_need_no_event_numbers_number_no_events(spark, tiny, monkeypatch, job):
    def numbered(*_):
        raise AssertionError("events were numbered")

    monkeypatch.setattr(ev, "number_narrow", numbered)
    monkeypatch.setattr(ev, "events_all", numbered)
    monkeypatch.setattr(models, "_current", lambda *_: None)
    assert job(spark, tiny).count()


def test_sessions_without_event_numbers_equal_the_session_model(spark, tiny):
    # Ties in time are decided by name, URL and further fields, and an event without parameters opens no session.
    rows = [event(T0, name, url=f"https://shop.example/{k}") for k, name in enumerate(["scroll", "page_view", "click"])]
    rows += [event(T0 - 1, params=[]), event(T0, "click", url="https://shop.example/0", traffic={"name": "n", "medium": None, "source": "s"})]
    rows += [event(T0 + 5, "purchase", extra=[param("value", dbl=2.5)]), event(T0, user=None), event(T0, session=None)]
    for made in (raw(spark, rows), common.raw_events(spark, tiny)):
        want = ss.sessions_from_details(ev.event_details(made)).drop("event_counter")
        got = ss.sessions_from_entries(ev.entry_details(made))
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_distinct_rows_are_not_shuffled_to_find_repeated_ones(spark, tiny, capsys):
    whole = common.raw_events(spark, tiny)
    few = F.broadcast(qa.repeated_hashes(whole).localCheckpoint())
    deduped = qa.dedupe_raw_events(whole, few)
    assert len([columns for columns in _shuffled(deduped, capsys) if "event_params" in columns]) == 1
    # Hashes pass over NULLs, so these two rows share one, yet they differ.
    alike = [event(T0, params=[param("a"), param(None)]), event(T0, params=[param(None), param("a")])]
    assert sorted(r.copies for r in qa.dedupe_raw_events(raw(spark, [*alike, alike[0]])).collect()) == [1, 2]


def test_stored_rows_keep_their_partitioning(spark, capsys):
    rows = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    stored = ordered.stored_in_place(rows.repartition("k"))
    assert not _shuffled(stored.groupBy("k").agg(F.max("id")), capsys)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("model", [pg.unique_pages, pg.events_mapped])
def test_stored_pages_are_not_shuffled_again(spark, tiny, capsys, model):
    shuffled = _shuffled(model(pages.page_events(spark, tiny)), capsys)
    assert shuffled and not any("page_type" in columns for columns in shuffled)
