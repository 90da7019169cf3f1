"""Key events of stored sessions follow later runs; products keep their latest details. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow.operators import events as ev
from shopflow.operators.products import products
from shopflow.plans import key_events
from shopflow.plans.common import raw_events, session_store
from shopflow.sources.stored import read_stored
from tests.builders import event, param, raw

START = 1_757_500_000_000_000


def _rows(df):
    return sorted(str(r) for r in df.select(sorted(df.columns)).collect())


def test_later_runs_equal_one_run(spark, tiny, workdir):
    """Runs day by day, with a shard that grows in between, give what a single run over everything gives."""
    folder, late = f"{workdir}/in", F.col("event_timestamp") % 5 == 0
    export = raw_events(spark, tiny)
    export.where(~late).write.parquet(f"{folder}/raw_events.parquet")
    session_store(spark, tiny).write.parquet(f"{folder}/session_store.parquet")
    table, store = f"{workdir}/sessions", f"{workdir}/store"
    run = lambda day, into=table: key_events.add_session_key_events(spark, folder, day, ("view_cart", "scroll"), into, store)
    run("2025-09-13")
    run("2025-09-14")
    before = set(read_stored(spark, table).inputFiles())
    export.where(late).write.mode("append").parquet(f"{folder}/raw_events.parquet")
    spark.catalog.refreshByPath(f"{folder}/raw_events.parquet")
    got = run("2025-09-15")
    assert _rows(got) == _rows(run("2025-09-15", f"{workdir}/at-once"))
    assert set(read_stored(spark, table).inputFiles()) != before
    assert _rows(run("2025-09-15")) == _rows(got)
    assert "session_with_scroll" in got.columns and got.where("session_with_scroll = 1").count()


def test_unknown_key_event_is_an_error(spark, tiny):
    with pytest.raises(ValueError, match="no_such_event"):
        key_events.add_session_key_events(spark, tiny, key_events=["no_such_event"])


def _item(item_id, **given):
    fields = ("item_name", "item_brand", "item_variant", "item_category", "price", "quantity", "item_revenue")
    return {"item_id": item_id, **{f: given.get(f) for f in fields}}


def test_products_take_the_latest_value_of_each_field(spark):
    ad = lambda name: [param("ecomm_prodid", string=name)]
    rows = [
        event(START + 1, items=[_item("a", item_name="Old", price=5.0, item_variant="m"), _item(None, item_name="lost")], extra=ad("two-items")),
        event(START + 3, items=[_item("a", item_name="New", price=7.0, item_variant="b")], extra=ad("ad-1")),
        event(START + 3, items=[_item("a", item_name="Newer", item_brand="B")]),
        event(START + 9, items=[_item("a", price=5.0)], extra=ad("ad-1")),
        event(START + 4, items=[_item("z")]),
        event(START + 5, items=[]),
        event(START + 6),
    ]
    found = {r.item_id: r for r in products(ev.events_all(raw(spark, rows + rows[:2]))).collect()}
    a, z = found.pop("a"), found.pop("z")
    assert not found
    assert (a.item_name, a.item_brand, a.item_category, a.price) == ("Newer", "B", None, 5.0)
    assert (a.item_variants, a.ecomm_prodids) == (["b", "m"], ["ad-1"])
    assert [(p.price, p.first_ts - START, p.last_ts - START) for p in a.prices] == [(5.0, 1, 9), (7.0, 3, 3)]
    assert (a.first_seen_ts - START, a.last_seen_ts - START) == (1, 9)
    assert (z.item_name, z.price, z.item_variants, z.ecomm_prodids, z.prices) == (None, None, [], [], [])
