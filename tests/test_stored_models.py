"""Models kept up to date shard by shard equal those built at once, and leave other dates alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopflow.operators import pages as pg
from shopflow.plans import models, pages, stored_models, users
from shopflow.plans.common import raw_events
from shopflow.sources import stored
from shopflow.sources.stored import read_stored

LATE = "20250920"


@pytest.fixture()
def delivered(spark, tiny, workdir):
    """The export up to 2025-09-16, with two hits of the 5th that come on the 20th."""
    folder = f"{workdir}/in"
    raw = raw_events(spark, tiny).where("event_date <= '20250916'")
    late = raw.where("event_date = '20250905' and event_name = 'page_view'").orderBy("event_timestamp", "user_pseudo_id").limit(2)
    late = late.withColumn("event_date", F.lit(LATE)).withColumn("event_timestamp", F.col("event_timestamp") + 7)
    raw.unionByName(late).write.parquet(f"{folder}/raw_events.parquet")
    return folder


def _rows(df):
    return sorted((str(r) for r in df.select(sorted(df.columns)).collect()))


def test_shard_by_shard_equals_one_build(spark, delivered, workdir, monkeypatch):
    root = f"{workdir}/models"
    for shard in ("20250912", "20250913"):
        stored_models.update_all_models(spark, delivered, shard, root)
    # The next run is stopped between two models.
    with monkeypatch.context() as patch:
        patch.setitem(stored_models.PAGE_MODELS, "events_mapped", None)
        with pytest.raises(TypeError):
            stored_models.update_all_models(spark, delivered, "20250916", root)
    stored_models.update_all_models(spark, delivered, "20250916", root)
    before = {name: set(read_stored(spark, f"{root}/{name}").inputFiles()) for name in stored_models.MODELS}
    summary = stored_models.update_all_models(spark, delivered, LATE, root)
    built = {
        "events_all": models.events_frame(spark, delivered),
        "all_pages": pages.build_all_pages(spark, delivered),
        "events_mapped": pages.build_events_mapped(spark, delivered, f"{workdir}/mapped"),
        "unique_pages": pages.build_unique_pages(spark, delivered),
        "sessions": models.sessions_frame(spark, delivered),
        "users": users.build_users(spark, delivered),
    }
    for name, want in built.items():
        assert _rows(read_stored(spark, f"{root}/{name}")) == _rows(want), name
    # Hits that came fifteen days late change their own date; only endless groups reach further.
    written = [f for f in read_stored(spark, f"{root}/events_all").inputFiles() if f not in before["events_all"]]
    assert written and all("date_ist=2025-09-05" in f for f in written)
    totals = {r.model: r.n for r in summary.groupBy("model").agg(F.sum("rows").alias("n")).collect()}
    assert totals["events_all"] == totals["all_pages"] == totals["events_mapped"] == built["events_all"].count()
    versions = [stored.version(spark, f"{root}/{name}") for name in stored_models.MODELS]
    assert _rows(stored_models.update_all_models(spark, delivered, LATE, root)) == _rows(summary)
    assert versions == [stored.version(spark, f"{root}/{name}") for name in stored_models.MODELS]


def test_page_models_share_their_page_rows(spark, delivered, workdir, monkeypatch):
    stored_pages, sliced = [], pg._sliced_pages
    monkeypatch.setattr(pg, "_sliced_pages", lambda *args: stored_pages.append(1) or sliced(*args))
    for shard in ("20250912", "20250913"):
        stored_models.update_all_models(spark, delivered, shard, f"{workdir}/models")
    assert len(stored_pages) == 2


def test_late_shard_rebuilds_its_dates_only(spark, delivered, workdir):
    table = f"{workdir}/events"
    for shard in ("20250904", "20250905", "20250906"):
        stored_models.refresh_events_incremental(spark, delivered, shard, table)
    got = stored_models.refresh_events_incremental(spark, delivered, LATE, table)
    full = models.events_frame(spark, delivered).where(F.col("date_ist") == dt.date(2025, 9, 5))
    # Shards in between were taken in as well, but only this one's dates are returned.
    assert _rows(got) == _rows(full)
    assert _rows(stored_models.refresh_events_incremental(spark, delivered, LATE, table)) == _rows(full)
    early = stored_models.refresh_events_incremental(spark, delivered, "20250905", table)
    assert 0 < early.where("date_ist = '2025-09-05'").count() < full.count()
