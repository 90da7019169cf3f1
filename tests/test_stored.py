"""Stored tables: replacement in one step, whatever point a job stops at."""

from __future__ import annotations

import datetime as dt

import pytest

from shopflow.sources import stored

SCHEMA = "id long, day date, note string"
DAYS = [dt.date(2025, 9, d) for d in range(1, 5)]


def _rows(df):
    return sorted((r.id, r.day, r.note) for r in df.collect())


def test_only_written_and_touched_partitions_change(spark, workdir):
    path = f"{workdir}/t"
    first = [(1, DAYS[0], "a"), (2, DAYS[1], "b"), (3, DAYS[2], "c"), (4, None, "d")]
    stored.replace_partitions(spark.createDataFrame(first, SCHEMA), path, ["day"], built_from={"export": 1})
    before = {f.split("write=")[1]: f for f in stored.read_stored(spark, path).inputFiles()}
    touched = spark.createDataFrame([(DAYS[0],), (DAYS[1],), (DAYS[3],)], "day date")
    # The new rows come from the table itself.
    moved = stored.read_stored(spark, path).where("id = 2").selectExpr("id + 10 as id", "day", "note")
    table = stored.replace_partitions(moved, path, ["day"], touched, {"users": 7})
    assert _rows(table) == [(3, DAYS[2], "c"), (4, None, "d"), (12, DAYS[1], "b")]
    kept = [f for f in table.inputFiles() if f.split("write=")[1] in before]
    assert len(kept) == 2
    assert stored.changed_since(spark, path, 1) == ["2025-09-01", "2025-09-02"]
    assert stored.covers(spark, path) == {"export": 1, "users": 7}
    assert stored.read_stored(spark, path, ["note"]).columns == ["note"]
    assert stored.superseded(spark, path) == [] and stored.superseded(spark, path, 2) == []


@pytest.mark.parametrize("stop_at", ["_publish", "_found"])
def test_a_stop_leaves_the_old_table_whole(spark, workdir, monkeypatch, stop_at):
    path = f"{workdir}/t"
    old = [(k, day, "old") for k, day in enumerate(DAYS)]
    new = spark.createDataFrame([(k, day, "new") for k, day in enumerate(DAYS[:2])], SCHEMA)
    stored.replace_partitions(spark.createDataFrame(old, SCHEMA), path, ["day"])

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(stored, stop_at, stopped)
        with pytest.raises(KeyboardInterrupt):
            stored.replace_partitions(new, path, ["day"])
    assert _rows(stored.read_stored(spark, path)) == old
    again = stored.replace_partitions(new, path, ["day"])
    assert _rows(again) == [(k, day, "new" if k < 2 else "old") for k, day in enumerate(DAYS)]
    # What the stopped write left is known to be unused.
    assert len(stored.superseded(spark, path)) == 1


def test_whole_and_empty_tables(spark, workdir):
    path = f"{workdir}/t"
    frame = spark.createDataFrame([(1, DAYS[0], "a")], SCHEMA)
    stored.replace_partitions(frame, path)
    assert stored.replace_partitions(frame.limit(0), path).count() == 0
    days = stored.replace_partitions(spark.createDataFrame([(1, d, "a") for d in DAYS], SCHEMA), f"{workdir}/w", ["day"])
    assert stored.replace_partitions(days.where("day = '2025-09-03'"), f"{workdir}/w", ["day"], whole=True).count() == 1
    assert len(stored.changed_since(spark, f"{workdir}/w", 1)) == 4
    assert stored.version(spark, path) == 2 and len(stored.superseded(spark, path)) == 1
    assert stored.replace_partitions(frame.limit(0), f"{workdir}/e", ["day"]).columns == ["id", "day", "note"]
    with pytest.raises(FileNotFoundError):
        stored.read_stored(spark, f"{workdir}/none")
