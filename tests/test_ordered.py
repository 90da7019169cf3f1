"""Sliced windows give exactly what whole-group windows give, for any slice width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.operators import ordered


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for i in range(600):
        # one hot group holding most rows, a NULL group, and a spread of small groups
        g = rng.choice(["hot"] * 6 + [None, "a", "b", "c"])
        data.append((g, rng.randint(0, 5000), i, rng.choice(["x", "y", None]), rng.randint(0, 1)))
    return spark.createDataFrame(data, "g string, ts long, seq long, v string, flag long")


@pytest.mark.parametrize("width", [1, 37, 10_000])
def test_sliced_matches_plain_windows(rows, width):
    order = ["ts", "seq"]
    sliced = ordered.with_slices(rows, ["g"], "ts", width)
    got = ordered.row_numbers(sliced, order, "rn")
    got = ordered.neighbours(got, order, "v", "prev", "next")
    got = ordered.drop_slices(ordered.number_runs(got, order, "v", "run_prev", "run_next", "run"))
    w = Window.partitionBy("g").orderBy(*order)
    begins = rows.withColumn("begins", F.when(F.col("v") == F.lag("v").over(w), 0).otherwise(1))
    want = begins.select(
        "*",
        F.row_number().over(w).cast("long").alias("rn"),
        *(F.lag("v").over(w).alias(c) for c in ("prev", "run_prev")),
        *(F.lead("v").over(w).alias(c) for c in ("next", "run_next")),
        F.sum("begins").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("run"),
    )
    cols = ["g", "ts", "seq", "v", "rn", "prev", "next", "run_prev", "run_next", "run"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str
    )


@pytest.mark.parametrize("width", [1, 37, 10_000])
def test_last_marked_matches_brute_force(spark, rows, width):
    order = ["ts", "seq"]
    marked = rows.withColumn("m", F.col("flag") == 1).withColumn(
        "ts", F.when(F.col("seq") % 97 == 0, F.lit(None)).otherwise(F.col("ts"))
    )
    sliced = ordered.with_slices(marked, ["g"], "ts", width)
    got = ordered.drop_slices(ordered.last_marked(sliced, order, "m", "seq", "last"))
    data = [tuple(r) for r in marked.select("g", "ts", "seq", "m").collect()]
    want = {}
    for g, ts, seq, _ in data:
        key = (ts is not None, ts, seq)
        earlier = [
            (t2 is not None, t2, s2) for g2, t2, s2, m2 in data if g2 == g and m2 and (t2 is not None, t2, s2) <= key
        ]
        want[seq] = max(earlier)[2] if earlier else None
    assert {r.seq: r["last"] for r in got.select("seq", "last").collect()} == want


@pytest.mark.parametrize("width", [1, 37, 10_000])
def test_next_marked_matches_brute_force(spark, rows, width):
    order = ["ts", "seq"]
    marked = rows.withColumn("m", F.col("flag") == 1).withColumn(
        "ts", F.when(F.col("seq") % 89 == 0, F.lit(None)).otherwise(F.col("ts"))
    )
    sliced = ordered.with_slices(marked, ["g"], "ts", width)
    got = ordered.drop_slices(ordered.last_marked(sliced, order, "m", "seq", "nxt", backward=True))
    data = [tuple(r) for r in marked.select("g", "ts", "seq", "m").collect()]
    want = {}
    for g, ts, seq, _ in data:
        key = (ts is not None, ts, seq)
        later = [
            (t2 is not None, t2, s2) for g2, t2, s2, m2 in data if g2 == g and m2 and (t2 is not None, t2, s2) >= key
        ]
        want[seq] = min(later)[2] if later else None
    assert {r.seq: r["nxt"] for r in got.select("seq", "nxt").collect()} == want


@pytest.mark.parametrize("width", [1, 1_000_000])
def test_visit_tagging_ignores_slice_width(spark, tiny, width):
    import dataclasses

    from shopflow.config import DEFAULT_CONFIG
    from shopflow.operators import pages
    from shopflow.plans.models import events_frame

    events = events_frame(spark, tiny)
    narrow = dataclasses.replace(DEFAULT_CONFIG, slice_micros=width)
    for build in (pages.events_mapped, pages.unique_pages):
        want = sorted(map(tuple, build(events).collect()), key=str)
        assert sorted(map(tuple, build(events, narrow).collect()), key=str) == want



@pytest.mark.parametrize("backward", [False, True])
def test_carry_keeps_null_values_of_marked_rows(spark, rows, backward):
    order = ["ts", "seq"]
    marked = rows.withColumn("m", F.col("flag") == 1)
    sliced = ordered.with_slices(marked, ["g"], "ts", 37)
    got = ordered.drop_slices(ordered.last_marked(sliced, order, "m", "v", "near", backward=backward))
    data = [tuple(r) for r in marked.select("g", "ts", "seq", "v", "m").collect()]
    want = {}
    for g, ts, seq, _, _ in data:
        hits = [
            ((t2, s2), v2)
            for g2, t2, s2, v2, m2 in data
            if g2 == g and m2 and ((t2, s2) >= (ts, seq) if backward else (t2, s2) <= (ts, seq))
        ]
        want[seq] = (min(hits) if backward else max(hits))[1] if hits else None
    assert {r.seq: r["near"] for r in got.select("seq", "near").collect()} == want
