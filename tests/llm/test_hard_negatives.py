"""Hard negatives, against scoring all pairs of made-up vectors."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shopflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>"


def brute(rows, is_anchor):
    rows = [(i, label, [math.floor(x * 256) for x in v]) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    last = 1 << 63
    found = []
    for a, (anchor, label, q) in enumerate(rows):
        if anchor is None or not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v, strict=False)), last if i is None else i, other == label) for k, (i, other, v) in enumerate(rows) if k != a)
        for positive, pid, _ in [s for s in scored if s[2]][:5]:
            hits = [s for s in scored if not s[2] and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            found += [(anchor, pid, rank, nid, -positive, -score) for rank, (score, nid, _) in enumerate(hits[:10], 1)]
    return sorted(found)


def mined(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("taken")).repartition(3)
    return sorted(tuple((1 << 63) if x is None else x for x in r) for r in hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect())


def test_same_as_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET", 64)
    monkeypatch.setattr(hard_negatives, "BLOCK", 8)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(12)] for _ in range(5)]
    rows = []
    for i in range(500):
        label = draw.randrange(5)
        scale = draw.choice([0.2, 1, 1, 3])
        rows.append((i, label if i % 7 else (label + 1) % 5, [scale * (c + draw.gauss(0, 0.7)) for c in centres[label]]))
    rows += [(500 + k, k % 5, rows[3][2]) for k in range(20)]
    rows += [(600, None, rows[0][2]), (610, 1, None), (620, 1, [1.0, None]), (630, 2, [float("nan")]), (640, 2, [float("inf")])]
    rows += [(650, 3, []), (660, 3, [0.0] * 12), (670, 2, rows[1][2][:7]), (None, 1, rows[10][2]), rows[20], rows[20]]
    # Single precision, as the table has it.
    rows = [(r.vec_id, r.label, r.embedding) for r in spark.createDataFrame(rows, SCHEMA).collect()]
    want = brute(rows, lambda i: i % 10 == 0)
    assert len(want) > 1000
    assert mined(spark, rows) == want


def test_nothing_to_mine(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, 1, [1.0]), (1, 1, [1.0])]) == []
    assert mined(spark, [(1, 1, [1.0]), (2, 2, [1.0])]) == []
