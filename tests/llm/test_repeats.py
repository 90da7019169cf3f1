"""Repeated passages, against a search that remembers every string; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopflow.llm import repeated_passages
from shopflow.llm.repeated_passages import MATCH

WORDS = ["alpha", "be", "gam", "delta", "é", "zeta eta", "x"]


def brute(texts):
    """What is left of each text, in the order given."""
    seen, left = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - MATCH + 1):
            string = data[at : at + MATCH]
            if string in seen:
                gone[at : at + MATCH] = b"\1" * MATCH
            seen.add(string)
        left.append(bytes(c for c, g in zip(data, gone, strict=True) if not g))
    return left


def made_up():
    draw = random.Random(5)
    some = lambda low, high: " ".join(draw.choice(WORDS) for _ in range(draw.randint(low, high)))
    passages = [some(20, 80) for _ in range(8)]
    texts = ["".join(draw.choice(passages) if draw.random() < 0.6 else some(1, 60) for _ in range(draw.randint(0, 6))) for _ in range(120)]
    edited = [t[: len(t) // 2] + "#" + t[len(t) // 2 + 1 :] for t in texts[::4]]
    return [*texts, *edited, "a" * 3000, "a" * 99, "a" * 100, None, "ab" * 400, "b" + "ab" * 300 + "c"]


def test_bytes_of_repeated_strings_go(spark):
    texts = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("same", F.lit("taken")).repartition(5)
    rows = {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    assert len(rows) == len(texts)
    for doc, left in enumerate(brute(texts)):
        data = (texts[doc] or "").encode()
        assert bytes(rows[doc].kept) == left
        runs = [(r.start, r.stop) for r in rows[doc].removed]
        assert sum(b - a for a, b in runs) == len(data) - len(left)
        assert all(b < c for (_, b), (c, _) in zip(runs, runs[1:], strict=False))


def test_equal_rows_and_missing_ids(spark):
    text, other = "one two three " * 20, "four five six " * 20
    docs = spark.createDataFrame([(1, text), (1, text), (1, text), (None, text), (None, other), (None, None)], "doc_id long, text string")
    rows = repeated_passages.without_repeats(docs).collect()
    whole = [len(r.kept) for r in rows if r.doc_id == 1]
    first = len(brute([text])[0])
    assert sorted(whole) == [0, 0, first]
    assert sorted(len(r.kept) for r in rows if r.doc_id is None) == [0, 0, len(brute([other])[0])]
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0
