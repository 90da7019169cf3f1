"""Conversation repair, against trying all edits; the turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from shopflow.llm import conversation_repair
from shopflow.llm.conversation_repair import Repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns, most_inserted):
    """(cost, audit, repaired turns) by trying every way to edit the turns (role, text, fault)."""
    best = None
    stack = [(0, 0, "", (), 0)]
    while stack:
        at, cost, audit, kept, inserted = stack.pop()
        if at == len(turns) and SOUND.fullmatch("".join(r[:1] or "?" for r, _ in kept)):
            best = min(best or (cost, audit, kept), (cost, audit, kept))
        if best and cost > best[0]:
            continue
        if inserted < most_inserted:
            stack += [(at, cost + 2, audit + "I", (*kept, (r, "")), inserted + 1) for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            stack.append((at + 1, cost + 3, audit + "D", kept, inserted))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                stack.append((at + 1, cost + extra, audit + "K", (*kept, (role, text)), inserted))
                stack += [(at + 1, cost + 2 + extra, audit + "R", (*kept, (r, text)), inserted) for r in ("user", "assistant")]
    return best


def test_no_cheaper_repair_exists():
    draw = random.Random(2)
    roles = ["user", "assistant", "system", "tool", ""]
    for n in range(200):
        turns = [(draw.choices(roles, (4, 4, 1, 1, 0.5))[0], str(k), draw.choices([None, "blank", "duplicate", "truncated"], (5, 1, 1, 1))[0]) for k in range(n % 6)]
        repair, edits = Repair(), []
        for turn in turns:
            repair.limit = 0  # look for final edits after every turn
            edits += repair.add(*turn)
        edits += repair.finish()
        kept = tuple((e.role, e.text) for e in edits if e.role is not None)
        assert (sum(e.cost for e in edits), "".join(e.letters for e in edits), kept) == cheapest(turns, 3), turns


def test_long_conversations_stay_small():
    repair, most = Repair(), 0
    for k in range(20_000):
        repair.add(("user", "assistant", "user")[k % 3], "x.", "blank" if k % 1000 > 500 else None)
        most = max(most, repair.length)
    repair.finish()
    assert most < 50


def test_report(spark):
    said = "Hello there."
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", said), (1, 1, "user", said), (1, 4, "assistant", "cut off"), (1, 5, "user", " \n"),
        (2, None, "assistant", "Yes!  "), (2, None, None, None),
        (None, 3, "user", "Why?"), (None, 4, "assistant", "So."),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("at", F.lit("taken"))
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    rows = {r.conv_id: r for r in conversation_repair.report(frame, ids).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    faults = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256)
    assert len(rows) == 4
    assert faults(rows[1]) == (2, 1, 1, 1, 1, 7, "KKDKD", digest("system:Be kind.", f"user:{said}", "assistant:cut off"))
    assert faults(rows[2]) == (0, 1, 0, 0, 1, 5, "DIK", digest("user:", "assistant:Yes!  "))
    assert faults(rows[3]) == (0, 0, 0, 0, 0, 0, "", digest())
    assert faults(rows[None]) == (0, 0, 0, 0, 0, 0, "KK", digest("user:Why?", "assistant:So."))
    assert conversation_repair.report(frame.limit(0), ids.limit(0)).count() == 0
