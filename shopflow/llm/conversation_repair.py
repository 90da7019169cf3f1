"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is one system turn at most, then user and assistant turns in alternation, ending
with the assistant; it may also be empty. Turns are kept (K, free), given the role of user or assistant
(R, 2), deleted (D, 3), or inserted without text (I, 2). Blank turns and repeats of an earlier turn must
go. A turn whose text is cut off costs 1 more if it stays. Of equally cheap repairs, the one whose
edits spell the least string wins.

The search is Viterbi's: for each state of the conversation so far, only the best way to it survives.
The survivors' edits form a tree of backpointers, and each edit counts the edits and survivors that build
on it. Once all survivors share an ancestor, the edits up to it are final: they are passed on and
forgotten. So a task reads its conversations as a stream and holds only edits that are still undecided.
Ties are settled by comparing all undecided edits of both ways. A state that costs `SLACK` more
than the best can't win any more, as every state can take over another's future for that much.

Turns are taken in order of `turn`, null first, then of role and text. A null role or text counts as
empty. Turns without a conversation form one together. Repeated rows are repeats like any other. Texts
may be of any length that fits a row. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# State by the role of the last turn: none yet, system, user, assistant.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SOUND_ENDS = ("", "a")
SLACK = 5
FAULT_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
EDITS = "conv_id long, edits string, role string, text string, cost long"


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and `at` (place in the conversation) with each turn's first fault, if any."""
    filled = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = (F.asc_nulls_first("turn"), "role", "text")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    at = F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))
    said = F.rtrim("text", F.lit(SPACE))
    fault = F.when(said == "", "blank").when(F.col("seen"), "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    return filled.repartition("conv_id").withColumn("seen", seen).withColumn("at", at).withColumn("fault", fault).drop("seen")


class Edit:
    """One or more edits after those `before` them; `users` counts what builds on them."""

    __slots__ = ("before", "letters", "role", "text", "cost", "users")

    def __init__(self, before: Edit | None, letters: str = "", role: str | None = None, text: str | None = None, cost: int = 0):
        self.before, self.letters, self.role, self.text, self.cost, self.users = before, letters, role, text, cost, 0


def _undecided(edit: Edit | None) -> list[Edit]:
    """The edits up to this one, first to last."""
    found = []
    while edit:
        found.append(edit)
        edit = edit.before
    return found[::-1]


def _spelled(way: tuple) -> str:
    _, before, letters, *_ = way
    return "".join(e.letters for e in _undecided(before)) + letters


class Repair:
    """The repair of one conversation, fed turn by turn; `add` and `finish` return edits that are final."""

    def __init__(self) -> None:
        self.survivors = {"": (0, Edit(None))}
        self.survivors[""][1].users = 1
        self.deleted = 0
        self.length, self.limit = 0, 8

    def _keep_best(self, ways: dict[str, list[tuple]]) -> None:
        """Of the (cost, edit before, letters, role, text, own cost) to each state, the cheapest survives."""
        least = min(way[0] for found in ways.values() for way in found)
        survivors = {}
        for state, found in ways.items():
            cost = min(way[0] for way in found)
            if cost > least + SLACK:
                continue
            tied = [way for way in found if way[0] == cost]
            _, before, *edit = min(tied, key=_spelled) if len(tied) > 1 else tied[0]
            survivor = Edit(before, *edit) if edit[0] else before
            if survivor is not before:
                before.users += 1
            survivor.users += 1
            survivors[state] = (cost, survivor)
        for _, edit in self.survivors.values():
            edit.users -= 1
            while edit and not edit.users:
                edit = edit.before
                if edit:
                    edit.users -= 1
        self.survivors = survivors

    def _insert(self) -> None:
        """Lets every state be reached by inserted turns; two of them lead anywhere."""
        for _ in range(2):
            ways = {state: [(cost, edit, "", None, None, 0)] for state, (cost, edit) in self.survivors.items()}
            for state, (cost, edit) in self.survivors.items():
                for (last, role), new in NEXT.items():
                    if last == state and role in ROLES:
                        ways.setdefault(new, []).append((cost + 2, edit, "I", ROLES[role], "", 2))
            self._keep_best(ways)

    def _delete(self) -> None:
        """Adds the deletions that no way can avoid, as one edit."""
        if self.deleted:
            lost = 3 * self.deleted
            self._keep_best({state: [(cost + lost, edit, "D" * self.deleted, None, None, lost)] for state, (cost, edit) in self.survivors.items()})
            self.deleted = 0

    def _decided(self) -> list[Edit]:
        """Takes the edits that all survivors share out of the tree."""
        path = _undecided(next(iter(self.survivors.values()))[1])
        shared = 0
        while shared < len(path) - 1 and path[shared].users == 1:
            shared += 1
        path[shared].before = None
        final, root = path[:shared], path[shared]
        if shared:
            # The shared ancestor stays as the root, its own edits passed on with the others.
            final.append(Edit(None, root.letters, root.role, root.text, root.cost))
            root.letters, root.role, root.text, root.cost = "", None, None, 0
        self.length = len(path) - shared
        self.limit = 2 * self.length + 8
        return final

    def add(self, role: str, text: str, fault: str | None) -> list[Edit]:
        if fault in ("blank", "duplicate"):
            # Inserting after a deletion spells less than before it, so nothing else is tried here.
            self.deleted += 1
            return []
        self._delete()
        self._insert()
        extra = int(fault == "truncated")
        ways: dict[str, list[tuple]] = {}
        for state, (cost, edit) in self.survivors.items():
            ways.setdefault(state, []).append((cost + 3, edit, "D", None, None, 3))
            for (last, initial), new in NEXT.items():
                if last == state:
                    if role[:1] == initial:
                        ways.setdefault(new, []).append((cost + extra, edit, "K", role, text, extra))
                    elif initial in ROLES:
                        ways.setdefault(new, []).append((cost + 2 + extra, edit, "R", ROLES[initial], text, 2 + extra))
        self._keep_best(ways)
        self.length += 1
        return self._decided() if self.length > self.limit else []

    def finish(self) -> list[Edit]:
        self._delete()
        self._insert()
        ends = [(cost, edit, "") for state, (cost, edit) in self.survivors.items() if state in SOUND_ENDS]
        return _undecided(min(ends, key=lambda way: (way[0], _spelled(way)))[1])


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations that follow each other, turn by turn."""
    names = [field.split()[0] for field in EDITS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]

    def rows(conv: int | None, edits: list[Edit]) -> list[tuple]:
        return [(conv, e.letters, e.role, e.text, e.cost) for e in edits if e.letters]

    conv, repair = None, None
    for batch in batches:
        out = []
        for own, role, text, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "fault")), strict=True):
            if repair is None or own != conv:
                out += rows(conv, repair.finish()) if repair else []
                conv, repair = own, Repair()
            out += rows(conv, repair.add(role, text, fault))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names)
    if repair:
        last = rows(conv, repair.finish())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in last], t) for k, t in enumerate(types)], names)


def edits(faulty: DataFrame) -> DataFrame:
    """The edits that repair what `with_faults` returns: conv_id, edits, role and text (of turns that stay) and cost.

    As there, a conversation lies in one partition, where its rows follow each other in its order.
    """
    return faulty.sortWithinPartitions("conv_id", "at").select("conv_id", "role", "text", "fault").mapInArrow(_repaired, EDITS)


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost, edits and digest of each conversation's repaired turns, from its edits."""
    names = ["conv_id", "cost", "audit", "repaired_sha256"]

    def row(conv: int | None, cost: int, letters: list[str], digest: hashlib._Hash) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([cost]), pa.array(["".join(letters)]), pa.array([digest.hexdigest()])], names)

    conv, letters = None, []
    for batch in batches:
        for own, spelled, role, text, paid in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not letters or own != conv:
                if letters:
                    yield row(conv, cost, letters, digest)
                conv, cost, letters, digest, joint = own, 0, [], hashlib.sha256(), ""
            cost += paid
            letters.append(spelled)
            if role is not None:
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
    if letters:
        yield row(conv, cost, letters, digest)


def report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of each conv_id in `conversations`, also of those without turns.

    gaps (missing turn numbers), blank, duplicate, truncated, illegal (neighbours whose roles can't follow
    each other), cost, audit (the edits' initials) and repaired_sha256 (of `role:text` lines).
    """
    faulty = with_faults(turns)
    order = Window.partitionBy("conv_id").orderBy("at")
    initial = F.substring("role", 1, 1)
    beside = F.concat(F.lag(initial).over(order), initial)
    marked = faulty.withColumn("illegal", F.coalesce(~beside.isin("su", "ua", "au"), F.lit(False))).withColumn("new", ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new") & F.col("turn").isNotNull())
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in FAULT_COUNTS[1:4]]
    counted = marked.groupBy("conv_id").agg(gaps.alias("gaps"), *faults, F.count_if("illegal").alias("illegal"))
    repaired = edits(faulty).mapInArrow(_digested, "conv_id long, cost long, audit string, repaired_sha256 string")
    found = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    for part in (counted, repaired):
        found = found.join(part.withColumnRenamed("conv_id", "other"), F.col("id").eqNullSafe(F.col("other")), "left").drop("other")
    return found.withColumnRenamed("id", "conv_id").fillna(0, [*FAULT_COUNTS, "cost"]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
