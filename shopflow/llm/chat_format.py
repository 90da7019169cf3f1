"""Formatting conversations with branching replies for training.

Messages name the message they answer, so a conversation is a tree. Its branches, the paths from
root to leaf, are ranked by their messages' mean score, and each chosen path becomes one text.
Pointers to ancestors are doubled by self-joins, so a thread of n messages takes about log2(n)
of them and no path is stored before it is chosen.

A formatted turn is

    <s>role
    [INST] text [/INST]        for what is read,
    <s>role
    text</s>                   for what is learned: the assistant's turns.

A backslash breaks up these marks wherever a text or role holds them, and is itself doubled, so
the turns can be read back. `loss` holds the spans (code points, end exclusive) that are learned.

Null roles and texts count as empty. A message whose parent is missing starts a tree; messages
whose parents run in a circle are on no path from a root and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import scratch_root

TRAINED_ROLE = "assistant"
_BEGIN, _END, _ASK, _ASKED, _LINE = "<s>", "</s>", "[INST] ", " [/INST]", "[NL]"


def escape(text: Column) -> Column:
    """The text with none of the template's marks in it."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])(?=/?s>|/?INST\]|NL\])", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def threads(turns: DataFrame) -> DataFrame:
    """Plain turn lists (conv_id, turn, role, text) as trees of one branch; equal turns go by role, then text."""
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = turns.select("conv_id", number.alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return rows.select("conv_id", "message_id", parent.alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def _same(left: str, left_id: str, right: str, right_id: str) -> Column:
    return F.col(f"{left}.conv_id").eqNullSafe(F.col(f"{right}.conv_id")) & (F.col(f"{left}.{left_id}") == F.col(f"{right}.{right_id}"))


def _ancestors(messages: DataFrame) -> list[DataFrame]:
    """For 1, 2, 4 ... steps: each message that has an ancestor `up` so far away, with the scores before it."""
    rows = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = rows.select("conv_id", "message_id").alias("p")
    first = rows.alias("m").join(known, _same("m", "parent_id", "p", "message_id"))
    hops = [first.select("m.conv_id", "m.message_id", F.col("p.message_id").alias("up"), "m.score").checkpoint()]
    longest = rows.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    # Twice the steps need twice the messages, so circles end here too.
    while 2 ** len(hops) < longest and not hops[-1].isEmpty():
        a, b = hops[-1].alias("a"), hops[-1].alias("b")
        further = a.join(b, _same("a", "up", "b", "message_id"))
        hops.append(further.select("a.conv_id", "a.message_id", "b.up", (F.col("a.score") + F.col("b.score")).alias("score")).checkpoint())
    return hops


def best_paths(messages: DataFrame, top: int = 1) -> DataFrame:
    """(conv_id, path, message_id, height) of the `top` branches per conversation; height counts from the leaf."""
    scratch_root(messages.sparkSession)
    hops = _ancestors(messages)
    answered = messages.select("conv_id", "parent_id").alias("q")
    leaves = messages.alias("w").join(answered, _same("w", "message_id", "q", "parent_id"), "left_anti")
    climb = leaves.select("conv_id", "message_id", F.col("message_id").alias("at"), F.lit(0.0).alias("total"), F.lit(1).alias("length"))
    for k in reversed(range(len(hops))):
        step = climb.alias("a").join(hops[k].alias("b"), _same("a", "at", "b", "message_id"), "left")
        climb = step.select(
            "a.conv_id",
            "a.message_id",
            F.coalesce("b.up", "a.at").alias("at"),
            (F.col("a.total") + F.coalesce("b.score", F.lit(0.0))).alias("total"),
            (F.col("a.length") + F.when(F.col("b.up").isNull(), 0).otherwise(2**k)).alias("length"),
        )
    # Whoever still has an ancestor has climbed out of a circle.
    rooted = climb.alias("a").join(hops[0].alias("b"), _same("a", "at", "b", "message_id"), "left_anti")
    whole = rooted.alias("a").join(messages.alias("r"), _same("a", "at", "r", "message_id"))
    mean = (F.col("a.total") + F.coalesce("r.score", F.lit(0.0))) / F.col("a.length")
    ranked = whole.select("a.conv_id", "a.message_id", mean.alias("mean"))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("mean"), "message_id"))
    path = ranked.withColumn("path", rank).where(F.col("path") <= top).select("conv_id", "path", "message_id", F.lit(0).cast("long").alias("height"))
    for k in reversed(range(len(hops))):
        met = path.alias("a").join(hops[k].alias("b"), _same("a", "message_id", "b", "message_id"), "left")
        here = F.struct(F.col("a.message_id").alias("message_id"), F.col("a.height").alias("height"))
        above = F.struct(F.col("b.up").alias("message_id"), (F.col("a.height") + 2**k).alias("height"))
        both = F.filter(F.array(here, above), lambda m: m["message_id"].isNotNull())
        path = met.select("a.conv_id", "a.path", F.explode(both).alias("m")).select("conv_id", "path", "m.*")
    return path


def formatted(messages: DataFrame, top: int = 1) -> DataFrame:
    """conv_id, path, formatted and loss for the `top` best branches of each conversation.

    `messages` has conv_id, message_id (unique in its conversation), parent_id, role, text, score.
    """
    chosen = best_paths(messages, top).alias("c").join(messages.alias("m"), _same("c", "message_id", "m", "message_id"))
    role = F.coalesce("m.role", F.lit(""))
    learned = role == TRAINED_ROLE
    head = F.concat(F.lit(_BEGIN), F.replace(escape(role), F.lit("\n"), F.lit(_LINE)), F.lit("\n"), F.when(learned, "").otherwise(_ASK))
    turns = chosen.select(
        "c.conv_id", "c.path", "c.height", learned.alias("learned"), head.alias("head"), escape(F.col("m.text")).alias("body"), F.when(learned, _END).otherwise(_ASKED).alias("tail")
    )
    before = F.sum(F.length(F.concat("head", "body", "tail"))).over(Window.partitionBy("conv_id", "path").orderBy(F.desc("height")))
    start = before - F.length("tail") - F.length("body")
    placed = turns.select("conv_id", "path", F.struct((-F.col("height")).alias("at"), "learned", start.alias("start"), F.length("body").alias("n"), F.concat("head", "body", "tail").alias("turn")).alias("t"))
    listed = placed.groupBy("conv_id", "path").agg(F.array_sort(F.collect_list("t")).alias("t"))
    loss = F.transform(F.filter("t", lambda t: t["learned"]), lambda t: F.struct(t["start"].alias("start"), (t["start"] + t["n"]).alias("end")))
    return listed.select("conv_id", "path", F.array_join(F.col("t.turn"), "").alias("formatted"), loss.alias("loss"))


def turns_of(text: Column) -> Column:
    """Array of (role, text) read back from a formatted text."""

    def turn(part: Column) -> Column:
        cut = F.instr(part, "\n")
        role, body = F.substring(part, F.lit(1), cut - 1), F.substring(part, cut + 1, F.length(part))
        asked = body.startswith(_ASK)
        inner = F.when(asked, F.substring(body, F.lit(len(_ASK) + 1), F.length(body) - len(_ASK) - len(_ASKED))).otherwise(F.substring(body, F.lit(1), F.length(body) - len(_END)))
        return F.struct(unescape(F.replace(role, F.lit(_LINE), F.lit("\n"))).alias("role"), unescape(inner).alias("text"))

    parts = F.split(text, _BEGIN)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def learned_text(text: Column, loss: Column) -> Column:
    """All text under the loss spans, read back and joined."""
    part = lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    return F.array_join(F.transform(loss, part), "")


def read_back(chats: DataFrame) -> DataFrame:
    """Per formatted conversation: turn count, digests of its turns and of the learned text, and lengths."""
    rows = chats.select("conv_id", "formatted", turns_of(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss")).alias("learned"))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
