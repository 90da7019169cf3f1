"""Scoring texts by context-tree weighting over bytes, next to a plain word-count model.

Every byte is eight binary choices, and every choice is seen in the contexts of the 0 to `DEPTH`
bytes before it. Each context estimates the choice by Krichevsky-Trofimov counts; how far a
context trusts its own estimate rather than its longer contexts' follows from how well either
codes the training texts. Contexts never seen leave the choice to the shorter ones.

A text is scored as its words, A-Z lower-cased, with one space between them and a line feed as
the end. The word-count model scores the same words by add-one estimates.

The tree is built by aggregation from the corpus's byte grams and stays a set of tables, one for
each length of context, which grow with the corpus. Joining them from the shortest context to the
longest gives the code length of every distinct gram. Tasks get the code lengths of grams that
make up at least one in `COMMON_GRAMS`, and the counts of words that make up at least one in
`COMMON` words, so there can't be more than that many of either; all others are joined.

Null texts count as empty: their only token is the end. Equal rows are scored each for itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.sources.tables import scratch_root

DEPTH = 4
COMMON = 1 << 19
COMMON_GRAMS = 1 << 22
END = b"\n"
# Bytes of text that a task handles at once, and distinct grams it holds before passing them on.
SLICE_BYTES = 2_000_000
HELD_GRAMS = 4_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)  # more than any gram


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """The batches cut into slices of rows, with each row's words."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        begin, size, words = 0, 0, []
        for k, t in enumerate(texts):
            words.append((t.as_py() or b"").lower().split())
            size += sum(map(len, words[-1]))
            if size >= SLICE_BYTES or k == len(texts) - 1:
                yield batch.slice(begin, len(words)), words
                begin, size, words = k + 1, 0, []


def _grams(texts: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, it (lowest) and the `depth` before it as one number; and each text's first place."""
    lead = END * depth
    data = np.frombuffer(b"".join(lead + b" ".join(w) + END for w in texts), np.uint8)
    sizes = np.array([sum(map(len, w)) + max(len(w), 1) for w in texts])
    key = np.zeros(len(data) - depth, np.uint64)
    for k in range(depth + 1):
        key = key << np.uint64(8) | data[k : len(data) - depth + k]
    begins = np.concatenate([[0], np.cumsum(sizes + depth)[:-1]])
    own = np.ones(len(key), bool)  # a text's lead is context only
    for k in range(1, depth + 1):
        own[begins[1:] - k] = False
    return key[own], np.concatenate([[0], np.cumsum(sizes)[:-1]])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def gram_counts(docs: DataFrame, training: Column, depth: int = DEPTH) -> DataFrame:
    """(gram, n, total): each run of `depth` + 1 bytes, how often it occurs where `training` holds, and in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        emit = lambda: pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(*(np.concatenate(y) for y in zip(*held, strict=True)))], ["gram", "n"])
        for batch, words in _slices(batches):
            keys, begins = _grams(words, depth)
            learned = np.repeat(batch["learned"].to_numpy(zero_copy_only=False), np.diff(np.append(begins, len(keys))))
            keys = np.sort(keys << np.uint64(1) | learned).view(np.int64)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            held.append((keys[first], np.diff(np.append(first, len(keys)))))
            size += len(first)
            if size >= HELD_GRAMS:
                yield emit()
                held, size = [], 0
        if held:
            yield emit()

    counted = docs.select("text", F.coalesce(training, F.lit(False)).alias("learned")).mapInArrow(count, "gram long, n long")
    learned = F.when(F.col("gram") % 2 == 1, F.col("n")).otherwise(0)
    return counted.groupBy(F.shiftright("gram", 1).alias("gram")).agg(F.sum(learned).alias("n"), F.sum("n").alias("total"))


def _log_gamma(x: Column) -> Column:
    """Stirling's series, moved up by six so that it holds from one half on."""
    y = x + 6
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - F.log(x * (x + 1) * (x + 2)) - F.log((x + 3) * (x + 4) * (x + 5))


def _choices(grams: DataFrame) -> DataFrame:
    """The eight choices that make up each gram's last byte: its columns, context, node and the `bit` chosen.

    A node is what is known of the byte so far: 1, then its leading bits.
    """
    byte, k = F.col("gram").bitwiseAND(F.lit(255)).cast("int"), F.col("k")
    # Spark's shift functions take fixed distances only.
    shifted = lambda by: F.floor(byte / F.pow(F.lit(2), by)).cast("int")
    each = grams.select("*", F.explode(F.array(*map(F.lit, range(8)))).alias("k"))
    node = (F.pow(F.lit(2), k).cast("int") + shifted(8 - k)).alias("node")
    return each.select(*grams.columns, F.shiftright("gram", 8).alias("context"), node, (shifted(7 - k) % 2).alias("bit"))


def tree(grams: DataFrame, depth: int = DEPTH) -> list[DataFrame]:
    """Per depth (deepest first): context, node, counts of 0 and 1, and `trust` in the node's own estimate.

    Grams that training lacks (`n` is 0) have their nodes too, with counts of zero where nothing was seen.
    """
    zeros, ones = (F.when(F.col("bit") == b, F.col("n")).otherwise(0) for b in (0, 1))
    seen = _choices(grams.select("gram", "n")).select("context", "node", zeros.alias("zeros"), ones.alias("ones"), F.lit(0.0).alias("code"))
    levels = []
    for d in range(depth, -1, -1):
        context = F.col("context").bitwiseAND(F.lit((1 << 8 * d) - 1)).alias("context")
        summed = seen.groupBy(context, "node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones")), F.sum("code").alias("below"))
        own = _log_gamma(F.col("zeros") + 0.5) + _log_gamma(F.col("ones") + 0.5) - _log_gamma(F.col("zeros") + F.col("ones") + 1.0) - 1.1447298858494002
        gap = F.greatest(F.least(F.col("below") - F.col("own"), F.lit(500.0)), F.lit(-500.0))
        trust = F.lit(1.0) if d == depth else 1 / (1 + F.exp(gap))
        code = F.col("own") if d == depth else F.col("own") - F.log(F.lit(2.0)) + F.log1p(F.exp(gap))
        code = F.when(F.col("zeros") + F.col("ones") > 0, code).otherwise(0.0)
        seen = summed.withColumn("own", own).select("context", "node", "zeros", "ones", trust.alias("trust"), code.alias("code")).checkpoint()
        levels.append(seen)
    return levels


def gram_bits(grams: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The grams (gram, n and any others) with `bits`, the code length of the last byte after the bytes before it."""
    n = F.col("zeros") + F.col("ones")
    own = (F.col("ones") + 0.5) / (n + 1)
    # The chance of a 1 is `fixed` by the shorter contexts but for a share `left` to this one and the longer.
    above = None
    for d, level in enumerate(reversed(tree(grams, depth))):
        if above is None:
            level = level.select("*", F.lit(0.0).alias("fixed"), F.lit(1.0).alias("left"), F.lit(0.5).alias("chance"))
        else:
            shorter = F.col("context").bitwiseAND(F.lit((1 << 8 * (d - 1)) - 1))
            level = level.withColumn("shorter", shorter).join(above.withColumnRenamed("context", "shorter"), ["shorter", "node"])
        above = level.select(
            "context",
            "node",
            (F.col("fixed") + F.col("left") * F.col("trust") * own).alias("fixed"),
            (F.col("left") * (1 - F.col("trust"))).alias("left"),
            F.when(n > 0, F.col("fixed") + F.col("left") * own).otherwise(F.col("chance")).alias("chance"),
        )
    chosen = F.when(F.col("bit") == 1, F.col("chance")).otherwise(1 - F.col("chance"))
    rated = _choices(grams).join(above.select("context", "node", "chance"), ["context", "node"])
    return rated.groupBy(*grams.columns).agg((-F.sum(F.log2(chosen))).alias("bits"))


class Table:
    """Values by gram, found by hash. Grams that meet in a place take the next free ones."""

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        size = max(len(grams) * 3 // 2, 1).bit_length()
        self.shift = np.uint64(64 - size)
        at = self._place(grams)
        order, step = np.argsort(at), np.arange(len(grams))
        place = np.maximum.accumulate(at[order] - step) + step
        self.gram = np.full(max(1 << size, place.max(initial=0) + 1) + 1, _FREE)
        self.value = np.full(len(self.gram), np.nan)
        self.gram[place], self.value[place] = grams[order], values[order]

    def _place(self, grams: np.ndarray) -> np.ndarray:
        return (grams * _ODD >> self.shift).astype(np.int64)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        """The grams' values; not a number for those without."""
        at = self._place(grams)
        held = self.gram[at]
        wrong = np.flatnonzero((held != grams) & (held != _FREE))
        while len(wrong):
            at[wrong] += 1
            held = self.gram[at[wrong]]
            wrong = wrong[(held != grams[wrong]) & (held != _FREE)]
        return self.value[at]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, c) over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _slices(batches):
            n: Counter[bytes] = Counter({END: len(texts)})
            for words in texts:
                n.update(words)
            yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("c"))


def score(docs: DataFrame, training: Column, depth: int = DEPTH) -> DataFrame:
    """Scores per document, learned from the rows where `training` holds.

    doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score and score (log10
    chances by the word counts and by the context tree) and bits_per_byte (the tree's code length).
    """
    spark = docs.sparkSession
    scratch_root(spark)
    learned = docs.where(training)
    counts = word_counts(learned).checkpoint()
    n, v = (x or 0 for x in counts.agg(F.sum("c"), F.count("*")).first())
    common = {bytes(w): c for w, c in counts.where(F.col("c") * COMMON >= n).collect()}
    grams = gram_bits(gram_counts(docs, training, depth).checkpoint(), depth).checkpoint()
    often = F.col("total") * COMMON_GRAMS >= (grams.agg(F.sum("total")).first()[0] or 0)
    held = grams.where(often).select("gram", "bits").toArrow()
    shared = spark.sparkContext.broadcast((Table(held["gram"].to_numpy().astype(np.uint64), held["bits"].to_numpy()), common))
    names = ["key", "doc_id", "word", "n", "n_tokens", "n_known", "n_bytes", "base", "bits"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    floor = n + v + 1

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_grams, known_words = shared.value
        rates = {w: (c, float(np.log10((c + 1) / floor))) for w, c in known_words.items()}
        for batch, texts in _slices(batches):
            grams, begins = _grams(texts, depth)
            bits = known_grams(grams)
            sizes = np.diff(np.append(begins, len(grams)))
            unknown = np.flatnonzero(np.isnan(bits))
            if len(unknown):
                # A gram is told from words by its leading space.
                name = pc.binary_join_element_wise("", pa.array(grams[unknown].astype(np.int64)).cast(pa.string()), " ").cast(pa.binary())
                given = {"key": np.repeat(batch["key"].to_numpy(), sizes)[unknown], "word": name, "n": np.ones(len(unknown), np.int64)}
                yield pa.RecordBatch.from_arrays([pa.array(given[c], t) if c in given else pa.nulls(len(unknown), t) for c, t in zip(names, types, strict=True)], names)
            bits = np.add.reduceat(np.nan_to_num(bits), begins)
            own, rest = [], ([], [], [])
            for key, doc_id, words, size, code in zip(batch["key"].to_pylist(), batch["doc_id"].to_pylist(), texts, sizes.tolist(), bits.tolist(), strict=True):
                known, base = 0, 0.0
                for word, times in Counter([*words, END]).items():
                    if word in rates:
                        known += times
                        base += times * rates[word][1]
                    else:
                        rest[0].append(key)
                        rest[1].append(word)
                        rest[2].append(times)
                # The document's own row: a word has no line feed, so this one joins nothing, and such rows spread.
                own.append((key, doc_id, b"\n%d" % key, 0, len(words) + 1, known, size, base, code))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*own, strict=True), types, strict=True)], names)
            if rest[0]:
                given = {"key": rest[0], "word": rest[1], "n": rest[2]}
                yield pa.RecordBatch.from_arrays([pa.array(given[c], t) if c in given else pa.nulls(len(rest[0]), t) for c, t in zip(names, types, strict=True)], names)

    schema = "key long, doc_id long, word binary, n long, n_tokens long, n_known long, n_bytes long, base double, bits double"
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, schema)
    rare = grams.where(~often).select(F.concat(F.lit(" "), F.col("gram").cast("string")).cast("binary").alias("word"), F.lit(None).cast("long").alias("c"), F.col("bits").alias("code"))
    c = F.coalesce("c", F.lit(0))
    rated = rows.join(counts.select("word", "c", F.lit(None).cast("double").alias("code")).union(rare), "word", "left").select(
        *names[:2],
        *names[4:7],
        F.coalesce("bits", "code").alias("bits"),
        F.when(c > 0, F.col("n")).otherwise(0).alias("rare_known"),
        F.when(F.col("code").isNull(), F.coalesce("base", F.col("n") * F.log10((c + 1) / F.lit(floor)))).alias("base"),
    )
    # Equal rows meet here: their sums are shared out again.
    per = rated.groupBy("key").agg(F.count("n_tokens").alias("rows"), *(F.max(x).alias(x) for x in ("doc_id", "n_tokens", "n_known", "n_bytes")), F.sum("rare_known").alias("rare"), F.sum("base").alias("base"), F.sum("bits").alias("all_bits"))
    each = per.withColumn("bits", F.col("all_bits") / F.col("rows")).withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
    return each.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("rare") / F.col("rows")).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows")).alias("base_score"),
        (-F.col("bits") * F.log10(F.lit(2.0))).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )
