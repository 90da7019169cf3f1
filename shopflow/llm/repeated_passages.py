"""Removing passages that repeat earlier text, by prefix-free parsing.

A byte goes when it lies in a string of `MATCH` bytes that also starts earlier: in a document
before it (by doc_id), or further up in its own. Sorting every place of the corpus by what
follows it would show such strings side by side, but there are too many places. So texts are
parsed into phrases first, and only few suffixes are left to compare:

* Parse. The trigger of a start is the place of the least rolling hash among the `REACH` places
  from it on. Starts with the same trigger form a phrase, which also holds the `MATCH` - 1 bytes
  after them. So no phrase has a suffix to compare that another one could be a prefix of, and equal
  strings have their trigger at the same byte.
* Dictionary. Each distinct phrase is kept once, with its first place. Wherever it occurs again
  in the parse, all its strings repeat.
* Suffix order. First places of phrases that differ, but have the same bytes from the trigger
  on, may share some strings. Only their suffixes are put in order, by a digest of their `MATCH`
  bytes, so that equal ones are neighbours and all but the earliest repeat.

Each task thins out what it read before the shuffle: it passes on a phrase once, and at most two
phrases for each trigger, which is enough to show that the phrases there differ. So even a
passage of every document makes no large group. Phrases and strings are compared by 64-bit digests.

Null texts count as empty. Documents without an id come last. Rows with equal ids are documents
of their own, in the order of a hash of their texts; of rows that are equal altogether, one keeps its text.
Texts may be of any length that fits a row. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import new_scratch_dir

MATCH = 100
REACH = 48
# Starts that are parsed at once.
PIECE = 1 << 17

# What is known of a row's strings: they repeat; they need comparing one by one; nothing yet.
REPEATED, SHARED, OPEN = 0, 1, 2
ROWS = "core long, whole long, doc long, same long, start long, n long, kind byte"

_LAST_ID = (1 << 63) - 1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_PLACE = np.uint64((1 << 32) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _ODD
    x ^= x >> _HALF
    return x


def _digest(words: np.ndarray, first: np.ndarray, last: np.ndarray | int, seed: np.ndarray | int, longest: int) -> np.ndarray:
    """Digests of the bytes from `first` up to the word at `last`, none longer than `longest`."""
    digest = _mixed(np.zeros(len(first), np.uint64) + np.asarray(seed, np.uint64))
    for step in range(0, longest, 8):
        digest = _mixed(digest ^ words[np.minimum(first + step, last)])
    return digest


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))


def parse(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """First start, number of starts, core and whole digest of the phrases of texts within `data`."""
    long_enough = ends - begins >= MATCH
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begins[long_enough]] = 1
    edges[ends[long_enough] - MATCH + 1] = -1
    inside = np.cumsum(edges, dtype=np.int8)
    found = []
    for at in range(0, len(data) - MATCH + 1, PIECE):
        size = min(PIECE, len(data) - MATCH + 1 - at)
        words = _words(data[at : at + size + MATCH + 7])
        least = _mixed(words[: size + REACH - 1] ^ _ODD) & ~_PLACE | np.arange(size + REACH - 1, dtype=np.uint64)
        width = 1
        while width < REACH:
            step = min(width, REACH - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        trigger = (least & _PLACE).astype(np.int64)
        valid = inside[at : at + size]
        first = np.flatnonzero(np.r_[True, (trigger[1:] != trigger[:-1]) | (valid[1:] != valid[:-1])])
        n = np.diff(np.r_[first, size])
        first, n = first[valid[first] == 1], n[valid[first] == 1]
        trigger = trigger[first]
        core = _digest(words, trigger, trigger + MATCH - REACH + 1 - 8, 0, MATCH - REACH + 1)
        whole = _digest(words, first, first + n + MATCH - 1 - 8, trigger - first + REACH * n, REACH + MATCH)
        found.append((first + at, n, core, whole))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2


def _thinned(doc: np.ndarray, same: np.ndarray, row: np.ndarray, start: np.ndarray, n: np.ndarray, core: np.ndarray, whole: np.ndarray) -> pa.RecordBatch:
    """The phrases of a task's texts as `ROWS`, with what can be told of them without the others."""
    rank = np.unique(np.rec.fromarrays([doc, same]), return_inverse=True)[1]
    place = (rank[row] << 32) + start
    order = np.lexsort((place, whole, core))
    row, start, n, core, whole, place = (x[order] for x in (row, start, n, core, whole, place))
    index = np.arange(len(place))
    new_core = np.r_[True, core[1:] != core[:-1]][: len(place)]
    new_whole = new_core | np.r_[True, whole[1:] != whole[:-1]][: len(place)]
    nth = np.cumsum(new_whole)
    nth -= nth[np.maximum.accumulate(np.where(new_core, index, 0))]
    repeats = place > place[np.maximum.accumulate(np.where(new_whole, index, 0))]
    kind = np.where(repeats, REPEATED, np.where(nth > 1, SHARED, OPEN)).astype(np.int8)

    # Repeats that follow each other become one row.
    again = np.flatnonzero(repeats)
    again = again[np.argsort(place[again], kind="stable")]
    begins = np.flatnonzero(np.r_[True, place[again][1:] != (place + n)[again][:-1]][: len(again)])
    n[again[begins]] = np.add.reduceat(n[again], begins) if len(again) else 0
    kept = np.concatenate([again[begins], np.flatnonzero(~repeats)])
    row, start, n, core, whole, place, kind = (x[kept] for x in (row, start, n, core, whole, place, kind))
    # What is settled meets no other rows: it is dealt out evenly.
    core = np.where(kind == OPEN, core, _mixed(place.astype(np.uint64)))
    columns = (core.view(np.int64), whole.view(np.int64), doc[row], same[row], start, n, kind)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["core", "whole", "doc", "same", "start", "n", "kind"])


def _bytes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Columns doc and same, the bytes of all texts together, and where each text begins (and the last ends)."""
    texts = batch.column("text").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return batch.column("doc").to_numpy(), batch.column("same").to_numpy(), data, bounds - bounds[0]


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            doc, same, data, bounds = _bytes_of(batch)
            start, n, core, whole = parse(data, bounds[:-1], bounds[1:])
            row = np.searchsorted(bounds, start, "right") - 1
            yield _thinned(doc, same, row, start - bounds[row], n, core, whole)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each string of the phrases in `spans` as a phrase of its own."""
    for batch in batches:
        if batch.num_rows:
            doc, same, data, bounds = _bytes_of(batch)
            spans = batch.column("spans")
            row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())
            first, n = (spans.flatten().field(k).to_numpy() for k in ("start", "n"))
            # All starts of all spans: each span's first one, counted up within the span.
            up = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            row, start = np.repeat(row, n), np.repeat(first, n) + up
            place = bounds[row] + start
            digest = np.concatenate([_digest(_words(data), p, p + MATCH - 8, 0, MATCH) for p in np.split(place, range(PIECE, len(place), PIECE))])
            yield _thinned(doc, same, row, start, np.ones_like(start), digest, digest)


def _judged(rows: DataFrame) -> DataFrame:
    """The rows whose strings repeat or need comparing one by one."""
    place = F.struct("doc", "same", "start")
    equal = Window.partitionBy("core", "whole").orderBy("doc", "same", "start")
    rows = rows.repartition("core").withColumn("later", F.first(place).over(equal) < place)
    beside = Window.partitionBy("core")
    differ = F.min("whole").over(beside) != F.max("whole").over(beside)
    kind = F.when(F.col("kind") != OPEN, F.col("kind")).when(F.col("later"), REPEATED).when(differ, SHARED)
    return rows.select("doc", "same", "start", "n", kind.alias("kind")).where("kind is not null")


def _spans(rows: DataFrame) -> DataFrame:
    """The rows' spans, listed by document."""
    return rows.groupBy("doc", "same").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Removed byte ranges and remaining bytes of each text."""
    for batch in batches:
        removed, kept = [], []
        texts = batch.column("text").cast(pa.large_binary())
        for text, nth, spans in zip(texts, batch.column("nth").to_pylist(), batch.column("spans"), strict=True):
            text = text.as_py()
            runs = []
            if nth > 1:
                runs = [(0, len(text))] if len(text) >= MATCH else []
            elif spans.is_valid:
                begin, n = (spans.values.field(k).to_numpy() for k in ("start", "n"))
                order = np.argsort(begin)
                begin, end = begin[order], np.maximum.accumulate((begin + n + MATCH - 1)[order])
                new = np.flatnonzero(np.r_[True, begin[1:] > end[:-1]])
                runs = list(zip(begin[new].tolist(), end[np.r_[new[1:] - 1, -1]].tolist(), strict=True))
            edges = [0, *(edge for run in runs for edge in run), len(text)]
            removed.append([{"start": a, "stop": b} for a, b in runs])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        ranges = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ranges, pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, `removed` (ranges of bytes that repeat earlier text) and `kept` (the other bytes) per document."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST_ID)).cast("long").alias("doc"), F.xxhash64("doc_id", text).alias("same"), text.alias("text"))

    found = new_scratch_dir(spark, "repeated-phrases")
    _judged(texts.select("doc", "same", "text").mapInArrow(_phrases, ROWS)).write.parquet(found)
    phrases = spark.read.parquet(found)
    # With the same columns as below, so that texts are shuffled once for both joins.
    shared = texts.join(_spans(phrases.where(F.col("kind") == SHARED)), ["doc", "same"])
    suffixes = _judged(shared.mapInArrow(_suffixes, ROWS))
    repeated = phrases.union(suffixes).where(F.col("kind") == REPEATED)

    nth = F.row_number().over(Window.partitionBy("doc", "same").orderBy("doc"))
    cut = texts.join(_spans(repeated), ["doc", "same"], "left").select("doc_id", "text", nth.alias("nth"), "spans")
    return cut.mapInArrow(_cut, "doc_id long, removed array<struct<start long, stop long>>, kept binary")
