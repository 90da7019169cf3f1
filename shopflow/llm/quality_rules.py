"""Quality rules whose cut-offs adapt to each language and source.

Fixed rules drop texts that are too short or mostly repeated. The other measures have no
cut-off that suits every language and site, so each (language, source) group gets its own:
its quartiles, read from mergeable quantile sketches, widened by `Measure.reach` times the
distance between them. A group's quartiles are drawn towards those of its language, and these towards
those of all texts, as if `PRIOR` of its texts were like the wider group: the fewer texts, the more.

Nulls in language or source form groups of their own. A null or empty text has no words and
fails the fixed rules; equal rows are judged alike, each for itself.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.plans.common import reuse
from shopflow.sources.tables import scratch_root

MIN_WORDS = 20
MAX_REPEATED = 0.30
WINDOW = 8
PRIOR = 200

COUNTS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words")

_SPACE, _SYMBOL, _UPPER, _MARK, _CHAR = 1, 2, 4, 8, 16
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(b" \t\n\v\f\r")] |= _SPACE
_CLASS[list(b"#*$%&|<>")] |= _SYMBOL
_CLASS[list(string.ascii_uppercase.encode())] |= _UPPER
_CLASS[list(string.punctuation.encode())] |= _MARK
_CLASS[[b for b in range(256) if b & 0xC0 != 0x80]] |= _CHAR  # a code point's first byte


@dataclass(frozen=True)
class Measure:
    """A ratio that should lie near its group's; `spread` is the least distance of quartiles assumed."""

    name: str
    top: str
    bottom: str
    spread: float
    reach: float = 4.0


MEASURES = (
    Measure("word_length", "word_chars", "n_words", 0.4),
    Measure("symbol_share", "n_symbols", "word_chars", 0.01),
    Measure("upper_share", "n_upper", "word_chars", 0.03),
    Measure("mark_share", "n_marks", "word_chars", 0.015),
    Measure("dup_line_share", "n_dup_lines", "n_lines", 0.15),
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a run of `window` words that the text holds twice or more."""
    n = len(words)
    if n <= window:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.uint64, n)
    if len(number) == n:
        return 0
    key = np.zeros(n - window + 1, np.uint64)
    for k in range(window):
        key = key * np.uint64(0x9E3779B97F4A7C15) + ids[k : n - window + 1 + k]
        key ^= key >> np.uint64(29)
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # Equal keys only propose runs; the words themselves decide.
    at = np.flatnonzero(np.isin(key, twice)).tolist()
    runs = [tuple(words[i : i + window]) for i in at]
    count = Counter(runs)
    edge = np.zeros(n + 1, np.int64)
    for i, run in zip(at, runs, strict=True):
        if count[run] > 1:
            edge[i] += 1
            edge[i + window] -= 1
    return int(np.count_nonzero(np.cumsum(edge)))


def _count(texts: pa.Array) -> pa.Array:
    out = np.zeros((len(COUNTS), len(texts)), np.int64)
    for i, value in enumerate(texts.cast(pa.binary())):
        text = value.as_py() or b""
        kind = _CLASS[np.frombuffer(text, np.uint8)]
        words, lines = text.split(), text.split(b"\n")
        chars = np.bincount(kind, minlength=32)
        have = lambda bits: int(chars[(np.arange(len(chars)) & bits) == bits].sum())
        dup = sum(n - 1 for line, n in Counter(lines).items() if n > 1 and line.strip())
        out[:, i] = (len(words), have(_CHAR) - have(_SPACE), have(_SYMBOL), have(_UPPER), have(_MARK), len(lines), dup, repeated_words(words))
    return pa.StructArray.from_arrays([pa.array(c) for c in out], list(COUNTS))


def text_counts(text: Column) -> Column:
    """Struct of the `COUNTS` of a text column, all long."""
    # Marked so that Spark counts once and carries the counts, not the call, into later conditions.
    return F.arrow_udf(_count, ", ".join(f"{c} long" for c in COUNTS)).asNondeterministic()(text)


def base_failed(counts: Column) -> Column:
    """The fixed rules: too few words, or too many of them in repeated runs."""
    repeated = counts["n_repeat_words"] * 100 > counts["n_words"] * round(MAX_REPEATED * 100)
    return (counts["n_words"] < MIN_WORDS) | repeated


def _ratio(counts: Column, m: Measure) -> Column:
    return counts[m.top] / F.greatest(counts[m.bottom], F.lit(1))


def _blended(measure: str, share: float) -> Column:
    """A quantile of the group `own`, drawn towards those of `lang` and `every`."""
    value = F.lit(None).cast("double")
    for level in ("every", "lang", "own"):
        n = F.col(f"{level}.n")
        found = F.when(n > 0, F.kll_sketch_get_quantile_double(F.when(n > 0, F.col(f"{level}.{measure}")), F.lit(share)))
        value = F.coalesce((found * n + value * PRIOR) / (n + PRIOR), found, value)
    return value


def limits(measured: DataFrame) -> DataFrame:
    """Per (lang, source): each measure's lower and upper limit, as `<measure>_low` and `<measure>_high`.

    `measured` has lang, source and counts. Sketches are built per group where the rows are and
    merged upwards, so a group that holds most of the corpus costs no more than any other.
    """
    spark = measured.sparkSession
    scratch_root(spark)
    passed = ~base_failed(F.col("counts"))
    sketched = [F.kll_sketch_agg_double(F.when(passed, _ratio(F.col("counts"), m))).alias(m.name) for m in MEASURES]
    sketches = measured.groupBy("lang", "source").agg(*sketched, F.count_if(passed).alias("n")).checkpoint()
    merged = [F.kll_merge_agg_double(m.name).alias(m.name) for m in MEASURES] + [F.sum("n").alias("n")]
    by_lang = sketches.groupBy("lang").agg(*merged)
    overall = sketches.agg(*merged)
    own, lang, every = sketches.alias("own"), by_lang.alias("lang"), overall.alias("every")
    joined = own.join(lang, F.col("own.lang").eqNullSafe(F.col("lang.lang"))).join(every)  # one row
    columns = []
    for m in MEASURES:
        low, high = (_blended(m.name, q) for q in (0.25, 0.75))
        room = F.greatest(high - low, F.lit(m.spread)) * m.reach
        columns += [(low - room).alias(f"{m.name}_low"), (high + room).alias(f"{m.name}_high")]
    # Stored, so that Spark knows the size and needn't shuffle texts to join a small table.
    return reuse(spark, joined.select("own.lang", "own.source", *columns), "quality-limits")


def judged(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Rows of `measured` with `base_failed` and `kept` beside their other columns."""
    m, c = measured.alias("m"), cutoffs.alias("c")
    same = F.col("m.lang").eqNullSafe(F.col("c.lang")) & F.col("m.source").eqNullSafe(F.col("c.source"))
    within = F.lit(True)
    for x in MEASURES:
        value = _ratio(F.col("m.counts"), x)
        # No limits: no text of the corpus passed the fixed rules.
        within &= F.coalesce(value.between(F.col(f"c.{x.name}_low"), F.col(f"c.{x.name}_high")), F.lit(True))
    failed = base_failed(F.col("m.counts"))
    return m.join(c, same, "left").select("m.*", failed.alias("base_failed"), (~failed & within).alias("kept"))


def measure(docs: DataFrame) -> DataFrame:
    """lang, source, counts and the whole row as `doc`, so that no column of the row can clash."""
    return docs.select("lang", "source", text_counts(F.col("text")).alias("counts"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns. Texts are counted twice rather than shuffled or stored."""
    cutoffs = limits(measure(docs).select("lang", "source", "counts"))
    return judged(measure(docs), cutoffs).where("kept").select("doc.*")
