"""Mixing sources to target weights by repeating or leaving out whole documents.

Each source gets a mean number of copies per document: its share of the target size over its
own size, in characters. A document's count is drawn from the Poisson distribution with that
mean by inverting it at a number made from the document's hash, so a rerun, or a task run
again, draws the same. Copies then go to partitions and places by hash: a global shuffle.

Null sources form a source of their own. Empty and null texts have no size, but are drawn at
their source's mean like any other. A source of only such texts is kept once, unless given weights
leave it out. Equal rows draw the same count, each for itself. Texts may be of any length.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.plans.common import reuse

# Without given weights a source weighs its size to this power: small sources gain, large ones yield.
TEMPER = 0.7
SEED = 17
COPY = "copy_number"


def copies_table(docs: DataFrame, weights: Mapping[str, float] | None = None, temper: float = TEMPER) -> DataFrame:
    """source, `mean` copies per document, and `upto`: the chances of at most 0, 1, 2 ... copies.

    `weights` are relative; a source that they leave out gets none of the mix. The mix is as
    large as the corpus.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.char_length("text")).alias("size"))
    sizes = sizes.select("source", F.coalesce("size", F.lit(0)).cast("double").alias("size"))
    if weights is None:
        weight = F.when(F.col("size") > 0, F.pow("size", F.lit(temper))).otherwise(0.0)
    else:
        given = [x for name, w in weights.items() for x in (F.lit(name), F.lit(float(w)))]
        weight = F.coalesce(F.element_at(F.create_map(*given), F.coalesce("source", F.lit(""))), F.lit(0.0))
    weighed = sizes.withColumn("weight", weight)
    total = weighed.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    # Null: no size to reach, but one copy of each.
    mean = F.when(F.col("size") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size"))
    if weights is not None:
        mean = F.when(F.col("weight") == 0, 0.0).otherwise(mean)
    means = weighed.join(total).select("source", mean.alias("mean"))
    # Beyond ten deviations and thirty more, the chance is below what a double can show.
    steps = F.sequence(F.lit(0), F.coalesce(F.col("mean") + 10 * F.sqrt("mean") + 30, F.lit(0)).cast("int"))
    rows = means.select("source", "mean", F.explode(steps).alias("k"))
    # ln(k!) by Stirling's series from 10 upwards, exactly below.
    x = F.col("k") + 1.0
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x)
    log_factorial = F.when(F.col("k") < 10, F.log(F.factorial(F.least("k", F.lit(10))))).otherwise(series)
    chance = F.when(F.col("mean") > 0, F.exp(F.col("k") * F.log("mean") - F.col("mean") - log_factorial)).otherwise((F.col("k") == 0).cast("double"))
    listed = rows.groupBy("source", "mean").agg(F.array_sort(F.collect_list(F.struct("k", chance.alias("p")))).alias("chances"))
    # Running sums, as (sums so far).
    upto = F.aggregate("chances", F.array(F.lit(0.0)), lambda a, c: F.array_append(a, F.element_at(a, -1) + c["p"]))
    return listed.select("source", "mean", F.when(F.col("mean").isNull(), F.array(F.lit(0.0))).otherwise(F.slice(upto, 2, 1 << 30)).alias("upto"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temper: float = TEMPER, seed: int = SEED) -> DataFrame:
    """The mix: the columns of `docs` and `copy_number` (from 1), which replaces a column of that name."""
    # Stored, so that Spark knows its size and needn't shuffle texts to join a small table.
    table = reuse(docs.sparkSession, copies_table(docs, weights, temper), "source-copies")
    names = [c for c in docs.columns if c != COPY]
    identity = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    rows = docs.select(
        F.col("source").alias("from_source"), identity.alias("identity"), F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc")
    )
    placed = rows.join(table, rows.from_source.eqNullSafe(table.source), "left")
    chance = F.shiftrightunsigned("identity", 11) / F.lit(float(1 << 53))
    count = F.size(F.filter("upto", lambda p: p <= chance))
    drawn = placed.select("doc", "identity", count.alias("n")).where("n > 0")
    copies = drawn.select("doc", "identity", F.explode(F.sequence(F.lit(1), F.col("n"))).alias(COPY))
    place = copies.withColumn("place", F.xxhash64("identity", COPY))
    return place.repartition("place").sortWithinPartitions("place").select("doc.*", COPY)
