"""Hard negatives for contrastive training, by inner-product search with coordinate pruning.

For each anchor, its positives are the `POSITIVES` rows of its label that score best with it. The
hard negatives of an anchor and a positive are the `NEGATIVES` best rows of other labels that score
between `LOW` and `HIGH` percent of what the positive does: close to it, yet not likely mislabelled.
Scores are inner products of components in steps of 1/`STEPS`, so they are whole numbers and the same on
every machine (exact below 2^53). Higher scores come first, equal ones by the smaller id.

The search prunes instead of scoring all pairs. Rows are sorted by length into buckets, which hold
a sorted list of rows for each coordinate of their unit vectors. A row that reaches a given score with
an anchor makes a small enough angle with it, so each of its coordinates lies in a known range around
the anchor's. The ranges of the anchor's `FOCUS` largest coordinates are looked up in the bucket's lists,
and only rows within all of them are scored. The score to reach is found among the anchors first.

Anchors are searched in blocks, so each step of the work holds one bucket and one block.

Rows with a null label or vector, or with a null or non-finite component, take no part. Rows without
an id come last among equals. Repeated rows are rows of their own, each a neighbour of the other. Shorter
vectors are filled up with zeros. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import new_scratch_dir

POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90
STEPS = 256
FOCUS = 3
BUCKET, BLOCK = 2048, 1024

_NO_ID = (1 << 63) - 1
_PACKED = "row array<long>, id array<long>, label array<long>, width int, v array<double>"
_BUCKETS = f"{_PACKED}, lists array<int>"
_FOUND = "block long, target long, row long, id long, score double"
_SLACK = 1e-9

Batches = Iterator[pa.RecordBatch]


def _usable(vectors: DataFrame, anchor: Column) -> DataFrame:
    """row, id, label, anchor and v for the rows that take part, longest vectors first."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        F.coalesce("vec_id", F.lit(_NO_ID)).cast("long").alias("id"),
        F.xxhash64("label").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
        whole.alias("v"),
    )
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    # The hash keeps many vectors of one length from ending up in one task.
    return rows.orderBy(length.desc(), F.xxhash64("id", "v")).select(F.monotonically_increasing_id().alias("row"), "id", "label", "anchor", "v")


def _matrix(lists: pa.Array) -> np.ndarray:
    """Vectors as rows, the shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    full = np.zeros((len(sizes), max(sizes, default=0)))
    full[np.arange(full.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return full


def _unit(v: np.ndarray) -> np.ndarray:
    length = np.sqrt((v * v).sum(axis=1, keepdims=True))
    return v / np.where(length > 0, length, 1)


def _packed(size: int, with_lists: bool) -> Callable[[Batches], Batches]:
    """Puts up to `size` successive rows into one, on demand with a sorted list of them for each coordinate."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                v = _matrix(part.column("v"))
                columns = [pa.array([part.column(c).to_numpy()]) for c in ("row", "id", "label")]
                columns += [pa.array([v.shape[1]], pa.int32()), pa.array([v.ravel()])]
                names = ["row", "id", "label", "width", "v"]
                if with_lists:
                    columns.append(pa.array([np.argsort(_unit(v), axis=0, kind="stable").T.ravel().astype(np.int32)]))
                    names.append("lists")
                yield pa.RecordBatch.from_arrays(columns, names)

    return pack


def _fields(batch: pa.RecordBatch, prefix: str = "") -> Iterator[dict[str, np.ndarray]]:
    """Each row's fields as arrays, vectors as a matrix."""
    names = [n for n in batch.schema.names if n.startswith(prefix)]
    for k in range(batch.num_rows):
        cells = {n.removeprefix(prefix): batch.column(n)[k] for n in names}
        row = {n: c.values.to_numpy() if isinstance(c, pa.ListScalar) else c.as_py() for n, c in cells.items()}
        yield row | {"v": row["v"].reshape(len(row["row"]), row["width"])}


def _nth_best(scores: np.ndarray, n: int) -> float:
    return np.partition(scores, -n)[-n] if len(scores) >= n else -np.inf


def _raised(same: bool, n: int) -> Callable[[Batches], Batches]:
    """Raises each target's lowest score to that of its n-th best row among the block's own."""

    def raise_low(batches: Batches) -> Batches:
        for batch in batches:
            lows = []
            for block in _fields(batch):
                scores = block["v"] @ block["v"].T
                fits = (block["label"][:, None] == block["label"]) == same
                np.fill_diagonal(fits, False)
                low = block["low"].copy()
                for k, (a, high) in enumerate(zip(block["anchor"], block["high"], strict=True)):
                    own = scores[a][fits[a]]
                    low[k] = max(low[k], _nth_best(own[(own >= low[k]) & (own <= high)], n))
                lows.append(low)
            yield batch.set_column(batch.schema.get_field_index("low"), "low", pa.array(lows, pa.list_(pa.float64())))

    return raise_low


def _near(unit: np.ndarray, order: np.ndarray, q: np.ndarray, longest: float, least: float) -> np.ndarray:
    """Rows of a bucket whose inner product with `q` can reach `least`, by the ranges of few coordinates."""
    length = np.sqrt(q @ q)
    if least <= 0 or not length:
        return np.arange(len(unit))
    if least > length * longest * (1 + _SLACK):
        return np.arange(0)
    angle = np.arccos(min(1.0, least / (length * longest)))
    shared = min(len(q), unit.shape[1])
    focus = np.argsort(-np.abs(q[:shared]))[:FOCUS]
    own = np.arccos(np.clip(q[focus] / length, -1, 1))
    low, high = np.cos(np.minimum(np.pi, own + angle)) - _SLACK, np.cos(np.maximum(0, own - angle)) + _SLACK
    ranges = []
    for f, a, b in zip(focus, low, high, strict=True):
        # The list holds the bucket's rows by this coordinate, so those in range follow each other.
        ranges.append(order[f][np.searchsorted(unit[:, f], a, "left", order[f]) : np.searchsorted(unit[:, f], b, "right", order[f])])
    rows = min(ranges, key=len)
    inside = (unit[rows][:, focus] >= low) & (unit[rows][:, focus] <= high)
    return rows[inside.all(axis=1)]


def _search(same: bool, n: int) -> Callable[[Batches], Batches]:
    """The bucket's n best rows for each target of a block, of the anchor's label or of others."""

    def search(batches: Batches) -> Batches:
        for batch in batches:
            for bucket, block in zip(_fields(batch, "b_"), _fields(batch.drop_columns([c for c in batch.schema.names if c.startswith("b_")])), strict=True):
                unit, order = _unit(bucket["v"]), bucket["lists"].reshape(bucket["width"], -1)
                longest = np.sqrt((bucket["v"] ** 2).sum(axis=1).max())
                shared = min(bucket["width"], block["width"])
                least = np.full(len(block["row"]), np.inf)
                np.minimum.at(least, block["anchor"], block["low"])
                found, scored = [], {}
                for target, a, low, high in zip(block["target"], block["anchor"], block["low"], block["high"], strict=True):
                    if a not in scored:
                        near = _near(unit, order, block["v"][a], longest, least[a])
                        near = near[((bucket["label"][near] == block["label"][a]) == same) & (bucket["row"][near] != block["row"][a])]
                        scores = bucket["v"][near, :shared] @ block["v"][a, :shared]
                        best = np.lexsort((bucket["row"][near], bucket["id"][near], -scores))
                        scored = {a: (near[best], scores[best])}
                    near, scores = scored[a]
                    hits = np.flatnonzero((scores >= low) & (scores <= high))[:n]
                    found.append((np.full(len(hits), target), bucket["row"][near[hits]], bucket["id"][near[hits]], scores[hits]))
                if found:
                    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.full(len(columns[0]), block["block"]), *columns)], ["block", "target", "row", "id", "score"])

    return search


def _best(buckets: DataFrame, blocks: DataFrame, same: bool, n: int) -> DataFrame:
    """The n best rows of all buckets for each target, ranked from 1."""
    # Blocks of the stated anchors meet buckets of rows; no row is copied for this.
    pairs = buckets.select(*(F.col(c).alias(f"b_{c}") for c in buckets.columns)).crossJoin(blocks)
    order = Window.partitionBy("block", "target").orderBy(F.desc("score"), "id", "row")
    return pairs.mapInArrow(_search(same, n), _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(vectors: DataFrame, anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for the rows where `anchor` holds.

    `vectors` has vec_id, label and embedding.
    """
    spark = vectors.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = new_scratch_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    rows = stored(_usable(vectors, anchor), "vectors")
    buckets = stored(rows.select("row", "id", "label", "v").mapInArrow(_packed(BUCKET, True), _BUCKETS), "buckets")
    packed = rows.where("anchor").select("row", "id", "label", "v").repartition("row").mapInArrow(_packed(BLOCK, False), _PACKED)
    blocks = stored(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "anchors")

    each = F.sequence(F.lit(0), F.size("row") - 1)
    anything = lambda bound: F.array_repeat(F.lit(bound), F.size("row"))
    targets = blocks.select("*", each.cast("array<long>").alias("target"), each.alias("anchor"), anything(float("-inf")).alias("low"), anything(float("inf")).alias("high"))
    schema = f"block long, {_PACKED}, target array<long>, anchor array<int>, low array<double>, high array<double>"
    first = _best(buckets, stored(targets.mapInArrow(_raised(True, POSITIVES), schema), "positive-search"), True, POSITIVES)
    named = blocks.select("block", F.posexplode("id").alias("anchor", "anchor_id"))
    positives = first.select(
        "block", (F.col("target") * POSITIVES + F.col("rank") - 1).alias("target"), F.col("target").cast("int").alias("anchor"),
        F.col("id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"),
    )
    positives = stored(positives.join(named, ["block", "anchor"]), "positives")

    # The band's whole scores: LOW * positive <= 100 * negative <= HIGH * positive.
    low = -F.floor(-F.col("positive_score") * LOW / 100)
    high = F.floor(F.col("positive_score") * HIGH / 100)
    wanted = F.sort_array(F.collect_list(F.struct("anchor", "target", low.cast("double").alias("low"), high.cast("double").alias("high"))))
    wanted = positives.groupBy("block").agg(wanted.alias("wanted")).select("block", *(F.col("wanted")[c].alias(c) for c in ("target", "anchor", "low", "high")))
    bands = stored(blocks.join(wanted, "block").mapInArrow(_raised(False, NEGATIVES), schema), "negative-search")
    negatives = _best(buckets, bands, False, NEGATIVES)
    real = lambda name: F.nullif(F.col(name), F.lit(_NO_ID)).alias(name)
    return negatives.withColumnRenamed("id", "negative_id").join(positives, ["block", "target"]).select(
        real("anchor_id"), real("positive_id"), "rank", real("negative_id"), "positive_score", F.col("score").cast("long").alias("negative_score")
    )
