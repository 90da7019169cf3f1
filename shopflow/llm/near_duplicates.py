"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint's bit is set when it is set in over half of the text's shingle hashes. To find
fingerprints at most `distance` bits apart without comparing all, each is embedded as the
numbers of set bits in its 32 two-bit segments. The Manhattan distance of two such vectors is
never above their distance in bits. So when the segments are cut into blocks, a close pair agrees
on all but `distance` of them: both meet in at least one cell of the grid made of the other
blocks. Pairs that share a cell are then checked bit by bit. The more fingerprints there are, the finer
the blocks (see `blocks_for`), so that as few of them share a cell by chance.

Within a cell a leader stands for all fingerprints close to it, so a large group of copies gives
as many links as it has members, not all its pairs. Links join fingerprints into components. Documents
learn theirs by their fingerprint; those that a large share of the documents have, and so can't be many, go
to all tasks, so that no task gets all of a large group of copies.

A null or empty text has the fingerprint zero and links like any other. Repeated rows are rows
of their own in the result. A component whose documents all lack an id has a null one.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.sources.tables import scratch_root

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
# A fingerprint or component is common when it has at least one in this many rows: no more than that can be.
COMMON = 100_000
# Rounds in which a cell's leader takes in what is close to it; the few left are then paired.
LEADERS = 2

_LOWER_BITS = 0x5555555555555555
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, A-Z lower-cased; zero where there are no words."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    last = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last, strict=False)], "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(octets[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """A text column's fingerprints, as longs with the same 64 bits."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        rows = (simhash(t.as_py() or b"", shingle) for t in texts.cast(pa.binary()))
        return pa.array(np.fromiter(rows, np.uint64, len(texts)).view(np.int64))

    return hashed(text)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _cells(prints: DataFrame, distance: int, blocks: int) -> DataFrame:
    """(part, cell, fp) for each grid cell that more than one fingerprint falls in."""
    cut = [64 * k // blocks // 2 * 2 for k in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(cut, cut[1:], strict=False)]
    masks = [_signed(sum(chosen)) for chosen in combinations(block, blocks - distance)]
    # Each two-bit segment of `counts` holds how many of that segment's bits are set: 0, 1 or 2.
    upper = F.shiftrightunsigned("fp", 1)
    one, two = (x.bitwiseAND(F.lit(_LOWER_BITS)) for x in (F.col("fp").bitwiseXOR(upper), F.col("fp").bitwiseAND(upper)))
    counts = one.bitwiseOR(F.shiftleft(two, 1))
    spread = prints.select("fp", counts.alias("counts"), F.posexplode(F.array(*map(F.lit, masks))).alias("part", "mask"))
    cells = spread.select("part", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"), "fp")
    return cells.withColumn("n", F.count("*").over(Window.partitionBy("part", "cell"))).where("n > 1").drop("n")


def blocks_for(prints: int, distance: int = DISTANCE) -> int:
    """The fewest blocks, `distance` + 4 at least, whose grid has about as many cells as there are fingerprints.

    The number of set bits in a two-bit segment tells one and a half bits of the fingerprint.
    """
    cells = lambda blocks: 2 ** (48 * (blocks - distance) / blocks)
    return next((b for b in range(distance + 4, 32) if cells(b) >= prints), 32)


def links(prints: DataFrame, distance: int = DISTANCE, blocks: int | None = None) -> DataFrame:
    """Links (a, b) that join distinct fingerprints `fp` as all pairs within `distance` bits would."""
    cell = ["part", "cell"]
    left = _cells(prints, distance, blocks or blocks_for(prints.count(), distance)).checkpoint()
    found = []
    for _ in range(LEADERS):
        led = left.withColumn("leader", F.min("fp").over(Window.partitionBy(*cell)))
        near, left = led.where(_apart("fp", "leader") <= distance), led.where(_apart("fp", "leader") > distance).drop("leader")
        found.append(near.where("fp <> leader").select(F.col("fp").alias("a"), F.col("leader").alias("b")))
        crossing = left.withColumnRenamed("fp", "a").join(near.select(*cell, F.col("fp").alias("b")), cell)
        found.append(crossing.where(_apart("a", "b") <= distance).select("a", "b"))
    rest = left.withColumnRenamed("fp", "a").join(left.withColumnRenamed("fp", "b"), cell)
    found.append(rest.where((F.col("a") < F.col("b")) & (_apart("a", "b") <= distance)).select("a", "b"))
    return reduce(DataFrame.union, found).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for the nodes of links (a, b) but the roots, a root being its component's least node.

    Each round hangs a node's larger neighbours, then its smaller ones, under the least of them,
    until only stars are left; the rounds grow with the logarithm of the longest chain.
    """
    state, edges = None, edges.checkpoint()
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.union(least).distinct().checkpoint()


def _fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """key (a hash of id and text), doc_id and fp per document, stored."""
    scratch_root(docs.sparkSession)
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()


def _rooted(prints: DataFrame, distance: int) -> DataFrame:
    """One row per distinct fingerprint: fp, n (its documents), first (the one with the smallest id) and its component's root."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct = prints.groupBy("fp").agg(F.count("*").alias("n"), F.min(order).alias("first")).checkpoint()
    roots = components(links(distinct.select("fp"), distance))
    return distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "n", "first", F.coalesce("root", "fp").alias("root"))


def _told(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """`rows` with what `values` (stored) says of their `key`; it has one row for each, with its number `n` of rows.

    Common keys go to all tasks, so that only rows of the others are shuffled by key.
    """
    common = F.col("n") * COMMON >= (values.agg(F.sum("n")).first()[0] or 0)
    often, seldom = F.broadcast(values.where(common).drop("n")), values.where(~common).drop("n")
    return rows.join(often, key).unionByName(rows.join(often.select(key), key, "left_anti").join(seldom, key))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (the smallest doc_id linked to it) per document."""
    prints = _fingerprints(docs, shingle)
    rooted = _rooted(prints, distance).checkpoint()
    named = rooted.groupBy("root").agg(F.count("*").alias("n"), F.min("first")["doc_id"].alias("component_id")).checkpoint()
    known = _told(rooted.select("fp", "root", F.col("n").alias("documents")), named, "root")
    known = known.select("fp", "component_id", F.col("documents").alias("n")).checkpoint()
    return _told(prints, known, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each component the row with the smallest doc_id stays."""
    rooted = _rooted(_fingerprints(docs, shingle), distance)
    chosen = rooted.groupBy("root").agg(F.min("first")["key"].alias("key")).select("key")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return rows.join(chosen, "key", "left_semi").groupBy("key").agg(F.first("doc").alias("doc")).select("doc.*")
