"""Rank pages by navigation flow: an iterated random-surfer score over visit-to-next-page links.

Pages without out-links ("dangling" pages) spread their score evenly over all pages, as the
random surfer's jumps do. Both add the same amount to every page, so leaving the dangling
pages' share out changes all scores by one factor: the iteration runs without it and the
scores are scaled to sum to 1 at the end.

Links name their pages by number, not URL, and stay where they are: an iteration shuffles only the
flow into each page. Iterations are chained `block` at a time into one plan and then checkpointed. The
next block starts from the mix of this block's scores that would have changed least, which takes
less than half the iterations that plain repetition does.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators import ordered

DAMPING = 0.85

# Links that one task follows: small graphs take few tasks, as every iteration starts them anew.
TASK_LINKS = 200_000


def link_weights(visits: DataFrame) -> DataFrame:
    """Visits counted per (page, next page); either may be NULL."""
    return visits.groupBy(F.col("page_location").alias("src"), F.col("next_page_location").alias("dst")).agg(
        F.count(F.lit(1)).alias("w")
    )


def _numbered_pages(steps: DataFrame) -> DataFrame:
    """Every page with a number of its own, which holds once the result is checkpointed."""
    pages = steps.select(F.col("src").alias("page")).unionByName(steps.select(F.col("dst").alias("page")))
    return pages.where(F.col("page").isNotNull()).distinct().withColumn("id", F.monotonically_increasing_id())


def _iterated(scores: DataFrame, moves: DataFrame, jump: float, block: int) -> DataFrame:
    """`block` iterations from the scores `r0`, as the columns `r1`, `r2` and so on beside it."""
    own = F.col("p").isNull()
    for k in range(block):
        flow = F.when(own, F.lit(jump)).otherwise(F.col(f"r{k}") * F.col("p"))
        scores = (
            scores.hint("shuffle_hash")
            .join(moves, "src")
            .groupBy(F.col("dst").alias("src"))
            .agg(*[F.max(F.when(own, F.col(f"r{i}"))).alias(f"r{i}") for i in range(k + 1)], F.sum(flow).alias(f"r{k + 1}"))
        )
    return scores


def _least_change(products: np.ndarray) -> np.ndarray:
    """Weights, summing to 1, of the mix of changes that is smallest, from the changes' inner products."""
    weights = np.linalg.lstsq(products / np.trace(products), np.ones(len(products)), rcond=1e-14)[0]
    return weights / weights.sum()


def page_rank(
    visits: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_iterations: int = 300,
    block: int = 10,
) -> DataFrame:
    """Scores summing to 1 with r(v) = (1-d)/N + d * (inflow(v) + dangling mass / N)."""
    steps = link_weights(visits).checkpoint()
    pages = _numbered_pages(steps).checkpoint()
    n = pages.count()
    if n == 0:
        return visits.sparkSession.createDataFrame([], "page_location string, rank double, in_visits bigint")
    ids = lambda name: pages.select(F.col("page").alias(name), F.col("id").alias(f"{name}_id"))
    links = steps.join(ids("src"), "src").join(ids("dst"), "dst").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "w").checkpoint()
    out = links.groupBy("src").agg(F.sum("w").alias("out_w"))
    followed = links.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w") * F.lit(damping)).alias("p"))
    # A row without `p` takes each page's earlier scores along and adds its share of the jumps.
    own = pages.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(None).cast("double").alias("p"))
    tasks = 1 + (links.count() + n) // TASK_LINKS
    moves = ordered.stored_in_place(followed.unionByName(own).repartition(tasks, "src"), tasks)
    jump = (1.0 - damping) / n
    scores = moves.where(F.col("p").isNull()).select("src", F.lit(jump).alias("r0"))
    done, change, mixing = 0, None, True
    changes = [F.col(f"r{i + 1}") - F.col(f"r{i}") for i in range(block)]
    upper = [(i, j) for i in range(block) for j in range(i, block)]
    while True:
        if done >= max_iterations:
            raise RuntimeError(f"page scores still change by {change} after {done} iterations")
        scores = ordered.stored_in_place(_iterated(scores, moves, jump, block), tasks)
        done += block
        before, last = change, F.col(f"r{block}")
        change, total, *sums = scores.agg(
            F.sum(F.abs(last - F.col("r0"))), F.sum(last), *[F.sum(changes[i] * changes[j]) for i, j in upper]
        ).first()
        if change < tolerance:
            break
        # Plain repetition always converges, so it goes on alone if a mix ever made a block change more.
        mixing = mixing and (before is None or change < before)
        start = last
        if mixing:
            products = np.zeros((block, block))
            for (i, j), value in zip(upper, sums):
                products[i, j] = products[j, i] = value
            start = sum(F.lit(float(weight)) * F.col(f"r{i + 1}") for i, weight in enumerate(_least_change(products)))
        scores = scores.select("src", start.alias("r0"))
    in_visits = links.groupBy(F.col("dst").alias("id")).agg(F.sum("w").cast("long").alias("in_visits"))
    return (
        scores.select(F.col("src").alias("id"), last.alias("r"))
        .join(pages, "id")
        .join(in_visits, "id", "left")
        .select(
            F.col("page").alias("page_location"),
            (F.col("r") / F.lit(total)).alias("rank"),
            F.coalesce(F.col("in_visits"), F.lit(0)).cast("long").alias("in_visits"),
        )
    )
