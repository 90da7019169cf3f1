"""Ordered window operations that stay balanced when one group is very large.

A window partitioned by user or session puts each group in a single task, and one crawler
or one bucket of unattributed hits can hold a large share of all rows. These helpers
therefore run each window per *slice* of a group (a time bucket of the ordering
timestamp) and repair the slice edges from a small per-slice summary:

* row numbers add the row counts of the earlier slices,
* run numbers add the runs of the earlier slices,
* previous/next values at a slice edge come from the neighbouring slices' last/first rows,
* the latest marked row carries over from the last earlier slice that has one.

The summary holds one row per (group, slice), so it is small next to the events, and the
big table keeps one hash partitioning on (group, slice) through the whole chain.
Usage: `with_slices` once, then any of the helpers, then `drop_slices`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "_grp"
SLICE = "_slice"
_NO_SLICE = -(2**63)


def with_slices(df: DataFrame, group_cols: Sequence[str], time_col: str, slice_micros: int) -> DataFrame:
    """Tag rows with their group (a struct, so NULL keys form groups and still join) and slice."""
    slice_id = F.floor(F.col(time_col) / F.lit(slice_micros)).cast("long")
    return df.withColumn(GROUP, F.struct(*group_cols)).withColumn(
        SLICE, F.coalesce(slice_id, F.lit(_NO_SLICE))
    )


def drop_slices(df: DataFrame) -> DataFrame:
    return df.drop(GROUP, SLICE)


def stored_in_place(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """`df` as a checkpoint that keeps its hash partitioning, so that steps on the same key needn't shuffle it.

    A plan that Spark adapts while it runs has no partitioning that a checkpoint could keep, so this one isn't.
    Its shuffles therefore have as many partitions as the session sets, or `partitions`.
    """
    conf = df.sparkSession.conf
    fixed = {"spark.sql.adaptive.enabled": "false"}
    if partitions:
        fixed["spark.sql.shuffle.partitions"] = str(partitions)
    before = {name: conf.get(name) for name in fixed}
    try:
        for name, value in fixed.items():
            conf.set(name, value)
        return df.checkpoint()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def _in_slice(order: Sequence[str]):
    return Window.partitionBy(GROUP, SLICE).orderBy(*order)


def _before_slice():
    return (
        Window.partitionBy(GROUP)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _order_key(order: Sequence[str]) -> Column:
    return F.struct(*order)


def row_numbers(df: DataFrame, order: Sequence[str], name: str, counted: DataFrame | None = None) -> DataFrame:
    """Add `name`: 1-based position of each row in its group, ascending by `order`.

    `order` must start with the time column the slices were cut from. `counted` may give the
    same rows' groups and slices from before a shuffle, so that they are counted where they are.
    """
    local = df.withColumn("_local", F.row_number().over(_in_slice(order)))
    sizes = (df if counted is None else counted).groupBy(GROUP, SLICE).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        GROUP, SLICE, F.coalesce(F.sum("_n").over(_before_slice()), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [GROUP, SLICE])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_local", "_offset")
    )


def neighbours(
    df: DataFrame, order: Sequence[str], value: str, prev_name: str, next_name: str
) -> DataFrame:
    """Add `value` of the previous and next row in the group (NULL at the group's ends).

    The ordering must be unique within a group, so that a slice's first and last rows are
    well defined.
    """
    w = _in_slice(order)
    local = (
        df.withColumn(prev_name, F.lag(value).over(w))
        .withColumn(next_name, F.lead(value).over(w))
        .withColumn("_head", F.lag(F.lit(True)).over(w).isNull())
        .withColumn("_tail", F.lead(F.lit(True)).over(w).isNull())
    )
    key = _order_key(order)
    ends = df.groupBy(GROUP, SLICE).agg(
        F.min_by(F.col(value), key).alias("_first"), F.max_by(F.col(value), key).alias("_last")
    )
    across = Window.partitionBy(GROUP).orderBy(SLICE)
    links = ends.select(
        GROUP,
        SLICE,
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"),
    )
    return (
        local.join(links, [GROUP, SLICE])
        .withColumn(prev_name, F.when(F.col("_head"), F.col("_before")).otherwise(F.col(prev_name)))
        .withColumn(next_name, F.when(F.col("_tail"), F.col("_after")).otherwise(F.col(next_name)))
        .drop("_head", "_tail", "_before", "_after")
    )


def number_runs(
    df: DataFrame, order: Sequence[str], value: str, prev_name: str, next_name: str, name: str
) -> DataFrame:
    """As `neighbours`, and add `name`: the number of the row's run of equal values in its group.

    A run ends where the value changes; NULL equals nothing, so each NULL is a run of its own. One summary per
    slice (its first and last value and the changes between) gives both, so `df` is read twice.
    The ordering must be unique within a group.
    """
    w = _in_slice(order)
    same = lambda a, b: F.coalesce(F.col(a) == F.col(b), F.lit(False))
    local = (
        df.withColumn(prev_name, F.lag(value).over(w))
        .withColumn(next_name, F.lead(value).over(w))
        .withColumn("_at", F.row_number().over(w))
        .withColumn("_tail", F.lead(F.lit(True)).over(w).isNull())
        .withColumn("_change", ((F.col("_at") > 1) & ~same(value, prev_name)).cast("long"))
    )
    ends = local.groupBy(GROUP, SLICE).agg(
        F.min_by(value, "_at").alias("_first"), F.max_by(value, "_at").alias("_last"), F.sum("_change").alias("_changes")
    )
    across = Window.partitionBy(GROUP).orderBy(SLICE)
    links = (
        ends.withColumn("_before", F.lag("_last").over(across))
        .withColumn("_after", F.lead("_first").over(across))
        # Whether the slice's first row begins a run.
        .withColumn("_opens", (~same("_before", "_first")).cast("long"))
        .withColumn("_offset", F.sum(F.col("_opens") + F.col("_changes")).over(across) - F.col("_changes"))
        .select(GROUP, SLICE, "_before", "_after", "_offset")
    )
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        local.withColumn("_run", F.sum("_change").over(frame))
        .join(links, [GROUP, SLICE])
        .withColumn(prev_name, F.when(F.col("_at") == 1, F.col("_before")).otherwise(F.col(prev_name)))
        .withColumn(next_name, F.when(F.col("_tail"), F.col("_after")).otherwise(F.col(next_name)))
        .withColumn(name, F.col("_offset") + F.col("_run"))
        .drop("_at", "_tail", "_change", "_before", "_after", "_offset", "_run")
    )


def carry_marked(
    df: DataFrame, order: Sequence[str], carries: Sequence[tuple[str, str, str, bool]]
) -> DataFrame:
    """Add, per `(mark, value, name, backward)`, `name`: `value` of the nearest marked row.

    Forward, the latest row at or before this one (by `order`) where `mark` holds; with
    `backward`, the earliest such row at or after it. NULL when no such row exists in the
    group. The ordering must be unique within a group. Within a slice a running `last`
    finds it; otherwise it comes from the nearest slice (earlier, or later when backward)
    holding a marked row, found on one per-slice summary shared by all carries.
    """
    local = df
    picks = []
    for i, (mark, value, _, backward) in enumerate(carries):
        # The marked row travels as (order key, value), never NULL, so a NULL value is carried too.
        hit = F.when(F.col(mark), F.struct(_order_key(order).alias("k"), F.col(value).alias("v")))
        # Descending with NULLs last is the exact reverse of the ascending, NULLs-first order.
        keys = [F.col(c).desc() for c in order] if backward else list(order)
        frame = (
            Window.partitionBy(GROUP, SLICE)
            .orderBy(*keys)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        local = local.withColumn(f"_local{i}", F.last(hit, ignorenulls=True).over(frame))
        # Struct comparison orders by the ordering key first; min/max skip unmarked (NULL) rows.
        pick = F.min if backward else F.max
        picks.append(pick(hit).alias(f"_m{i}"))
    nearest = df.groupBy(GROUP, SLICE).agg(*picks)
    spread = []
    for i, (_, _, _, backward) in enumerate(carries):
        across = (
            Window.partitionBy(GROUP)
            .orderBy(F.col(SLICE).desc() if backward else F.col(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        spread.append(F.last(F.col(f"_m{i}"), ignorenulls=True).over(across).alias(f"_carried{i}"))
    out = local.join(nearest.select(GROUP, SLICE, *spread), [GROUP, SLICE])
    for i, (_, _, name, _) in enumerate(carries):
        out = out.withColumn(name, F.coalesce(F.col(f"_local{i}"), F.col(f"_carried{i}"))["v"])
    return out.drop(*[f"_local{i}" for i in range(len(carries))], *[f"_carried{i}" for i in range(len(carries))])


def last_marked(
    df: DataFrame, order: Sequence[str], mark: str, value: str, name: str, backward: bool = False
) -> DataFrame:
    """Add `name`: `value` of the nearest row at or before (or, backward, after) this one where `mark`."""
    return carry_marked(df, order, [(mark, value, name, backward)])
