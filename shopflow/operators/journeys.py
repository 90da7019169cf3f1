"""What sessions do in order: funnels of any steps, and what follows a site search."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions import param_value
from shopflow.operators.sessions import SESSION_KEY

FUNNEL_STEPS = ("view_item", "add_to_cart", "begin_checkout", "add_shipping_info", "add_payment_info", "purchase")
SEARCH_EVENTS = ("search", "view_search_results")


def _in_sessions(events: DataFrame) -> DataFrame:
    return events.where(F.col("user_id").isNotNull() & F.col("ga_session_id").isNotNull())


def funnel_hits(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """What `funnel_progress` needs of the events: the times of each session's steps."""
    return _in_sessions(events).where(F.col("event").isin(*steps)).select(*SESSION_KEY, "event", "event_ts").distinct()


def funnel_progress(hits: DataFrame, sessions: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """One row per session and step: had the event at all, reached the step, and its wait.

    A step is reached at its earliest event not before the previous step was reached; a missed
    step ends the funnel. Steps are added one join at a time on the session key, so that a
    session's events are aggregated, never gathered. `hits` is the stored output of `funnel_hits`, as
    each step reads its own part of it.
    """
    rows = sessions.select(*SESSION_KEY, "session_type")
    for k, step in enumerate(steps):
        own = hits.where(F.col("event") == step).select(*SESSION_KEY, F.col("event_ts").alias("_hit"))
        known = [c for c in rows.columns if c not in SESSION_KEY]
        in_time = F.col("_hit") >= F.col(f"_at{k - 1}") if k else F.col("_hit").isNotNull()
        rows = rows.join(own, list(SESSION_KEY), "left").groupBy(*SESSION_KEY).agg(
            *(F.first(c).alias(c) for c in known),
            F.min(F.when(in_time, F.col("_hit"))).alias(f"_at{k}"),
            (F.count("_hit") > 0).alias(f"_has{k}"),
        )
    each = [
        F.struct(
            F.lit(k + 1).alias("step_number"),
            F.lit(step).alias("step"),
            F.col(f"_has{k}").alias("has_event"),
            (F.col(f"_at{k - 1}").isNotNull() if k else F.lit(True)).alias("eligible"),
            F.col(f"_at{k}").isNotNull().alias("reached"),
            (F.col(f"_at{k}") - F.col(f"_at{k - 1}") if k else F.lit(None).cast("long")).alias("wait"),
        )
        for k, step in enumerate(steps)
    ]
    return rows.select("session_type", F.inline(F.array(*each)))


def medians(df: DataFrame, keys: Sequence[str], value: str, low_bits: int = 20) -> DataFrame:
    """Exact median of a long column per group, as `median`; NULL values are left out.

    Values are counted by their upper bits first, and only those that share them with a middle
    value are counted one by one, so no task holds all of a group's values.
    """
    high = [*keys, "_high"]
    rows = df.where(F.col(value).isNotNull()).select(*keys, value, F.shiftright(value, low_bits).alias("_high"))
    coarse = rows.groupBy(*high).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    placed = coarse.select(*high, "_n", F.sum("_n").over(group.orderBy("_high")).alias("_upto"), F.sum("_n").over(group).alias("_all"))
    middle = F.array(F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1"))
    before = F.col("_upto") - F.col("_n")
    wanted = placed.select(*high, "_upto", before.alias("_before"), F.explode(middle).alias("_rank"))
    wanted = wanted.where((F.col("_rank") > F.col("_before")) & (F.col("_rank") <= F.col("_upto")))
    wanted = wanted.select(*high, (F.col("_rank") - F.col("_before")).alias("_rank"))
    fine = rows.join(wanted, high, "left_semi").groupBy(*high, value).agg(F.count(F.lit(1)).alias("_n"))
    fine = fine.withColumn("_upto", F.sum("_n").over(Window.partitionBy(*high).orderBy(value)))
    found = fine.join(wanted, high).where((F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_n")))
    return found.groupBy(*keys).agg(F.avg(value).alias("median"))


def funnel_step_conversion(progress: DataFrame) -> DataFrame:
    """Per channel and step: sessions with the event, reaching the step, the rate and the median wait.

    `progress` is the stored output of `funnel_progress`.
    """
    keys = ["session_type", "step_number"]
    counted = progress.groupBy(*keys, "step").agg(
        F.count_if("has_event").alias("with_event"),
        F.count_if("reached").alias("reached"),
        F.count_if("eligible").alias("_eligible"),
    )
    rate = F.when(F.col("_eligible") > 0, F.col("reached") / F.col("_eligible"))
    return counted.join(medians(progress, keys, "wait"), keys, "left").select(
        *keys, "step", "with_event", "reached", rate.alias("step_rate"), F.col("median").alias("median_micros")
    )


def search_term(text: Column) -> Column:
    """Search terms in one spelling: lower case, composed letters, single spaces; NULL if nothing is left."""

    # Spark has no function for Unicode normal forms.
    @F.arrow_udf("string")
    def spelled(texts: pa.Array) -> pa.Array:
        terms = (" ".join(unicodedata.normalize("NFC", (t.as_py() or "").lower()).split()) for t in texts)
        return pa.array([t or None for t in terms], pa.string())

    return spelled(text)


def search_term_performance(events: DataFrame) -> DataFrame:
    """Per site-search term: sessions that searched for it, and that then viewed, added or bought a product.

    An event follows a search if the session's last event of that name isn't before its first
    search for the term.
    """
    known = _in_sessions(events)
    term = param_value("event_params", "search_term", "string_value")
    searches = known.where(F.col("event").isin(*SEARCH_EVENTS)).select(*SESSION_KEY, "event_ts", term.alias("given"))
    # Spelled after counting, as sessions repeat their searches.
    given = searches.where(F.col("given").isNotNull()).groupBy("given", *SESSION_KEY).agg(F.min("event_ts").alias("since"))
    spelled = given.withColumn("term", search_term(F.col("given"))).where(F.col("term").isNotNull())
    first = spelled.groupBy("term", *SESSION_KEY).agg(F.min("since").alias("since"))
    steps = {"view_sessions": "view_item", "cart_sessions": "add_to_cart", "purchase_sessions": "purchase"}
    last = known.where(F.col("event").isin(*steps.values())).groupBy(*SESSION_KEY).agg(
        *(F.max(F.when(F.col("event") == e, F.col("event_ts"))).alias(f"_{e}") for e in steps.values())
    )
    counted = first.join(last, list(SESSION_KEY), "left").groupBy("term").agg(
        F.count(F.lit(1)).alias("sessions"),
        *(F.count_if(F.col(f"_{e}") >= F.col("since")).alias(name) for name, e in steps.items()),
    )
    return counted.withColumn("purchase_rate", F.col("purchase_sessions") / F.col("sessions"))
