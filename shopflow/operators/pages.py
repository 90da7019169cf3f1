"""Page models: clean URLs, navigation flags, page visits and per-visit rows.

A *page visit* is a maximal run of consecutive events on one clean URL within a session,
so URLs A, A, B, A make three visits. Sessions are (user_id, ga_session_id) with NULL ids
forming their own groups; events are ordered by time, then event number.

The ordered steps (neighbouring pages, running visit number) use the sliced windows of
`shopflow.operators.ordered`, and per-visit attributes come from one aggregation on the
visit key, so no step needs a whole session, or a whole user, inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig
from shopflow.functions import canonical_url, extract_variant, strip_url
from shopflow.operators import ordered

SESSION_KEY = ("user_id", "ga_session_id")
PAGE_ORDER = ("event_ts", "event_counter")

# What the page models take from the event model, besides the event number.
EVENT_COLUMNS = ("user_id", "date_ist", "ga_session_id", "event", "event_ts", "page_type", "page_location", "page_referrer")

ALL_PAGES_COLUMNS = (
    "user_id",
    "date_ist",
    "ga_session_id",
    "event",
    "event_ts",
    "event_counter",
    "page_type",
    "page_location",
    "variant_id",
    "page_location_og",
    "page_referrer",
    "variant_id_page_referrer",
    "page_referrer_og",
    "prev_page",
    "next_page",
    "new_page",
    "landing_page",
    "exit_page",
)
EVENTS_MAPPED_COLUMNS = (
    "user_id",
    "ga_session_id",
    "event_ts",
    "event",
    "page_type",
    "page_location",
    "page_referrer",
    "event_counter",
    "page_num",
    "date_ist",
    "first_event",
    "first_event_ts",
    "first_page_ref",
    "new_page",
    "landing_page",
    "last_event_ts",
    "next_page_location",
    "exit_page",
)
UNIQUE_PAGES_COLUMNS = (
    "date_ist",
    "user_id",
    "ga_session_id",
    "event",
    "event_counter",
    "page_load_ts",
    "page_type",
    "page_location",
    "page_referrer",
    "unique_page_num",
    "next_page_location",
    "last_event_ts",
    "new_page",
    "landing_page",
    "exit_page",
)


def canonicalize_urls(events: DataFrame) -> DataFrame:
    """Clean page and referrer URLs with variant suffixes; the raw values kept as `*_og`."""
    return events.select(
        "user_id",
        "date_ist",
        "ga_session_id",
        "event",
        "event_ts",
        "event_counter",
        "page_type",
        canonical_url("page_location").alias("page_location"),
        extract_variant("page_location").alias("variant_id"),
        F.col("page_location").alias("page_location_og"),
        canonical_url("page_referrer").alias("page_referrer"),
        extract_variant("page_referrer").alias("variant_id_page_referrer"),
        F.col("page_referrer").alias("page_referrer_og"),
    )


def strip_urls(raw_urls: DataFrame) -> DataFrame:
    """Page and referrer URLs with query string and fragment cut off."""
    return raw_urls.withColumn("page_location_clean", strip_url("page_location")).withColumn(
        "page_referrer_clean", strip_url("page_referrer")
    )


def _sliced_pages(events: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Clean URLs tagged with session slices.

    The narrow clean-URL rows are shuffled once on (session, slice) and checkpointed to
    the shared checkpoint folder. The checkpoint keeps that hash partitioning, so every
    later window, slice summary and join on the same key reads it without another
    shuffle, and the event model upstream is computed once instead of once per branch.
    """
    sliced = ordered.with_slices(canonicalize_urls(events), SESSION_KEY, "event_ts", cfg.slice_micros)
    return ordered.stored_in_place(sliced.repartition(ordered.GROUP, ordered.SLICE))


def _with_flags(linked: DataFrame) -> DataFrame:
    """Page-change, landing and exit flags from the neighbouring pages."""
    prev, nxt = F.col("prev_page"), F.col("next_page")
    return (
        linked.withColumn(
            "new_page",
            F.when(prev.isNotNull() & (F.col("page_location") == prev), 0).otherwise(1).cast("long"),
        )
        .withColumn("landing_page", F.when(prev.isNull(), 1).otherwise(0).cast("long"))
        .withColumn("exit_page", F.when(nxt.isNull(), 1).otherwise(0).cast("long"))
    )


def all_pages(events: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every event with its clean URL, neighbouring pages and page-change/landing/exit flags."""
    linked = ordered.neighbours(_sliced_pages(events, cfg), PAGE_ORDER, "page_location", "prev_page", "next_page")
    return _with_flags(linked).select(*ALL_PAGES_COLUMNS)


def split_page_events(pages: DataFrame) -> DataFrame:
    """All-pages rows tagged 'new' (the event opens a page visit) or 'repeat'."""
    return pages.withColumn(
        "kind", F.when(F.col("new_page") == 1, F.lit("new")).otherwise(F.lit("repeat"))
    )


def _numbered_pages(events: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Page rows with flags and `page_num`; a page visit is a run of one clean URL."""
    pages = _sliced_pages(events, cfg)
    return _with_flags(ordered.number_runs(pages, PAGE_ORDER, "page_location", "prev_page", "next_page", "page_num"))


def number_page_visits(events: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """All-pages rows with `page_num`, the running count of page changes in the session."""
    return _numbered_pages(events, cfg).select(
        "user_id", "ga_session_id", "event_ts", "event_counter", "page_location", "new_page", "page_num"
    )


def _visit_ends(numbered: DataFrame) -> DataFrame:
    """Numbered page rows with their visit's first event's fields (`entry`) and last's (`leave`).

    A visit is a run of consecutive events on one clean URL, so its first event is the
    latest visit-opening row at or before each row, and its last event the earliest
    visit-closing row at or after it (a row closes its visit unless the next row stays on
    the same URL). Both are carried along the sliced session order on the partitioning the
    page rows already have, instead of regrouping every event by visit.
    """
    entry = F.struct(
        "date_ist",
        "user_id",
        "ga_session_id",
        "event",
        "event_counter",
        "event_ts",
        "page_type",
        "page_location",
        "page_referrer",
        "new_page",
        "landing_page",
    )
    leave = F.struct("event_ts", "next_page", "exit_page")
    stays = F.coalesce(F.col("next_page") == F.col("page_location"), F.lit(False))
    marked = (
        numbered.withColumn("_entry", entry)
        .withColumn("_leave", leave)
        .withColumn("_opens", F.col("new_page") == 1)
        .withColumn("_closes", ~stays)
    )
    carried = ordered.carry_marked(
        marked, PAGE_ORDER, [("_opens", "_entry", "entry", False), ("_closes", "_leave", "leave", True)]
    )
    return carried.drop("_entry", "_leave", "_closes")


def stored_pages(events: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Numbered page rows, stored once (keeping their session-slice partitioning) for all models that read them.

    The functions `*_from_stored` make each page model from them.
    """
    return ordered.stored_in_place(_numbered_pages(events, cfg))


def all_pages_from_stored(numbered: DataFrame) -> DataFrame:
    return numbered.select(*ALL_PAGES_COLUMNS)


def events_mapped(events: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every event tagged with its visit number and its visit's entry and exit details."""
    return events_mapped_from_stored(stored_pages(events, cfg))


def events_mapped_from_stored(numbered: DataFrame) -> DataFrame:
    tagged = _visit_ends(numbered)
    return tagged.select(
        "user_id",
        "ga_session_id",
        "event_ts",
        "event",
        "page_type",
        "page_location",
        "page_referrer",
        "event_counter",
        "page_num",
        F.col("entry.date_ist").alias("date_ist"),
        F.col("entry.event").alias("first_event"),
        F.col("entry.event_ts").alias("first_event_ts"),
        F.col("entry.page_referrer").alias("first_page_ref"),
        F.col("entry.new_page").alias("new_page"),
        F.col("entry.landing_page").alias("landing_page"),
        F.col("leave.event_ts").alias("last_event_ts"),
        F.col("leave.next_page").alias("next_page_location"),
        F.col("leave.exit_page").alias("exit_page"),
    )


def unique_pages(events: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per page visit: load time, referrer, next page, landing and exit flags."""
    return unique_pages_from_stored(stored_pages(events, cfg))


def unique_pages_from_stored(numbered: DataFrame) -> DataFrame:
    visits = _visit_ends(numbered).where(F.col("_opens"))
    return visits.select(
        F.col("entry.date_ist").alias("date_ist"),
        F.col("entry.user_id").alias("user_id"),
        F.col("entry.ga_session_id").alias("ga_session_id"),
        F.col("entry.event").alias("event"),
        F.col("entry.event_counter").alias("event_counter"),
        F.col("entry.event_ts").alias("page_load_ts"),
        F.col("entry.page_type").alias("page_type"),
        F.col("entry.page_location").alias("page_location"),
        F.col("entry.page_referrer").alias("page_referrer"),
        F.col("page_num").alias("unique_page_num"),
        F.col("leave.next_page").alias("next_page_location"),
        F.col("leave.event_ts").alias("last_event_ts"),
        F.col("entry.new_page").alias("new_page"),
        F.col("entry.landing_page").alias("landing_page"),
        F.col("leave.exit_page").alias("exit_page"),
    )


def _next_visit(visits: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Each visit joined to the same session's visit numbered one higher.

    The equi-join on (session, number) keeps a busy session spread over many tasks, and the
    struct key lets NULL user or session ids match as their own groups.
    """
    key = F.struct(*SESSION_KEY)
    here = visits.withColumn(ordered.GROUP, key)
    there = visits.select(
        key.alias(ordered.GROUP),
        (F.col("unique_page_num") - 1).alias("unique_page_num"),
        *[F.col(c).alias(f"next_{c}") for c in columns],
    )
    return here.join(there, [ordered.GROUP, "unique_page_num"], how)


def time_on_page(visits: DataFrame) -> DataFrame:
    """Time from each visit's load to the next visit's load, or to its last event at the end."""
    joined = _next_visit(visits, ["page_load_ts"], "left")
    end = F.coalesce(F.col("next_page_load_ts"), F.col("last_event_ts"))
    return joined.select(
        "user_id",
        "ga_session_id",
        "unique_page_num",
        "page_location",
        "page_load_ts",
        (end - F.col("page_load_ts")).alias("time_on_page_micros"),
    )


def page_transitions(visits: DataFrame) -> DataFrame:
    """Counts of steps from one visit's page type to the next visit's, within sessions."""
    pairs = _next_visit(visits, ["page_type"], "inner")
    return pairs.groupBy(
        F.col("page_type").alias("from_page_type"), F.col("next_page_type").alias("to_page_type")
    ).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(ordered.GROUP).alias("sessions"),
    )


def order_timeline(mapped: DataFrame) -> DataFrame:
    """Events sorted by user (NULL first), then time: each user's timeline."""
    return mapped.orderBy(F.col("user_id").asc_nulls_first(), F.col("event_ts").asc_nulls_first())


def order_visits(visits: DataFrame) -> DataFrame:
    """Visits sorted by user, session, then load time, NULLs first."""
    return visits.orderBy(
        F.col("user_id").asc_nulls_first(),
        F.col("ga_session_id").asc_nulls_first(),
        F.col("page_load_ts").asc_nulls_first(),
    )
