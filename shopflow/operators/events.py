"""Event model: allow-listed, flattened, classified and numbered export rows.

`events_all` is the base of every other model. It keeps one row per allow-listed export row
(repeats stay repeated), lifts the parameters the models use into typed columns, adds the
local reporting date, page type and own-site referral flag, and numbers each user's events
within each local day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, TRAFFIC_SOURCES, ModelConfig
from shopflow.functions import classify_channel, classify_page, flag_referrer, local_date, param_number, param_value
from shopflow.operators import ordered
from shopflow.schemas import EVENTS_ALL_COLUMNS, PASSTHROUGH_COLUMNS

# Order of a user's events within a local day: time, then name, then URL (NULL first).
EVENT_ORDER = ("event_ts", "event", "page_location")


def filter_events(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export rows whose event name is exactly one of the allow-listed names."""
    return raw.where(F.col("event_name").isin(*cfg.events))


def param_columns(cfg: ModelConfig = DEFAULT_CONFIG) -> dict[str, F.Column]:
    """The lifted parameter columns of the event model, by output name."""
    p = F.col("event_params")
    cols = {k: param_value(p, k, "int_value") for k in cfg.int_params}
    cols.update({k: param_value(p, k, "string_value") for k in cfg.string_params})
    cols.update({k: param_number(p, k, cfg.event_value_slots) for k in cfg.numeric_params})
    return cols


def extract_params(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per export row with the string and integer parameters as columns."""
    p = F.col("event_params")
    return raw.select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        *[param_value(p, k, "int_value").alias(k) for k in cfg.int_params],
        *[param_value(p, k, "string_value").alias(k) for k in cfg.string_params],
    )


def extract_numeric_params(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """`value` and `ecomm_totalvalue` as doubles, plus `value_dfi` in the session slot order."""
    p = F.col("event_params")
    return raw.select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        param_number(p, "value", cfg.event_value_slots).alias("value"),
        param_number(p, "ecomm_totalvalue", cfg.event_value_slots).alias("ecomm_totalvalue"),
        param_number(p, "value", cfg.session_value_slots).alias("value_dfi"),
    )


def shard_date(event_date: str = "event_date") -> F.Column:
    """Date of a YYYYMMDD export shard name; malformed names give NULL."""
    return F.to_date(F.try_to_timestamp(F.col(event_date), F.lit("yyyyMMdd")))


def event_local_date(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each export row's reporting date and its lag behind the shard it came in."""
    date_ist = local_date("event_timestamp", cfg.zone)
    return raw.select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        "event_date",
        date_ist.alias("date_ist"),
        F.date_diff(date_ist, shard_date()).cast("int").alias("shard_lag_days"),
    )


def classify_pages(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each export row's raw page URL and page type."""
    url = param_value("event_params", "page_location", "string_value")
    return raw.select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        url.alias("page_location"),
        classify_page(url, cfg).alias("page_type"),
    )


def channel_pairs(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Channel label and row count of every (source, medium) pair on tagged export rows.

    A row is tagged when it carries a 'source' or 'medium' parameter; NULL source or medium
    is a pair value of its own. Counting combines map-side, so a pair holding most rows
    costs no more than any other.
    """
    tagged = raw.where(F.exists("event_params", lambda p: p["key"].isin("source", "medium")))
    return (
        tagged.select(
            param_value("event_params", "source", "string_value").alias("source"),
            param_value("event_params", "medium", "string_value").alias("medium"),
        )
        .groupBy("source", "medium")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("source", "medium", classify_channel("source", "medium", cfg).alias("session_type"), "events")
    )


def flag_referrers(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each export row's referrer and whether it is the shop's own site."""
    ref = param_value("event_params", "page_referrer", "string_value")
    return raw.select(
        "event_timestamp",
        "user_pseudo_id",
        "event_name",
        ref.alias("page_referrer"),
        flag_referrer(ref, cfg).alias("external_page_referral"),
    )


def _renamed(raw: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Export rows renamed to the model's names, with the local date; no parameter lookups."""
    return raw.select(
        local_date("event_timestamp", cfg.zone).alias("date_ist"),
        F.col("user_pseudo_id").alias("user_id"),
        "user_first_touch_timestamp",
        F.col("event_name").alias("event"),
        F.col("event_timestamp").alias("event_ts"),
        "event_value_in_usd",
        *PASSTHROUGH_COLUMNS,
    )


def _enriched(df: DataFrame, cfg: ModelConfig) -> DataFrame:
    """Add the lifted parameters, page type and own-site referral flag to renamed rows."""
    params = param_columns(cfg)
    return df.select(
        "*", *[params[k].alias(k) for k in EVENTS_ALL_COLUMNS if k in params]
    ).withColumn("page_type", classify_page("page_location", cfg)).withColumn(
        "external_page_referral", flag_referrer("page_referrer", cfg)
    )


def flatten_events(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The event model before numbering: renamed, typed, classified; one row per input row."""
    return _enriched(_renamed(raw, cfg), cfg)


def number_within_day(flat: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add `event_counter`: position of the event among its user's events that local day."""
    sliced = ordered.with_slices(flat, ["user_id", "date_ist"], "event_ts", cfg.slice_micros)
    return ordered.drop_slices(ordered.row_numbers(sliced, EVENT_ORDER, "event_counter"))


def events_all(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flat, classified, numbered events: the base model (30 columns).

    Whole rows are shuffled once, on the numbering key (user and local day, split into time
    slices); a second, narrow scan counts the rows per slice before any shuffle. The parameter lookups run after that shuffle, so they are spread over all
    shuffle partitions however few splits the export files allow, and only the raw
    parameter array crosses the network.
    """
    renamed = ordered.with_slices(
        _renamed(filter_events(raw, cfg), cfg), ["user_id", "date_ist"], "event_ts", cfg.slice_micros
    )
    spread = renamed.repartition(ordered.GROUP, ordered.SLICE)
    order = (*EVENT_ORDER, *cfg.event_tiebreak)
    numbered = ordered.row_numbers(_enriched(spread, cfg), order, "event_counter", renamed)
    return ordered.drop_slices(numbered).select(*EVENTS_ALL_COLUMNS)


def _order_columns(cfg: ModelConfig) -> dict[str, str]:
    """The columns that order a user's events within a day: path in the event model, and name once lifted."""
    return {c: "_" + c.replace(".", "_") if "." in c else c for c in (*EVENT_ORDER, *cfg.event_tiebreak)}


def narrow_events(flat: DataFrame, columns: Sequence[str], cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """`columns` of flat events with what `number_narrow` needs to number them, and nothing else."""
    lifted = _order_columns(cfg)
    plain = dict.fromkeys(("user_id", "date_ist", *columns, *(c for c in lifted if c == lifted[c])))
    return flat.select(*plain, *[F.col(c).alias(name) for c, name in lifted.items() if c != name])


def number_narrow(narrow: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the `event_counter` that `events_all` gives these events."""
    sliced = ordered.with_slices(narrow, ["user_id", "date_ist"], "event_ts", cfg.slice_micros)
    spread = sliced.repartition(ordered.GROUP, ordered.SLICE)
    return ordered.drop_slices(ordered.row_numbers(spread, [*_order_columns(cfg).values()], "event_counter", sliced))


def numbered_events(flat: DataFrame, columns: Sequence[str], cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """`columns` of flat events with their `event_counter`.

    Only these columns and those that order events cross the network, not the nested lists that make up
    most of an event. So parameters are best lifted into columns before.
    """
    return number_narrow(narrow_events(flat, columns, cfg), cfg).select(*columns, "event_counter")


def number_events(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Allow-listed rows with their local date, URL and per-user, per-day event number."""
    flat = filter_events(raw, cfg).select(
        local_date("event_timestamp", cfg.zone).alias("date_ist"),
        F.col("user_pseudo_id").alias("user_id"),
        F.col("event_name").alias("event"),
        F.col("event_timestamp").alias("event_ts"),
        param_value("event_params", "page_location", "string_value").alias("page_location"),
    )
    return number_within_day(flat, cfg).select(
        F.col("user_id").alias("user_pseudo_id"),
        "date_ist",
        F.col("event_ts").alias("event_timestamp"),
        F.col("event").alias("event_name"),
        "page_location",
        "event_counter",
    )


def unnest_params(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per allow-listed event and parameter; events without parameters vanish."""
    return filter_events(raw, cfg).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        param_value("event_params", "ga_session_id", "int_value").alias("ga_session_id"),
        F.inline("event_params"),
    ).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        "ga_session_id",
        "key",
        F.col("value.string_value").alias("string_value"),
        F.col("value.int_value").alias("int_value"),
        F.col("value.float_value").alias("float_value"),
        F.col("value.double_value").alias("double_value"),
    )


CONTEXT_FIELDS = (
    ("device_category", "device.category"),
    ("device_browser", "device.browser"),
    ("device_web_info_browser", "device.web_info.browser"),
    ("geo_country", "geo.country"),
    ("geo_region", "geo.region"),
    ("geo_city", "geo.city"),
)


def context_columns(cfg: ModelConfig = DEFAULT_CONFIG) -> list[F.Column]:
    """The nine device, geo and acquisition fields as flat columns."""
    source, medium, name = TRAFFIC_SOURCES[cfg.traffic]
    traffic = (("traffic_name", name), ("traffic_medium", medium), ("traffic_source", source))
    return [F.col(path).alias(column) for column, path in (*CONTEXT_FIELDS, *traffic)]


def flatten_context(raw: DataFrame) -> DataFrame:
    """Each export row's device, geo and first-acquisition fields as flat columns."""
    return raw.select("event_timestamp", "user_pseudo_id", "event_name", *context_columns())


def _detail_columns(cfg: ModelConfig) -> list[F.Column]:
    p = F.col("event_params")
    return [
        *context_columns(cfg),
        param_value(p, "source", "string_value").alias("ep_source"),
        param_value(p, "medium", "string_value").alias("ep_medium"),
        param_value(p, "campaign", "string_value").alias("ep_campaign"),
        param_value(p, "campaign_id", "string_value").alias("ep_campaign_id"),
        param_value(p, "page_location", "string_value").alias("landing_page"),
        param_number(p, "value", cfg.session_value_slots).alias("value"),
        param_number(p, "ecomm_totalvalue", cfg.session_value_slots).alias("ecomm_totalvalue"),
    ]


def pivot_event_details(events: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events with parameters, one row each, with context, campaign, landing URL and values.

    Parameters are read straight from the array: each event is its own group, so there is
    nothing to regroup and no shuffle.
    """
    return events.where(F.size("event_params") > 0).select(
        "user_id", "ga_session_id", "event", "event_counter", "event_ts", *_detail_columns(cfg)
    )


def narrow_details(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Export rows with their details in place of their parameter lists, ready for `numbered_details`."""
    flat = flatten_events(filter_events(raw, cfg), cfg)
    details = F.when(F.size("event_params") > 0, F.struct(*_detail_columns(cfg))).alias("details")
    return narrow_events(flat.select("*", details), ["ga_session_id", "details"], cfg)


def numbered_details(narrow: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The details of `pivot_event_details`; events without parameters count in the numbering only."""
    return number_narrow(narrow, cfg).where(F.col("details").isNotNull()).select(
        "user_id", "ga_session_id", "event", "event_counter", "event_ts", "details.*"
    )


def event_details(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The details of `pivot_event_details` from export rows, without shuffling their parameter lists."""
    return numbered_details(narrow_details(raw, cfg), cfg)


def entry_details(raw: DataFrame, cfg: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events with parameters, each with its details as an `entry` that sorts as event numbers do within a session.

    The least entry of a session is its first event, which is found so without numbering any.
    """
    flat = flatten_events(filter_events(raw, cfg), cfg).where(F.size("event_params") > 0)
    details = flat.select("*", F.struct(*_detail_columns(cfg)).alias("details"))
    source, medium, name = TRAFFIC_SOURCES[cfg.traffic]
    # Details that events are ordered by stand in the entry once, in the place that the order gives them.
    known = {path: column for column, path in CONTEXT_FIELDS} | {"page_location": "landing_page", "event_ts": "event_ts", "event": "event"}
    known |= {source: "traffic_source", medium: "traffic_medium", name: "traffic_name"}
    order = {c: known.get(c, lifted if lifted != c else f"_{c}") for c, lifted in _order_columns(cfg).items() if c != "ga_session_id"}
    unused = ("device_browser", "value", "ecomm_totalvalue")
    rest = [c for c in details.schema["details"].dataType.names if c not in (*order.values(), *unused)]
    entry = F.struct(*[F.col(c).alias(column) for c, column in order.items()], *[F.col(f"details.{c}").alias(c) for c in rest])
    return details.select("user_id", "ga_session_id", "event", "event_ts", F.col("details.value").alias("value"), entry.alias("entry"))


def explode_items(events: DataFrame) -> DataFrame:
    """One row per event and product line, with the line's 0-based position."""
    return events.select(
        "user_id",
        "ga_session_id",
        "event",
        "event_ts",
        "date_ist",
        F.posexplode("items").alias("item_index", "item"),
    ).select(
        "user_id",
        "ga_session_id",
        "event",
        "event_ts",
        "date_ist",
        F.col("item_index").cast("int"),
        "item.item_id",
        "item.item_name",
        "item.item_category",
        "item.price",
        "item.quantity",
        "item.item_revenue",
    )
