"""Explicit schemas of the export and of the models' outputs.

Reading with an explicit schema keeps scans stable when an export adds fields, and lets
Parquet and JSON sources produce identical typed rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PARAM_VALUE = _struct(("string_value", S), ("int_value", L), ("float_value", D), ("double_value", D))
PARAM = _struct(("key", S), ("value", PARAM_VALUE))
DEVICE = _struct(
    ("category", S),
    ("mobile_brand_name", S),
    ("operating_system", S),
    ("browser", S),
    ("language", S),
    ("web_info", _struct(("browser", S), ("browser_version", S), ("hostname", S))),
)
GEO = _struct(("continent", S), ("country", S), ("region", S), ("city", S))
TRAFFIC_SOURCE = _struct(("name", S), ("medium", S), ("source", S))
ITEM = _struct(
    ("item_id", S),
    ("item_name", S),
    ("item_brand", S),
    ("item_variant", S),
    ("item_category", S),
    ("price", D),
    ("quantity", L),
    ("item_revenue", D),
)
ECOMMERCE = _struct(
    ("total_item_quantity", L),
    ("purchase_revenue_in_usd", D),
    ("purchase_revenue", D),
    ("transaction_id", S),
    ("unique_items", L),
)
LAST_CLICK = _struct(("manual_campaign", _struct(("campaign_name", S), ("source", S), ("medium", S))))
COLLECTED_SOURCE = _struct(
    ("manual_source", S), ("manual_medium", S), ("manual_campaign_name", S), ("gclid", S)
)

# One export row, as delivered in the daily shards and in intraday payloads.
RAW_EVENT = _struct(
    ("event_date", S),
    ("event_timestamp", L),
    ("event_name", S),
    ("event_params", T.ArrayType(PARAM, True)),
    ("event_value_in_usd", D),
    ("user_pseudo_id", S),
    ("user_first_touch_timestamp", L),
    ("device", DEVICE),
    ("geo", GEO),
    ("traffic_source", TRAFFIC_SOURCE),
    ("items", T.ArrayType(ITEM, True)),
    ("ecommerce", ECOMMERCE),
    ("session_traffic_source_last_click", LAST_CLICK),
    ("collected_traffic_source", COLLECTED_SOURCE),
    ("stream_id", S),
    ("platform", S),
)
RAW_COLUMNS = tuple(f.name for f in RAW_EVENT.fields)

# Nested columns the event model carries through unchanged.
PASSTHROUGH_COLUMNS = (
    "event_params",
    "items",
    "ecommerce",
    "device",
    "geo",
    "traffic_source",
    "session_traffic_source_last_click",
    "collected_traffic_source",
)

EVENTS_ALL_COLUMNS = (
    "date_ist",
    "user_id",
    "user_first_touch_timestamp",
    "event",
    "event_ts",
    "event_value_in_usd",
    "ga_session_id",
    "ecomm_totalvalue",
    "value",
    "ga_session_number",
    "page_location",
    "ecomm_prodid",
    "currency",
    "page_path",
    "page_referrer",
    "ignore_referrer",
    "page_title",
    "ecomm_pagetype",
    "engagement_time_msec",
    *PASSTHROUGH_COLUMNS,
    "page_type",
    "external_page_referral",
    "event_counter",
)

SESSION = _struct(
    ("user_id", S),
    ("ga_session_id", L),
    ("event_counter", L),
    ("event", S),
    ("session_type", S),
    ("landing_page", S),
    ("session_start_ts", L),
    ("date_ist", T.DateType()),
    ("device_category", S),
    ("device_web_info_browser", S),
    ("country", S),
    ("city", S),
    ("region", S),
    ("traffic_source", S),
    ("traffic_medium", S),
    ("traffic_name", S),
    ("ep_source", S),
    ("ep_medium", S),
    ("ep_campaign", S),
    ("ep_campaign_id", S),
    ("session_end_ts", L),
    ("session_with_item_view", L),
    ("session_with_purchase", L),
    ("purchase_value", D),
    ("session_with_adds_to_cart", L),
    ("add_to_cart_value", D),
    ("session_with_checkouts", L),
    ("checkout_value", D),
    ("session_duration_micros", L),
)
SESSION_COLUMNS = tuple(f.name for f in SESSION.fields)

# Columns a session takes from its first event (attribution and context).
SESSION_ENTRY_COLUMNS = (
    "event_counter",
    "event",
    "session_type",
    "landing_page",
    "session_start_ts",
    "date_ist",
    "device_category",
    "device_web_info_browser",
    "country",
    "city",
    "region",
    "traffic_source",
    "traffic_medium",
    "traffic_name",
    "ep_source",
    "ep_medium",
    "ep_campaign",
    "ep_campaign_id",
)
# Funnel flags and values of a session.
SESSION_FLAG_COLUMNS = (
    "session_with_item_view",
    "session_with_purchase",
    "session_with_adds_to_cart",
    "session_with_checkouts",
)
SESSION_VALUE_COLUMNS = ("purchase_value", "add_to_cart_value", "checkout_value")

INTRADAY_LINE = _struct(
    ("line_id", L), ("export_table", S), ("received_at", T.TimestampType()), ("payload", S)
)
