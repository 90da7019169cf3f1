"""Model configuration: the client-specific rules the models apply.

The defaults describe the shop the models were written for. Every rule that a client might
want to change (allow-listed events, page types, channel labels, funnel steps, reporting
zone, the shop's own domain token) is a field here instead of being baked into the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Tracker event names kept by the event model, as the tracking plan lists them.
MODEL_EVENTS = (
    "session_start",
    "first_visit",
    "page_view",
    "user_engagement",
    "click",
    "view_item",
    "add_shipping_info",
    "view_cart",
    "add_to_cart",
    "begin_checkout",
    "purchase",
    "add_payment_info",
    "search",
    "view_search_results",
    "scroll",
    "video_start",
    "video_complete",
    "video_progress",
)

# Site root: scheme, a host without '/', one '/', then '?', '#' or the end of the URL.
HOME_PATTERN = r"^https?://[^/]+/(\?|#|\z)"

# Page types after the site-root test, in priority order: (label, substrings of the raw URL).
# Matching is case-sensitive; the first rule that matches wins, anything else is 'other'.
PAGE_RULES = (
    ("products", ("/products/", "/product/")),
    ("collection", ("/collections/",)),
    ("blogs", ("/blogs/",)),
    ("account", ("/account",)),
    ("cart_page", ("/cart",)),
    ("checkouts", ("/checkouts/",)),
    ("search", ("search",)),
    ("policies", ("/policies/",)),
    ("generic_page", ("/pages/",)),
)

# Channel labels for a session's campaign source and medium.
# Paid: exact (source, medium) pairs, or a lower-cased medium in PAID_MEDIA.
PAID_PAIRS = (("google", "cpc"), ("facebook", "cpc"))
PAID_MEDIA = ("nbsearch", "paid", "psocial")
# Internal: the token inside the lower-cased source or medium, or a lower-cased medium below.
INTERNAL_TOKEN = "limechat"
INTERNAL_MEDIA = ("influencer", "zalo", "whatsapp_campaign")

# Event parameters lifted into columns, by the value slot they are read from.
STRING_PARAMS = (
    "page_location",
    "ecomm_prodid",
    "currency",
    "page_path",
    "page_referrer",
    "ignore_referrer",
    "page_title",
    "ecomm_pagetype",
)
INT_PARAMS = ("ga_session_id", "ga_session_number", "engagement_time_msec")
NUMERIC_PARAMS = ("ecomm_totalvalue", "value")

# Events of one user that tie on time, name and URL are ordered by these further columns
# (ascending, NULL first), so that event numbers, and every first-event choice built on
# them, are repeatable.
EVENT_TIEBREAK = (
    "ga_session_id",
    "page_referrer",
    "page_title",
    "engagement_time_msec",
    "ga_session_number",
    "user_first_touch_timestamp",
    "event_value_in_usd",
    "value",
    "ecomm_totalvalue",
    "traffic_source.source",
    "traffic_source.medium",
    "traffic_source.name",
    "device.category",
    "device.web_info.browser",
    "geo.country",
    "geo.region",
    "geo.city",
)

# The traffic sources that the export carries, as paths of their source, medium and campaign name:
# where the user first came from, the session's last click, and what the hit itself reported.
TRAFFIC_SOURCES = {
    "first_touch": ("traffic_source.source", "traffic_source.medium", "traffic_source.name"),
    "last_click": tuple(
        f"session_traffic_source_last_click.manual_campaign.{f}" for f in ("source", "medium", "campaign_name")
    ),
    "collected": tuple(f"collected_traffic_source.manual_{f}" for f in ("source", "medium", "campaign_name")),
}

# Slot priority for numeric parameters: the event model and the session model differ.
EVENT_VALUE_SLOTS = ("int_value", "float_value", "double_value")
SESSION_VALUE_SLOTS = ("int_value", "double_value", "float_value")


@dataclass(frozen=True)
class ModelConfig:
    """Rules shared by all models. Frozen so it can be passed around and reused safely."""

    zone: str = "Asia/Kolkata"
    site_token: str = "leafandroot"
    events: tuple[str, ...] = MODEL_EVENTS
    home_pattern: str = HOME_PATTERN
    page_rules: tuple[tuple[str, tuple[str, ...]], ...] = PAGE_RULES
    paid_pairs: tuple[tuple[str, str], ...] = PAID_PAIRS
    paid_media: tuple[str, ...] = PAID_MEDIA
    internal_token: str = INTERNAL_TOKEN
    internal_media: tuple[str, ...] = INTERNAL_MEDIA
    string_params: tuple[str, ...] = STRING_PARAMS
    int_params: tuple[str, ...] = INT_PARAMS
    numeric_params: tuple[str, ...] = NUMERIC_PARAMS
    event_tiebreak: tuple[str, ...] = EVENT_TIEBREAK
    event_value_slots: tuple[str, ...] = EVENT_VALUE_SLOTS
    session_value_slots: tuple[str, ...] = SESSION_VALUE_SLOTS
    # Which of TRAFFIC_SOURCES fills the sessions' traffic_source, traffic_medium and traffic_name.
    traffic: str = "first_touch"
    # Funnel steps reported per session: (flag column, value column, event name).
    funnel: tuple[tuple[str, str | None, str], ...] = field(
        default=(
            ("session_with_item_view", None, "view_item"),
            ("session_with_purchase", "purchase_value", "purchase"),
            ("session_with_adds_to_cart", "add_to_cart_value", "add_to_cart"),
            ("session_with_checkouts", "checkout_value", "begin_checkout"),
        )
    )
    # Ordered windows (event numbering, page neighbours, visit numbering) run per time slice of
    # this many microseconds, so that one busy user or session never lands in a single task.
    slice_micros: int = 900_000_000
    # Incremental refresh: stored sessions dated as_of-4 .. as_of-3 are the look-back, and the
    # fresh batch covers the local days as_of-3 .. as_of-1.
    lookback_days: tuple[int, int] = (4, 3)
    recent_days: int = 3


DEFAULT_CONFIG = ModelConfig()
