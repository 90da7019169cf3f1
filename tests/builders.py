"""Builders for small, made-up export rows used by the unit tests.

All ids, URLs and values here are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schemas import RAW_EVENT

SHOP = "https://www.leafandroot.example"


def param(key, string=None, integer=None, flt=None, dbl=None):
    return {"key": key, "value": {"string_value": string, "int_value": integer, "float_value": flt, "double_value": dbl}}


def event(
    ts,
    name="page_view",
    user="u1",
    session=100,
    url=None,
    referrer=None,
    params=None,
    extra=None,
    event_date="20250910",
    first_touch=None,
    device=None,
    geo=None,
    traffic=None,
    items=None,
):
    """One export row as a dict; `params` replaces the default session/url parameters."""
    if params is None:
        params = []
        if session is not None:
            params.append(param("ga_session_id", integer=session))
        if url is not None:
            params.append(param("page_location", string=url))
        if referrer is not None:
            params.append(param("page_referrer", string=referrer))
    params = params + (extra or [])
    return {
        "event_date": event_date,
        "event_timestamp": ts,
        "event_name": name,
        "event_params": params,
        "event_value_in_usd": None,
        "user_pseudo_id": user,
        "user_first_touch_timestamp": first_touch,
        "device": device,
        "geo": geo,
        "traffic_source": traffic,
        "items": items,
        "ecommerce": None,
        "session_traffic_source_last_click": None,
        "collected_traffic_source": None,
        "stream_id": "s1",
        "platform": "WEB",
    }


def raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_EVENT)
