"""Column functions: dates, parameters, URLs, page types and channels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions import (
    canonical_url,
    classify_channel,
    classify_page,
    extract_variant,
    flag_referrer,
    local_date,
    param_number,
    param_value,
    strip_url,
    url_host,
)
from tests.builders import SHOP, event, param, raw


def test_local_date_boundary_is_zone_independent(spark):
    df = spark.createDataFrame([(1758047399999999,), (1758047400000000,), (None,)], "t long")
    got = [r[0] for r in df.select(local_date("t", "Asia/Kolkata")).collect()]
    assert got == [dt.date(2025, 9, 16), dt.date(2025, 9, 17), None]


def test_repeated_key_takes_largest_and_wrong_slot_is_null(spark):
    rows = [
        event(1, params=[param("ga_session_id", integer=1), param("ga_session_id", integer=7), param("ga_session_id")]),
        event(2, params=[param("ga_session_id", string="123")]),
        event(3, params=[]),
        event(4, params=None, session=None),
    ]
    df = raw(spark, rows)
    got = [r[0] for r in df.orderBy("event_timestamp").select(param_value("event_params", "ga_session_id", "int_value")).collect()]
    assert got == [7, None, None, None]


def test_numeric_slot_priority(spark):
    df = raw(spark, [event(1, params=[param("value", flt=1.5, dbl=2.5)]), event(2, params=[param("value", integer=3)])])
    cols = [
        param_number("event_params", "value", ("int_value", "float_value", "double_value")).alias("a"),
        param_number("event_params", "value", ("int_value", "double_value", "float_value")).alias("b"),
    ]
    got = [tuple(r) for r in df.orderBy("event_timestamp").select(*cols).collect()]
    assert got == [(1.5, 2.5), (3.0, 3.0)]


def test_page_types_follow_rule_order(spark):
    urls = [
        (f"{SHOP}/", "home"),
        (f"{SHOP}/?a=1", "home"),
        (f"{SHOP}/#top", "home"),
        (SHOP, "other"),
        (None, "other"),
        (f"{SHOP}/collections/a/products/b", "products"),
        (f"{SHOP}/product/tea", "products"),
        (f"{SHOP}/pages/research-notes", "search"),
        (f"{SHOP}/cartoons-for-kids", "cart_page"),
        (f"{SHOP}/account/login", "account"),
        (f"{SHOP}/checkouts/c1", "checkouts"),
        (f"{SHOP}/policies/refund", "policies"),
        (f"{SHOP}/pages/about", "generic_page"),
        (f"{SHOP}/blogs/news", "blogs"),
        (f"{SHOP}/x\n/", "other"),
    ]
    df = spark.createDataFrame(urls, "url string, want string")
    assert df.where(classify_page("url") != F.col("want")).count() == 0


def test_strip_variant_and_canonical_urls(spark):
    rows = [
        (f"{SHOP}/products/a?x=1&variant=42#r", f"{SHOP}/products/a", "42", f"{SHOP}/products/a?variant_id = 42"),
        (f"{SHOP}/product/a?variant=42", f"{SHOP}/product/a", None, f"{SHOP}/product/a"),
        (f"{SHOP}/products/a?xvariant=0012", f"{SHOP}/products/a", "0012", f"{SHOP}/products/a?variant_id = 0012"),
        (f"{SHOP}/products/a?Variant=5", f"{SHOP}/products/a", None, f"{SHOP}/products/a"),
        (f"{SHOP}/a#x?y", f"{SHOP}/a", None, f"{SHOP}/a"),
        ("?only", "", None, ""),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "url string, clean string, variant string, canon string")
    got = df.select(strip_url("url"), extract_variant("url"), canonical_url("url")).collect()
    assert [tuple(r) for r in got] == [(r[1], r[2], r[3]) for r in rows]


def test_referrer_flag_and_host(spark):
    rows = [
        (f"{SHOP}/x", True, "www.leafandroot.example"),
        ("https://OTHER.example/?q=1", False, "other.example"),
        ("no scheme", False, "(none)"),
        (None, False, "(none)"),
    ]
    df = spark.createDataFrame(rows, "ref string, own boolean, host string")
    got = df.select(flag_referrer("ref"), url_host("ref")).collect()
    assert [tuple(r) for r in got] == [(r[1], r[2]) for r in rows]


def test_channel_labels(spark):
    rows = [
        ("google", "cpc", "paid"),
        ("Google", "cpc", "organic"),
        ("google", "CPC", "organic"),
        ("bing", "cpc", "organic"),
        ("ads", "PSocial", "paid"),
        ("LimeChat_broadcast", None, "Internal channel"),
        ("blog", "influencer", "Internal channel"),
        (None, None, "organic"),
    ]
    df = spark.createDataFrame(rows, "s string, m string, want string")
    assert [r[0] for r in df.select(classify_channel("s", "m")).collect()] == [r[2] for r in rows]
