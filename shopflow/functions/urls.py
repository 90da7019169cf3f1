"""URL clean-up and page classification as column expressions.

URLs are cut as strings rather than parsed: malformed URLs are common in analytics exports
and must pass through unchanged instead of failing or turning NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig

VARIANT_PATTERN = r"variant=(\d+)"
VARIANT_SUFFIX = "?variant_id = "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_url(url: Column | str) -> Column:
    """Cut the URL before its first '?', then before its first '#'. NULL stays NULL."""
    return F.substring_index(F.substring_index(_col(url), "?", 1), "#", 1)


def extract_variant(url: Column | str) -> Column:
    """Digits after the first 'variant=' that is followed by digits, on '/products/' URLs only."""
    url = _col(url)
    found = F.regexp_extract(url, VARIANT_PATTERN, 1)
    return F.when(url.contains("/products/"), F.nullif(found, F.lit("")))


def canonical_url(url: Column | str) -> Column:
    """The URL that identifies a page: stripped, plus a variant suffix on product pages."""
    url = _col(url)
    variant = extract_variant(url)
    clean = strip_url(url)
    return F.when(variant.isNotNull(), F.concat(clean, F.lit(VARIANT_SUFFIX), variant)).otherwise(
        clean
    )


def classify_page(url: Column | str, cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    """Page type of a raw URL by the configured rules; the first rule that matches wins."""
    url = _col(url)
    label = F.when(url.rlike(cfg.home_pattern), F.lit("home"))
    for name, needles in cfg.page_rules:
        label = label.when(reduce(lambda a, b: a | b, [url.contains(n) for n in needles]), name)
    return label.otherwise(F.lit("other"))


def flag_referrer(referrer: Column | str, cfg: ModelConfig = DEFAULT_CONFIG) -> Column:
    """True when the referrer contains the shop's own site token (case-sensitive)."""
    return F.coalesce(_col(referrer).contains(cfg.site_token), F.lit(False))


def url_host(url: Column | str, missing: str = "(none)") -> Column:
    """Lower-cased text between the first '://' and the next '/', '?', '#' or the end."""
    url = _col(url)
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    return F.when(url.contains("://"), host).otherwise(F.lit(missing))
