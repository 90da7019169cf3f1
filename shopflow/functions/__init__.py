"""Column expressions: parameter lookup, local dates, URL clean-up and classification, channels.

Each function takes and returns `Column`s built from Spark's own functions, so they stay
inside the JVM and compose into any projection.
"""

from shopflow.functions.params import param_value, param_number
from shopflow.functions.dates import local_date, epoch_micros
from shopflow.functions.urls import (
    strip_url,
    extract_variant,
    canonical_url,
    classify_page,
    flag_referrer,
    url_host,
)
from shopflow.functions.channels import classify_channel

__all__ = [
    "param_value",
    "param_number",
    "local_date",
    "epoch_micros",
    "strip_url",
    "extract_variant",
    "canonical_url",
    "classify_page",
    "flag_referrer",
    "url_host",
    "classify_channel",
]
