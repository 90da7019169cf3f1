"""Marketing channel of a session from its campaign source and medium."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.config import DEFAULT_CONFIG, ModelConfig


def classify_channel(
    source: Column | str, medium: Column | str, cfg: ModelConfig = DEFAULT_CONFIG
) -> Column:
    """'paid', 'Internal channel' or 'organic', by the configured rules, NULLs being organic.

    The paid source/medium pairs compare exactly; the other tests use lower-cased text.
    """
    source = F.col(source) if isinstance(source, str) else source
    medium = F.col(medium) if isinstance(medium, str) else medium
    low_source, low_medium = F.lower(source), F.lower(medium)
    pairs = [(source == s) & (medium == m) for s, m in cfg.paid_pairs]
    paid = reduce(lambda a, b: a | b, pairs) | low_medium.isin(*cfg.paid_media)
    internal = (
        low_source.contains(cfg.internal_token)
        | low_medium.contains(cfg.internal_token)
        | low_medium.isin(*cfg.internal_media)
    )
    return (
        F.when(paid, F.lit("paid"))
        .when(internal, F.lit("Internal channel"))
        .otherwise(F.lit("organic"))
    )
