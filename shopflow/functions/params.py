"""Event-parameter lookup on the `event_params` key/value array.

Parameters stay an array because a key may repeat; the largest value wins, which a map
cannot express (building a map from repeated keys fails).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _matching(params: Column, key: str) -> Column:
    return F.filter(params, lambda p: p["key"] == F.lit(key))


def param_value(params: Column | str, key: str, slot: str) -> Column:
    """Largest non-NULL `slot` value among parameters named `key`; NULL when there is none.

    A key present only in another slot gives NULL: no casting between slots.
    """
    params = F.col(params) if isinstance(params, str) else params
    return F.array_max(F.transform(_matching(params, key), lambda p: p["value"][slot]))


def param_number(params: Column | str, key: str, slots: Sequence[str]) -> Column:
    """Largest numeric value among parameters named `key`, as a double.

    Each parameter contributes the first non-NULL of `slots`, in the given priority order.
    """
    params = F.col(params) if isinstance(params, str) else params
    return F.array_max(
        F.transform(
            _matching(params, key),
            lambda p: F.coalesce(*[p["value"][s].cast("double") for s in slots]),
        )
    )
