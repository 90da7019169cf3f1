"""DuckDB SQL stating what the intraday jobs return (tests only)."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from shopflow.plans.models_sql import events_all_sql
from shopflow.schemas import RAW_COLUMNS, RAW_EVENT


def _structure(dtype: T.DataType):
    """DuckDB JSON structure for a Spark type (integers arrive as numbers or strings)."""
    if isinstance(dtype, T.StructType):
        return {f.name: _structure(f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return [_structure(dtype.elementType)]
    if isinstance(dtype, T.LongType):
        return "BIGINT"
    if isinstance(dtype, T.DoubleType):
        return "DOUBLE"
    return "VARCHAR"


STRUCTURE = json.dumps(_structure(RAW_EVENT))

FIRST_DELIVERIES_SQL = f"""
WITH wellformed AS MATERIALIZED (
  SELECT line_id, received_at, payload FROM intraday_lines WHERE json_valid(payload)
),
objects AS MATERIALIZED (
  SELECT * FROM wellformed WHERE json_type(payload) = 'OBJECT'
),
parsed AS (
  SELECT line_id, received_at, payload, try(json_transform(payload, '{STRUCTURE}')) AS p FROM objects
),
valid AS (
  SELECT * FROM parsed WHERE p.event_name IS NOT NULL AND p.event_timestamp IS NOT NULL
)
SELECT line_id, received_at, {", ".join(f"p.{c} AS {c}" for c in RAW_COLUMNS)}
FROM (SELECT *, row_number() OVER (PARTITION BY payload ORDER BY received_at, line_id) AS rn FROM valid) v
WHERE rn = 1
"""

EVENTS_WITH_INTRADAY_SQL = events_all_sql(
    f"(SELECT {', '.join(RAW_COLUMNS)} FROM raw_events "
    f"UNION ALL SELECT {', '.join(RAW_COLUMNS)} FROM ({FIRST_DELIVERIES_SQL}) fd)"
)

# Carts are paired with every purchase of their user here, which small tables allow.
ABANDONED_CARTS_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT event_name, user_pseudo_id AS user_id, event_timestamp AS ts, items,
    list_max([p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id']) AS ga_session_id
  FROM ({FIRST_DELIVERIES_SQL}) d),
carts AS (
  SELECT user_id, ga_session_id, max(ts) AS cart_ts, max(ts) + 3600000000 AS due_ts,
    list_sort(list_distinct(flatten(list([i.item_id FOR i IN coalesce(items, [])])))) AS item_ids
  FROM e WHERE event_name = 'add_to_cart' AND user_id IS NOT NULL AND ga_session_id IS NOT NULL GROUP BY ALL)
SELECT user_id, ga_session_id, cart_ts, due_ts, item_ids, array_to_string(item_ids, ',') AS items FROM carts c
WHERE due_ts <= (SELECT max(ts) FROM e) AND NOT EXISTS (
  SELECT 1 FROM e WHERE event_name = 'purchase' AND e.user_id = c.user_id AND ts BETWEEN cart_ts AND due_ts)
"""
