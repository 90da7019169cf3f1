"""DuckDB SQL stating what the incremental session jobs return for as_of 2025-09-15 (tests only)."""

from __future__ import annotations

from shopflow.plans.models_sql import EVENTS_ALL_SQL, number_sql
from shopflow.schemas import SESSION_COLUMNS

LOOKBACK_SESSIONS_SQL = """
SELECT * FROM session_store WHERE date_ist BETWEEN DATE '2025-09-11' AND DATE '2025-09-12'
"""

RECENT_EVENTS_SQL = f"""
SELECT * FROM ({EVENTS_ALL_SQL}) ea WHERE date_ist BETWEEN DATE '2025-09-12' AND DATE '2025-09-14'
"""

UNSEEN_SESSIONS_SQL = f"""
SELECT f.* FROM (SELECT * FROM fresh_sessions) f
WHERE NOT EXISTS (SELECT 1 FROM ({LOOKBACK_SESSIONS_SQL}) l
                  WHERE l.user_id = f.user_id AND l.ga_session_id = f.ga_session_id)
"""

_FROM_STORED = {
    "session_start_ts",
    "date_ist",
    "session_with_item_view",
    "session_with_purchase",
    "session_with_adds_to_cart",
    "session_with_checkouts",
    "purchase_value",
    "add_to_cart_value",
    "checkout_value",
}


def _stitch_column(c: str) -> str:
    if c == "session_duration_micros":
        return "f.session_end_ts - s.session_start_ts AS session_duration_micros"
    return f"{'s' if c in _FROM_STORED else 'f'}.{c}"


STITCH_SESSIONS_SQL = f"""
SELECT {", ".join(_stitch_column(c) for c in SESSION_COLUMNS)}
FROM (SELECT * FROM fresh_sessions) f JOIN ({LOOKBACK_SESSIONS_SQL}) s
  ON f.user_id = s.user_id AND f.ga_session_id = s.ga_session_id
"""

_FIRST_SIDE = {
    "event_counter", "event", "session_type", "landing_page", "session_start_ts", "date_ist",
    "device_category", "device_web_info_browser", "country", "city", "region", "traffic_source",
    "traffic_medium", "traffic_name", "ep_source", "ep_medium", "ep_campaign", "ep_campaign_id",
}


def _combine_column(c: str) -> str:
    if c in ("user_id", "ga_session_id"):
        return f"f.{c}"
    if c in _FIRST_SIDE:
        return f"CASE WHEN s.session_start_ts <= f.session_start_ts THEN s.{c} ELSE f.{c} END AS {c}"
    if c == "session_duration_micros":
        return ("greatest(s.session_end_ts, f.session_end_ts) - "
                "least(s.session_start_ts, f.session_start_ts) AS session_duration_micros")
    return f"greatest(s.{c}, f.{c}) AS {c}"


STITCH_SESSIONS_COMBINE_SQL = f"""
SELECT {", ".join(_combine_column(c) for c in SESSION_COLUMNS)}
FROM (SELECT * FROM fresh_sessions) f JOIN ({LOOKBACK_SESSIONS_SQL}) s
  ON f.user_id = s.user_id AND f.ga_session_id = s.ga_session_id
"""

REFRESH_SESSIONS_INCREMENTAL_SQL = f"""
SELECT * FROM ({UNSEEN_SESSIONS_SQL}) u
UNION ALL
SELECT * FROM ({STITCH_SESSIONS_SQL}) s
"""

_ALL_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in SESSION_COLUMNS)

UPSERT_SESSIONS_STORE_SQL = f"""
WITH delta AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ga_session_id
                                 ORDER BY session_end_ts DESC, session_start_ts ASC, {_ALL_ASC}) AS rn
    FROM ({REFRESH_SESSIONS_INCREMENTAL_SQL}) r) x
  WHERE rn = 1
)
SELECT * FROM session_store s
WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.user_id = s.user_id AND d.ga_session_id = s.ga_session_id)
UNION ALL
SELECT * FROM delta
"""

SESSION_KEY_EVENTS_SQL = f"""
WITH e AS (
  SELECT user_id, ga_session_id, event, {number_sql("value", ("int_value", "double_value", "float_value"))} AS v
  FROM ({EVENTS_ALL_SQL}) ea WHERE date_ist < DATE '2025-09-15'),
k AS (
  SELECT user_id, ga_session_id,
    max(CAST(event = 'view_cart' AS INT)) AS session_with_view_cart, max(v) FILTER (event = 'view_cart') AS view_cart_value,
    max(CAST(event = 'add_payment_info' AS INT)) AS session_with_add_payment_info,
    max(v) FILTER (event = 'add_payment_info') AS add_payment_info_value
  FROM e GROUP BY 1, 2)
SELECT * FROM ({UPSERT_SESSIONS_STORE_SQL}) s LEFT JOIN k USING (user_id, ga_session_id)
"""

_GREATEST = [c for c in SESSION_COLUMNS if c == "session_end_ts" or c.startswith("session_with_") or c.endswith("_value")]

REPAIR_SESSION_STORE_SQL = f"""
WITH r AS (
  SELECT {", ".join(SESSION_COLUMNS)}, 0 AS rebuilt FROM session_store
  UNION ALL SELECT {", ".join(SESSION_COLUMNS)}, 1 FROM (SELECT * FROM sessions) s),
m AS (
  SELECT user_id, ga_session_id, {", ".join(f"max({c}) AS {c}" for c in _GREATEST)}
  FROM r GROUP BY 1, 2
  HAVING min(rebuilt) = 0 OR bool_or(date_ist BETWEEN DATE '2025-08-29' AND DATE '2025-09-12')),
f AS (
  SELECT * FROM r QUALIFY row_number() OVER (
    PARTITION BY user_id, ga_session_id ORDER BY session_start_ts, rebuilt, session_end_ts DESC, {_ALL_ASC}) = 1)
SELECT {", ".join(f"m.{c}" if c in _GREATEST else f"f.{c}" for c in SESSION_COLUMNS[:-1])},
  m.session_end_ts - f.session_start_ts AS session_duration_micros
FROM m JOIN f USING (user_id, ga_session_id)
"""

REFRESH_USERS_INCREMENTAL_SQL = f"""
WITH batch AS (
  SELECT user_id, min(user_first_touch_timestamp) AS first_touch_ts,
    CAST(count(*) FILTER (event = 'first_visit') > 0 AS BIGINT) AS first_visit_event_flag
  FROM ({RECENT_EVENTS_SQL}) e WHERE user_id IS NOT NULL GROUP BY user_id),
first_session AS (
  SELECT * FROM ({UPSERT_SESSIONS_STORE_SQL}) s
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ga_session_id, session_end_ts DESC, {_ALL_ASC}) = 1)
SELECT user_id, first_touch_ts, first_visit_event_flag,
  CASE WHEN epoch_us(TIMESTAMP '2025-09-11 18:30:00') > first_touch_ts THEN 'returning'
       WHEN first_visit_event_flag = 1 THEN 'new'
       WHEN first_touch_ts IS NULL THEN 'unknown' ELSE 'new_inferred' END AS user_class,
  ga_session_id, traffic_source, traffic_medium, traffic_name, device_category
FROM batch JOIN first_session USING (user_id)
WHERE user_id NOT IN (SELECT user_id FROM session_store WHERE date_ist < DATE '2025-09-12')
"""
