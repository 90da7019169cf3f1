"""DuckDB SQL stating what the user jobs return (tests only)."""

from __future__ import annotations

from shopflow.plans.models_sql import EVENTS_ALL_SQL

USER_ROLLUP_SQL = f"""
SELECT user_id, count(DISTINCT ga_session_id) AS total_sessions, min(ga_session_id) AS min_session_id,
  min(user_first_touch_timestamp) AS first_touch_ts,
  CAST(max(CASE WHEN event = 'first_visit' THEN 1 ELSE 0 END) AS BIGINT) AS first_visit_event_flag
FROM ({EVENTS_ALL_SQL}) ea
GROUP BY user_id
"""

BUILD_USERS_SQL = f"""
SELECT r.first_touch_ts, r.first_visit_event_flag, r.user_id, s.ga_session_id, s.traffic_source,
  s.traffic_medium, s.traffic_name, s.device_category
FROM ({USER_ROLLUP_SQL}) r JOIN (SELECT * FROM sessions) s
  ON r.user_id = s.user_id AND r.min_session_id = s.ga_session_id
"""

ATTACH_FIRST_SESSION_SQL = f"""
SELECT r.user_id, r.min_session_id, s.traffic_source, s.traffic_medium, s.traffic_name,
  s.device_category, s.session_type
FROM ({USER_ROLLUP_SQL}) r JOIN (SELECT * FROM sessions) s
  ON r.user_id = s.user_id AND r.min_session_id = s.ga_session_id
"""

CLASSIFY_USERS_SQL = f"""
SELECT user_id, first_touch_ts, first_visit_event_flag,
  CASE WHEN first_touch_ts < 1756665000000000 THEN 'returning'
       WHEN first_visit_event_flag = 1 THEN 'new'
       WHEN first_touch_ts IS NOT NULL THEN 'new_inferred'
       ELSE 'unknown' END AS user_class
FROM ({USER_ROLLUP_SQL}) r
WHERE user_id IS NOT NULL
"""
