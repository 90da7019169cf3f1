"""DuckDB SQL stating what the audit jobs return (tests only)."""

from __future__ import annotations

from shopflow.plans.models_sql import ALLOWED_SQL, EVENTS_ALL_SQL, local_date_sql, param_sql

DEDUPE_RAW_EVENTS_SQL = "SELECT *, count(*) AS copies FROM raw_events GROUP BY ALL"

LATE_EVENT_REPORT_SQL = f"""
SELECT event_date, date_ist,
  CAST(date_diff('day', date_ist, strptime(event_date, '%Y%m%d')::DATE) AS INTEGER) AS lag_days,
  count(*) AS rows, count(DISTINCT user_pseudo_id) AS late_users
FROM (SELECT event_date, user_pseudo_id, {local_date_sql("event_timestamp")} AS date_ist FROM raw_events) r
GROUP BY event_date, date_ist
"""

_SID = "list_filter(event_params, lambda p: p.key = 'ga_session_id')"

VALIDATE_RAW_EVENTS_SQL = f"""
WITH r AS (
  SELECT *,
    {param_sql("page_location", "string_value")} AS loc,
    len(list_filter({_SID}, lambda p: p.value.int_value IS NOT NULL)) AS sid_int,
    len(list_filter({_SID}, lambda p: p.value.int_value IS NULL AND p.value.string_value IS NOT NULL)) AS sid_str,
    len({_SID}) AS sid_n
  FROM raw_events)
SELECT 'total' AS "check", count(*) AS rows FROM r
UNION ALL SELECT 'null_user', count(*) FILTER (WHERE user_pseudo_id IS NULL) FROM r
UNION ALL SELECT 'empty_params', count(*) FILTER (WHERE event_params IS NULL OR len(event_params) = 0) FROM r
UNION ALL SELECT 'missing_session_id', count(*) FILTER (WHERE coalesce(sid_int, 0) = 0) FROM r
UNION ALL SELECT 'session_id_wrong_slot', count(*) FILTER (WHERE sid_str > 0) FROM r
UNION ALL SELECT 'session_id_repeated', count(*) FILTER (WHERE sid_n >= 2) FROM r
UNION ALL SELECT 'missing_page_location', count(*) FILTER (WHERE loc IS NULL) FROM r
UNION ALL SELECT 'unknown_event', count(*) FILTER (WHERE event_name NOT IN {ALLOWED_SQL}) FROM r
UNION ALL SELECT 'late_row', count(*) FILTER (
  WHERE {local_date_sql("event_timestamp")} IS DISTINCT FROM try_strptime(event_date, '%Y%m%d')::DATE) FROM r
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
  FROM (SELECT *, count(*) AS c FROM raw_events GROUP BY ALL) d
"""

PARAM_KEY_INVENTORY_SQL = """
WITH per AS (
  SELECT rid, p.key AS key, count(*) AS n, count(p.value.string_value) AS s, count(p.value.int_value) AS i,
    count(p.value.float_value) AS f, count(p.value.double_value) AS d
  FROM (SELECT row_number() OVER () AS rid, event_params FROM raw_events) r, unnest(event_params) AS t(p)
  GROUP BY rid, p.key)
SELECT key, count(*) AS rows_with_key, CAST(sum(n) AS BIGINT) AS entries, CAST(sum(s) AS BIGINT) AS string_n,
  CAST(sum(i) AS BIGINT) AS int_n, CAST(sum(f) AS BIGINT) AS float_n, CAST(sum(d) AS BIGINT) AS double_n,
  count(*) FILTER (WHERE n >= 2) AS rows_repeated
FROM per GROUP BY key
"""

EXCLUDED_EVENT_NAMES_SQL = f"""
SELECT event_name, count(*) AS rows, count(DISTINCT user_pseudo_id) AS users
FROM raw_events WHERE event_name NOT IN {ALLOWED_SQL} GROUP BY event_name
"""

AUDIT_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({EVENTS_ALL_SQL}) ea WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL),
firsts AS (SELECT user_id, ga_session_id, min(event_ts) AS first_ts FROM e GROUP BY 1, 2)
SELECT e.user_id, e.ga_session_id, count(*) AS events, bool_or(e.event = 'session_start') AS has_session_start,
  NOT bool_or(e.event_ts = f.first_ts AND e.event IN ('session_start', 'first_visit')) AS starts_with_other,
  count(DISTINCT e.date_ist) > 1 AS spans_dates,
  CAST(floor(f.first_ts / 1000000) AS BIGINT) - e.ga_session_id AS id_mismatch_seconds
FROM e JOIN firsts f USING (user_id, ga_session_id)
GROUP BY e.user_id, e.ga_session_id, f.first_ts
"""

STORE_DUPLICATE_KEYS_SQL = """
SELECT user_id, ga_session_id, count(*) AS rows, count(DISTINCT s) AS distinct_rows,
  min(session_end_ts) AS min_end_ts, max(session_end_ts) AS max_end_ts
FROM session_store s GROUP BY user_id, ga_session_id HAVING count(*) >= 2
"""

STORE_VS_EXPORT_GAPS_SQL = f"""
WITH st AS (SELECT * FROM session_store WHERE date_ist BETWEEN DATE '2025-09-01' AND DATE '2025-09-12'),
rb AS (SELECT * FROM (SELECT * FROM sessions) s WHERE date_ist BETWEEN DATE '2025-09-01' AND DATE '2025-09-12'),
sk AS (SELECT user_id, ga_session_id, count(*) AS n, max(session_end_ts) AS mx FROM st GROUP BY 1, 2)
SELECT coalesce(sk.user_id, rb.user_id) AS user_id, coalesce(sk.ga_session_id, rb.ga_session_id) AS ga_session_id,
  CASE WHEN rb.user_id IS NULL THEN 'store_only'
       WHEN sk.user_id IS NULL THEN 'export_only'
       WHEN EXISTS (SELECT 1 FROM st WHERE st.user_id = rb.user_id AND st.ga_session_id = rb.ga_session_id
                    AND st.session_end_ts = rb.session_end_ts) THEN 'same_end'
       ELSE 'end_differs' END AS status,
  coalesce(sk.n, 0) AS stored_rows, rb.session_end_ts - sk.mx AS end_gap_micros
FROM sk FULL OUTER JOIN rb ON sk.user_id = rb.user_id AND sk.ga_session_id = rb.ga_session_id
"""
