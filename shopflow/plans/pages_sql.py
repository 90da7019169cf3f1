"""DuckDB SQL stating what the URL jobs, and reports over the stored `unique_pages` model, return (tests only)."""

from __future__ import annotations

from shopflow.plans.models_sql import EVENTS_ALL_SQL, param_sql

VARIANT_SQL_TEMPLATE = "CASE WHEN contains({u}, '/products/') THEN nullif(regexp_extract({u}, 'variant=([0-9]+)', 1), '') END"
STRIP_SQL_TEMPLATE = "split_part(split_part({u}, '?', 1), '#', 1)"


def _canon(u: str) -> str:
    v = VARIANT_SQL_TEMPLATE.format(u=u)
    clean = STRIP_SQL_TEMPLATE.format(u=u)
    return f"CASE WHEN {v} IS NOT NULL THEN {clean} || '?variant_id = ' || {v} ELSE {clean} END"


CANONICALIZE_URLS_SQL = f"""
SELECT user_id, date_ist, ga_session_id, event, event_ts, event_counter, page_type,
  {_canon("page_location")} AS page_location,
  {VARIANT_SQL_TEMPLATE.format(u="page_location")} AS variant_id,
  page_location AS page_location_og,
  {_canon("page_referrer")} AS page_referrer,
  {VARIANT_SQL_TEMPLATE.format(u="page_referrer")} AS variant_id_page_referrer,
  page_referrer AS page_referrer_og
FROM ({EVENTS_ALL_SQL}) ea
"""

STRIP_URL_SQL = f"""
SELECT event_timestamp, user_pseudo_id, event_name, page_location,
  {STRIP_SQL_TEMPLATE.format(u="page_location")} AS page_location_clean,
  page_referrer, {STRIP_SQL_TEMPLATE.format(u="page_referrer")} AS page_referrer_clean
FROM (SELECT *, {param_sql("page_location", "string_value")} AS page_location,
        {param_sql("page_referrer", "string_value")} AS page_referrer FROM raw_events) r
"""

EXTRACT_VARIANT_SQL = f"""
SELECT event_timestamp, user_pseudo_id, event_name, page_location,
  {VARIANT_SQL_TEMPLATE.format(u="page_location")} AS variant_id
FROM (SELECT *, {param_sql("page_location", "string_value")} AS page_location FROM raw_events) r
"""

TIME_ON_PAGE_SQL = """
SELECT user_id, ga_session_id, unique_page_num, page_location, page_load_ts,
  coalesce(lead(page_load_ts) OVER (PARTITION BY user_id, ga_session_id ORDER BY unique_page_num),
           last_event_ts) - page_load_ts AS time_on_page_micros
FROM unique_pages
"""

PAGE_TRANSITIONS_SQL = """
WITH u AS (FROM unique_pages)
SELECT a.page_type AS from_page_type, b.page_type AS to_page_type, count(*) AS transitions,
  count(DISTINCT {'u': a.user_id, 's': a.ga_session_id}) AS sessions
FROM u a JOIN u b
  ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.ga_session_id IS NOT DISTINCT FROM b.ga_session_id
  AND b.unique_page_num = a.unique_page_num + 1
GROUP BY a.page_type, b.page_type
"""
