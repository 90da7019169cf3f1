"""DuckDB SQL stating what the funnel, search and attribution reports return (tests only)."""

from __future__ import annotations

from shopflow.operators.journeys import FUNNEL_STEPS
from shopflow.plans.models_sql import EVENTS_ALL_SQL, number_sql, param_sql

_KNOWN_SQL = f"SELECT * FROM ({EVENTS_ALL_SQL}) e WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL"


def _step_sql(k: int, step: str) -> str:
    since = "AND h.event_ts >= p.reached_ts" if k else ""
    earlier = f"step{k - 1}" if k else "(SELECT user_id, ga_session_id, session_type, 0 AS reached_ts FROM s)"
    return f"""step{k} AS (
  SELECT p.user_id, p.ga_session_id, p.session_type, p.reached_ts AS previous_ts,
    (SELECT min(h.event_ts) FROM h WHERE h.event = '{step}' AND h.user_id = p.user_id AND h.ga_session_id = p.ga_session_id {since}) AS reached_ts
  FROM {earlier} p)"""


FUNNEL_STEP_CONVERSION_SQL = f"""
WITH s AS MATERIALIZED (SELECT * FROM sessions), h AS MATERIALIZED ({_KNOWN_SQL}),
{", ".join(_step_sql(k, step) for k, step in enumerate(FUNNEL_STEPS))},
had AS (SELECT DISTINCT user_id, ga_session_id, event FROM h)
""" + " UNION ALL ".join(
    f"""
SELECT session_type, {k + 1} AS step_number, '{step}' AS step,
  count(*) FILTER (WHERE (user_id, ga_session_id) IN (SELECT (user_id, ga_session_id) FROM had WHERE event = '{step}')) AS with_event,
  count(reached_ts) AS reached,
  CASE WHEN count(previous_ts) > 0 THEN count(reached_ts) / count(previous_ts) END AS step_rate,
  {"median(reached_ts - previous_ts)" if k else "CAST(NULL AS DOUBLE)"} AS median_micros
FROM step{k} GROUP BY session_type"""
    for k, step in enumerate(FUNNEL_STEPS)
)

SEARCH_TERM_PERFORMANCE_SQL = f"""
WITH h AS MATERIALIZED ({_KNOWN_SQL}),
searches AS (
  SELECT user_id, ga_session_id, event_ts,
    trim(regexp_replace(nfc_normalize(lower({param_sql("search_term", "string_value")})), '\\s+', ' ', 'g')) AS term
  FROM h WHERE event IN ('search', 'view_search_results')),
firsts AS (
  SELECT term, user_id, ga_session_id, min(event_ts) AS since FROM searches WHERE term <> '' GROUP BY 1, 2, 3),
followed AS (
  SELECT f.term, f.user_id, f.ga_session_id, bool_or(h.event = 'view_item') AS viewed,
    bool_or(h.event = 'add_to_cart') AS added, bool_or(h.event = 'purchase') AS bought
  FROM firsts f JOIN h ON h.user_id = f.user_id AND h.ga_session_id = f.ga_session_id AND h.event_ts >= f.since
  GROUP BY 1, 2, 3)
SELECT term, count(*) AS sessions, count(*) FILTER (WHERE viewed) AS view_sessions,
  count(*) FILTER (WHERE added) AS cart_sessions, count(*) FILTER (WHERE bought) AS purchase_sessions,
  count(*) FILTER (WHERE bought) / count(*) AS purchase_rate
FROM followed GROUP BY term
"""

ATTRIBUTED_REVENUE_BY_CAMPAIGN_SQL = f"""
WITH s AS MATERIALIZED (SELECT * FROM sessions),
touches AS (
  SELECT p.user_id, p.ga_session_id, coalesce(p.purchase_value, 0) AS worth, t.ep_source, t.ep_medium, t.ep_campaign,
    row_number() OVER (PARTITION BY p.user_id, p.ga_session_id ORDER BY t.session_start_ts DESC, t.ga_session_id DESC) AS from_last,
    row_number() OVER (PARTITION BY p.user_id, p.ga_session_id ORDER BY t.session_start_ts, t.ga_session_id) AS from_first
  FROM s p LEFT JOIN s t ON t.user_id = p.user_id AND t.ep_campaign IS NOT NULL
    AND t.session_start_ts BETWEEN p.session_start_ts - 30 * 86400000000 AND p.session_start_ts
  WHERE p.session_with_purchase = 1)
SELECT ep_source, ep_medium, ep_campaign, count(*) FILTER (WHERE from_last = 1) AS last_touch_purchases,
  coalesce(sum(worth) FILTER (WHERE from_last = 1), 0) AS last_touch_revenue,
  count(*) FILTER (WHERE from_first = 1) AS first_touch_purchases,
  coalesce(sum(worth) FILTER (WHERE from_first = 1), 0) AS first_touch_revenue
FROM touches WHERE from_last = 1 OR from_first = 1 GROUP BY 1, 2, 3
"""

_SOURCES = {
    "first_touch": "traffic_source.source, traffic_source.medium, traffic_source.name",
    "last_click": ", ".join(f"session_traffic_source_last_click.manual_campaign.{f}" for f in ("source", "medium", "campaign_name")),
    "collected": ", ".join(f"collected_traffic_source.manual_{f}" for f in ("source", "medium", "campaign_name")),
}

TRAFFIC_SOURCE_COMPARISON_SQL = f"WITH h AS MATERIALIZED ({_KNOWN_SQL})" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS source_model, source, medium, campaign, count(*) AS sessions,
  count(*) FILTER (WHERE bought) AS purchasing_sessions, CAST(sum(coalesce(worth, 0)) AS DOUBLE) AS revenue
FROM (
  SELECT fields[1] AS source, fields[2] AS medium, fields[3] AS campaign,
    bool_or(event = 'purchase') OVER k AS bought,
    max(CASE WHEN event = 'purchase' THEN {number_sql("value", ("int_value", "double_value", "float_value"))} END) OVER k AS worth,
    row_number() OVER (PARTITION BY user_id, ga_session_id
      ORDER BY event_ts, event, page_location NULLS FIRST,
        fields[1] DESC NULLS LAST, fields[2] DESC NULLS LAST, fields[3] DESC NULLS LAST) AS place
  FROM (SELECT *, [{paths}] AS fields FROM h) x WINDOW k AS (PARTITION BY user_id, ga_session_id)) f
WHERE place = 1 GROUP BY ALL"""
    for name, paths in _SOURCES.items()
)
