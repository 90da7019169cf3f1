"""DuckDB SQL stating what the report jobs return (tests only)."""

from __future__ import annotations

from shopflow.plans.models_sql import ALLOWED_SQL, CHANNEL_SQL_TEMPLATE, EVENTS_ALL_SQL, local_date_sql
from shopflow.plans.pages_sql import _canon
from shopflow.plans.users_sql import BUILD_USERS_SQL, CLASSIFY_USERS_SQL

PRODUCT_FUNNEL_SQL = f"""
SELECT ecomm_prodid,
  count(*) FILTER (WHERE event = 'view_item') AS views,
  count(*) FILTER (WHERE event = 'add_to_cart') AS adds,
  count(DISTINCT (user_id, ga_session_id)) FILTER (WHERE event = 'view_item' AND user_id IS NOT NULL AND ga_session_id IS NOT NULL) AS view_sessions,
  count(DISTINCT (user_id, ga_session_id)) FILTER (WHERE event = 'add_to_cart' AND user_id IS NOT NULL AND ga_session_id IS NOT NULL) AS add_sessions,
  CASE WHEN count(*) FILTER (WHERE event = 'view_item') = 0 THEN NULL
       ELSE count(*) FILTER (WHERE event = 'add_to_cart') / count(*) FILTER (WHERE event = 'view_item') END AS add_rate
FROM ({EVENTS_ALL_SQL}) ea
WHERE ecomm_prodid IS NOT NULL
GROUP BY ecomm_prodid
"""

ITEM_REVENUE_SQL = f"""
SELECT it.item_id, max(it.item_name) AS item_name,
  CAST(sum(coalesce(it.quantity, 0)) AS BIGINT) AS units,
  CAST(sum(coalesce(it.price * coalesce(it.quantity, 0), 0)) AS DOUBLE) AS revenue,
  count(DISTINCT (ea.user_id, ea.ga_session_id, ea.event_ts)) AS orders
FROM ({EVENTS_ALL_SQL}) ea, unnest(ea.items) AS t(it)
WHERE ea.event = 'purchase'
GROUP BY it.item_id
"""

DEVICE_FUNNEL_SQL = f"""
SELECT device_category, count(*) AS sessions,
  count(*) FILTER (WHERE session_with_item_view = 1) AS item_view,
  count(*) FILTER (WHERE session_with_adds_to_cart = 1) AS add_to_cart,
  count(*) FILTER (WHERE session_with_checkouts = 1) AS checkout,
  count(*) FILTER (WHERE session_with_purchase = 1) AS purchase
FROM (SELECT * FROM sessions) s GROUP BY device_category
"""

GEO_SALES_SQL = f"""
SELECT country, region, count(*) AS sessions,
  count(*) FILTER (WHERE session_with_purchase = 1) AS purchasing_sessions,
  CAST(sum(coalesce(purchase_value, 0)) AS DOUBLE) AS revenue
FROM (SELECT * FROM sessions) s GROUP BY country, region
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT ep_source, ep_medium, ep_campaign,
  {CHANNEL_SQL_TEMPLATE.format(s="ep_source", m="ep_medium")} AS session_type,
  count(*) AS sessions, count(*) FILTER (WHERE session_with_purchase = 1) AS purchasing_sessions,
  CAST(sum(coalesce(purchase_value, 0)) AS DOUBLE) AS revenue
FROM (SELECT * FROM sessions) s GROUP BY ep_source, ep_medium, ep_campaign
"""

USER_ACQUISITION_CHANNELS_SQL = f"""
SELECT traffic_source, traffic_medium, count(*) AS users,
  count(*) FILTER (WHERE first_visit_event_flag = 1) AS first_visit_users
FROM ({BUILD_USERS_SQL}) u GROUP BY traffic_source, traffic_medium
"""

COHORT_RETENTION_WEEKLY_SQL = f"""
WITH s AS (SELECT * FROM sessions),
firsts AS (
  SELECT user_id, CAST(date_trunc('week', date_ist) AS DATE) AS cohort_week FROM (
    SELECT user_id, date_ist, row_number() OVER (PARTITION BY user_id ORDER BY session_start_ts, date_ist) AS rn FROM s) x
  WHERE rn = 1),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date_ist) AS DATE) AS week FROM s),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY cohort_week)
SELECT f.cohort_week, CAST(date_diff('day', f.cohort_week, a.week) / 7 AS INTEGER) AS week_offset,
  count(*) AS active_users, z.cohort_size, count(*) / z.cohort_size AS retention
FROM active a JOIN firsts f USING (user_id) JOIN sizes z USING (cohort_week)
GROUP BY f.cohort_week, a.week, z.cohort_size
"""

ENGAGEMENT_TIME_BY_PAGE_SQL = f"""
SELECT {_canon("page_location")} AS page_location,
  CAST(sum(coalesce(engagement_time_msec, 0)) AS BIGINT) AS engaged_msec,
  count(engagement_time_msec) AS engaged_events, count(DISTINCT user_id) AS users
FROM ({EVENTS_ALL_SQL}) ea GROUP BY 1
"""

SESSION_LENGTH_BUCKETS_SQL = f"""
WITH b AS (
  SELECT CASE WHEN session_duration_micros <= 0 THEN '0'
              WHEN session_duration_micros <= 10000000 THEN '0-10s'
              WHEN session_duration_micros <= 60000000 THEN '10-60s'
              WHEN session_duration_micros <= 600000000 THEN '1-10m'
              WHEN session_duration_micros <= 1800000000 THEN '10-30m'
              ELSE '30m+' END AS bucket
  FROM (SELECT * FROM sessions) s),
names AS (SELECT * FROM (VALUES ('0'), ('0-10s'), ('10-60s'), ('1-10m'), ('10-30m'), ('30m+')) v(bucket))
SELECT n.bucket, count(b.bucket) AS sessions, count(b.bucket) / (SELECT count(*) FROM b) AS share
FROM names n LEFT JOIN b USING (bucket) GROUP BY n.bucket
"""

CHANNEL_CONVERSION_DAILY_SQL = f"""
SELECT date_ist, session_type, count(*) AS sessions,
  count(*) FILTER (WHERE session_with_purchase = 1) AS purchasing_sessions,
  count(*) FILTER (WHERE session_with_purchase = 1) / count(*) AS conversion_rate,
  CAST(sum(coalesce(purchase_value, 0)) AS DOUBLE) AS revenue
FROM (SELECT * FROM sessions) s GROUP BY date_ist, session_type
"""

DAILY_ACTIVITY_SQL = f"""
SELECT date_ist, count(*) AS events, count(DISTINCT user_id) AS users,
  count(DISTINCT (user_id, ga_session_id)) FILTER (WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL) AS sessions,
  count(*) FILTER (WHERE event = 'page_view') AS page_views
FROM ({EVENTS_ALL_SQL}) ea GROUP BY date_ist
"""

NEW_VS_RETURNING_DAILY_SQL = f"""
SELECT s.date_ist, coalesce(c.user_class, 'unknown') AS user_class, count(*) AS sessions,
  count(DISTINCT s.user_id) AS users
FROM (SELECT * FROM sessions) s LEFT JOIN ({CLASSIFY_USERS_SQL}) c ON s.user_id = c.user_id
GROUP BY 1, 2
"""

LANDING_PAGE_PERFORMANCE_SQL = f"""
WITH buyers AS (SELECT DISTINCT user_id, ga_session_id FROM (SELECT * FROM sessions) s WHERE session_with_purchase = 1)
SELECT u.page_location, count(*) AS landings, count(*) FILTER (WHERE u.exit_page = 1) AS bounces,
  count(*) FILTER (WHERE u.exit_page = 1) / count(*) AS bounce_rate,
  count(DISTINCT (u.user_id, u.ga_session_id)) FILTER (WHERE b.user_id IS NOT NULL) AS purchasing_sessions
FROM unique_pages u
LEFT JOIN buyers b ON u.user_id = b.user_id AND u.ga_session_id = b.ga_session_id
WHERE u.landing_page = 1
GROUP BY u.page_location
"""

TOP_LANDING_PAGES_DAILY_SQL = f"""
SELECT date_ist, CAST(rank AS INTEGER) AS rank, page_location, landings FROM (
  SELECT date_ist, page_location, landings,
    row_number() OVER (PARTITION BY date_ist ORDER BY landings DESC, page_location ASC) AS rank
  FROM (SELECT date_ist, page_location, count(*) AS landings FROM unique_pages u
        WHERE landing_page = 1 AND page_location IS NOT NULL GROUP BY 1, 2) c) r
WHERE rank <= 10
"""

PAGE_TYPE_EXIT_RATES_SQL = f"""
SELECT page_type, count(*) AS visits, count(*) FILTER (WHERE exit_page = 1) AS exits,
  count(*) FILTER (WHERE exit_page = 1) / count(*) AS exit_rate,
  count(*) FILTER (WHERE landing_page = 1) AS landings
FROM unique_pages u GROUP BY page_type
"""

MIDNIGHT_SPANNING_SESSIONS_SQL = f"""
WITH per AS (
  SELECT user_id, ga_session_id, arg_min(date_ist, event_ts) AS start_date,
    min(date_ist) <> max(date_ist) AS spans
  FROM ({EVENTS_ALL_SQL}) ea WHERE user_id IS NOT NULL AND ga_session_id IS NOT NULL
  GROUP BY 1, 2)
SELECT start_date, count(*) AS sessions, count(*) FILTER (WHERE spans) AS spanning,
  count(*) FILTER (WHERE spans) / count(*) AS spanning_share
FROM per GROUP BY start_date
"""

CHECKOUT_ABANDONMENT_SQL = f"""
SELECT date_ist, session_type, count(*) AS checkout_sessions,
  count(*) FILTER (WHERE session_with_purchase = 0) AS abandoned,
  count(*) FILTER (WHERE session_with_purchase = 0) / count(*) AS abandonment_rate,
  CAST(coalesce(sum(coalesce(checkout_value, 0)) FILTER (WHERE session_with_purchase = 0), 0) AS DOUBLE) AS abandoned_value
FROM (SELECT * FROM sessions) s WHERE session_with_checkouts = 1 GROUP BY date_ist, session_type
"""

REFERRER_HOSTS_SQL = f"""
SELECT host, count(*) AS landings, count(DISTINCT user_id) AS users, contains(host, 'leafandroot') AS own_site
FROM (
  SELECT user_id,
    CASE WHEN page_referrer_og IS NULL OR strpos(page_referrer_og, '://') = 0 THEN '(none)'
         ELSE lower(regexp_extract(substr(page_referrer_og, strpos(page_referrer_og, '://') + 3), '^[^/?#]*', 0))
    END AS host
  FROM all_pages ap WHERE landing_page = 1) h
GROUP BY host
"""

EVENT_COUNTS_SQL = f"""
SELECT {local_date_sql("event_timestamp")} AS date_ist, event_name, count(*) AS events,
  count(DISTINCT user_pseudo_id) AS users
FROM raw_events WHERE event_name IN {ALLOWED_SQL} GROUP BY 1, 2
"""

SESSION_ENTRY_PATHS_SQL = f"""
WITH p AS (
  SELECT user_id, ga_session_id,
    concat_ws(' > ', max(CASE WHEN unique_page_num = 1 THEN page_type END),
                     max(CASE WHEN unique_page_num = 2 THEN page_type END),
                     max(CASE WHEN unique_page_num = 3 THEN page_type END)) AS entry_path
  FROM unique_pages u WHERE unique_page_num <= 3
  GROUP BY user_id, ga_session_id)
SELECT s.session_type, p.entry_path, count(*) AS sessions,
  count(*) FILTER (WHERE s.session_with_purchase = 1) AS purchasing_sessions
FROM p JOIN (SELECT * FROM sessions) s ON p.user_id = s.user_id AND p.ga_session_id = s.ga_session_id
GROUP BY 1, 2
"""

# Last-touch credit: latest non-organic session at or before each purchasing session
# (start time, then session id; NULL start first), kept when at most 30 days older.
PURCHASE_ATTRIBUTION_SQL = f"""
WITH s AS (
  SELECT *,
    last_value(CASE WHEN session_type <> 'organic'
                    THEN {{'session_id': ga_session_id, 'start_ts': session_start_ts, 'channel': session_type,
                          'source': ep_source, 'medium': ep_medium, 'campaign': ep_campaign}} END IGNORE NULLS)
      OVER (PARTITION BY user_id ORDER BY session_start_ts NULLS FIRST, ga_session_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_touch
  FROM (SELECT * FROM sessions) x),
c AS (
  SELECT *, CASE WHEN session_start_ts - last_touch.start_ts <= 30 * 86400000000 THEN last_touch END AS credit
  FROM s WHERE session_with_purchase = 1)
SELECT user_id, ga_session_id, date_ist, session_start_ts, session_type, purchase_value,
  coalesce(credit.channel, 'organic') AS credited_channel,
  credit.session_id AS credited_session_id, credit.source AS credited_source,
  credit.medium AS credited_medium, credit.campaign AS credited_campaign,
  session_start_ts - credit.start_ts AS micros_since_credited
FROM c
"""
