"""DuckDB SQL stating what the order and product jobs return (tests only)."""

from __future__ import annotations

from shopflow.plans.models_sql import EVENTS_ALL_SQL, local_date_sql

ORDERS_SQL = f"""
WITH hits AS (
  SELECT *, CASE WHEN regexp_matches(ecommerce.transaction_id, '\\S') THEN ecommerce.transaction_id END AS tid
  FROM ({EVENTS_ALL_SQL}) e WHERE event = 'purchase'),
products AS (
  SELECT user_id, tid, CASE WHEN tid IS NULL THEN event_ts END AS at, list_sort(list(DISTINCT i.item_id)) AS ids
  FROM hits, unnest(items) AS t(i) WHERE i.item_id IS NOT NULL GROUP BY 1, 2, 3),
grouped AS (
  SELECT user_id, tid, CASE WHEN tid IS NULL THEN event_ts END AS at, min(event_ts) AS order_ts,
    min(ga_session_id) AS ga_session_id, max(ecommerce.purchase_revenue) AS revenue,
    max(ecommerce.purchase_revenue_in_usd) AS revenue_in_usd, max(ecommerce.total_item_quantity) AS units, count(*) AS hits
  FROM hits GROUP BY 1, 2, 3)
SELECT g.user_id, g.tid AS transaction_id, g.order_ts, {local_date_sql("g.order_ts")} AS date_ist, g.ga_session_id,
  s.session_type, g.revenue, g.revenue_in_usd, g.units, coalesce(p.ids, []) AS item_ids, g.hits
FROM grouped g
LEFT JOIN products p ON p.user_id IS NOT DISTINCT FROM g.user_id AND p.tid IS NOT DISTINCT FROM g.tid
  AND p.at IS NOT DISTINCT FROM g.at
LEFT JOIN (SELECT * FROM sessions) s ON s.user_id = g.user_id AND s.ga_session_id = g.ga_session_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH o AS (SELECT row_number() OVER () AS n, item_ids FROM ({ORDERS_SQL}) q WHERE len(item_ids) > 0),
i AS (SELECT n, unnest(item_ids) AS item FROM o),
c AS (SELECT item, count(*) AS orders FROM i GROUP BY item)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
  orders_both * (SELECT count(*) FROM o) / (a.orders * b.orders) AS lift
FROM (SELECT x.item AS item_a, y.item AS item_b, count(*) AS orders_both
      FROM i x JOIN i y ON x.n = y.n AND x.item < y.item GROUP BY 1, 2) p
JOIN c a ON a.item = item_a JOIN c b ON b.item = item_b
"""

# Lists are given as text, so that they can be compared like other columns.
PRODUCTS_SQL = f"""
WITH lines AS (
  SELECT event_ts, CASE WHEN len(items) = 1 THEN ecomm_prodid END AS prodid, unnest(items) AS i FROM ({EVENTS_ALL_SQL}) e),
i AS (SELECT event_ts, prodid, i.* FROM lines WHERE i.item_id IS NOT NULL),
p AS (SELECT item_id, price, min(event_ts) AS first_ts, max(event_ts) AS last_ts FROM i WHERE price IS NOT NULL GROUP BY ALL)
SELECT item_id,
  (SELECT item_name FROM i n WHERE n.item_id = i.item_id AND item_name IS NOT NULL ORDER BY event_ts DESC, item_name DESC LIMIT 1) AS item_name,
  (SELECT item_brand FROM i n WHERE n.item_id = i.item_id AND item_brand IS NOT NULL ORDER BY event_ts DESC, item_brand DESC LIMIT 1) AS item_brand,
  (SELECT item_category FROM i n WHERE n.item_id = i.item_id AND item_category IS NOT NULL ORDER BY event_ts DESC, item_category DESC LIMIT 1) AS item_category,
  (SELECT price FROM i n WHERE n.item_id = i.item_id AND price IS NOT NULL ORDER BY event_ts DESC, price DESC LIMIT 1) AS price,
  coalesce(string_agg(DISTINCT item_variant, ',' ORDER BY item_variant), '') AS item_variants,
  coalesce(string_agg(DISTINCT prodid, ',' ORDER BY prodid), '') AS ecomm_prodids,
  coalesce((SELECT string_agg(first_ts || '-' || last_ts, ',' ORDER BY first_ts, price) FROM p WHERE p.item_id = i.item_id), '') AS prices,
  min(event_ts) AS first_seen_ts, max(event_ts) AS last_seen_ts
FROM i GROUP BY item_id
"""
