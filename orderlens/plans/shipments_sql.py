"""Reference SQL (DuckDB dialect) for the delivery and loyalty reports."""

from __future__ import annotations

from orderlens.jobs_sql import TRAINING_CTES, _days, _ts

SHIPMENT_CTES = TRAINING_CTES + f""",
due AS (SELECT order_id, seller_id, min({_ts('ship_by_date')}) AS due FROM item_sellers GROUP BY 1, 2),
from_places AS (SELECT DISTINCT seller_id, NULLIF(seller_region, 'NA') AS seller_region, seller_latitude AS lat1,
                seller_longitude AS lon1 FROM sellers),
to_places AS (SELECT DISTINCT customer_id, NULLIF(buyer_region, 'NA') AS buyer_region, buyer_latitude AS lat2,
              buyer_longitude AS lon2 FROM buyers),
placed AS (
  SELECT *, {_days('order_delivered_customer_date', 'order_estimated_delivery_date')} AS delivery_delay,
         {_days('order_delivered_customer_date', 'order_purchase_timestamp')} AS customer_wait_time,
         {_days('order_delivered_carrier_date', 'due')} AS handover_delay,
         sin(radians(lat1)) * sin(radians(lat2))
           + cos(radians(lat1)) * cos(radians(lat2)) * cos(radians(lon1 - lon2)) AS cosine
  FROM due JOIN t_clean_orders USING (order_id) LEFT JOIN from_places USING (seller_id)
  LEFT JOIN to_places USING (customer_id) WHERE order_status <> 'canceled'),
shipments AS (
  SELECT order_id, seller_id, delivery_delay, customer_wait_time,
         CASE WHEN delivery_delay > 0 THEN 1 ELSE 0 END AS is_late_delivery, handover_delay, seller_region, buyer_region,
         CASE WHEN lat1 = lat2 AND lon1 = lon2 THEN 0 WHEN cosine IS NOT NULL THEN 6371 * acos(least(1, greatest(-1, cosine))) END AS distance_km
  FROM placed)"""

ORDER_SHIPMENTS_SQL = SHIPMENT_CTES + "\nSELECT * REPLACE (round(distance_km, 3) AS distance_km) FROM shipments"
DELIVERY_BY_ROUTE_SQL = SHIPMENT_CTES + """
SELECT seller_region, buyer_region, count(*) AS shipments, avg(is_late_delivery) AS late_share,
       round(avg(distance_km), 3) AS avg_distance_km, quantile_disc(customer_wait_time, 0.95) AS promise_days
FROM shipments GROUP BY 1, 2"""
SELLER_DELAY_ATTRIBUTION_SQL = SHIPMENT_CTES + """,
shares AS (SELECT *, avg(is_late_delivery) OVER (PARTITION BY seller_region, buyer_region) AS share FROM shipments)
SELECT seller_id, count(*) AS shipments, sum(is_late_delivery)::BIGINT AS late_shipments,
       count(*) FILTER (is_late_delivery = 1 AND handover_delay > 0) AS late_handovers, sum(share) AS expected_late
FROM shares GROUP BY 1"""
DELIVERY_BY_DISTANCE_SQL = SHIPMENT_CTES + """
SELECT CAST(floor(distance_km / 100) * 100 AS INTEGER) AS from_km, count(*) AS shipments,
       avg(is_late_delivery) AS late_share, avg(delivery_delay) AS avg_delivery_delay,
       avg(customer_wait_time) AS avg_customer_wait_time,
       avg(CASE WHEN review_score >= 4 THEN 1 WHEN review_score IS NOT NULL THEN 0 END) AS positive_share
FROM shipments LEFT JOIN latest_review USING (order_id) GROUP BY 1"""
PURCHASE_COHORTS_SQL = TRAINING_CTES + """,
months AS (SELECT customer_id, date_trunc('month', order_purchase_timestamp)::DATE AS month,
                  row_number() OVER (PARTITION BY customer_id ORDER BY order_purchase_timestamp) AS turn
           FROM t_typed_orders WHERE order_purchase_timestamp IS NOT NULL),
people AS (SELECT customer_id, min(month) AS cohort_month, min(month) FILTER (turn = 2) AS back FROM months GROUP BY 1),
grid AS (SELECT DISTINCT cohort_month, unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM months)) + 1))
                AS months_after FROM people)
SELECT cohort_month, CAST(months_after AS INTEGER) AS months_after, count(*) AS buyers,
       count(*) FILTER (date_diff('month', cohort_month, back) <= months_after) AS repeat_buyers,
       repeat_buyers / buyers AS repeat_share
FROM grid JOIN people USING (cohort_month) GROUP BY 1, 2"""

SHIPMENT_SQL = {
    "order_shipments": ORDER_SHIPMENTS_SQL,
    "delivery_by_route": DELIVERY_BY_ROUTE_SQL,
    "delivery_by_distance": DELIVERY_BY_DISTANCE_SQL,
    "seller_delay_attribution": SELLER_DELAY_ATTRIBUTION_SQL,
    "purchase_cohorts": PURCHASE_COHORTS_SQL,
}
