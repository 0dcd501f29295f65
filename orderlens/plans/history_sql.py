"""Reference SQL (DuckDB dialect) for what was known at an order's purchase."""

from __future__ import annotations

from orderlens.jobs_sql import WITH_TRAINING_TABLE, _days

ORDER_HISTORY_FEATURES_SQL = WITH_TRAINING_TABLE + f""",
mine AS (SELECT t.order_id, o.customer_id, t.order_purchase_timestamp AS p
         FROM training_table t JOIN t_typed_orders o USING (order_id) WHERE p IS NOT NULL),
earlier AS (SELECT m.order_id, count(*) AS n FROM mine m JOIN t_typed_orders o USING (customer_id)
            WHERE o.order_purchase_timestamp < m.p GROUP BY 1),
order_sellers AS (SELECT DISTINCT order_id, seller_id FROM item_sellers),
deliveries AS (SELECT order_id, seller_id, order_delivered_customer_date AS at,
                      CASE WHEN {_days('order_delivered_customer_date', 'order_estimated_delivery_date')} > 0 THEN 1 ELSE 0 END AS late
               FROM order_sellers JOIN t_clean_orders USING (order_id) WHERE order_status <> 'canceled'),
sold AS (SELECT m.order_id, count(*) AS n, avg(late) AS share FROM mine m JOIN order_sellers s USING (order_id)
         JOIN deliveries d ON d.seller_id = s.seller_id AND d.order_id <> m.order_id AND d.at < m.p GROUP BY 1),
order_products AS (SELECT DISTINCT order_id, product_id FROM order_items),
opinions AS (SELECT order_id, product_id, review_answer_timestamp AS at, CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS good
             FROM order_products JOIN typed_reviews USING (order_id) WHERE review_score IS NOT NULL),
rated AS (SELECT m.order_id, count(*) AS n, avg(good) AS share FROM mine m JOIN order_products s USING (order_id)
          JOIN opinions r ON r.product_id = s.product_id AND r.order_id <> m.order_id AND r.at < m.p GROUP BY 1)
SELECT m.order_id, coalesce(e.n, 0) AS buyer_orders, coalesce(s.n, 0) AS seller_deliveries, s.share AS seller_late_share,
       coalesce(r.n, 0) AS product_reviews, r.share AS product_positive_share
FROM mine m LEFT JOIN earlier e USING (order_id) LEFT JOIN sold s USING (order_id) LEFT JOIN rated r USING (order_id)"""
