"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant computes the same rows as the job of the same name in
:mod:`orderlens.jobs`, over the stored raw tables registered as views under
their own names.  The tests run both and compare; the SQL is a statement of
the meaning, written independently of the Spark code.

Dialect notes: DuckDB counts Sunday as weekday 0 (Spark 1), returns BIGINT
day differences, and needs explicit truncation where Spark casts.
"""

from __future__ import annotations

from orderlens.sources.schemas import TABLE_SCHEMAS

TS_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _ts(expr: str) -> str:
    """Timestamp text to TIMESTAMP; anything not exactly the layout is NULL."""
    return (f"CASE WHEN regexp_full_match({expr}, '{TS_PATTERN}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END")


def _days(end: str, start: str) -> str:
    return f"CAST(date_diff('day', CAST({start} AS DATE), CAST({end} AS DATE)) AS INTEGER)"


ORDER_TS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
            "order_delivered_customer_date", "order_estimated_delivery_date"]
ORDER_TEXT = ["order_id", "customer_id", "order_status"]


def _order_ctes(table: str, p: str) -> str:
    na = ", ".join(f"NULLIF({c}, 'NA') AS {c}" for c in ORDER_TEXT + ORDER_TS)
    parsed = ", ".join(ORDER_TEXT + [f"{_ts(c)} AS {c}" for c in ORDER_TS])
    complete = " AND ".join(f"{c} IS NOT NULL" for c in ORDER_TEXT + ORDER_TS)
    return f"""
{p}orders_na AS (SELECT {na} FROM (SELECT DISTINCT * FROM {table})),
{p}typed_orders AS (SELECT {parsed} FROM {p}orders_na),
{p}clean_orders AS (SELECT {parsed} FROM {p}orders_na WHERE {complete})"""


def _item_ctes(items: str, products: str, p: str) -> str:
    return f"""
{p}products_c AS (
  SELECT DISTINCT product_id, NULLIF(product_category_name, 'NA') AS product_category_name,
         product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
         product_length_cm, product_height_cm, product_width_cm
  FROM {products}),
{p}enriched AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price, i.shipping_cost,
         c.product_category_name, c.product_name_lenght, c.product_description_lenght,
         c.product_photos_qty, c.product_weight_g, c.product_length_cm, c.product_height_cm,
         c.product_width_cm,
         2 * (CAST(c.product_length_cm AS BIGINT) * c.product_width_cm
              + CAST(c.product_length_cm AS BIGINT) * c.product_height_cm
              + CAST(c.product_width_cm AS BIGINT) * c.product_height_cm) AS surface_area,
         CAST(i.price + i.shipping_cost AS DECIMAL(19,2)) AS amount
  FROM (SELECT DISTINCT * FROM {items}) i LEFT JOIN {p}products_c c ON i.product_id = c.product_id),
{p}modes AS (
  SELECT order_id, c AS mode_product_category_name FROM (
    SELECT order_id, c, row_number() OVER (PARTITION BY order_id ORDER BY n DESC, c) AS rn
    FROM (SELECT order_id, product_category_name AS c, count(*) AS n FROM {p}enriched
          WHERE product_category_name IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1),
{p}item_rollup AS (
  SELECT r.*, m.mode_product_category_name FROM (
    SELECT order_id, count(DISTINCT product_id) AS product_id_count,
           count(DISTINCT product_category_name) AS product_category_name_count,
           CAST(sum(amount) AS DECIMAL(28,2)) AS sum_amount,
           count(order_item_id) AS order_item_count,
           avg(product_name_lenght) AS avg_product_name_length,
           avg(product_description_lenght) AS avg_product_description_length,
           CAST(sum(product_weight_g) AS BIGINT) AS order_weight,
           CAST(sum(surface_area) AS BIGINT) AS order_surface_area
    FROM {p}enriched GROUP BY order_id) r LEFT JOIN {p}modes m USING (order_id))"""


def _payment_ctes(payments: str, p: str, vocab: str) -> str:
    return f"""
{p}valid_payments AS (
  SELECT DISTINCT order_id, payment_sequential,
         lower(trim(NULLIF(payment_type, 'NA'), ' ')) AS payment_type, payment_installments,
         payment_value
  FROM {payments} WHERE payment_installments > 0),
{p}pay_totals AS (
  SELECT order_id, count(*) AS payment_sequential_count,
         max(payment_installments) AS max_payment_installments,
         CAST(sum(payment_value) AS DECIMAL(28,2)) AS sum_payment_value
  FROM {p}valid_payments GROUP BY order_id),
{p}pay_maps AS (
  SELECT o.order_id, map_from_entries(list((v.payment_type, CAST(coalesce(t.n, 0) AS BIGINT))
                                           ORDER BY v.payment_type)) AS payment_type_counts
  FROM {p}pay_totals o CROSS JOIN {vocab} v
  LEFT JOIN (SELECT order_id, payment_type, count(*) AS n FROM {p}valid_payments
             GROUP BY 1, 2) t ON t.order_id = o.order_id AND t.payment_type = v.payment_type
  GROUP BY o.order_id),
{p}payment_rollup AS (
  SELECT o.order_id, o.payment_sequential_count, o.max_payment_installments,
         o.sum_payment_value, m.payment_type_counts,
         CASE WHEN o.max_payment_installments > 1 THEN 1 ELSE 0 END AS payment_by_installment
  FROM {p}pay_totals o LEFT JOIN {p}pay_maps m USING (order_id))"""


REVIEW_CTES = f"""
rev_distinct AS (SELECT DISTINCT * FROM order_reviews),
typed_reviews AS (
  SELECT NULLIF(review_id, 'NA') AS review_id, NULLIF(order_id, 'NA') AS order_id, review_score,
         NULLIF(review_comment_title, 'NA') AS review_comment_title,
         NULLIF(review_comment_message, 'NA') AS review_comment_message,
         {_ts("NULLIF(review_creation_date, 'NA')")} AS review_creation_date,
         {_ts("NULLIF(review_answer_timestamp, 'NA')")} AS review_answer_timestamp
  FROM rev_distinct),
unique_review_ids AS (
  SELECT * FROM typed_reviews WHERE review_id IN (
    SELECT review_id FROM rev_distinct GROUP BY review_id HAVING count(*) = 1)),
latest_review AS (
  SELECT order_id, review_id, review_score, review_creation_date, review_answer_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY review_creation_date DESC NULLS LAST, review_id) AS rn
    FROM unique_review_ids) WHERE rn = 1)"""

VOCAB_CTE = """
vocab AS (SELECT DISTINCT payment_type FROM t_valid_payments WHERE payment_type IS NOT NULL)"""

BASE_COLUMNS = """b.order_id, b.customer_id, b.order_status, b.order_purchase_timestamp,
  b.order_approved_at, b.order_delivered_carrier_date, b.order_delivered_customer_date,
  b.order_estimated_delivery_date, i.product_id_count, i.product_category_name_count,
  i.sum_amount, i.order_item_count, i.avg_product_name_length, i.avg_product_description_length,
  i.order_weight, i.order_surface_area, i.mode_product_category_name,
  p.payment_sequential_count, p.max_payment_installments, p.sum_payment_value,
  p.payment_type_counts, p.payment_by_installment"""

TRAINING_CTES = ("WITH" + _order_ctes("customer_orders", "t_") + ","
                 + _item_ctes("order_items", "products", "t_") + ","
                 + _payment_ctes("order_payments", "t_", "vocab").replace(
                     "\nt_pay_totals", VOCAB_CTE + ",\nt_pay_totals", 1) + ","
                 + REVIEW_CTES + f""",
t_base AS (
  SELECT {BASE_COLUMNS}, r.review_id, r.review_score, r.review_creation_date,
         r.review_answer_timestamp
  FROM t_clean_orders b LEFT JOIN t_item_rollup i USING (order_id)
  LEFT JOIN t_payment_rollup p USING (order_id) LEFT JOIN latest_review r USING (order_id))""")

HOLDOUT_CTES = (_order_ctes("holdout_orders", "h_") + ","
                + _item_ctes("holdout_order_items", "holdout_products", "h_") + ","
                + _payment_ctes("holdout_order_payments", "h_", "vocab") + f""",
h_base AS (
  SELECT {BASE_COLUMNS}
  FROM h_clean_orders b LEFT JOIN h_item_rollup i USING (order_id)
  LEFT JOIN h_payment_rollup p USING (order_id))""")

BOTH_CTES = TRAINING_CTES + "," + HOLDOUT_CTES


def _features(src: str) -> str:
    ts = "order_purchase_timestamp"
    delay = _days("order_delivered_customer_date", "order_estimated_delivery_date")
    return f"""
  {delay} AS delivery_delay,
  {_days("order_delivered_carrier_date", "order_approved_at")} AS carrier_pickup_speed,
  {_days("order_delivered_customer_date", ts)} AS customer_wait_time,
  abs({delay}) AS delivery_performance,
  CASE WHEN {delay} > 0 THEN 1 ELSE 0 END AS is_late_delivery,
  CAST(hour({ts}) AS INTEGER) AS order_hour,
  CAST(dayofweek({ts}) + 1 AS INTEGER) AS order_weekday,
  CASE WHEN dayofweek({ts}) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  CAST(month({ts}) AS INTEGER) AS order_month,
  CAST(quarter({ts}) AS INTEGER) AS order_quarter,
  CAST(year({ts}) AS INTEGER) AS order_year,
  CASE WHEN date_diff('day', CAST({ts} AS DATE), last_day({ts})) <= 5 THEN 1 ELSE 0 END
    AS is_end_of_month,
  CAST(day({ts}) AS INTEGER) AS days_since_start_of_month,
  CASE WHEN month({ts}) IN (11, 12) THEN 1 ELSE 0 END AS is_holiday_season,
  CASE WHEN max_payment_installments > 3 THEN 1 ELSE 0 END AS high_installments,
  CASE WHEN order_weight > 10 THEN 1 ELSE 0 END AS heavy_order,
  CAST(order_weight AS DOUBLE) / NULLIF(CAST(order_item_count AS DOUBLE), 0) AS avg_product_weight,
  CAST(order_surface_area AS DOUBLE) / NULLIF(CAST(order_item_count AS DOUBLE), 0)
    AS avg_product_surface_area,
  CAST(sum_payment_value AS DOUBLE) / NULLIF(CAST(order_item_count AS DOUBLE), 0)
    AS avg_product_price"""


MODEL_COLUMNS = """order_id, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
  product_id_count, product_category_name_count, sum_amount, order_item_count,
  avg_product_name_length, avg_product_description_length, order_weight, order_surface_area,
  payment_sequential_count, max_payment_installments, payment_type_counts, payment_by_installment,
  delivery_delay, carrier_pickup_speed, customer_wait_time, delivery_performance, is_late_delivery,
  order_hour, order_weekday, is_weekend, order_month, order_quarter, order_year, is_end_of_month,
  days_since_start_of_month, is_holiday_season, high_installments, heavy_order,
  avg_product_weight, avg_product_surface_area, avg_product_price"""

RECONCILED = ("sum_payment_value IS NOT NULL AND sum_amount IS NOT NULL "
              "AND trunc(sum_payment_value) = trunc(sum_amount)")

TRAINING_TABLE_CTE = f"""
training_table AS (
  SELECT {MODEL_COLUMNS}, CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS review_score_label
  FROM (SELECT *, {_features("t_base")} FROM t_base
        WHERE avg_product_name_length IS NOT NULL AND review_score IS NOT NULL
          AND payment_sequential_count IS NOT NULL AND order_status <> 'canceled'
          AND {RECONCILED}))"""

HOLDOUT_TABLE_CTE = f"""
holdout_table AS (
  SELECT {MODEL_COLUMNS}
  FROM (SELECT *, {_features("h_base")} FROM h_base
        WHERE avg_product_name_length IS NOT NULL AND order_status <> 'canceled'
          AND {RECONCILED}))"""

WITH_TRAINING_TABLE = TRAINING_CTES + "," + TRAINING_TABLE_CTE
WITH_HOLDOUT_TABLE = BOTH_CTES + "," + HOLDOUT_TABLE_CTE

# ---------------------------------------------------------------- queries

TYPED_ORDERS_SQL = TRAINING_CTES + "\nSELECT * FROM t_typed_orders"
CLEAN_ORDERS_SQL = TRAINING_CTES + "\nSELECT * FROM t_clean_orders"
TYPED_REVIEWS_SQL = TRAINING_CTES + "\nSELECT * FROM typed_reviews"
UNIQUE_REVIEW_IDS_SQL = TRAINING_CTES + "\nSELECT * FROM unique_review_ids"
LATEST_REVIEW_PER_ORDER_SQL = TRAINING_CTES + "\nSELECT * FROM latest_review"
REVIEW_LABELS_SQL = TRAINING_CTES + """
SELECT order_id, review_score, CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS review_score_label
FROM latest_review WHERE review_score IS NOT NULL"""
ENRICHED_ITEMS_SQL = TRAINING_CTES + "\nSELECT * FROM t_enriched"
ORPHAN_ITEMS_SQL = """
SELECT DISTINCT order_id, order_item_id, product_id FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)"""
ITEM_ROLLUP_SQL = TRAINING_CTES + "\nSELECT * FROM t_item_rollup"
VALID_PAYMENTS_SQL = TRAINING_CTES + "\nSELECT * FROM t_valid_payments"
PAYMENT_VOCABULARY_SQL = TRAINING_CTES + """
SELECT CAST(row_number() OVER (ORDER BY payment_type) - 1 AS INTEGER) AS slot, payment_type,
       count(*) AS payments
FROM t_valid_payments WHERE payment_type IS NOT NULL GROUP BY payment_type"""
PAYMENT_ROLLUP_SQL = TRAINING_CTES + "\nSELECT * FROM t_payment_rollup"
UNSEEN_HOLDOUT_PAYMENT_TYPES_SQL = BOTH_CTES + """
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders
FROM h_valid_payments
WHERE payment_type IS NOT NULL AND payment_type NOT IN (SELECT payment_type FROM vocab)
GROUP BY payment_type"""
PAYMENT_RECONCILIATION_SQL = TRAINING_CTES + """
SELECT i.order_id, i.sum_amount, p.sum_payment_value,
       p.sum_payment_value - i.sum_amount AS difference,
       CASE WHEN p.sum_payment_value IS NOT NULL AND i.sum_amount IS NOT NULL
                 AND trunc(p.sum_payment_value) = trunc(i.sum_amount) THEN 1 ELSE 0 END
         AS reconciled
FROM t_item_rollup i JOIN t_pay_totals p USING (order_id)"""
TRAINING_BASE_JOIN_SQL = TRAINING_CTES + "\nSELECT * FROM t_base"
HOLDOUT_BASE_JOIN_SQL = BOTH_CTES + "\nSELECT * FROM h_base"
DELIVERY_FEATURES_SQL = TRAINING_CTES + f"""
SELECT order_id, delivery_delay, carrier_pickup_speed, customer_wait_time, delivery_performance,
       is_late_delivery
FROM (SELECT *, {_features("t_base")} FROM t_base)"""
CALENDAR_FEATURES_SQL = TRAINING_CTES + f"""
SELECT order_id, order_hour, order_weekday, is_weekend, order_month, order_quarter, order_year,
       is_end_of_month, days_since_start_of_month, is_holiday_season
FROM (SELECT *, {_features("t_base")} FROM t_base)"""
ORDER_VALUE_FEATURES_SQL = TRAINING_CTES + f"""
SELECT order_id, high_installments, heavy_order, avg_product_weight, avg_product_surface_area,
       avg_product_price
FROM (SELECT *, {_features("t_base")} FROM t_base)"""
INCOMPLETE_TRAINING_ORDERS_SQL = TRAINING_CTES + """
SELECT * FROM (
  SELECT order_id,
         CASE WHEN avg_product_name_length IS NULL THEN 1 ELSE 0 END AS missing_product_data,
         CASE WHEN review_score IS NULL THEN 1 ELSE 0 END AS missing_review,
         CASE WHEN payment_sequential_count IS NULL THEN 1 ELSE 0 END AS missing_payment
  FROM t_base) WHERE missing_product_data + missing_review + missing_payment > 0"""
ORDERS_WITHOUT_ITEMS_SQL = BOTH_CTES + """
SELECT 'training' AS dataset, order_id, order_status FROM t_clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL
SELECT 'holdout' AS dataset, order_id, order_status FROM h_clean_orders o
WHERE NOT EXISTS (SELECT 1 FROM holdout_order_items i WHERE i.order_id = o.order_id)"""
USABLE = ("avg_product_name_length IS NOT NULL AND review_score IS NOT NULL "
          "AND payment_sequential_count IS NOT NULL")
UNANSWERED_REVIEWS_SQL = TRAINING_CTES + f"""
SELECT order_id, review_id FROM t_base WHERE {USABLE} AND review_answer_timestamp IS NULL"""
_GAP = f"""
gap AS (
  SELECT count(*) AS reviews_used,
         avg(CAST({_days("review_answer_timestamp", "review_creation_date")} AS DOUBLE))
           AS mean_gap_days
  FROM t_base WHERE {USABLE} AND review_creation_date IS NOT NULL
                    AND review_answer_timestamp IS NOT NULL)"""
REVIEW_ANSWER_GAP_SQL = TRAINING_CTES + "," + _GAP + """
SELECT reviews_used, mean_gap_days, CAST(trunc(mean_gap_days) AS INTEGER) AS gap_days FROM gap"""
IMPUTE_REVIEW_ANSWERS_SQL = TRAINING_CTES + "," + _GAP + f"""
SELECT order_id, review_id, review_creation_date,
       coalesce(review_answer_timestamp,
                CAST(CAST(review_creation_date AS DATE)
                     + CAST(trunc((SELECT mean_gap_days FROM gap)) AS INTEGER) AS TIMESTAMP))
         AS review_answer_timestamp,
       CASE WHEN review_answer_timestamp IS NULL AND review_creation_date IS NOT NULL
                 AND (SELECT mean_gap_days FROM gap) IS NOT NULL THEN 1 ELSE 0 END AS imputed
FROM t_base WHERE {USABLE}"""
TRAINING_TABLE_SQL = WITH_TRAINING_TABLE + "\nSELECT * FROM training_table"
HOLDOUT_TABLE_SQL = WITH_HOLDOUT_TABLE + "\nSELECT * FROM holdout_table"


def _funnel(dataset: str, p: str, raw: str, labelled: bool) -> str:
    stages = [("joined", "TRUE"), ("with_product_data", "avg_product_name_length IS NOT NULL")]
    if labelled:
        stages += [("with_review", "review_score IS NOT NULL"),
                   ("with_payment", "payment_sequential_count IS NOT NULL")]
    stages += [("not_canceled", "order_status <> 'canceled'"), ("reconciled", RECONCILED)]
    parts = [f"SELECT '{dataset}' AS dataset, 1 AS stage_order, 'raw_orders' AS stage, "
             f"count(*) AS row_count FROM {raw}",
             f"SELECT '{dataset}', 2, 'distinct_orders', count(*) FROM (SELECT DISTINCT * FROM {raw})",
             f"SELECT '{dataset}', 3, 'complete_orders', count(*) FROM {p}clean_orders"]
    cond = []
    for i, (name, c) in enumerate(stages, start=4):
        cond.append(f"({c})")
        parts.append(f"SELECT '{dataset}', {i}, '{name}', count(*) FROM {p}base "
                     f"WHERE {' AND '.join(cond)}")
    return "\nUNION ALL\n".join(parts)


CLEANING_FUNNEL_SQL = (BOTH_CTES + "\nSELECT dataset, CAST(stage_order AS INTEGER) AS stage_order,"
                       " stage, row_count FROM (\n"
                       + _funnel("training", "t_", "customer_orders", True) + "\nUNION ALL\n"
                       + _funnel("holdout", "h_", "holdout_orders", False) + ")")

LATE_DELIVERIES_BY_LABEL_SQL = WITH_TRAINING_TABLE + """
SELECT review_score_label, CAST(sum(is_late_delivery) AS BIGINT) AS sum_late_delivery
FROM training_table GROUP BY 1"""
ITEMS_BY_LABEL_SQL = WITH_TRAINING_TABLE + """
SELECT review_score_label, CAST(sum(order_item_count) AS BIGINT) AS sum_order_item_count
FROM training_table GROUP BY 1"""
LABEL_BUSINESS_SUMMARY_SQL = WITH_TRAINING_TABLE + """
SELECT review_score_label, count(*) AS orders,
       CAST(sum(is_late_delivery) AS BIGINT) AS sum_late_delivery,
       CAST(sum(is_late_delivery) AS DOUBLE) / count(*) AS late_share,
       CAST(sum(order_item_count) AS BIGINT) AS sum_order_item_count,
       avg(delivery_delay) AS avg_delivery_delay, avg(customer_wait_time) AS avg_customer_wait_time,
       avg(avg_product_description_length) AS avg_product_description_length
FROM training_table GROUP BY 1"""
LATE_DELIVERY_REVIEW_RATES_SQL = WITH_TRAINING_TABLE + """
SELECT is_late_delivery, count(*) AS orders,
       count(*) FILTER (WHERE review_score_label = 1) AS positive_reviews,
       CAST(count(*) FILTER (WHERE review_score_label = 1) AS DOUBLE) / count(*) AS positive_share
FROM training_table GROUP BY 1"""
_SUMMARY = """count(*) AS orders, avg(CAST(review_score_label AS DOUBLE)) AS positive_share,
       avg(CAST(is_late_delivery AS DOUBLE)) AS late_share, avg(delivery_delay) AS avg_delivery_delay"""
MONTHLY_REVIEW_SUMMARY_SQL = WITH_TRAINING_TABLE + f"""
SELECT order_year, order_month, {_SUMMARY} FROM training_table GROUP BY 1, 2"""
CATEGORY_REVIEW_SUMMARY_SQL = WITH_TRAINING_TABLE + f"""
SELECT i.mode_product_category_name AS category, {_SUMMARY}
FROM training_table t LEFT JOIN t_item_rollup i USING (order_id) GROUP BY 1"""
CATEGORY_DELAY_TREND_SQL = WITH_TRAINING_TABLE + """
SELECT i.mode_product_category_name AS category, order_year, order_quarter, count(*) AS orders,
       avg(CAST(is_late_delivery AS DOUBLE)) AS late_share, avg(CAST(delivery_delay AS DOUBLE)) AS avg_delivery_delay
FROM training_table t LEFT JOIN t_item_rollup i USING (order_id) GROUP BY 1, 2, 3"""
BUNDLE_CANDIDATES_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items),
  sold AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1),
  pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
            FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b"""
PAYMENT_TYPE_REVIEW_RATES_SQL = WITH_TRAINING_TABLE + """
SELECT v.payment_type, count(t.order_id) AS orders,
       avg(CAST(t.review_score_label AS DOUBLE)) AS positive_share,
       avg(CAST(t.max_payment_installments AS DOUBLE)) AS avg_max_installments
FROM vocab v LEFT JOIN training_table t ON t.payment_type_counts[v.payment_type] > 0
GROUP BY v.payment_type"""
REPEAT_CUSTOMER_RATE_SQL = TRAINING_CTES + """
SELECT count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share,
       CAST(sum(n) AS BIGINT) AS orders
FROM (SELECT customer_id, count(DISTINCT order_id) AS n FROM t_typed_orders GROUP BY 1)"""
DELIVERY_DELAY_DISTRIBUTION_SQL = WITH_TRAINING_TABLE + """
SELECT delivery_delay, orders, positive_share,
       CAST(sum(orders) OVER (ORDER BY delivery_delay) AS BIGINT) AS cumulative_orders
FROM (SELECT delivery_delay, count(*) AS orders,
             avg(CAST(review_score_label AS DOUBLE)) AS positive_share
      FROM training_table WHERE delivery_delay IS NOT NULL GROUP BY 1)"""
TRAIN_VALIDATION_SPLIT_SQL = WITH_TRAINING_TABLE + """
SELECT order_id, bucket, CASE WHEN bucket < 3435973837 THEN 'train' ELSE 'validation' END AS split
FROM (SELECT order_id,
             CAST(CAST('0x' || substr(md5('123:' || order_id), 1, 8) AS UBIGINT) AS BIGINT) AS bucket
      FROM training_table)"""
DUPLICATE_KEYS_SQL = """
SELECT 'products' AS table_name, product_id AS key_value, count(*) AS occurrences
FROM products GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'customer_orders', order_id, count(*) FROM customer_orders GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'order_reviews', review_id, count(*) FROM order_reviews GROUP BY 2 HAVING count(*) > 1"""
DUPLICATE_KEY_SAMPLE_SQL = f"""
SELECT table_name, CAST(rank AS INTEGER) AS rank, key_value, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY key_value) AS rank
  FROM ({DUPLICATE_KEYS_SQL})) WHERE rank <= 3"""
DUPLICATE_ITEM_ROWS_SQL = """
SELECT order_id, order_item_id, product_id, price, shipping_cost, count(*) AS occurrences
FROM order_items GROUP BY ALL HAVING count(*) > 1"""

PROFILED = {
    "products": ["product_name_lenght", "product_description_lenght", "product_photos_qty",
                 "product_weight_g", "product_length_cm", "product_height_cm",
                 "product_width_cm"],
    "order_items": ["order_item_id", "price", "shipping_cost"],
    "order_payments": ["payment_sequential", "payment_installments", "payment_value"],
    "order_reviews": ["review_score"],
}
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null_count, "
    f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value FROM {t}"
    for t, cols in PROFILED.items() for c in cols)


def _missing_rows(source: str, name_sql: str, columns: list[tuple[str, bool]], extra: str,
                  extra_cols: str) -> str:
    parts = []
    for c, is_text in columns:
        na = f"count(*) FILTER (WHERE {c} = 'NA')" if is_text else "CAST(0 AS BIGINT)"
        parts.append(
            f"SELECT {name_sql}, '{c}' AS column_name, {extra_cols}"
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, {na} AS na_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) + {na} AS missing_count FROM {source}{extra}")
    return "\nUNION ALL\n".join(parts)


# Stored raw tables: (name, key column or None, [(column, is text)]).
RAW_TABLES = [
    ("customer_orders", "order_id", [(c, True) for c in ORDER_TEXT + ORDER_TS]),
    ("order_items", None, [("order_id", True), ("order_item_id", False), ("product_id", True),
                           ("price", False), ("shipping_cost", False)]),
    ("products", "product_id", [("product_id", True), ("product_category_name", True)]
     + [(c, False) for c in ("product_name_lenght", "product_description_lenght",
                              "product_photos_qty", "product_weight_g", "product_length_cm",
                              "product_height_cm", "product_width_cm")]),
    ("order_payments", None, [("order_id", True), ("payment_sequential", False),
                              ("payment_type", True), ("payment_installments", False),
                              ("payment_value", False)]),
    ("order_reviews", "review_id", [("review_id", True), ("order_id", True),
                                    ("review_score", False), ("review_comment_title", True),
                                    ("review_comment_message", True),
                                    ("review_creation_date", True),
                                    ("review_answer_timestamp", True)]),
]
RAW_TABLES += [("holdout_orders", "order_id", RAW_TABLES[0][2]),
               ("holdout_order_items", None, RAW_TABLES[1][2]),
               ("holdout_products", "product_id", RAW_TABLES[2][2]),
               ("holdout_order_payments", None, RAW_TABLES[3][2])]


def _quality(table: str, key: str | None, columns) -> str:
    repeated_keys = ("CAST(NULL AS BIGINT)" if key is None else
                     f"(SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} "
                     f"HAVING count(*) > 1))")
    extra_cols = (f"(SELECT count(*) FROM {table}) AS row_count, "
                  f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM "
                  f"(SELECT DISTINCT * FROM {table})) AS repeated_rows, "
                  f"{repeated_keys} AS repeated_keys, ")
    return _missing_rows(table, f"'{table}' AS table_name", columns, "", extra_cols)


RAW_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality(*t) for t in RAW_TABLES)

_BASE_TEXT = ["order_id", "customer_id", "order_status", "mode_product_category_name",
              "review_id"]
_BASE_ALL = ["order_id", "customer_id", "order_status", *ORDER_TS, "product_id_count",
             "product_category_name_count", "sum_amount", "order_item_count",
             "avg_product_name_length", "avg_product_description_length", "order_weight",
             "order_surface_area", "mode_product_category_name", "payment_sequential_count",
             "max_payment_installments", "sum_payment_value", "payment_type_counts",
             "payment_by_installment"]
_TRAINING_BASE_ALL = _BASE_ALL + ["review_id", "review_score", "review_creation_date",
                                  "review_answer_timestamp"]

BASE_TABLE_MISSING_PROFILE_SQL = BOTH_CTES + "\n" + "\nUNION ALL\n".join([
    _missing_rows("t_base", "'training' AS dataset", [(c, c in _BASE_TEXT)
                                                       for c in _TRAINING_BASE_ALL], "",
                  "(SELECT count(*) FROM t_base) AS rows, "),
    _missing_rows("h_base", "'holdout' AS dataset", [(c, c in _BASE_TEXT) for c in _BASE_ALL],
                  "", "(SELECT count(*) FROM h_base) AS rows, "),
])

BASE_TABLE_AUDIT_SQL = BOTH_CTES + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS dataset, count(*) AS rows, count(DISTINCT order_id) AS distinct_order_ids,
       (SELECT count(*) FROM (SELECT order_id FROM {src} GROUP BY 1 HAVING count(*) > 1))
         AS repeated_order_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {src})) AS repeated_rows
FROM {src}""" for name, src in (("training", "t_base"), ("holdout", "h_base")))
DESCRIPTION_LENGTH_REVIEW_RATES_SQL = WITH_TRAINING_TABLE + """
SELECT CAST(floor(avg_product_description_length / 250) * 250 AS INTEGER)
         AS description_length_band,
       count(*) AS orders, avg(CAST(review_score_label AS DOUBLE)) AS positive_share,
       avg(CAST(is_late_delivery AS DOUBLE)) AS late_share
FROM training_table WHERE avg_product_description_length IS NOT NULL GROUP BY 1"""
ORDER_SIZE_REVIEW_RATES_SQL = WITH_TRAINING_TABLE + """
SELECT order_item_count, count(*) AS orders,
       avg(CAST(review_score_label AS DOUBLE)) AS positive_share,
       avg(CAST(is_late_delivery AS DOUBLE)) AS late_share,
       avg(CAST(sum_amount AS DOUBLE)) AS avg_order_amount
FROM training_table GROUP BY 1"""
REVIEW_COMMENT_RATES_SQL = WITH_TRAINING_TABLE + r""",
comments AS (
  SELECT order_id, review_comment_title, review_comment_message FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY review_creation_date DESC NULLS LAST, review_id) AS rn
    FROM unique_review_ids) WHERE rn = 1)
SELECT t.review_score_label, count(*) AS orders,
       avg(CASE WHEN c.review_comment_title IS NOT NULL THEN 1.0 ELSE 0.0 END)::DOUBLE
         AS title_share,
       avg(CASE WHEN regexp_matches(c.review_comment_message, '[^ \t\n\r]')
                THEN 1.0 ELSE 0.0 END)::DOUBLE AS message_share
FROM training_table t LEFT JOIN comments c USING (order_id) GROUP BY 1"""

LEADING_SLOTS = ["product_id_count", "product_category_name_count", "sum_amount",
                 "order_item_count", "avg_product_name_length", "avg_product_description_length",
                 "order_weight", "order_surface_area", "payment_sequential_count",
                 "max_payment_installments"]
TRAILING_SLOTS = ["payment_by_installment", "delivery_delay", "carrier_pickup_speed",
                  "customer_wait_time", "delivery_performance", "is_late_delivery",
                  "high_installments", "heavy_order", "order_weekday", "avg_product_weight",
                  "avg_product_surface_area", "avg_product_price", "order_hour", "is_weekend",
                  "order_month", "order_quarter", "order_year", "is_end_of_month",
                  "days_since_start_of_month", "is_holiday_season"]


def _vectors(table: str, labelled: bool) -> str:
    lead = ", ".join(f"CAST(t.{c} AS DOUBLE)" for c in LEADING_SLOTS)
    trail = ", ".join(f"CAST(t.{c} AS DOUBLE)" for c in TRAILING_SLOTS)
    lead_names = ", ".join(f"'{c}'" for c in LEADING_SLOTS)
    trail_names = ", ".join(f"'{c}'" for c in TRAILING_SLOTS)
    label = ", CAST(review_score_label AS DOUBLE) AS label" if labelled else ""
    keep_label = ", t.review_score_label" if labelled else ""
    return f""",
vocab_list AS (SELECT list(payment_type ORDER BY payment_type) AS types FROM vocab),
vectors AS (
  SELECT t.order_id{keep_label},
         list_concat([{lead}],
                     list_transform(v.types, lambda x: CAST(t.payment_type_counts[x] AS DOUBLE)),
                     [{trail}]) AS vals,
         list_concat([{lead_names}], v.types, [{trail_names}]) AS names
  FROM {table} t CROSS JOIN vocab_list v)
SELECT order_id, CAST(unnest(range(len(vals))) AS INTEGER) AS slot,
       unnest(names) AS feature_name, unnest(vals) AS value{label}
FROM vectors WHERE list_count(vals) = len(vals)"""


TRAINING_FEATURE_VECTORS_SQL = WITH_TRAINING_TABLE + _vectors("training_table", True)
HOLDOUT_FEATURE_VECTORS_SQL = WITH_HOLDOUT_TABLE + _vectors("holdout_table", False)
REPEAT_RATE_BY_FIRST_REVIEW_SQL = TRAINING_CTES + """,
labels AS (SELECT order_id, CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS review_score_label
           FROM latest_review WHERE review_score IS NOT NULL),
per_customer AS (
  SELECT o.customer_id, count(*) AS n,
         arg_min(l.review_score_label,
                 (o.order_purchase_timestamp IS NULL, o.order_purchase_timestamp, o.order_id))
           FILTER (WHERE l.review_score_label IS NOT NULL) AS first_label
  FROM t_typed_orders o LEFT JOIN labels l USING (order_id) GROUP BY o.customer_id)
SELECT first_label AS first_review_label, count(*) AS customers,
       count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM per_customer WHERE first_label IS NOT NULL GROUP BY 1"""

# Query name -> reference SQL.
HOLDOUT_FEATURE_DRIFT_SQL = f"""
WITH t AS ({TRAINING_FEATURE_VECTORS_SQL}), h AS ({HOLDOUT_FEATURE_VECTORS_SQL}),
  sides AS (SELECT slot, value, 1 AS t, 0 AS h FROM t UNION ALL SELECT slot, value, 0, 1 FROM h),
  counts AS (SELECT slot, value, sum(t) AS t, sum(h) AS h FROM sides GROUP BY 1, 2),
  shares AS (SELECT slot, sum(t) OVER upto / nullif(sum(t) OVER slots, 0)
                    - sum(h) OVER upto / nullif(sum(h) OVER slots, 0) AS apart FROM counts
             WINDOW upto AS (PARTITION BY slot ORDER BY value), slots AS (PARTITION BY slot))
SELECT slot, feature_name, count(*) AS training_orders,
       (SELECT count(*) FROM h WHERE h.slot = t.slot) AS holdout_orders, avg(value) AS training_mean,
       (SELECT avg(value) FROM h WHERE h.slot = t.slot) AS holdout_mean,
       (SELECT max(abs(apart)) FROM shares s WHERE s.slot = t.slot) AS ks_distance
FROM t GROUP BY slot, feature_name"""

TABLE_CONTENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, '{c.name}' AS column_name, count(*) AS rows,
  count(*) - count(nullif({c.name}::VARCHAR, 'NA')) AS null_count,
  count(DISTINCT nullif({c.name}::VARCHAR, 'NA')) AS distinct_values,
  {f"coalesce(sum(length(nullif({c.name}, 'NA'))), 0)::BIGINT" if c.dataType.typeName() == "string" else "NULL"} AS characters
FROM {name}""" for name, schema in TABLE_SCHEMAS.items() for c in schema)

REFERENCE_SQL = {
    "typed_orders": TYPED_ORDERS_SQL,
    "clean_orders": CLEAN_ORDERS_SQL,
    "typed_reviews": TYPED_REVIEWS_SQL,
    "unique_review_ids": UNIQUE_REVIEW_IDS_SQL,
    "latest_review_per_order": LATEST_REVIEW_PER_ORDER_SQL,
    "review_labels": REVIEW_LABELS_SQL,
    "enriched_items": ENRICHED_ITEMS_SQL,
    "orphan_items": ORPHAN_ITEMS_SQL,
    "item_rollup": ITEM_ROLLUP_SQL,
    "valid_payments": VALID_PAYMENTS_SQL,
    "payment_vocabulary": PAYMENT_VOCABULARY_SQL,
    "payment_rollup": PAYMENT_ROLLUP_SQL,
    "unseen_holdout_payment_types": UNSEEN_HOLDOUT_PAYMENT_TYPES_SQL,
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "training_base_join": TRAINING_BASE_JOIN_SQL,
    "holdout_base_join": HOLDOUT_BASE_JOIN_SQL,
    "delivery_features": DELIVERY_FEATURES_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "order_value_features": ORDER_VALUE_FEATURES_SQL,
    "incomplete_training_orders": INCOMPLETE_TRAINING_ORDERS_SQL,
    "orders_without_items": ORDERS_WITHOUT_ITEMS_SQL,
    "unanswered_reviews": UNANSWERED_REVIEWS_SQL,
    "review_answer_gap": REVIEW_ANSWER_GAP_SQL,
    "impute_review_answers": IMPUTE_REVIEW_ANSWERS_SQL,
    "training_table": TRAINING_TABLE_SQL,
    "holdout_table": HOLDOUT_TABLE_SQL,
    "cleaning_funnel": CLEANING_FUNNEL_SQL,
    "late_deliveries_by_label": LATE_DELIVERIES_BY_LABEL_SQL,
    "items_by_label": ITEMS_BY_LABEL_SQL,
    "label_business_summary": LABEL_BUSINESS_SUMMARY_SQL,
    "late_delivery_review_rates": LATE_DELIVERY_REVIEW_RATES_SQL,
    "monthly_review_summary": MONTHLY_REVIEW_SUMMARY_SQL,
    "category_review_summary": CATEGORY_REVIEW_SUMMARY_SQL,
    "category_delay_trend": CATEGORY_DELAY_TREND_SQL,
    "bundle_candidates": BUNDLE_CANDIDATES_SQL,
    "table_contents": TABLE_CONTENTS_SQL,
    "holdout_feature_drift": HOLDOUT_FEATURE_DRIFT_SQL,
    "payment_type_review_rates": PAYMENT_TYPE_REVIEW_RATES_SQL,
    "repeat_customer_rate": REPEAT_CUSTOMER_RATE_SQL,
    "delivery_delay_distribution": DELIVERY_DELAY_DISTRIBUTION_SQL,
    "train_validation_split": TRAIN_VALIDATION_SPLIT_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "duplicate_key_sample": DUPLICATE_KEY_SAMPLE_SQL,
    "duplicate_item_rows": DUPLICATE_ITEM_ROWS_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "raw_quality_report": RAW_QUALITY_REPORT_SQL,
    "base_table_missing_profile": BASE_TABLE_MISSING_PROFILE_SQL,
    "base_table_audit": BASE_TABLE_AUDIT_SQL,
    "description_length_review_rates": DESCRIPTION_LENGTH_REVIEW_RATES_SQL,
    "order_size_review_rates": ORDER_SIZE_REVIEW_RATES_SQL,
    "review_comment_rates": REVIEW_COMMENT_RATES_SQL,
    "training_feature_vectors": TRAINING_FEATURE_VECTORS_SQL,
    "holdout_feature_vectors": HOLDOUT_FEATURE_VECTORS_SQL,
    "repeat_rate_by_first_review": REPEAT_RATE_BY_FIRST_REVIEW_SQL,
}
