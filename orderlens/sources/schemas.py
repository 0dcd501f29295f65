"""Declared schemas of the raw tables, as they arrive from the shop systems.

Timestamps arrive as text (``yyyy-MM-dd HH:mm:ss``, no zone) and are parsed
later, so that missing-value checks see the raw text first.  Money is
``decimal(18,2)``.  Column names (including the misspelt ``*_lenght``) are
those of the source extracts.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_lenght", T.IntegerType()),
    T.StructField("product_description_lenght", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.IntegerType()),
    T.StructField("product_length_cm", T.IntegerType()),
    T.StructField("product_height_cm", T.IntegerType()),
    T.StructField("product_width_cm", T.IntegerType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("shipping_cost", MONEY),
])

ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.StringType()),
    T.StructField("order_approved_at", T.StringType()),
    T.StructField("order_delivered_carrier_date", T.StringType()),
    T.StructField("order_delivered_customer_date", T.StringType()),
    T.StructField("order_estimated_delivery_date", T.StringType()),
])

PAYMENT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", MONEY),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("review_score", T.IntegerType()),
    T.StructField("review_comment_title", T.StringType()),
    T.StructField("review_comment_message", T.StringType()),
    T.StructField("review_creation_date", T.StringType()),
    T.StructField("review_answer_timestamp", T.StringType()),
])

# Order timestamp columns, in table order.
ORDER_TIMESTAMPS = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]
REVIEW_TIMESTAMPS = ["review_creation_date", "review_answer_timestamp"]
TIMESTAMP_COLUMNS = {"orders": ORDER_TIMESTAMPS, "reviews": REVIEW_TIMESTAMPS}

# Stored table name -> schema.  Training and holdout extracts share schemas.
TABLE_SCHEMAS = {
    "products": PRODUCT_SCHEMA,
    "holdout_products": PRODUCT_SCHEMA,
    "order_items": ITEM_SCHEMA,
    "holdout_order_items": ITEM_SCHEMA,
    "customer_orders": ORDER_SCHEMA,
    "holdout_orders": ORDER_SCHEMA,
    "order_payments": PAYMENT_SCHEMA,
    "holdout_order_payments": PAYMENT_SCHEMA,
    "order_reviews": REVIEW_SCHEMA,
}

# Who shipped what from where to whom; only the delivery reports read these.
_PLACE = "{0}_region string, {0}_latitude double, {0}_longitude double"
DELIVERY_SCHEMAS = {
    "item_sellers": "order_id string, product_id string, seller_id string, ship_by_date string",
    "sellers": "seller_id string, " + _PLACE.format("seller"),
    "buyers": "customer_id string, " + _PLACE.format("buyer"),
}

# Columns whose values identify a row; rows equal in them are exact copies.
TABLE_KEYS = {
    "products": ["product_id"],
    "holdout_products": ["product_id"],
    "order_items": ["order_id", "order_item_id"],
    "holdout_order_items": ["order_id", "order_item_id"],
    "customer_orders": ["order_id"],
    "holdout_orders": ["order_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "holdout_order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
}
