"""Column builders: timestamp parsing, text normalisation and order features."""

from orderlens.functions.columns import (
    TIMESTAMP_FORMAT, amount, avg_product_price, avg_product_surface_area,
    avg_product_weight, calendar_parts, carrier_pickup_speed, category_indicators,
    customer_wait_time, days_since_start_of_month, delivery_delay, delivery_performance,
    flag, heavy_order, high_installments, is_end_of_month, is_holiday_season,
    is_late_delivery, is_weekend, normalize_category, null_if_token, order_hour,
    order_weekday, parse_timestamp, payment_by_installment, positive_probability,
    review_score_label, surface_area,
)

__all__ = [
    "TIMESTAMP_FORMAT", "amount", "avg_product_price", "avg_product_surface_area",
    "avg_product_weight", "calendar_parts", "carrier_pickup_speed", "category_indicators",
    "customer_wait_time", "days_since_start_of_month", "delivery_delay",
    "delivery_performance", "flag", "heavy_order", "high_installments", "is_end_of_month",
    "is_holiday_season", "is_late_delivery", "is_weekend", "normalize_category",
    "null_if_token", "order_hour", "order_weekday", "parse_timestamp",
    "payment_by_installment", "positive_probability", "review_score_label", "surface_area",
]
