"""From raw tables to the base table and the model table.

The order of steps is part of the meaning: orders are made complete before
timestamps are parsed (so malformed text yields NULL features, never a
dropped row), each child table is reduced to one row per order before the
joins (so joins never fan out), and reconciliation runs after the features
that still need the paid total.

All per-order results are hash-partitioned on ``order_id`` by their
aggregations, so the chain of left joins on ``order_id`` reuses those
partitionings instead of shuffling again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators.cleaning import (
    amounts_reconcile, distinct_rows, drop_incomplete, parse_timestamps, sentinel_to_null,
)
from orderlens.operators.items import enrich_items, item_rollup
from orderlens.operators.joins import dealt_out, tasks_for
from orderlens.operators.payments import payment_rollup, payment_types, valid_payments
from orderlens.operators.reviews import latest_reviews
from orderlens.sources.schemas import ORDER_TIMESTAMPS
from orderlens.sources.tables import OrderTables

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS]

# Columns required after the joins: training needs product data, a scored
# review and a payment; the holdout only product data.
TRAINING_REQUIRED = ["avg_product_name_length", "review_score", "payment_sequential_count"]
HOLDOUT_REQUIRED = ["avg_product_name_length"]

ITEM_FEATURES = [
    "product_id_count", "product_category_name_count", "sum_amount", "order_item_count",
    "avg_product_name_length", "avg_product_description_length", "order_weight",
    "order_surface_area",
]
DELIVERY_FEATURES = [
    "delivery_delay", "carrier_pickup_speed", "customer_wait_time", "delivery_performance",
    "is_late_delivery",
]
CALENDAR_FEATURES = [
    "order_hour", "order_weekday", "is_weekend", "order_month", "order_quarter", "order_year",
    "is_end_of_month", "days_since_start_of_month", "is_holiday_season",
]
VALUE_FEATURES = [
    "high_installments", "heavy_order", "avg_product_weight", "avg_product_surface_area",
    "avg_product_price",
]
MODEL_TABLE_COLUMNS = [
    "order_id", *ORDER_TIMESTAMPS, *ITEM_FEATURES, "payment_sequential_count",
    "max_payment_installments", "payment_type_counts", "payment_by_installment",
    *DELIVERY_FEATURES, *CALENDAR_FEATURES, *VALUE_FEATURES,
]


def typed_orders(orders: DataFrame) -> DataFrame:
    """One row per order, ``NA`` as NULL, timestamps parsed; nothing dropped."""
    out = distinct_rows(sentinel_to_null(orders.select(*ORDER_COLUMNS)), ["order_id"])
    return parse_timestamps(out, ORDER_TIMESTAMPS).select(*ORDER_COLUMNS)


def clean_orders(orders: DataFrame, tasks: int | None = None) -> DataFrame:
    """Complete orders only: any NULL (``NA`` included) drops the order,
    which removes undelivered ones; timestamps are parsed afterwards.

    With ``tasks`` so many of them share the orders.
    """
    # NA becomes NULL before deduplication, so the result stays partitioned
    # on the cleaned order_id that the joins downstream use.
    typed = sentinel_to_null(orders.select(*ORDER_COLUMNS))
    typed = distinct_rows(dealt_out(typed, "order_id", tasks) if tasks else typed, ["order_id"])
    return parse_timestamps(drop_incomplete(typed, ORDER_COLUMNS),
                            ORDER_TIMESTAMPS).select(*ORDER_COLUMNS)


def delivery_features() -> list[dict]:
    """Delivery timing features, as ordered layers of ``withColumns`` maps."""
    return [{
        "delivery_delay": C.delivery_delay("order_delivered_customer_date",
                                           "order_estimated_delivery_date"),
        "carrier_pickup_speed": C.carrier_pickup_speed("order_delivered_carrier_date",
                                                       "order_approved_at"),
        "customer_wait_time": C.customer_wait_time("order_delivered_customer_date",
                                                   "order_purchase_timestamp"),
    }, {
        "delivery_performance": C.delivery_performance("delivery_delay"),
        "is_late_delivery": C.is_late_delivery("delivery_delay"),
    }]


def calendar_features() -> dict:
    """Calendar parts and flags of the purchase time."""
    ts = "order_purchase_timestamp"
    return {
        "order_hour": C.order_hour(ts),
        "order_weekday": C.order_weekday(ts),
        "is_weekend": C.is_weekend(ts),
        **C.calendar_parts(ts),
        "is_end_of_month": C.is_end_of_month(ts),
        "days_since_start_of_month": C.days_since_start_of_month(ts),
        "is_holiday_season": C.is_holiday_season(ts),
    }


def value_features(heavy_threshold_g: int = 10) -> dict:
    """Instalment and weight flags and per-item weight, area and price."""
    return {
        "high_installments": C.high_installments("max_payment_installments"),
        "heavy_order": C.heavy_order("order_weight", heavy_threshold_g),
        "avg_product_weight": C.avg_product_weight("order_weight", "order_item_count"),
        "avg_product_surface_area": C.avg_product_surface_area("order_surface_area",
                                                               "order_item_count"),
        "avg_product_price": C.avg_product_price("sum_payment_value", "order_item_count"),
    }


def with_delivery_features(df: DataFrame) -> DataFrame:
    for layer in delivery_features():
        df = df.withColumns(layer)
    return df


def with_order_features(df: DataFrame, heavy_threshold_g: int = 10) -> DataFrame:
    """Delivery, calendar and value features in one projection chain."""
    df = with_delivery_features(df)
    return df.withColumns({**calendar_features(), **value_features(heavy_threshold_g)})


@dataclass(frozen=True)
class BaseParts:
    """The per-order pieces a base table is joined from."""

    orders: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame | None


def base_parts(tables: OrderTables, vocabulary: list[str] | Column) -> BaseParts:
    """Each piece is dealt out by order to the same number of tasks, which then join them without another shuffle."""
    sources = [tables.orders, tables.items, tables.payments, tables.reviews]
    tasks = tasks_for(*[t for t in sources if t is not None])
    valid = valid_payments(tables.payments, tasks)
    reviews = None
    if tables.reviews is not None:
        reviews = latest_reviews(tables.reviews, tasks)
    return BaseParts(
        orders=clean_orders(tables.orders, tasks),
        items=item_rollup(enrich_items(tables.items, tables.products), tasks),
        payments=payment_rollup(valid, vocabulary),
        reviews=reviews,
    )


def base_join(parts: BaseParts) -> DataFrame:
    """Every complete order with its rollups (and latest review), one row each."""
    out = (parts.orders.join(parts.items, "order_id", "left")
           .join(parts.payments, "order_id", "left"))
    if parts.reviews is not None:
        out = out.join(parts.reviews, "order_id", "left")
    return out


def training_vocabulary(tables: OrderTables) -> Column:
    """The payment types in a dataset's payments, as one sorted array."""
    return payment_types(valid_payments(tables.payments))


def training_base_join(tables: OrderTables, vocabulary: list[str] | Column | None = None) -> DataFrame:
    vocabulary = training_vocabulary(tables) if vocabulary is None else vocabulary
    return base_join(base_parts(tables, vocabulary))


def holdout_base_join(tables: OrderTables, vocabulary: list[str] | Column) -> DataFrame:
    """Holdout orders joined to their rollups, keyed by the training vocabulary."""
    return base_join(base_parts(tables.with_tables(reviews=None), vocabulary))


def finish_model_table(base: DataFrame, required: list[str], labelled: bool,
                       heavy_threshold_g: int = 10) -> DataFrame:
    """Filter a base table to usable orders and add the model features."""
    usable = base.where(_all_not_null(required)) if required else base
    usable = usable.where(F.col("order_status") != F.lit("canceled"))
    featured = with_order_features(usable, heavy_threshold_g).where(amounts_reconcile())
    columns = list(MODEL_TABLE_COLUMNS)
    if labelled:
        featured = featured.withColumn("review_score_label",
                                       C.review_score_label("review_score"))
        columns.append("review_score_label")
    return featured.select(*columns)


def _all_not_null(columns: list[str]):
    cond = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def training_table(tables: OrderTables, vocabulary: list[str] | Column | None = None,
                   heavy_threshold_g: int = 10) -> DataFrame:
    """The labelled model table: one cleaned, complete, reconciled row per order."""
    return finish_model_table(training_base_join(tables, vocabulary), TRAINING_REQUIRED,
                              labelled=True, heavy_threshold_g=heavy_threshold_g)


def holdout_table(tables: OrderTables, vocabulary: list[str] | Column,
                  heavy_threshold_g: int = 10) -> DataFrame:
    """Unlabelled feature rows aligned with the training table."""
    return finish_model_table(holdout_base_join(tables, vocabulary), HOLDOUT_REQUIRED,
                              labelled=False, heavy_threshold_g=heavy_threshold_g)


def usable_training_rows(base: DataFrame) -> DataFrame:
    """Training base rows with product data, a scored review and a payment."""
    return base.where(_all_not_null(TRAINING_REQUIRED))


def cleaning_funnel(tables: OrderTables, base: DataFrame, dataset: str) -> DataFrame:
    """Row counts after each cleaning stage, as ``(dataset, stage_order, stage, row_count)``.

    The base-table stages are counted in one aggregation with conditional
    counts; each raw-order stage is one more aggregation.
    """
    labelled = tables.reviews is not None
    raw = tables.orders
    counts = [
        ("raw_orders", raw.agg(F.count(F.lit(1)).alias("n"))),
        # Rows sharing an order id are copies, so distinct rows are distinct ids.
        ("distinct_orders", raw.agg(F.count_distinct("order_id").alias("n"))),
        ("complete_orders", clean_orders(raw).agg(F.count(F.lit(1)).alias("n"))),
    ]
    conds = [("joined", F.lit(True)), ("with_product_data",
                                       F.col("avg_product_name_length").isNotNull())]
    if labelled:
        conds += [("with_review", F.col("review_score").isNotNull()),
                  ("with_payment", F.col("payment_sequential_count").isNotNull())]
    conds += [("not_canceled", F.col("order_status") != F.lit("canceled")),
              ("reconciled", amounts_reconcile())]
    running, aggs = F.lit(True), []
    for name, cond in conds:
        running = running & cond
        aggs.append(F.count_if(F.coalesce(running, F.lit(False))).alias(name))
    staged = base.agg(*aggs)
    stage_rows = staged.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(name).alias("n")) for name, _ in conds
    ])).alias("s")).select("s.stage", "s.n")
    frames = [df.select(F.lit(name).alias("stage"), "n") for name, df in counts]
    frames.append(stage_rows)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    order = {name: i + 1 for i, name in enumerate([n for n, _ in counts] + [n for n, _ in conds])}
    order_col = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return out.select(F.lit(dataset).alias("dataset"),
                      order_col[F.col("stage")].cast("int").alias("stage_order"),
                      "stage", F.col("n").cast("long").alias("row_count"))
