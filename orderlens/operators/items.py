"""Order items: product enrichment and the per-order item rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import amount, null_if_token, surface_area
from orderlens.operators.cleaning import distinct_rows
from orderlens.operators.joins import dealt_out, skew_aware_join
from orderlens.session import checkpointed

ITEM_KEY = ["order_id", "order_item_id"]
PRODUCT_KEY = ["product_id"]

ITEM_ROLLUP_COLUMNS = [
    "order_id", "product_id_count", "product_category_name_count", "sum_amount",
    "order_item_count", "avg_product_name_length", "avg_product_description_length",
    "order_weight", "order_surface_area", "mode_product_category_name",
]


def clean_products(products: DataFrame) -> DataFrame:
    """One row per product; the text ``NA`` in the category becomes NULL.

    Deduplicated on ``product_id`` (rows sharing it are copies), so when the
    catalogue is too large to broadcast, the result is already partitioned
    for the join with the items.
    """
    return distinct_rows(products.withColumn(
        "product_category_name", null_if_token("product_category_name")), PRODUCT_KEY)


def clean_items(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id)."""
    return distinct_rows(items)


def enrich_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Every item with its product's attributes, surface area and billed amount.

    Items naming an unknown product stay, with NULL product columns.  The
    product side is broadcast when small; otherwise best-selling products are
    split across tasks (see :mod:`orderlens.operators.joins`).
    """
    joined = skew_aware_join(clean_items(items), clean_products(products), "product_id",
                             how="left", spread_by=ITEM_KEY, sample_from=items)
    return (joined
            .withColumns({
                "surface_area": surface_area("product_length_cm", "product_width_cm",
                                             "product_height_cm"),
                "amount": amount("price", "shipping_cost"),
            })
            .select("order_id", "order_item_id", "product_id", "price", "shipping_cost",
                    "product_category_name", "product_name_lenght",
                    "product_description_lenght", "product_photos_qty", "product_weight_g",
                    "product_length_cm", "product_height_cm", "product_width_cm",
                    "surface_area", "amount"))


def orphan_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct items whose product id matches no catalogue product."""
    catalogue = products.select("product_id").dropDuplicates()
    return (skew_aware_join(clean_items(items), catalogue, "product_id", how="left_anti",
                            spread_by=ITEM_KEY, sample_from=items)
            .select("order_id", "order_item_id", "product_id"))


def bundle_candidates(items: DataFrame) -> DataFrame:
    """Pairs of different products that orders hold together, and how much more often than by chance.

    ``lift`` compares the orders that hold both with what independent choices
    would give; above 1 the two sell together. Units of one product in an
    order count once.
    """
    held = checkpointed(items.select("order_id", "product_id").dropDuplicates())
    orders = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = held.agg(F.count_distinct("order_id")).scalar()
    pairs = held.withColumnRenamed("product_id", "product_a").join(
        held.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * total
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def dominant_category(df: DataFrame, key: str = "order_id",
                      column: str = "product_category_name") -> DataFrame:
    """The non-NULL value of ``column`` on most rows per ``key``, ties to the
    smallest text, as ``mode_<column>``."""
    return df.groupBy(key).agg(F.mode(column, deterministic=True).alias(f"mode_{column}"))


def item_rollup(enriched: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per order from its enriched items.

    Counts and means are over item rows (a product bought twice counts
    twice); NULL inputs are skipped.  The dominant category is the non-NULL
    category on most rows, ties to the smallest text.

    Items are dealt out by order once.  There they are added up by product,
    by category and by order, so that distinct values are rows to count
    instead of sets to keep and no step holds an order's items together.
    """
    means = {"product_name_lenght": "avg_product_name_length",
             "product_description_lenght": "avg_product_description_length"}
    totals = {"amount": "sum_amount", "product_weight_g": "order_weight", "surface_area": "order_surface_area",
              **{c: c for c in means}}
    counts = ["order_item_count", "category_rows", *means.values()]

    # A product has one category, so no product is counted in two of them.
    products = dealt_out(enriched, "order_id", tasks).groupBy("order_id", "product_category_name", "product_id").agg(
        *[F.sum(c).alias(name) for c, name in totals.items()],
        F.count("order_item_id").alias("order_item_count"), F.count("product_category_name").alias("category_rows"),
        *[F.count(c).alias(name) for c, name in means.items()])
    added = [F.sum(c).alias(c) for c in [*totals.values(), *counts]]
    categories = products.groupBy("order_id", "product_category_name").agg(
        F.count("product_id").alias("product_id_count"), *added)
    # The smallest text comes first among categories of equally many rows.
    place = F.when(F.col("product_category_name").isNotNull(), F.struct(-F.col("category_rows"), "product_category_name"))
    orders = categories.groupBy("order_id").agg(
        F.sum("product_id_count").alias("product_id_count"),
        F.count("product_category_name").alias("product_category_name_count"),
        *added, F.min(place).alias("first"))
    return orders.select(
        "order_id", "product_id_count", "product_category_name_count",
        F.col("sum_amount").cast(T.DecimalType(28, 2)).alias("sum_amount"), "order_item_count",
        *[F.try_divide(F.col(c).cast("double"), F.col(name)).alias(name) for c, name in means.items()],
        "order_weight", "order_surface_area",
        F.col("first.product_category_name").alias("mode_product_category_name"))
