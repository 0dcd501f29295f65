"""Business reports over the model table.

Each report is one grouped aggregation (partially aggregated before its
shuffle), so hot groups - one month, one category, one label - are combined
on the map side.  Reports that need running totals run them over the small
aggregated result, never over order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LABEL = "review_score_label"


def _mean_label() -> F.Column:
    return F.avg(F.col(LABEL).cast("double"))


def late_deliveries_by_label(table: DataFrame) -> DataFrame:
    """Late deliveries summed per review label."""
    return table.groupBy(LABEL).agg(F.sum("is_late_delivery").cast("long")
                                    .alias("sum_late_delivery"))


def items_by_label(table: DataFrame) -> DataFrame:
    """Ordered item rows summed per review label."""
    return table.groupBy(LABEL).agg(F.sum("order_item_count").cast("long")
                                    .alias("sum_order_item_count"))


def label_business_summary(table: DataFrame) -> DataFrame:
    """Orders, lateness, items and mean delay, wait and description length per label."""
    return (table.groupBy(LABEL)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("is_late_delivery").cast("long").alias("sum_late_delivery"),
                 F.sum("order_item_count").cast("long").alias("sum_order_item_count"),
                 F.avg("delivery_delay").alias("avg_delivery_delay"),
                 F.avg("customer_wait_time").alias("avg_customer_wait_time"),
                 F.avg("avg_product_description_length").alias("avg_product_description_length"))
            .select(LABEL, "orders", "sum_late_delivery",
                    (F.col("sum_late_delivery") / F.col("orders")).alias("late_share"),
                    "sum_order_item_count", "avg_delivery_delay", "avg_customer_wait_time",
                    "avg_product_description_length"))


def late_delivery_review_rates(table: DataFrame) -> DataFrame:
    """Positive-review rate of late against on-time orders."""
    return (table.groupBy("is_late_delivery")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col(LABEL) == 1).alias("positive_reviews"))
            .withColumn("positive_share", F.col("positive_reviews") / F.col("orders")))


def _group_summary(table: DataFrame, keys: list) -> DataFrame:
    return table.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"), _mean_label().alias("positive_share"),
        F.avg(F.col("is_late_delivery").cast("double")).alias("late_share"),
        F.avg("delivery_delay").alias("avg_delivery_delay"))


def monthly_review_summary(table: DataFrame) -> DataFrame:
    """Orders, positive share, late share and mean delay per purchase month."""
    return _group_summary(table, ["order_year", "order_month"])


def category_review_summary(table: DataFrame, categories: DataFrame) -> DataFrame:
    """The same summary per dominant product category of the order.

    ``categories`` is ``(order_id, mode_product_category_name)``, one row per
    order (the item rollup); both sides are keyed by order id.
    """
    tagged = table.join(categories, "order_id", "left")
    return _group_summary(tagged.withColumnRenamed("mode_product_category_name", "category"),
                          ["category"])


def category_delay_trend(table: DataFrame, categories: DataFrame) -> DataFrame:
    """Orders, late share and mean delay per dominant category and purchase quarter."""
    tagged = table.join(categories, "order_id", "left").withColumnRenamed("mode_product_category_name", "category")
    return _group_summary(tagged, ["category", "order_year", "order_quarter"]).drop("positive_share")


def payment_type_review_rates(table: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per vocabulary type: orders using it, their positive share and mean
    top instalments.  One pass with conditional aggregates per type, then
    one row per type; types nobody used get ``orders`` 0."""
    aggs = []
    for i, t in enumerate(vocabulary):
        uses = F.try_element_at("payment_type_counts", F.lit(t)) > 0
        aggs += [F.count_if(F.coalesce(uses, F.lit(False))).alias(f"o{i}"),
                 F.avg(F.when(uses, F.col(LABEL).cast("double"))).alias(f"p{i}"),
                 F.avg(F.when(uses, F.col("max_payment_installments").cast("double")))
                 .alias(f"m{i}")]
    if not vocabulary:
        return table.sparkSession.createDataFrame(
            [], "payment_type string, orders bigint, positive_share double, "
                "avg_max_installments double")
    rows = F.array(*[F.struct(F.lit(t).alias("payment_type"), F.col(f"o{i}").alias("orders"),
                              F.col(f"p{i}").alias("positive_share"),
                              F.col(f"m{i}").alias("avg_max_installments"))
                     for i, t in enumerate(vocabulary)])
    return table.agg(*aggs).select(F.inline(rows))


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Share of buyers with two or more distinct orders.

    ``orders`` holds one row per order (typed orders).  Orders per buyer are
    counted with a partially aggregated shuffle, so a very active buyer is
    combined on the map side.
    """
    per_customer = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    summary = per_customer.agg(F.count(F.lit(1)).alias("customers"),
                               F.count_if(F.col("n") >= 2).alias("repeat_customers"),
                               F.sum("n").cast("long").alias("orders"))
    return summary.select("customers", "repeat_customers",
                          F.try_divide(F.col("repeat_customers").cast("double"),
                                       F.col("customers").cast("double")).alias("repeat_share"),
                          "orders")


def delivery_delay_distribution(table: DataFrame) -> DataFrame:
    """Orders and positive share per delay in days, with a running count.

    The running count is taken over the aggregated delays (one row per
    distinct day count, a few thousand at most), not over orders.
    """
    per_delay = (table.where(F.col("delivery_delay").isNotNull())
                 .groupBy("delivery_delay")
                 .agg(F.count(F.lit(1)).alias("orders"), _mean_label().alias("positive_share")))
    upto = Window.orderBy("delivery_delay").rowsBetween(Window.unboundedPreceding, 0)
    return per_delay.withColumn("cumulative_orders", F.sum("orders").over(upto).cast("long"))


def description_length_review_rates(table: DataFrame, band_width: int = 250) -> DataFrame:
    """Positive-review share per band of mean product description length.

    Bands are fixed-width (``band_width`` characters, labelled by their lower
    bound), so the report needs one grouped aggregation and no quantiles.
    """
    band = (F.floor(F.col("avg_product_description_length") / band_width) * band_width)
    return (table.where(F.col("avg_product_description_length").isNotNull())
            .groupBy(band.cast("int").alias("description_length_band"))
            .agg(F.count(F.lit(1)).alias("orders"), _mean_label().alias("positive_share"),
                 F.avg(F.col("is_late_delivery").cast("double")).alias("late_share")))


def order_size_review_rates(table: DataFrame) -> DataFrame:
    """Positive-review share and lateness by number of item rows per order."""
    return (table.groupBy("order_item_count")
            .agg(F.count(F.lit(1)).alias("orders"), _mean_label().alias("positive_share"),
                 F.avg(F.col("is_late_delivery").cast("double")).alias("late_share"),
                 F.avg(F.col("sum_amount").cast("double")).alias("avg_order_amount")))


def review_comment_rates(table: DataFrame, comments: DataFrame) -> DataFrame:
    """Per review label: orders, and the shares whose kept review has a title
    and a non-blank message.

    ``comments`` is ``(order_id, review_comment_title, review_comment_message)``
    for each order's kept review; blank means only spaces, tabs and line breaks.
    """
    tagged = table.select("order_id", LABEL).join(comments, "order_id", "left")
    has_title = F.col("review_comment_title").isNotNull()
    has_message = F.coalesce(F.col("review_comment_message").rlike("[^ \t\n\r]"),
                             F.lit(False))
    return (tagged.groupBy(LABEL)
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(has_title.cast("double")).alias("title_share"),
                 F.avg(has_message.cast("double")).alias("message_share")))


def repeat_rate_by_first_review(orders: DataFrame, labels: DataFrame) -> DataFrame:
    """Repeat-purchase rate of buyers by the label of their first reviewed order.

    ``orders`` holds one row per order (``order_id``, ``customer_id``,
    ``order_purchase_timestamp``); ``labels`` holds ``(order_id,
    review_score_label)``.  A buyer's first reviewed order is the earliest
    purchase with a label (unknown purchase times last, ties by order id); a
    repeat buyer has two or more orders of any status.  Both steps are
    partially aggregated per buyer, so a very active buyer is combined on the
    map side.
    """
    ts = F.col("order_purchase_timestamp")
    first = F.when(F.col(LABEL).isNotNull(),
                   F.struct(ts.isNull().alias("late"), ts.alias("ts"), F.col("order_id"),
                            F.col(LABEL).alias("label")))
    per_customer = (orders.join(labels, "order_id", "left").groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.min(first).alias("first")))
    return (per_customer.where(F.col("first").isNotNull())
            .groupBy(F.col("first.label").alias("first_review_label"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("n") >= 2).alias("repeat_customers"))
            .withColumn("repeat_share", F.col("repeat_customers") / F.col("customers")))
