"""Checks and derived views over the joined base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import flag
from orderlens.operators.cleaning import impute_timestamp, mean_day_gap
from orderlens.plans.basetable import usable_training_rows


def comparable(df: DataFrame) -> DataFrame:
    """Replace map columns by their sorted entries, so rows can be grouped
    and compared (Spark cannot group by a map)."""
    return df.withColumns({f.name: F.array_sort(F.map_entries(f.name))
                           for f in df.schema.fields if isinstance(f.dataType, T.MapType)})


def base_table_audit(base: DataFrame, dataset: str) -> DataFrame:
    """Rows, distinct order ids, order ids on several rows, and repeated rows."""
    per_order = base.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    ids = per_order.agg(F.count(F.lit(1)).alias("d"), F.count_if(F.col("n") > 1).alias("r"))
    distinct_rows = comparable(base).dropDuplicates().agg(F.count(F.lit(1))).scalar()
    return base.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(dataset).alias("dataset"), "rows",
        ids.select("d").scalar().alias("distinct_order_ids"),
        ids.select("r").scalar().alias("repeated_order_ids"),
        (F.col("rows") - distinct_rows).alias("repeated_rows"))


def incomplete_training_orders(base: DataFrame) -> DataFrame:
    """Complete orders lacking product data, a scored review or a payment."""
    flags = base.select(
        "order_id",
        flag(F.col("avg_product_name_length").isNull()).alias("missing_product_data"),
        flag(F.col("review_score").isNull()).alias("missing_review"),
        flag(F.col("payment_sequential_count").isNull()).alias("missing_payment"))
    return flags.where((F.col("missing_product_data") + F.col("missing_review")
                        + F.col("missing_payment")) > 0)


def unanswered_reviews(base: DataFrame) -> DataFrame:
    """Usable training orders whose kept review has no answer time."""
    return (usable_training_rows(base).where(F.col("review_answer_timestamp").isNull())
            .select("order_id", "review_id"))


def review_answer_gap(base: DataFrame) -> DataFrame:
    """Mean calendar days from review request to answer over usable orders;
    ``gap_days`` truncates it toward zero."""
    answered = usable_training_rows(base).where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    gap = F.datediff("review_answer_timestamp", "review_creation_date")
    return (answered.agg(F.count(F.lit(1)).alias("reviews_used"),
                         F.avg(gap.cast("double")).alias("mean_gap_days"))
            .withColumn("gap_days", F.col("mean_gap_days").cast("int")))


def impute_review_answers(base: DataFrame) -> DataFrame:
    """Missing answer times filled with midnight of creation date + mean gap.

    The gap is a one-row aggregate used as a scalar subquery; no rows are
    collected or joined for it.
    """
    usable = usable_training_rows(base)
    gap_days = mean_day_gap(usable, "review_creation_date", "review_answer_timestamp")
    filled = impute_timestamp(usable, "review_answer_timestamp", "review_creation_date",
                              gap_days, flag_column="imputed")
    return filled.select("order_id", "review_id", "review_creation_date",
                         "review_answer_timestamp", "imputed")
