"""Payments: validation, the payment-type vocabulary and the per-order rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import (
    normalize_category, null_if_token, payment_by_installment, text_array,
)
from orderlens.operators.cleaning import distinct_rows
from orderlens.operators.joins import dealt_out

PAYMENT_KEY = ["order_id", "payment_sequential"]

PAYMENT_ROLLUP_COLUMNS = [
    "order_id", "payment_sequential_count", "max_payment_installments", "sum_payment_value",
    "payment_type_counts", "payment_by_installment",
]


def valid_payments(payments: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct payments with at least one instalment and a normalised type.

    The type is trimmed of U+0020 spaces and lower-cased; ``NA`` is NULL.
    Payments are dealt out by order first, which serves the removal of copies
    and every later grouping by order, so they are shuffled only once.
    """
    return (distinct_rows(dealt_out(payments, "order_id", tasks))
            .where(F.col("payment_installments") > 0)
            .withColumn("payment_type", normalize_category(null_if_token("payment_type")))
            .select("order_id", "payment_sequential", "payment_type", "payment_installments",
                    "payment_value"))


def payment_types(valid: DataFrame) -> Column:
    """All distinct non-NULL types in byte order, as one array.

    It is a scalar subquery, so however many types there are, none of them
    passes through the driver's Python.
    """
    return valid.agg(F.array_sort(F.collect_set("payment_type"))).scalar()


def payment_vocabulary(valid: DataFrame) -> DataFrame:
    """Distinct non-NULL types with their 0-based slot in byte order and usage."""
    counts = (valid.where(F.col("payment_type").isNotNull())
              .groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments")))
    slot = (F.array_position(payment_types(valid), F.col("payment_type")) - 1).cast("int")
    return counts.select(slot.alias("slot"), "payment_type", "payments")


def learn_vocabulary(valid: DataFrame) -> list[str]:
    """The sorted types as a Python list: a fitted model's slots need names."""
    return valid.select(payment_types(valid).alias("types")).limit(1).collect()[0][0] \
        if not valid.isEmpty() else []


def payment_totals(valid: DataFrame) -> DataFrame:
    """One row per order with at least one valid payment; ``used`` maps its own types to their payments.

    Each order's own types are counted first, so the plan doesn't grow with the vocabulary.
    """
    per_type = valid.groupBy("order_id", "payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.max("payment_installments").alias("installments"),
        F.sum("payment_value").cast(T.DecimalType(28, 2)).alias("value"))
    used = F.collect_list(F.when(F.col("payment_type").isNotNull(), F.struct("payment_type", "n")))
    return per_type.groupBy("order_id").agg(
        F.sum("n").alias("payment_sequential_count"),
        F.max("installments").alias("max_payment_installments"),
        F.sum("value").cast(T.DecimalType(28, 2)).alias("sum_payment_value"),
        F.map_from_entries(used).alias("used"))


def with_type_counts(totals: DataFrame, vocabulary: list[str] | Column) -> DataFrame:
    """Replaces ``used`` by ``payment_type_counts`` and ``payment_by_installment``.

    ``payment_type_counts`` maps every vocabulary type to the number of the
    order's payments of that type (0 if none); NULL or unknown types count
    only in the other columns. It is NULL for orders without a payment.
    """
    if isinstance(vocabulary, list):
        vocabulary = text_array(vocabulary)
    counts = F.map_from_arrays("types", F.transform(
        "types", lambda t: F.coalesce(F.try_element_at("used", t), F.lit(0).cast("long"))))
    added = [F.when(F.col("used").isNotNull(), counts).alias("payment_type_counts"),
             payment_by_installment("max_payment_installments").alias("payment_by_installment")]
    columns = [[c] if c != "used" else added for c in totals.columns]
    return totals.withColumn("types", vocabulary).select(*[c for cs in columns for c in cs])


def payment_rollup(valid: DataFrame, vocabulary: list[str] | Column) -> DataFrame:
    """One row per order with at least one valid payment, with its count of every vocabulary type."""
    return with_type_counts(payment_totals(valid), vocabulary)


def unseen_payment_types(holdout_valid: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Holdout types that the training vocabulary lacks, with their usage."""
    return (holdout_valid.where(F.col("payment_type").isNotNull())
            .join(vocabulary.select("payment_type"), "payment_type", "left_anti")
            .groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("order_id").alias("orders")))
