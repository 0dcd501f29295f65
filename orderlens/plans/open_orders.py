"""Predict the reviews of orders still under way, from what is known before delivery."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import null_if_token
from orderlens.plans import basetable as B
from orderlens.plans import modeling as M
from orderlens.sources.tables import OrderTables


def promised_days() -> Column:
    """Calendar days from the purchase to the promised delivery."""
    return F.datediff("order_estimated_delivery_date", "order_purchase_timestamp")


def open_orders(orders: DataFrame) -> DataFrame:
    """Orders without a delivery date that are neither delivered nor canceled."""
    return B.typed_orders(orders.where(
        null_if_token("order_delivered_customer_date").isNull()
        & ~null_if_token("order_status").isin("delivered", "canceled")))


def early_features(vocabulary: list[str]) -> Column:
    """The model's feature values without those of the delivery, and with the days promised for it."""
    fixed = [c for c in M.LEADING_SLOTS + M.TRAILING_SLOTS if c not in B.DELIVERY_FEATURES]
    return F.concat(M.doubles(fixed), M.type_counts(vocabulary), F.array(promised_days().cast("double")))


def _complete(table: DataFrame, vocabulary: list[str]) -> DataFrame:
    return table.withColumn("values", early_features(vocabulary)).where(
        ~F.exists("values", lambda v: v.isNull() | F.isnan(v))).withColumn("features", array_to_vector("values"))


def score_open_orders(training_table: DataFrame, holdout: OrderTables, vocabulary: list[str]) -> DataFrame:
    """Probability of a positive review for every open holdout order with all features known."""
    labelled = _complete(training_table, vocabulary).select(
        "order_id", "features", F.col(M.LABEL).cast("double").alias("label"))
    train, _ = M.split_rows(labelled)
    model = M.gradient_boosted_trees().fit(M.training_partitions(train))
    parts = replace(B.base_parts(holdout.with_tables(reviews=None), vocabulary), orders=open_orders(holdout.orders))
    rows = _complete(B.with_order_features(B.base_join(parts)), vocabulary).select(
        "order_id", "order_status", promised_days().alias("promised_days"), "features")
    return M.score(model, rows, keep=["order_id", "order_status", "promised_days"]).drop("prediction")
