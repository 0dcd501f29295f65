"""Differences between the feature distributions of two sets of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.running import running_totals


def feature_drift(training: DataFrame, holdout: DataFrame) -> DataFrame:
    """Per slot of the training vectors: orders, means, and the Kolmogorov-Smirnov distance.

    Both inputs have a row for each order and slot (slot, feature_name,
    value). The distance is the largest difference between the shares of
    orders with at most some value: 0 for equal distributions, 1 for disjoint
    ones, NULL if one side is empty.
    """
    sides = training.select("slot", "value", F.lit(1).alias("t"), F.lit(0).alias("h")).unionByName(
        holdout.select("slot", "value", F.lit(0).alias("t"), F.lit(1).alias("h")))
    # Zero has two signs, which sort apart but are one value.
    counts = sides.groupBy("slot", (F.col("value") + F.lit(0.0)).alias("value")).agg(
        F.sum("t").alias("t"), F.sum("h").alias("h"))
    running = running_totals(counts, F.col("value"), {"t": "t_most", "h": "h_most"}, by=["slot"])
    slots = counts.groupBy("slot").agg(
        F.sum("t").alias("training_orders"), F.sum("h").alias("holdout_orders"),
        F.try_divide(F.sum(F.col("value") * F.col("t")), F.sum("t")).alias("training_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("h")), F.sum("h")).alias("holdout_mean"))
    apart = F.abs(F.try_divide(F.col("t_most"), F.col("training_orders"))
                  - F.try_divide(F.col("h_most"), F.col("holdout_orders")))
    distance = running.join(F.broadcast(slots), "slot").groupBy("slot").agg(F.max(apart).alias("ks_distance"))
    names = training.groupBy("slot").agg(F.first("feature_name").alias("feature_name"))
    return names.join(slots, "slot").join(distance, "slot").select(
        "slot", "feature_name", "training_orders", "holdout_orders", "training_mean", "holdout_mean", "ks_distance")
