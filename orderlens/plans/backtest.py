"""Test a classifier as it is used: fitted on past orders, scoring later ones."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.evaluation import compare_models
from orderlens.plans import modeling as M

QUARTER = ["order_year", "order_quarter"]


def backtest_by_quarter(rows: DataFrame, estimator, parallelism: int = 4) -> DataFrame:
    """Accuracy and exact AUC of each quarter's orders, scored by a model of all earlier quarters.

    ``rows`` has order_id, features, label, order_year and order_quarter, and
    should be stored, as it is read once for each quarter. The earliest quarter is trained
    on only. Without both labels among the earlier orders there is no model, and
    accuracy and auc are NULL; auc also is with one label in the quarter itself.
    ``parallelism`` fits run at a time.
    """
    spark = rows.sparkSession
    quarters = rows.groupBy(*QUARTER).agg(F.count(F.lit(1)).alias("orders"), F.sum("label").alias("positive")).orderBy(
        *QUARTER).collect()  # one row for each quarter
    when = F.struct(*QUARTER)

    @inheritable_thread_target(spark)
    def tested(i: int) -> tuple:
        year, quarter, orders, positive = quarters[i]
        seen = sum(q.orders for q in quarters[:i])
        seen_positive = sum(q.positive for q in quarters[:i])
        found = (year, quarter, seen, orders, positive / orders)
        if seen_positive in (0, seen):
            return *found, None, None
        start = F.struct(F.lit(year), F.lit(quarter))
        model = estimator.fit(M.training_partitions(rows.where(when < start).select("order_id", "features", "label")))
        scored = M.score(model, rows.where(when == start))
        metrics = compare_models({"model": scored}).first()
        return *found, metrics.accuracy, metrics.auc

    with ThreadPool(parallelism) as pool:
        results = pool.map(tested, range(1, len(quarters)), chunksize=1)
    return spark.createDataFrame(
        results, "order_year int, order_quarter int, train_orders bigint, test_orders bigint, "
                 "positive_share double, accuracy double, auc double")
