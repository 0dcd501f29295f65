"""Scores of open orders, feature drift, and the audit of base tables."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.jobs_sql import BOTH_CTES
from orderlens.plans.base_reports import base_table_audit
from orderlens.plans.drift import feature_drift

OPEN_ORDERS_SQL = BOTH_CTES + """
SELECT o.order_id, o.order_status, date_diff('day', o.order_purchase_timestamp::DATE,
       o.order_estimated_delivery_date::DATE) AS promised_days
FROM h_typed_orders o JOIN h_item_rollup i USING (order_id) JOIN h_payment_rollup p USING (order_id)
WHERE o.order_id IN (SELECT order_id FROM holdout_orders WHERE coalesce(order_delivered_customer_date, 'NA') = 'NA')
  AND order_status NOT IN ('delivered', 'canceled') AND o.order_estimated_delivery_date IS NOT NULL
  AND o.order_purchase_timestamp IS NOT NULL AND i.avg_product_name_length IS NOT NULL
  AND i.avg_product_description_length IS NOT NULL AND i.order_weight IS NOT NULL
  AND i.order_surface_area IS NOT NULL AND i.sum_amount IS NOT NULL
  AND p.max_payment_installments IS NOT NULL AND p.sum_payment_value IS NOT NULL"""


def test_open_orders_are_scored(spark, duck, data_root):
    root = f"{data_root}/sf0.01"
    found = jobs.score_open_orders(spark, root).collect()
    expected = duck(root).sql(OPEN_ORDERS_SQL).fetchall()
    assert sorted((r.order_id, r.order_status, r.promised_days) for r in found) == sorted(expected)
    assert found and all(0 <= r.probability <= 1 for r in found)


def vectors(spark, values):
    return spark.createDataFrame([(0, "x", float(v)) for v in values], "slot int, feature_name string, value double")


@pytest.mark.parametrize("ours, theirs, distance", [
    ([1, 2, 2, 3], [2, 3], 0.25), ([1, 2], [1, 2, 1, 2], 0.0), ([0.0, -0.0], [0.0], 0.0), ([1, 2], [3], 1.0), ([1], [], None)])
def test_drift_of_small_sets(spark, ours, theirs, distance):
    a, b = vectors(spark, ours), vectors(spark, theirs)
    row = feature_drift(a, b).first()
    assert (row.training_orders, row.holdout_orders, row.ks_distance) == (len(ours), len(theirs), distance)
    assert feature_drift(a.withColumn("value", F.col("value") * 2), b.withColumn("value", F.col("value") * 2)).first(
        ).ks_distance == distance


def test_audit_reports_a_repeated_order(spark):
    base = spark.createDataFrame([("a", {"card": 1}), ("a", {"card": 1}), ("b", {"card": 2}), ("b", {"card": 3})],
                                 "order_id string, payment_type_counts map<string, long>")
    assert tuple(base_table_audit(base, "training").first()) == ("training", 4, 2, 2, 1)
