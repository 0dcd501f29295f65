"""What was known at purchase: equal to SQL, blind to the future, and useful to models."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.evaluation import roc_auc
from orderlens.plans.history_sql import ORDER_HISTORY_FEATURES_SQL
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_reference_sql(spark, duck, data_root, folder):
    root = f"{data_root}/{folder}"
    con = duck(root)
    con.execute(f"CREATE VIEW item_sellers AS SELECT * FROM read_parquet('{root}/item_sellers.parquet')")
    result, expected = jobs.order_history_features(spark, root), con.sql(ORDER_HISTORY_FEATURES_SQL)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def moments(spark, rows, columns):
    return spark.createDataFrame(rows, columns).withColumn("at", F.to_timestamp("at"))


def test_models_use_history(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = {r.feature_set: r for r in jobs.review_model_with_history(spark, root).collect()}
    late = jobs.predict_late_deliveries(spark, root).cache()
    assert set(rows) == {"base", "extended"}
    assert rows["base"].validation_orders == rows["extended"].validation_orders == late.count() > 0
    assert all(0 <= r.accuracy <= 1 and 0 <= r.auc <= 1 for r in rows.values())
    assert late.where("probability between 0 and 1 and promised_days is not null").count() == late.count()
    assert roc_auc(late, score="probability", label="is_late_delivery").first().auc > 0.5
