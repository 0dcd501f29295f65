"""Raw inputs: CSV extracts, replaced files, many payment types; and settings of large runs."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import payments as PY
from orderlens.operators.joins import broadcast_cap
from orderlens.plans import modeling as M
from orderlens.sources.schemas import TABLE_SCHEMAS
from orderlens.sources.tables import read_table
from tests.helpers import norm_rows


def copied(spark, source, target, names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_csv_extracts_give_the_same_rows_in_any_column_order(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    for name, schema in TABLE_SCHEMAS.items():
        table = read_table(spark, root, name)
        # Quotes are doubled, as spreadsheets and pandas write them; columns are reversed.
        table.select(*reversed(schema.names)).coalesce(1).write.option("escape", '"').csv(
            f"{tmp_path}/{name}.csv", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        found = read_table(spark, str(tmp_path), name)
        assert found.columns == table.columns
        assert norm_rows(found.collect()) == norm_rows(table.collect())


def test_results_follow_replaced_files(spark, data_root, tmp_path):
    first, second = f"{data_root}/sf0.001", f"{data_root}/sf0.01"
    copied(spark, first, tmp_path, TABLE_SCHEMAS)
    before = jobs.training_table(spark, str(tmp_path)).count()
    assert jobs.items_by_label(spark, str(tmp_path)).count() > 0
    copied(spark, second, tmp_path, TABLE_SCHEMAS)
    after = jobs.training_table(spark, str(tmp_path)).count()
    assert after == jobs.training_table(spark, second).count() != before


def test_any_number_of_payment_types(spark):
    rows = spark.range(3000).select(
        F.concat(F.lit("o"), F.col("id") % 1000).alias("order_id"), F.col("id").cast("int").alias("payment_sequential"),
        F.format_string("type%04d", F.col("id") % 1500).alias("payment_type"), F.lit(1).alias("payment_installments"),
        F.lit(1).cast("decimal(18,2)").alias("payment_value"))
    valid = PY.valid_payments(rows)
    found = PY.payment_vocabulary(valid).orderBy("slot").collect()
    assert [(r.slot, r.payment_type, r.payments) for r in found] == [(i, f"type{i:04d}", 2) for i in range(1500)]
    order = PY.payment_rollup(valid, PY.payment_types(valid)).where("order_id = 'o7'").first()
    assert len(order.payment_type_counts) == 1500 and sum(order.payment_type_counts.values()) == 3


def test_settings_of_the_caller_hold(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for text, size in (("1MB", 1 << 20), ("-1", 0), ("2048", 2048)):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
        assert broadcast_cap(spark) == size
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert M.training_partitions(spark.range(0, 4000, 1, 40), 100).rdd.getNumPartitions() == 40


def test_boundary_bucket_trains(spark, monkeypatch):
    monkeypatch.setattr(M, "split_bucket", lambda order_id="order_id", seed=0: F.col(order_id).cast("long"))
    rows = spark.createDataFrame([("3435973836",), ("3435973837",)], "order_id string")
    assert [r.split for r in M.train_validation_split(rows).orderBy("order_id").collect()] == ["train", "validation"]
    assert [p.count() for p in M.split_rows(rows)] == [1, 1]


@pytest.mark.parametrize("tune, grid", [
    (M.tune_gbt, {"max_depth": (1, 2), "max_iter": (2,), "step_size": (0.1,)}),
    (M.tune_forest, {"max_depth": (1, 2), "num_trees": (3,), "max_bins": (16,)})])
def test_tuning_reports_the_grid_and_returns_the_best_model(spark, data_root, tune, grid):
    train, _ = jobs._model_rows(spark, f"{data_root}/sf0.01")
    report, model = tune(train, **grid)
    rows = report.collect()
    best = [r for r in rows if r.is_best]
    assert len(rows) == 2 and len(best) == 1 and best[0].mean_auc == max(r.mean_auc for r in rows)
    assert model.getOrDefault("maxDepth") == best[0].max_depth


def test_the_base_table_reads_no_review_text(spark, data_root):
    plan = jobs.training_base_join(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "review_creation_date" in plan and "review_comment" not in plan
