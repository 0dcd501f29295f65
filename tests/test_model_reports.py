"""Effects of features, tests on later orders, and the choice between models."""

import math
import random
import tempfile

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.columns import category_indicators
from orderlens.plans import backtest
from orderlens.plans import modeling as M
from orderlens.sources.sinks import current_predictions, publish_predictions

LATE = M.slot_names([]).index("is_late_delivery")
AMOUNT = M.slot_names([]).index("sum_amount")


@pytest.fixture(scope="module")
def rows(spark):
    """Orders whose review depends on lateness only: 2,000 over four quarters."""
    chance = random.Random(1)
    made = []
    for i in range(2000):
        values = [0.0] * len(M.slot_names([]))
        values[LATE], values[AMOUNT] = float(chance.random() < 0.4), float(chance.randrange(100))
        good = chance.random() < (0.15 if values[LATE] else 0.9)
        made.append((str(i), values, float(good), 2020 + i % 4 // 2, 3 + i % 2))
    table = spark.createDataFrame(made, "order_id string, v array<double>, label double, order_year int, order_quarter int")
    return table.withColumn("features", array_to_vector("v")).drop("v").cache()


@pytest.fixture(scope="module")
def model(rows):
    return M.ReviewModel([], M.gradient_boosted_trees(max_iter=5, max_depth=2).fit(rows))


def test_quarters_are_scored_by_earlier_ones_only(rows, monkeypatch):
    seen = []

    class Watched:
        def fit(self, train):
            seen.append({r.order_id for r in train.collect()})
            return M.gradient_boosted_trees(max_iter=3, max_depth=2).fit(train)

    found = sorted(backtest.backtest_by_quarter(rows, Watched(), parallelism=2).collect())
    assert [tuple(r)[:4] for r in found] == [(2020, 4, 500, 500), (2021, 3, 1000, 500), (2021, 4, 1500, 500)]
    assert sorted(seen, key=len) == [{str(i) for i in range(2000) if i % 4 < k} for k in (1, 2, 3)]
    assert all(r.auc > 0.7 and r.accuracy > 0.7 for r in found)
    shares = {(r.order_year, r.order_quarter): r["avg(label)"] for r in rows.groupBy("order_year", "order_quarter").agg(F.avg("label")).collect()}
    assert all(r.positive_share == pytest.approx(shares[r.order_year, r.order_quarter]) for r in found)
    same = backtest.backtest_by_quarter(rows.withColumn("label", F.lit(1.0)), Watched()).collect()
    assert [(r.accuracy, r.auc, r.positive_share) for r in same] == [(None, None, 1.0)] * 3
    assert backtest.backtest_by_quarter(rows.limit(0), Watched()).count() == 0


def test_best_model_is_stored_and_predictions_replace_earlier_ones(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    tune_gbt, tune_forest = M.tune_gbt, M.tune_forest
    monkeypatch.setattr(M, "tune_gbt", lambda train: tune_gbt(train, (2,), (3,), (0.1, 0.2)))
    monkeypatch.setattr(M, "tune_forest", lambda train: tune_forest(train, (2,), (3, 5), (32,)))
    monkeypatch.setattr(jobs, "_STATE", {})
    out = tempfile.mkdtemp(prefix="orderlens-best-test-")
    for _ in range(2):
        found = jobs.predict_with_best_model(spark, root, out).collect()
    scores = {r.order_id: (r.probability, r.prediction) for r in found}
    assert len(found) == len(scores) == jobs.score_holdout_probabilities(spark, root).count() > 0
    assert {r.order_id: r.prediction for r in current_predictions(spark, f"{out}/predictions").collect()} == {
        k: v[1] for k, v in scores.items()}
    files = spark.read.json(f"{out}/model/*/vocabulary").inputFiles()
    stored = M.ReviewModel.load(spark, sorted(files)[-1].rsplit("/vocabulary", 1)[0])
    again = {r.order_id: (pytest.approx(r.probability), r.prediction) for r in stored.score(jobs.holdout_table(spark, root)).collect()}
    assert again == scores


def test_published_predictions_replace_earlier_ones(spark):
    folder = tempfile.mkdtemp(prefix="orderlens-publish-test-")
    for i in range(3):
        table = spark.createDataFrame([(f"o{k}", float(k % 2)) for k in range(3 - i)], "order_id string, prediction double")
        assert publish_predictions(table, folder).count() == 3 - i
    assert {r.order_id for r in current_predictions(spark, folder).collect()} == {"o0"}
    assert publish_predictions(table.limit(0), folder).count() == 0


def test_category_indicators_mark_one_value_each(spark):
    table = spark.createDataFrame([("card",), ("cash",), (None,)], "t string")
    found = table.select(*[c.alias(n) for n, c in category_indicators("t", ["card", "cash"]).items()])
    assert found.columns == ["payment_card", "payment_cash"]
    assert [tuple(r) for r in found.collect()] == [(1, 0), (0, 1), (0, 0)]


def test_tuning_fits_once_for_all_numbers_of_trees(spark, monkeypatch):
    rows = spark.range(400).select(
        F.col("id").cast("string").alias("order_id"), (F.col("id") % 3 == 0).cast("double").alias("label"),
        array_to_vector(F.array((F.col("id") % 7).cast("double"), (F.col("id") % 12).cast("double"))).alias("features")).cache()
    fits = []
    for kind in (GBTClassifier, RandomForestClassifier):
        fit = kind._fit
        monkeypatch.setattr(kind, "_fit", lambda self, data, fit=fit: fits.append(1) or fit(self, data))
    report, best = M.tune_gbt(rows, (1, 2), (2, 4), (0.1,))
    assert report.count() == 4 and len(fits) == 2 * 2 + 1  # for each fold and depth, and the best on all rows
    assert best.getNumTrees in (2, 4)
    fits.clear()
    assert M.tune_forest(rows, (2,), (3, 5, 7), (16, 32))[0].count() == 6 and len(fits) == 2 * 2 + 1


def test_first_boosted_trees_are_the_model_of_fewer_rounds(spark):
    rows = spark.range(300).select(F.col("id").cast("string").alias("order_id"), (F.col("id") % 5 < 2).cast("double").alias("label"),
                                   array_to_vector(F.array((F.col("id") % 11).cast("double"))).alias("features")).cache()
    small = M.gradient_boosted_trees(3, 2).fit(rows)
    cut = M.first_trees(M.gradient_boosted_trees(6, 2).fit(rows), 3)
    assert M.score(cut, rows).collect() == M.score(small, rows).collect()
    forest = M.first_trees(M.random_forest(5, 2).fit(rows), 2)
    assert forest.getNumTrees == 2 and M.score(forest, rows).where("probability between 0 and 1").count() == 300


def test_tuned_forest_keeps_places_and_grows_the_same_trees(spark):
    rows = spark.range(400).select(F.col("id").cast("string").alias("order_id"), (F.col("id") % 7 < 3).cast("double").alias("label"),
                                   array_to_vector(F.array(*[(F.col("id") % n).cast("double") for n in (5, 11, 13)])).alias("features")).cache()
    best = M.tune_forest(rows, (4,), (3,), (16,))[1]
    assert best.getCacheNodeIds()
    plain = M.random_forest(3, 4, 16).fit(rows)
    assert [t.toDebugString.split("\n", 1)[1] for t in best.trees] == [t.toDebugString.split("\n", 1)[1] for t in plain.trees]
