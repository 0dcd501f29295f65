"""Model jobs: slots, split, learned quality on the planted lateness signal."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.evaluation import roc_auc
from orderlens.plans import modeling as M


@pytest.fixture(scope="module")
def root(data_root):
    return f"{data_root}/sf0.01"


def test_split_bucket_matches_known_value(spark):
    df = spark.createDataFrame([("o1",)], "order_id string")
    r = M.train_validation_split(df).first()
    assert r.bucket == 3393256140 and r.split == "train"


def test_feature_slots_align_between_training_and_holdout(spark, root):
    train = jobs.training_feature_vectors(spark, root)
    hold = jobs.holdout_feature_vectors(spark, root)
    vocab = jobs.learned_vocabulary(spark, root)
    names = M.slot_names(vocab)
    assert len(names) == 30 + len(vocab)
    for df in (train, hold):
        slots = {(r.slot, r.feature_name) for r in df.select("slot", "feature_name").distinct().collect()}
        assert slots == set(enumerate(names))


def test_classifiers_beat_chance(spark, root):
    for fit in (jobs.fit_logistic, jobs.fit_gbt, jobs.fit_forest):
        scored = fit(spark, root)
        auc = roc_auc(scored, score="probability").first().auc
        assert auc > 0.5
        assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_importances_sum_to_one_and_top_features_ranked(spark, root):
    imp = jobs.feature_importances(spark, root).collect()
    assert sum(r.score for r in imp) == pytest.approx(1.0)
    top = jobs.top_features(spark, root).collect()
    assert [r.rank for r in top] == list(range(1, 21))
    assert all(a.score >= b.score for a, b in zip(top, top[1:]))


def test_holdout_predictions_agree_with_probabilities(spark, root):
    probs = {r.order_id: r.prediction for r in jobs.score_holdout_probabilities(spark, root).collect()}
    preds = {r.order_id: r.prediction for r in jobs.predict_holdout_reviews(spark, root).collect()}
    assert probs == preds and len(preds) > 0


def test_random_split_is_disjoint_and_complete(spark):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("order_id"))
    for method in ("hash", "random"):
        train, validation = M.split_rows(rows, method=method)
        a = {r[0] for r in train.collect()}
        b = {r[0] for r in validation.collect()}
        assert not a & b and len(a | b) == 2000
        assert 0.7 < len(a) / 2000 < 0.9


def test_model_reports_are_consistent(spark, root):
    scored = jobs.fit_gbt(spark, root)
    cells = jobs.gbt_validation_confusion_matrix(spark, root).collect()
    assert sum(r.pred_0 + r.pred_1 for r in cells) == scored.count()
    curve = (jobs.gbt_validation_roc_curve(spark, root).where(F.col("threshold").isNotNull())
             .orderBy(F.desc("threshold")).collect())
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(curve, curve[1:]))
    assert (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
    counts = jobs.holdout_prediction_counts(spark, root).collect()
    assert sum(r.orders for r in counts) == jobs.score_holdout_probabilities(spark, root).count()


def test_saved_model_scores_like_the_fitted_one(spark, root):
    import tempfile
    model = jobs.review_model(spark, root)
    folder = tempfile.mkdtemp(prefix="orderlens-model-test-") + "/model"
    model.save(folder)
    loaded = M.ReviewModel.load(spark, folder)
    assert loaded.vocabulary == model.vocabulary
    table = jobs.holdout_table(spark, root)
    a = {r.order_id: round(r.probability, 12) for r in model.score(table).collect()}
    b = {r.order_id: round(r.probability, 12) for r in loaded.score(table).collect()}
    assert a == b and len(a) > 0


def test_vectors_of_thousands_of_payment_types_build_at_once(spark, root):
    types = [f"type {i:04d}" for i in range(3000)]
    columns = {c: F.lit(1) for c in M.LEADING_SLOTS + M.TRAILING_SLOTS}
    table = spark.createDataFrame([("a", {types[7]: 3, "unknown": 9}), ("b", {t: i for i, t in enumerate(types)})],
                                  "order_id string, payment_type_counts map<string, long>").withColumns(columns)
    found = {r.order_id: r.values for r in M.with_features(table, types).collect()}
    first = len(M.LEADING_SLOTS)
    assert found["a"][first:first + 3000] == [3.0 if i == 7 else None for i in range(3000)]
    assert found["b"][first:first + 3000] == [float(i) for i in range(3000)]
    assert M.feature_rows(table, types, labelled=False)[1].first().order_id == "a"
