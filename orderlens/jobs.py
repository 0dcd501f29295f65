"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every function here reads the stored raw tables under ``root`` (Parquet,
named ``customer_orders``, ``order_items``, ``products``, ``order_payments``,
``order_reviews`` and the ``holdout_*`` extracts), runs one job on Spark and
returns its result as a DataFrame.  Jobs that store results write them into
a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import items as IT
from orderlens.operators import payments as PY
from orderlens.operators import profiling as Q
from orderlens.operators import reviews as RV
from orderlens.operators.cleaning import amounts_reconcile
from orderlens.operators.evaluation import prediction_counts as count_predictions
from orderlens.plans import base_reports as BR
from orderlens.plans import basetable as B
from orderlens.plans import backtest, drift, effects, history, open_orders, selection
from orderlens.plans import modeling as M
from orderlens.plans import reports as R
from orderlens.plans import shipments as S
from orderlens.session import run_dir
from orderlens.sources.schemas import DELIVERY_SCHEMAS
from orderlens.sources.sinks import publish_predictions, write_table
from orderlens.sources.tables import (
    OrderTables, load_holdout, load_training, raw_files, read_table,
)

log = logging.getLogger("orderlens")

# Stored tables and fitted models shared by the jobs of one application, by
# (application id, data folder).  They hold for as long as the raw files do.
_STATE: dict = {}


def _memo(spark: SparkSession, root: str, what: str, build):
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    files = raw_files(spark, root)
    known, results = _STATE.get(key, (None, {}))
    if known != files:
        for df in results.get("model_rows", ()):
            df.unpersist()
        results = {}
        _STATE[key] = (files, results)
    if what not in results:
        results[what] = build()
    return results[what]


def training(spark: SparkSession, root: str) -> OrderTables:
    """The five raw training tables under ``root``."""
    return load_training(spark, root)


def holdout(spark: SparkSession, root: str) -> OrderTables:
    """The four raw holdout tables under ``root``."""
    return load_holdout(spark, root)


def learned_vocabulary(spark: SparkSession, root: str) -> list[str]:
    """The payment types that a fitted model has slots for (learned once)."""
    return _memo(spark, root, "vocabulary",
                 lambda: PY.learn_vocabulary(PY.valid_payments(training(spark, root).payments)))


def training_types(spark: SparkSession, root: str) -> Column:
    """The payment types of the training payments, which tables of features are keyed by."""
    return B.training_vocabulary(training(spark, root))


# ------------------------------------------------------------ loading

def typed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders with declared types: copies once, ``NA`` as NULL, timestamps parsed."""
    return B.typed_orders(training(spark, root).orders)


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Complete training orders only; timestamps parsed after the check."""
    return B.clean_orders(training(spark, root).orders)


def typed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Raw reviews with declared types; nothing dropped."""
    return RV.typed_reviews(training(spark, root).reviews)


def unique_review_ids(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose id is used by one order only."""
    return RV.unique_review_ids(training(spark, root).reviews)


def latest_review_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Each order's newest review after reused ids are removed."""
    return RV.latest_reviews(training(spark, root).reviews)


def review_labels(spark: SparkSession, root: str) -> DataFrame:
    """Binary positive-review label for orders with a kept, scored review."""
    from orderlens.functions.columns import review_score_label
    latest = RV.latest_reviews(training(spark, root).reviews)
    return (latest.where(F.col("review_score").isNotNull())
            .select("order_id", "review_score",
                    review_score_label("review_score").alias("review_score_label")))


# ------------------------------------------------------------ items and payments

def enriched_items(spark: SparkSession, root: str) -> DataFrame:
    """Items with product attributes, surface area and billed amount."""
    t = training(spark, root)
    return IT.enrich_items(t.items, t.products)


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    """Items whose product is missing from the catalogue."""
    t = training(spark, root)
    return IT.orphan_items(t.items, t.products)


def bundle_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together, with how much more often than by chance."""
    return IT.bundle_candidates(training(spark, root).items)


def item_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per order from its enriched items."""
    t = training(spark, root)
    return IT.item_rollup(IT.enrich_items(t.items, t.products))


def valid_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with at least one instalment, type normalised."""
    return PY.valid_payments(training(spark, root).payments)


def payment_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Sorted training payment types with their slot and usage."""
    return PY.payment_vocabulary(PY.valid_payments(training(spark, root).payments))


def payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per order with a valid payment, per-type counts by vocabulary."""
    valid = PY.valid_payments(training(spark, root).payments)
    return PY.payment_rollup(valid, PY.payment_types(valid))


def unseen_holdout_payment_types(spark: SparkSession, root: str) -> DataFrame:
    """Holdout payment types that would get no feature slot."""
    vocab = PY.payment_vocabulary(PY.valid_payments(training(spark, root).payments))
    return PY.unseen_payment_types(PY.valid_payments(holdout(spark, root).payments), vocab)


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Paid against billed totals per order, flagged where whole units differ."""
    t = training(spark, root)
    items = IT.item_rollup(IT.enrich_items(t.items, t.products)).select("order_id", "sum_amount")
    paid = PY.payment_rollup(PY.valid_payments(t.payments), []).select(
        "order_id", "sum_payment_value")
    joined = items.join(paid, "order_id", "inner")
    return joined.select(
        "order_id", "sum_amount", "sum_payment_value",
        (F.col("sum_payment_value") - F.col("sum_amount")).alias("difference"),
        F.when(amounts_reconcile(), 1).otherwise(0).alias("reconciled"))


# ------------------------------------------------------------ base tables

def training_base_join(spark: SparkSession, root: str) -> DataFrame:
    """Complete training orders with item, payment and latest-review columns."""
    return B.training_base_join(training(spark, root))


def holdout_base_join(spark: SparkSession, root: str) -> DataFrame:
    """Complete holdout orders with rollups keyed by the training vocabulary."""
    return B.holdout_base_join(holdout(spark, root), training_types(spark, root))


def delivery_features(spark: SparkSession, root: str) -> DataFrame:
    """Delivery timing of each complete order: delay against the promise, carrier pickup, customer wait, lateness."""
    orders = B.with_delivery_features(B.clean_orders(training(spark, root).orders))
    return orders.select("order_id", *B.DELIVERY_FEATURES)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar features of each complete order's purchase time."""
    orders = B.clean_orders(training(spark, root).orders)
    return orders.select("order_id", *[c.alias(n) for n, c in B.calendar_features().items()])


def order_value_features(spark: SparkSession, root: str) -> DataFrame:
    """Instalment and weight flags and per-item weight, surface area and price per order."""
    base = training_base_join(spark, root)
    return base.select("order_id", *[c.alias(n) for n, c in B.value_features().items()])


def incomplete_training_orders(spark: SparkSession, root: str) -> DataFrame:
    """Complete orders lacking product data, a scored review or a valid payment."""
    return BR.incomplete_training_orders(_stored_training_base(spark, root))


def orders_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Complete orders with no item rows, per dataset."""
    frames = []
    for name, tables in (("training", training(spark, root)), ("holdout", holdout(spark, root))):
        ids = tables.items.select("order_id")
        frames.append(B.clean_orders(tables.orders).join(ids, "order_id", "left_anti")
                      .select(F.lit(name).alias("dataset"), "order_id", "order_status"))
    return frames[0].unionByName(frames[1])


def unanswered_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Usable training orders whose kept review has no answer time."""
    return BR.unanswered_reviews(_stored_training_base(spark, root))


def review_answer_gap(spark: SparkSession, root: str) -> DataFrame:
    """Mean days from review request to answer over usable orders, and its truncation."""
    return BR.review_answer_gap(_stored_training_base(spark, root))


def impute_review_answers(spark: SparkSession, root: str) -> DataFrame:
    """Usable orders with missing answer times filled from the mean gap."""
    return BR.impute_review_answers(_stored_training_base(spark, root))


def base_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per order and no repeated rows in both joined base tables, as they are stored."""
    return (BR.base_table_audit(_stored_training_base(spark, root), "training")
            .unionByName(BR.base_table_audit(_stored_holdout_base(spark, root), "holdout")))


def base_table_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the joined training and holdout base tables."""
    frames = [Q.missing_profile(training_base_join(spark, root)).withColumn("dataset",
                                                                              F.lit("training")),
              Q.missing_profile(holdout_base_join(spark, root)).withColumn("dataset",
                                                                             F.lit("holdout"))]
    return frames[0].unionByName(frames[1]).select(
        "dataset", "column_name", "rows", "null_count", "na_count", "missing_count")


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows after each cleaning stage of the training and holdout tables."""
    vocab = training_types(spark, root)
    t, h = training(spark, root), holdout(spark, root)
    return (B.cleaning_funnel(t, B.training_base_join(t, vocab), "training")
            .unionByName(B.cleaning_funnel(h, B.holdout_base_join(h, vocab), "holdout")))


# ------------------------------------------------------------ model tables

def _stored_training_base(spark: SparkSession, root: str) -> DataFrame:
    """The joined training base table, written once and read by every job that starts from it."""
    return _memo(spark, root, "training_base", lambda: write_table(
        B.training_base_join(training(spark, root)), run_dir(spark, "training_base")))


def _stored_holdout_base(spark: SparkSession, root: str) -> DataFrame:
    return _memo(spark, root, "holdout_base", lambda: write_table(
        B.holdout_base_join(holdout(spark, root), training_types(spark, root)), run_dir(spark, "holdout_base")))


def _stored_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and read back the training model table (once per app).

    Besides the table, the run folder keeps the payment vocabulary and the
    row counts of every cleaning stage.
    """
    def build():
        t = training(spark, root)
        out = run_dir(spark, "training_table")
        base = _stored_training_base(spark, root)
        stored = write_table(B.finish_model_table(base, B.TRAINING_REQUIRED, labelled=True),
                             f"{out}/model_table")
        PY.payment_vocabulary(PY.valid_payments(t.payments)).write.parquet(f"{out}/vocabulary")
        B.cleaning_funnel(t, base, "training").write.parquet(f"{out}/cleaning_funnel")
        log.info("training table written to %s", out)
        return stored
    return _memo(spark, root, "training_table", build)


def _stored_holdout_table(spark: SparkSession, root: str) -> DataFrame:
    return _memo(spark, root, "holdout_table", lambda: write_table(
        B.finish_model_table(_stored_holdout_base(spark, root), B.HOLDOUT_REQUIRED, labelled=False),
        f"{run_dir(spark, 'holdout_table')}/model_table"))


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """The labelled model table, one cleaned, reconciled feature row per order."""
    return _stored_training_table(spark, root)


def holdout_table(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled holdout feature rows aligned with the training table."""
    return _stored_holdout_table(spark, root)


def training_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Training features in model slot order, one row per (order, slot), with the label."""
    return _feature_vectors(spark, root, _stored_training_table(spark, root), "training")


def _feature_vectors(spark: SparkSession, root: str, table: DataFrame, dataset: str) -> DataFrame:
    """Vectors in long form. Orders left out for a NULL feature are stored and counted in the log."""
    vocab = learned_vocabulary(spark, root)
    folder = f"{run_dir(spark, 'left_out')}/{dataset}"
    left_out = write_table(M.feature_rows(table, vocab, labelled=False)[1], folder)
    log.warning("%d %s orders left out for NULL features; their ids are in %s", left_out.count(), dataset, folder)
    return M.feature_vectors_long(table, vocab, labelled=dataset == "training")


def holdout_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Holdout features in the training slot order, one row per (order, slot)."""
    return _feature_vectors(spark, root, _stored_holdout_table(spark, root), "holdout")


def train_validation_split(spark: SparkSession, root: str) -> DataFrame:
    """The reproducible 80/20 train/validation assignment of every model-table order."""
    return M.train_validation_split(_stored_training_table(spark, root))


def _model_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows of the complete feature vectors."""
    def build():
        rows, _ = M.feature_rows(_stored_training_table(spark, root),
                                 learned_vocabulary(spark, root))
        train, validation = M.split_rows(rows)
        return M.training_partitions(train).cache(), validation.cache()
    return _memo(spark, root, "model_rows", build)


def _fitted(spark: SparkSession, root: str, kind: str):
    def build():
        train, _ = _model_rows(spark, root)
        estimator = {"logistic": M.logistic_regression, "gbt": M.gradient_boosted_trees,
                     "forest": M.random_forest}[kind]()
        return estimator.fit(train)
    return _memo(spark, root, f"model:{kind}", build)


def review_model(spark: SparkSession, root: str) -> M.ReviewModel:
    """The gradient-boosted model with its vocabulary, saved once per app."""
    def build():
        model = M.ReviewModel(learned_vocabulary(spark, root), _fitted(spark, root, "gbt"))
        model.save(run_dir(spark, "review_model"))
        return model
    return _memo(spark, root, "review_model", build)


def _validation_scores(spark: SparkSession, root: str, kind: str) -> DataFrame:
    _, validation = _model_rows(spark, root)
    return M.score(_fitted(spark, root, kind), validation)


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Validation scores of logistic regression fitted on the training part."""
    return _validation_scores(spark, root, "logistic")


def fit_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Validation scores of the gradient-boosted trees that also score the holdout."""
    review_model(spark, root)
    return _validation_scores(spark, root, "gbt")


def fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Validation scores of a random forest fitted on the training part."""
    return _validation_scores(spark, root, "forest")


def compare_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Validation accuracy and exact AUC of the three classifiers, all fitted
    on the same stored training table and split."""
    from orderlens.operators.evaluation import compare_models
    return compare_models({name: _validation_scores(spark, root, kind) for name, kind in (
        ("logistic_regression", "logistic"), ("random_forest", "forest"),
        ("gradient_boosted_trees", "gbt"))})


def feature_importances(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every feature slot in the fitted gradient-boosted model."""
    return M.feature_importances(_fitted(spark, root, "gbt"),
                                 M.slot_names(learned_vocabulary(spark, root)))


def top_features(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most important features of the gradient-boosted model, ranked."""
    return M.top_features(feature_importances(spark, root))


def tune_gbt(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated AUC of gradient-boosted trees over the depth, rounds and step grid."""
    return _tuned(spark, root, "gradient_boosted_trees")[0]


def _tuned(spark: SparkSession, root: str, kind: str) -> tuple[DataFrame, object]:
    """A tuning report, and the model of its best settings fitted on all training rows."""
    tune = {"gradient_boosted_trees": M.tune_gbt, "random_forest": M.tune_forest}[kind]
    return _memo(spark, root, f"tuned:{kind}", lambda: tune(_model_rows(spark, root)[0]))


def tune_forest(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated AUC of random forests over the depth, trees and bins grid."""
    return _tuned(spark, root, "random_forest")[0]


def score_holdout_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Positive-review probability and class for every scorable holdout order."""
    return review_model(spark, root).score(_stored_holdout_table(spark, root))


def score_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """Positive-review probability of holdout orders under way, by a model that needs no delivery date."""
    return open_orders.score_open_orders(_stored_training_table(spark, root), holdout(spark, root),
                                         learned_vocabulary(spark, root))


def holdout_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature's distribution in the holdout orders is from that in the training orders."""
    vocab = learned_vocabulary(spark, root)
    return drift.feature_drift(M.feature_vectors_long(_stored_training_table(spark, root), vocab),
                               M.feature_vectors_long(_stored_holdout_table(spark, root), vocab, labelled=False))


def predict_holdout_reviews(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predicted review class of every scorable holdout order.

    The predictions are also published as CSV (``order_id,prediction``) in
    ``out``, where they replace those of any earlier run; without it, in a
    fresh folder that the log names. So are the orders per class.
    """
    out = out or run_dir(spark, "predictions")
    written = publish_predictions(score_holdout_probabilities(spark, root).select("order_id", "prediction"), out)
    counts = {r.prediction: r.orders for r in count_predictions(written).collect()}  # two classes
    log.warning("predictions in %s, orders per class: %s", out, counts)
    return written


def predict_with_best_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Holdout predictions by the better of two tuned tree models.

    The best settings of both grids, fitted on the training part, compete on
    the validation part. Below ``out``, ``model`` gets a folder for each run
    with the winner, its settings and vocabulary (``modeling.ReviewModel.load``
    reads them), the comparison of both candidates and all scores. The class
    predictions are published as CSV in ``predictions``, where they replace
    those of any earlier run. Without ``out`` a fresh folder is taken, which the log names.
    """
    out = (out or run_dir(spark, "best_model")).rstrip("/")
    _, validation = _model_rows(spark, root)
    candidates = {kind: _tuned(spark, root, kind)[1] for kind in ("gradient_boosted_trees", "random_forest")}
    winner, report = selection.best_model(candidates, validation)
    model = M.ReviewModel(learned_vocabulary(spark, root), candidates[winner])
    run = f"{out}/model/{run_dir(spark, winner).rsplit('/', 1)[1]}"  # a new folder for each run
    model.save(run)
    report.write.parquet(f"{run}/comparison")
    scored = write_table(model.score(_stored_holdout_table(spark, root)), f"{run}/scores")
    publish_predictions(scored, f"{out}/predictions")
    log.warning("%s predicts best; it is stored in %s", winner, run)
    return scored.select("order_id", F.lit(winner).alias("model"), "probability", "prediction")


def backtest_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """How well the review model scores each quarter's orders when it has seen earlier quarters only."""
    rows, _ = M.feature_rows(_stored_training_table(spark, root), learned_vocabulary(spark, root), more=backtest.QUARTER)
    return backtest.backtest_by_quarter(write_table(rows, run_dir(spark, "backtest_rows")), M.gradient_boosted_trees())


def feature_effects(spark: SparkSession, root: str) -> DataFrame:
    """The mean chance of a positive review as each feature goes from its smallest to its largest value."""
    return effects.feature_effects(review_model(spark, root), *_model_rows(spark, root))


def explain_holdout_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each holdout order's chance, and the chance if basket, payment, delivery or time were typical."""
    return effects.explain_scores(review_model(spark, root), _model_rows(spark, root)[0], _stored_holdout_table(spark, root))


# ------------------------------------------------------------ profiling

PROFILED_COLUMNS = {
    "products": ["product_name_lenght", "product_description_lenght", "product_photos_qty",
                 "product_weight_g", "product_length_cm", "product_height_cm",
                 "product_width_cm"],
    "order_items": ["order_item_id", "price", "shipping_cost"],
    "order_payments": ["payment_sequential", "payment_installments", "payment_value"],
    "order_reviews": ["review_score"],
}
QUALITY_KEYS = {
    "customer_orders": "order_id", "order_items": None, "products": "product_id",
    "order_payments": None, "order_reviews": "review_id", "holdout_orders": "order_id",
    "holdout_order_items": None, "holdout_products": "product_id",
    "holdout_order_payments": None,
}
DUPLICATE_KEY_COLUMNS = {"products": "product_id", "customer_orders": "order_id",
                         "order_reviews": "review_id"}


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, standard deviation, min and max of the numeric raw columns."""
    frames = [Q.describe_columns(read_table(spark, root, t), cols, t)
              for t, cols in PROFILED_COLUMNS.items()]
    return Q.union_all(frames)


def table_contents(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, distinct values and characters of every raw column, to compare an import with its source."""
    return Q.union_all([Q.column_contents(read_table(spark, root, t), t) for t in QUALITY_KEYS])


def raw_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, repeated rows, repeated keys and missing values for all nine raw tables."""
    return Q.union_all([Q.table_quality(read_table(spark, root, t), t, key)
                         for t, key in QUALITY_KEYS.items()])


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product, order and review ids that occur on more than one raw row."""
    frames = [Q.duplicate_keys(read_table(spark, root, t).select(F.col(k).alias("key_value")),
                               ["key_value"]).select(F.lit(t).alias("table_name"), "key_value",
                                                     "occurrences")
              for t, k in DUPLICATE_KEY_COLUMNS.items()]
    return Q.union_all(frames)


def duplicate_key_sample(spark: SparkSession, root: str) -> DataFrame:
    """The three smallest repeated keys of each raw table."""
    sample = Q.duplicate_sample(duplicate_keys(spark, root), "table_name", "key_value", 3)
    return sample.select("table_name", F.col("rank").cast("int").alias("rank"), "key_value",
                         "occurrences")


def duplicate_item_rows(spark: SparkSession, root: str) -> DataFrame:
    """Item rows repeated across all columns, with their number of copies."""
    return Q.duplicate_rows(read_table(spark, root, "order_items"))


# ------------------------------------------------------------ reports

def late_deliveries_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Late deliveries per review label."""
    return R.late_deliveries_by_label(_stored_training_table(spark, root))


def items_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Ordered item rows per review label."""
    return R.items_by_label(_stored_training_table(spark, root))


def label_business_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, lateness, items and mean delay, wait and description length per label."""
    return R.label_business_summary(_stored_training_table(spark, root))


def late_delivery_review_rates(spark: SparkSession, root: str) -> DataFrame:
    """Positive-review rate of late against on-time orders."""
    return R.late_delivery_review_rates(_stored_training_table(spark, root))


def monthly_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, positive share, late share and mean delay per purchase month."""
    return R.monthly_review_summary(_stored_training_table(spark, root))


def _order_categories(spark: SparkSession, root: str) -> DataFrame:
    return _stored_training_base(spark, root).select("order_id", "mode_product_category_name")


def category_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """The same summary per dominant product category of the order."""
    return R.category_review_summary(_stored_training_table(spark, root), _order_categories(spark, root))


def category_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Late deliveries and mean delay per dominant product category and purchase quarter."""
    return R.category_delay_trend(_stored_training_table(spark, root), _order_categories(spark, root))


def payment_type_review_rates(spark: SparkSession, root: str) -> DataFrame:
    """Orders, positive share and mean instalments per payment type."""
    return R.payment_type_review_rates(_stored_training_table(spark, root),
                                       learned_vocabulary(spark, root))


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyers with more than one order."""
    return R.repeat_customer_rate(B.typed_orders(training(spark, root).orders))


def delivery_delay_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and positive share per delay in days, with a running count."""
    return R.delivery_delay_distribution(_stored_training_table(spark, root))


def description_length_review_rates(spark: SparkSession, root: str) -> DataFrame:
    """Positive-review share per 250-character band of mean description length."""
    return R.description_length_review_rates(_stored_training_table(spark, root))


def order_size_review_rates(spark: SparkSession, root: str) -> DataFrame:
    """Positive-review share by number of items in the order."""
    return R.order_size_review_rates(_stored_training_table(spark, root))


def gbt_validation_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of the fitted gradient-boosted model on the validation part,
    from its positive-class probabilities (the curve behind the model's AUC)."""
    from orderlens.operators.evaluation import roc_curve
    return roc_curve(_validation_scores(spark, root, "gbt"), score="probability")


def gbt_validation_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Validation orders of the gradient-boosted model by true label and predicted class."""
    from orderlens.operators.evaluation import confusion_matrix
    return confusion_matrix(_validation_scores(spark, root, "gbt"))


def holdout_prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scored holdout orders per class predicted by the gradient-boosted model."""
    return count_predictions(score_holdout_probabilities(spark, root))


def review_comment_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per review label, the shares of orders whose review left a title or a message."""
    unique = RV.unique_review_ids(training(spark, root).reviews)
    comments = RV.latest_per_key(unique, "order_id", "review_creation_date", "review_id", [
        "order_id", "review_comment_title", "review_comment_message"])
    return R.review_comment_rates(_stored_training_table(spark, root), comments)


def repeat_rate_by_first_review(spark: SparkSession, root: str) -> DataFrame:
    """Repeat-purchase rate of buyers by the label of their first reviewed order."""
    orders = B.typed_orders(training(spark, root).orders).select(
        "order_id", "customer_id", "order_purchase_timestamp")
    return R.repeat_rate_by_first_review(orders, review_labels(spark, root).select(
        "order_id", "review_score_label"))


# ------------------------------------------------------------ deliveries and loyalty

def _delivery_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    """Who shipped what, and the places of sellers and buyers."""
    return [spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
            for name, schema in DELIVERY_SCHEMAS.items()]


def order_shipments(spark: SparkSession, root: str) -> DataFrame:
    """One row for each delivered order and seller, with lateness, regions and distance."""
    return S.order_shipments(training(spark, root).orders, *_delivery_tables(spark, root))


def delivery_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Late share and the days to promise between each pair of regions."""
    return S.delivery_by_route(order_shipments(spark, root))


def delivery_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Lateness, waiting time and reviews by distance between seller and buyer."""
    return S.delivery_by_distance(order_shipments(spark, root), review_labels(spark, root))


def seller_delay_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each seller's late shipments beside those that its routes explain."""
    return S.seller_delay_attribution(order_shipments(spark, root))


def purchase_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Buyers by the month of their first purchase, and how many came back by when."""
    return S.purchase_cohorts(B.typed_orders(training(spark, root).orders))


def complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """Words in review messages and how strongly they mark negative reviews."""
    unique = RV.unique_review_ids(training(spark, root).reviews)
    return S.complaint_terms(RV.latest_per_key(unique, "order_id", "review_creation_date", "review_id", [
        "order_id", "review_score", "review_comment_message"]))


# ------------------------------------------------------------ what was known at purchase

def order_history_features(spark: SparkSession, root: str) -> DataFrame:
    """What each training order's buyer, sellers and products had behind them when it was placed."""
    return history.order_history(_stored_training_table(spark, root), training(spark, root), _delivery_tables(spark, root)[0])


def _table_with_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored training table with each order's history and distance."""
    return _memo(spark, root, "history", lambda: write_table(history.with_history(
        _stored_training_table(spark, root), order_history_features(spark, root), order_shipments(spark, root)),
        run_dir(spark, "history")))


def review_model_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Validation scores of the review model as it is, and of one that also knows history and distance."""
    extended = M.split_rows(history.extended_rows(_table_with_history(spark, root), learned_vocabulary(spark, root)))
    tested = {
        "base": history.validation_metrics(lambda _: _fitted(spark, root, "gbt"), *_model_rows(spark, root)),
        "extended": history.validation_metrics(
            lambda train: M.gradient_boosted_trees().fit(M.training_partitions(train)), *extended),
    }
    return spark.createDataFrame([(name, *found) for name, found in tested.items()],
                                 "feature_set string, validation_orders bigint, accuracy double, auc double")


def predict_late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a late delivery for each validation order, from what was known at its purchase.

    The model and its payment vocabulary are stored in a folder that the log
    names; ``history.LatenessModel.load`` reads them to score new orders. If
    the training orders are all late or all in time, there is no model and the chance is NULL.
    """
    vocab = learned_vocabulary(spark, root)
    table = M.with_features(_table_with_history(spark, root), vocab).where("complete").drop("values", "complete")
    train, validation = M.split_rows(history.LatenessModel(vocab, None).rows(table, labelled=True)[0])
    known = ["order_id", "promised_days", F.col("label").cast("int").alias("is_late_delivery")]
    if not history.has_both_labels(train):
        return validation.select(*known, F.lit(None).cast("double").alias("probability"))
    model = history.LatenessModel(vocab, M.gradient_boosted_trees().fit(M.training_partitions(train)))
    folder = run_dir(spark, "lateness_model")
    model.save(folder)
    log.warning("the model of late deliveries is stored in %s", folder)
    return M.score(model.classifier, validation, keep=["order_id", "promised_days", "label"]).select(*known, "probability")


# Probability cut points 0.05, 0.10, ..., 0.95.
SWEEP_THRESHOLDS = [round(0.05 * i, 2) for i in range(1, 20)]


def gbt_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Validation accuracy, precision and recall of the gradient-boosted model
    at probability cut points 0.05 to 0.95, to see where 0.5 stands."""
    from orderlens.operators.evaluation import threshold_sweep
    return threshold_sweep(_validation_scores(spark, root, "gbt"), SWEEP_THRESHOLDS)
