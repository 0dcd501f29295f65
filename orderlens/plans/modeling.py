"""Model features, the train/validation split, MLlib classifiers and tuning.

Feature slots are fixed by the training payment vocabulary: scoring reuses
the slots learned in training, so holdout vectors can never shift.  Vectors
are built with built-in array functions (``array_to_vector``), and model
fitting, scoring and cross-validation are MLlib's distributed estimators.
"""

from __future__ import annotations

import json
from concurrent.futures import Future
from dataclasses import dataclass
from threading import Lock

from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel,
    RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import text_array

LABEL = "review_score_label"
SEED = 123
TRAIN_SHARE = 0.8

# Slots before the per-payment-type counts, then the slots after them.
LEADING_SLOTS = [
    "product_id_count", "product_category_name_count", "sum_amount", "order_item_count",
    "avg_product_name_length", "avg_product_description_length", "order_weight",
    "order_surface_area", "payment_sequential_count", "max_payment_installments",
]
TRAILING_SLOTS = [
    "payment_by_installment", "delivery_delay", "carrier_pickup_speed", "customer_wait_time",
    "delivery_performance", "is_late_delivery", "high_installments", "heavy_order",
    "order_weekday", "avg_product_weight", "avg_product_surface_area", "avg_product_price",
    "order_hour", "is_weekend", "order_month", "order_quarter", "order_year",
    "is_end_of_month", "days_since_start_of_month", "is_holiday_season",
]


def slot_names(vocabulary: list[str]) -> list[str]:
    """Feature names in vector order: 30 fixed slots plus one per payment type."""
    return [*LEADING_SLOTS, *vocabulary, *TRAILING_SLOTS]


def feature_array(vocabulary: list[str]) -> F.Column:
    """All feature values of a model-table row as ``array<double>``.

    The plan doesn't grow with the payment types. A row's counts usually are in
    the vocabulary's order already and are taken as they are.
    """
    return F.concat(doubles(LEADING_SLOTS), type_counts(vocabulary), doubles(TRAILING_SLOTS))


def doubles(columns: list[str]) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def type_counts(vocabulary: list[str]) -> F.Column:
    """The payment counts of each type in the vocabulary, in its order."""
    types, counts = text_array(vocabulary), F.col("payment_type_counts")
    return F.when(F.map_keys(counts) == types, F.map_values(counts)).otherwise(
        F.transform(types, lambda t: F.try_element_at(counts, t))).cast("array<double>")


def with_features(table: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Adds ``values`` (the feature array) and ``complete`` (no NULL feature)."""
    values = feature_array(vocabulary)
    return table.withColumn("values", values).withColumn(
        "complete", ~F.exists("values", lambda v: v.isNull() | F.isnan(v)))


def feature_rows(table: DataFrame, vocabulary: list[str], labelled: bool = True,
                 handle_invalid: str = "skip", more: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(rows, left_out)``: model rows with a ``features`` vector, and the
    order ids left out because a feature is NULL.

    ``more`` names further columns of the table to keep. With ``handle_invalid="error"`` any such order raises instead (one
    counting job over the table).
    """
    tagged = with_features(table, vocabulary)
    if handle_invalid == "error":
        bad = tagged.where(~F.col("complete")).count()
        if bad:
            raise ValueError(f"{bad} orders have a NULL feature")
    keep = ["order_id", *(more or []), array_to_vector("values").alias("features")]
    if labelled:
        keep.append(F.col(LABEL).cast("double").alias("label"))
    return (tagged.where("complete").select(*keep),
            tagged.where(~F.col("complete")).select("order_id"))


def feature_vectors_long(table: DataFrame, vocabulary: list[str], labelled: bool = True
                         ) -> DataFrame:
    """One row per (order, slot): ``slot``, ``feature_name``, ``value`` [and ``label``]."""
    names = text_array(slot_names(vocabulary))
    tagged = with_features(table, vocabulary).where("complete")
    cols = ["order_id", F.posexplode(F.arrays_zip(F.col("values").alias("value"),
                                                  names.alias("feature_name"))).alias("slot", "z")]
    if labelled:
        cols.append(F.col(LABEL).cast("double").alias("label"))
    out = tagged.select(*cols)
    picked = ["order_id", F.col("slot").cast("int").alias("slot"),
              F.col("z.feature_name").alias("feature_name"), F.col("z.value").alias("value")]
    if labelled:
        picked.append("label")
    return out.select(*picked)


def split_bucket(order_id: str = "order_id", seed: int = SEED) -> F.Column:
    """First 8 hex digits of md5("<seed>:<order_id>") as an unsigned integer."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(order_id)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def train_validation_split(table: DataFrame, seed: int = SEED,
                           train_share: float = TRAIN_SHARE) -> DataFrame:
    """``(order_id, bucket, split)``: a reproducible, partition-independent
    split by key hash; ``train`` when the bucket is at most ``train_share * 2^32``."""
    cut = int(train_share * 2 ** 32)
    bucket = split_bucket(seed=seed)
    return table.select("order_id", bucket.alias("bucket")).withColumn(
        "split", F.when(F.col("bucket") <= F.lit(cut), F.lit("train")).otherwise(F.lit("validation")))


def split_rows(rows: DataFrame, seed: int = SEED, train_share: float = TRAIN_SHARE,
               method: str = "hash") -> tuple[DataFrame, DataFrame]:
    """Model rows divided into the training and validation parts.

    ``method="hash"`` splits by a hash of the order id, so the parts do not
    depend on partitioning or row order; ``"random"`` uses ``randomSplit``,
    whose parts change with the partitioning of the input.
    """
    if method == "random":
        train, validation = rows.randomSplit([train_share, 1 - train_share], seed=seed)
        return train, validation
    is_train = split_bucket(seed=seed) <= F.lit(int(train_share * 2 ** 32))
    return rows.where(is_train), rows.where(~is_train)


# Iterative MLlib fits launch several jobs per iteration; below this many
# rows per partition the per-task overhead outweighs the parallel work.
ROWS_PER_TRAINING_PARTITION = 20_000


def training_partitions(rows: DataFrame, rows_per_partition: int = ROWS_PER_TRAINING_PARTITION
                        ) -> DataFrame:
    """Merge small partitions, down to one for each ``rows_per_partition`` rows."""
    target = max(1, -(-rows.count() // rows_per_partition))
    current = rows.rdd.getNumPartitions()
    return rows.coalesce(target) if target < current else rows


def logistic_regression() -> LogisticRegression:
    """Binary logistic regression: intercept, standardised, unregularised."""
    return LogisticRegression(maxIter=100, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                              standardization=True, threshold=0.5)


def gradient_boosted_trees(max_iter: int = 50, max_depth: int = 5, step_size: float = 0.1,
                           max_bins: int = 32, seed: int = SEED) -> GBTClassifier:
    return _BoostedTrees(maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
                         maxBins=max_bins, lossType="logistic", seed=seed)


def random_forest(num_trees: int = 200, max_depth: int = 5, max_bins: int = 32,
                  seed: int = SEED) -> RandomForestClassifier:
    return _Forest(numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                   impurity="gini", bootstrap=True, seed=seed)


def score(model, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``probability`` of a positive review and ``prediction`` (1.0 above 0.5)."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    cols = [c for c in (keep or ["order_id", "label"]) if c in rows.columns]
    return scored.select(*cols, p.alias("probability"),
                         F.when(p > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"))


@dataclass
class ReviewModel:
    """A fitted classifier together with the feature slots it was trained on."""

    vocabulary: list[str]
    classifier: object

    @property
    def names(self) -> list[str]:
        return slot_names(self.vocabulary)

    def rows(self, table: DataFrame, labelled: bool = False) -> tuple[DataFrame, DataFrame]:
        return feature_rows(table, self.vocabulary, labelled)

    def score(self, table: DataFrame) -> DataFrame:
        """Score a model-shaped table (training or holdout layout)."""
        rows, _ = self.rows(table, labelled=False)
        return score(self.classifier, rows, keep=["order_id"])

    def save(self, path: str) -> None:
        """Store the classifier with its settings, its kind and the vocabulary in a new folder."""
        self.classifier.write().save(f"{path}/classifier")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps(self.vocabulary), type(self.classifier).__name__)],
                              "vocabulary string, kind string").write.json(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ReviewModel":
        row = spark.read.json(f"{path}/vocabulary").first()
        kinds = {k.__name__: k for k in (GBTClassificationModel, RandomForestClassificationModel, LogisticRegressionModel)}
        return cls(json.loads(row.vocabulary), kinds[row.kind].load(f"{path}/classifier"))


def feature_importances(model, names: list[str]) -> DataFrame:
    """``(idx, name, score)`` for every slot from a fitted tree ensemble.

    The table has one row per feature slot, so it is built from the model's
    importance vector, which already lives on the driver.
    """
    scores = model.featureImportances.toArray().tolist()
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(i, n, float(scores[i])) for i, n in enumerate(names)],
                                 "idx int, name string, score double")


def top_features(importances: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest scores, ties by name; ranked 1..k.

    ``importances`` has one row per feature slot (a few dozen), so a single
    ordered window is bounded.
    """
    from pyspark.sql.window import Window
    w = Window.orderBy(F.desc("score"), F.asc("name"))
    return (importances.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).select("rank", "idx", "name", "score"))


def first_trees(model, count: int):
    """The ensemble of a fitted one's first ``count`` trees.

    Boosting adds tree after tree, so this is the very model that fewer rounds
    give. A forest's trees are grown independently: any of them make a forest.
    """
    fitted, kind, boosted = model._java_obj, type(model), isinstance(model, GBTClassificationModel)
    trees, slots, classes = fitted.trees()[:count], fitted.numFeatures(), fitted.numClasses()
    weights = [fitted.treeWeights()[:count]] if boosted else []
    build = getattr(SparkContext.getOrCreate()._jvm.org.apache.spark.ml.classification, kind.__name__)
    cut = model._copyValues(kind(build(fitted.uid(), trees, *weights, slots, classes)))
    cut.set(cut.getParam("maxIter" if boosted else "numTrees"), count)
    cut._transfer_params_to_java()
    return cut


class _SharedTrees:
    """Settings that differ in their number of trees only are served by one fit, of the largest number.

    Cross-validation asks for its models here. The fits come first and may run at a time.
    """

    def fitMultiple(self, dataset: DataFrame, paramMaps: list):
        estimator, count = self.copy(), self.getParam(self.COUNT)
        alike: dict[tuple, list[int]] = {}
        for i, settings in enumerate(paramMaps):
            alike.setdefault(tuple((p.name, v) for p, v in settings.items() if p != count), []).append(i)
        trees = [settings.get(count, estimator.getOrDefault(count)) for settings in paramMaps]
        groups = [sorted(g, key=lambda i: -trees[i]) for g in alike.values()][::-1]  # the deepest trees first
        largest = {i: g[0] for g in groups for i in g}
        fitted = {g[0]: Future() for g in groups}

        def model(i: int):
            if i in fitted:
                try:
                    fitted[i].set_result(estimator.fit(dataset, paramMaps[i]))
                except BaseException as error:
                    fitted[i].set_exception(error)
            whole = fitted[largest[i]].result()
            return whole if trees[i] == trees[largest[i]] else first_trees(whole, trees[i])

        return _Models(model, [*fitted, *[i for g in groups for i in g[1:]]])


class _Models:
    """Yields ``(index, model)`` to several threads, which build the models."""

    def __init__(self, model, order: list[int]):
        self.model, self.order, self.lock = model, iter(order), Lock()

    def __iter__(self):
        return self

    def __next__(self):
        with self.lock:
            i = next(self.order)
        return i, self.model(i)


class _BoostedTrees(_SharedTrees, GBTClassifier):
    COUNT = "maxIter"


class _Forest(_SharedTrees, RandomForestClassifier):
    COUNT = "numTrees"


def _tune(estimator, grid: list, param_names: list[str], train: DataFrame, folds: int,
          seed: int, parallelism: int) -> tuple[list[tuple], object]:
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC")
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, seed=seed, parallelism=parallelism)
    fitted = cv.fit(train)
    metrics = list(fitted.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = []
    for i, pm in enumerate(grid):
        values = {p.name: v for p, v in pm.items()}
        rows.append((*[values[n] for n in param_names], float(metrics[i]), int(i == best)))
    return rows, fitted.bestModel


def tune_gbt(train: DataFrame, max_depth=(5, 7), max_iter=(40, 50), step_size=(0.05, 0.1),
             folds: int = 2, seed: int = SEED, parallelism: int = 4) -> tuple[DataFrame, object]:
    """Cross-validated AUC for every grid point, in grid order, best flagged, and the best model.

    Each of the ``parallelism`` fits that run at once holds a copy of the training data.
    """
    est = gradient_boosted_trees(seed=seed)
    grid = (ParamGridBuilder().addGrid(est.maxDepth, list(max_depth))
            .addGrid(est.maxIter, list(max_iter)).addGrid(est.stepSize, list(step_size)).build())
    rows, best = _tune(est, grid, ["maxDepth", "maxIter", "stepSize"], train, folds, seed, parallelism)
    return train.sparkSession.createDataFrame(
        [(int(a), int(b), float(c), m, f) for a, b, c, m, f in rows],
        "max_depth int, max_iter int, step_size double, mean_auc double, is_best int"), best


def tune_forest(train: DataFrame, max_depth=(5, 7, 10), num_trees=(100, 200, 300),
                max_bins=(32, 64), folds: int = 2, seed: int = SEED,
                parallelism: int = 2) -> tuple[DataFrame, object]:
    """As :func:`tune_gbt`, for random forests.

    Deep trees keep each row's place in them. Walking down all of them again for every level takes longer.
    """
    est = random_forest(seed=seed).setCacheNodeIds(True)
    grid = (ParamGridBuilder().addGrid(est.maxDepth, list(max_depth))
            .addGrid(est.numTrees, list(num_trees)).addGrid(est.maxBins, list(max_bins)).build())
    rows, best = _tune(est, grid, ["maxDepth", "numTrees", "maxBins"], train, folds, seed, parallelism)
    return train.sparkSession.createDataFrame(
        [(int(a), int(b), int(c), m, f) for a, b, c, m, f in rows],
        "max_depth int, num_trees int, max_bins int, mean_auc double, is_best int"), best
