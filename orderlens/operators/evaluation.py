"""Evaluation of scored tables: accuracy, confusion matrix, ROC curve and AUC.

A scored table has a ``label`` (0/1), a ``score`` (higher means more likely
positive) and, for thresholded metrics, a ``prediction`` (0.0/1.0).

The exact ROC curve needs running totals over scores in descending order.
A global ``Window.orderBy`` would put every row in one task, so the curve
is built from the distinct scores in ranges (see :mod:`orderlens.operators.running`).
The approximate ("binned")
curve needs no sort at all: it bins rows at per-class score quantiles and
reads exact rates at each bin's lowest score.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.operators.running import running_totals
from orderlens.session import checkpointed

MAX_BINS = 1000


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows``, ``correct`` and ``accuracy`` (NULL for no rows)."""
    hit = F.col(label).cast("double") == F.col(prediction).cast("double")
    return (scored.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.coalesce(hit, F.lit(False))).alias("correct"))
            .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"),
                                                 F.col("rows").cast("double"))))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row per label value with ``pred_0`` and ``pred_1`` counts (never NULL)."""
    p = F.col(prediction).cast("double")
    return (scored.groupBy(F.col(label).cast("double").alias("label"))
            .agg(F.count_if(p == 0.0).alias("pred_0"), F.count_if(p == 1.0).alias("pred_1"))
            .orderBy("label"))


def prediction_counts(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Rows per predicted class, as ``(prediction, orders)``."""
    return (scored.groupBy(F.col(prediction).cast("double").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("orders")))


def score_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct non-NULL score."""
    lab = F.col(label).cast("double")
    s = F.col(score).cast("double")
    return (scored.where(s.isNotNull() & ~F.isnan(s))
            .groupBy(s.alias("score"))
            .agg(F.count_if(lab == 1.0).alias("pos"), F.count_if(lab == 0.0).alias("neg")))


def _rates(cum_pos: Column, cum_neg: Column, total_pos: Column, total_neg: Column) -> list[Column]:
    return [F.try_divide(cum_neg.cast("double"), total_neg.cast("double")).alias("fpr"),
            F.try_divide(cum_pos.cast("double"), total_pos.cast("double")).alias("tpr")]


def _split_points(values: list[float]) -> list[float]:
    inner = sorted({float(v) for v in values if v is not None and not math.isnan(v)})
    return [-math.inf, *inner, math.inf]


def cumulative_counts(per_score: DataFrame) -> DataFrame:
    """For each distinct score: positives and negatives at or above it.

    ``per_score`` is ``(score, pos, neg)`` with one row per score.
    """
    return running_totals(per_score, F.desc("score"), {"pos": "cum_pos", "neg": "cum_neg"})


def _class_totals(per_score: DataFrame) -> tuple[Column, Column]:
    totals = per_score.agg(F.sum("pos").cast("long").alias("P"), F.sum("neg").cast("long").alias("N"))
    return (F.coalesce(totals.select("P").scalar(), F.lit(0)),
            F.coalesce(totals.select("N").scalar(), F.lit(0)))


def _origin(spark) -> DataFrame:
    return spark.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                 F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``(threshold, fpr, tpr)`` at every distinct score, plus the origin.

    At threshold t, tpr and fpr are the shares of positives and negatives
    scoring at least t; a rate is NULL when its class is absent.
    """
    per_score = score_counts(scored, score, label)
    cum = cumulative_counts(per_score)
    total_pos, total_neg = _class_totals(cum)
    points = cum.select(F.col("score").alias("threshold"),
                        *_rates(F.col("cum_pos"), F.col("cum_neg"), total_pos, total_neg))
    return _origin(scored.sparkSession).unionByName(points)


def auc_from_cumulative(cum: DataFrame) -> DataFrame:
    """AUC from ``(pos, neg, cum_pos)`` rows, one per score (or bin).

    With scores descending, AUC = sum(neg * (positives above + pos / 2)) / (P * N)
    = sum(neg * (2 * cum_pos - pos)) / (2 * P * N).  The numerator is an
    integer, summed exactly as a decimal, so the result does not depend on
    the order in which partitions are added up.
    """
    pairs = (F.col("neg").cast("decimal(38,0)")
             * (F.lit(2) * F.col("cum_pos") - F.col("pos")).cast("decimal(38,0)"))
    out = cum.agg(F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
                  F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
                  F.sum(pairs).alias("_pairs"))
    denom = F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")
    return out.select("positives", "negatives",
                      F.when(denom > 0, F.col("_pairs").cast("double") / denom).alias("auc"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact AUC: the chance a random positive outscores a random negative,
    ties counting one half.  One row: ``positives``, ``negatives``, ``auc``."""
    return auc_from_cumulative(cumulative_counts(score_counts(scored, score, label)))


def _binned_points(scored: DataFrame, score: str, label: str, max_bins: int) -> DataFrame:
    """``(threshold, pos, neg)`` per bin: rows binned at per-class quantiles,
    each bin represented by its lowest score."""
    lab = F.col(label).cast("double")
    half = max(1, max_bins // 2)
    probs = [i / half for i in range(1, half)]
    s = F.col(score).cast("double")
    scored = scored.where(s.isNotNull() & ~F.isnan(s))
    cut_row = scored.agg(
        F.percentile_approx(F.when(lab == 1.0, s), probs, 20 * max_bins).alias("p"),
        F.percentile_approx(F.when(lab == 0.0, s), probs, 20 * max_bins).alias("n")).first()
    splits = _split_points((cut_row["p"] or []) + (cut_row["n"] or []))
    rows = scored.select(s.alias("score"), lab.alias("label"))
    binned = Bucketizer(splits=splits, inputCol="score", outputCol="bin").transform(rows)
    return (binned.groupBy("bin")
            .agg(F.min("score").alias("threshold"),
                 F.count_if(F.col("label") == 1.0).alias("pos"),
                 F.count_if(F.col("label") == 0.0).alias("neg")))


def binned_counts(scored: DataFrame, score: str = "score", label: str = "label",
                  max_bins: int = MAX_BINS) -> DataFrame:
    """``(score, pos, neg)`` with at most about ``max_bins`` rows.

    Tables with at most ``max_bins`` distinct scores keep every score.
    Otherwise rows are binned between approximate score quantiles taken
    separately over positives and negatives, so no bin holds more than
    about 2/max_bins of either class, and each bin is represented by its
    lowest score, where the ROC rates are exact.  Only bounded results (cut
    points, at most ``max_bins`` bins) leave the executors.
    """
    approx = scored.agg(F.approx_count_distinct(F.col(score), 0.01)).first()[0]
    if approx <= max_bins * 1.2:
        per_score = checkpointed(score_counts(scored, score, label))
        if per_score.count() <= max_bins:
            return per_score
    points = _binned_points(scored, score, label, max_bins)
    return points.select(F.col("threshold").alias("score"), "pos", "neg")


def _small_cumulative(per_score: DataFrame) -> DataFrame:
    """Running totals over a small ``(score, pos, neg)`` table (at most a few
    thousand rows), with one ordered window."""
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return per_score.select("score", "pos", "neg", F.sum("pos").over(higher).alias("cum_pos"),
                            F.sum("neg").over(higher).alias("cum_neg"))


def roc_curve_binned(scored: DataFrame, score: str = "score", label: str = "label",
                     max_bins: int = MAX_BINS) -> DataFrame:
    """At most about ``max_bins`` ROC points, with exact rates at each; equal
    to :func:`roc_curve` when there are at most ``max_bins`` distinct scores."""
    cum = _small_cumulative(binned_counts(scored, score, label, max_bins))
    total_pos, total_neg = _class_totals(cum)
    points = cum.select(F.col("score").alias("threshold"),
                        *_rates(F.col("cum_pos"), F.col("cum_neg"), total_pos, total_neg))
    return _origin(scored.sparkSession).unionByName(points)


def roc_auc_binned(scored: DataFrame, score: str = "score", label: str = "label",
                   max_bins: int = MAX_BINS) -> DataFrame:
    """AUC of :func:`roc_curve_binned`'s points by the trapezoid rule.

    Exact (equal to :func:`roc_auc`) with at most ``max_bins`` distinct scores.
    """
    return auc_from_cumulative(_small_cumulative(binned_counts(scored, score, label, max_bins)))


def compare_models(scored: dict[str, DataFrame], score: str = "probability",
                   label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(model, accuracy, auc)`` for several scored validation tables.

    Each metric is a one-row aggregate used as a scalar subquery, so the
    comparison is one small DataFrame and nothing is collected.
    """
    frames = []
    for name, df in scored.items():
        acc = accuracy(df, label, prediction).select("accuracy").scalar()
        auc = roc_auc(df, score=score, label=label).select("auc").scalar()
        frames.append(df.sparkSession.range(1).select(
            F.lit(name).alias("model"), acc.alias("accuracy"), auc.alias("auc")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def threshold_sweep(scored: DataFrame, thresholds: list[float], score: str = "probability",
                    label: str = "label") -> DataFrame:
    """Accuracy, precision and recall when predicting positive above each
    threshold, from one pass of conditional counts (no row is repeated per
    threshold).  Precision is NULL when nothing is predicted positive,
    recall when there are no positives."""
    lab = F.col(label).cast("double")
    s = F.col(score).cast("double")
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(lab == 1.0).alias("positives")]
    for i, t in enumerate(thresholds):
        predicted = s > F.lit(t)
        aggs += [F.count_if(predicted & (lab == 1.0)).alias(f"tp{i}"),
                 F.count_if(predicted).alias(f"pp{i}"),
                 F.count_if(~predicted & (lab == 0.0)).alias(f"tn{i}")]
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"pp{i}").alias("pp"), F.col(f"tn{i}").alias("tn"))
                     for i, t in enumerate(thresholds)])
    counts = scored.where(s.isNotNull()).agg(*aggs)
    per = counts.select("rows", "positives", F.inline(rows))
    return per.select(
        "threshold",
        F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("rows").cast("double"))
        .alias("accuracy"),
        F.try_divide(F.col("tp").cast("double"), F.col("pp").cast("double")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("positives").cast("double"))
        .alias("recall"))
