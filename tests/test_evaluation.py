"""Evaluation operators against worked examples and brute force."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators import evaluation as E

EXAMPLE = [(.9, 1), (.8, 1), (.8, 0), (.6, 1), (.4, 0), (.2, 0)]


@pytest.fixture()
def example(spark):
    df = spark.createDataFrame(EXAMPLE, "score double, label int")
    return df.withColumn("prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


def _curve(df):
    return [(r.threshold, round(r.fpr, 9), round(r.tpr, 9))
            for r in df.orderBy(F.col("threshold").desc_nulls_first()).collect()]


def test_roc_curve_and_auc_example(example):
    third = round(1 / 3, 9)
    assert [(f, t) for _, f, t in _curve(E.roc_curve(example))] == [
        (0.0, 0.0), (0.0, third), (third, round(2 / 3, 9)), (third, 1.0),
        (round(2 / 3, 9), 1.0), (1.0, 1.0)]
    auc = E.roc_auc(example).first()
    assert (auc.positives, auc.negatives) == (3, 3) and auc.auc == pytest.approx(5 / 6)
    assert _curve(E.roc_curve_binned(example)) == _curve(E.roc_curve(example))
    assert E.roc_auc_binned(example).first().auc == pytest.approx(5 / 6)


def test_accuracy_and_confusion_example(example):
    acc = E.accuracy(example).first()
    assert (acc.rows, acc.correct) == (6, 5)
    cells = [tuple(r) for r in E.confusion_matrix(example).collect()]
    assert cells == [(0.0, 2, 1), (1.0, 0, 3)]


def test_one_class_gives_null_auc_and_zero_cells(spark):
    df = spark.createDataFrame([(0.7, 1, 1.0), (0.9, 1, 1.0)], "score double, label int, prediction double")
    assert E.roc_auc(df).first().auc is None
    assert [tuple(r) for r in E.confusion_matrix(df).collect()] == [(1.0, 0, 2)]


def _brute_auc(rows):
    neg = sorted(s for s, l in rows if l == 0)
    pos = [s for s, l in rows if l == 1]
    total = 0.0
    for s in pos:
        lo, hi = bisect.bisect_left(neg, s), bisect.bisect_right(neg, s)
        total += lo + 0.5 * (hi - lo)
    return total / (len(pos) * len(neg))


def test_running_totals_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(round(rng.random(), 3), int(rng.random() < 0.3)) for _ in range(3000)]
    rows += [(0.5, 1)] * 200 + [(0.5, 0)] * 300
    df = spark.createDataFrame(rows, "score double, label int")
    assert E.roc_auc(df).first().auc == pytest.approx(_brute_auc(rows), abs=1e-12)
    curve = E.roc_curve(df).where(F.col("threshold").isNotNull()).orderBy(F.desc("threshold"))
    pts = [(r.fpr, r.tpr) for r in curve.collect()]
    assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in zip(pts, pts[1:]))
    assert pts[-1] == (1.0, 1.0)


def test_binned_curve_is_bounded_and_close(spark):
    rng = random.Random(5)
    rows = [(rng.random(), int(rng.random() < 0.1)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "score double, label int")
    curve = E.roc_curve_binned(df, max_bins=200)
    assert curve.count() <= 202
    lowest = min(s for s, _ in rows)
    assert curve.where(F.col("threshold") == lowest).first().tpr == 1.0
    exact = _brute_auc(rows)
    assert abs(E.roc_auc_binned(df, max_bins=200).first().auc - exact) < 0.01


def test_threshold_sweep_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.random(), int(rng.random() < 0.4)) for _ in range(500)] + [(None, 1)]
    df = spark.createDataFrame(rows, "probability double, label int")
    cuts = [0.1, 0.5, 0.9, 1.0]
    got = {r.threshold: r for r in E.threshold_sweep(df, cuts).collect()}
    kept = [(p, y) for p, y in rows if p is not None]
    for t in cuts:
        tp = sum(1 for p, y in kept if p > t and y == 1)
        pp = sum(1 for p, y in kept if p > t)
        tn = sum(1 for p, y in kept if p <= t and y == 0)
        pos = sum(y for _, y in kept)
        assert got[t].accuracy == pytest.approx((tp + tn) / len(kept))
        assert got[t].recall == pytest.approx(tp / pos)
        assert (got[t].precision is None) if pp == 0 else got[t].precision == pytest.approx(tp / pp)
