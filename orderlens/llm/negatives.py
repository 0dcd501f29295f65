"""Mine hard negatives: rows of another label that score almost like an anchor's positives.

Scores are inner products of integer vectors, so ties are real ties. Most of
them need not be computed. Each row stores its angles to a few reference
directions. By the triangle inequality these bound its angle to any anchor,
and with both norms the score. Rows lie in runs of similar angles, and only
runs whose bounds overlap the scores that an anchor still looks for are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import run_starts, stored
from orderlens.llm.vectors import BLOCK, Best, answered, matrix, usable

SCALE = 256
REFERENCES, RUN = 8, 128
#: Share of both norms' product by which bounds are widened, for rounding errors in angles.
SLACK = 1e-6
_SEED = 13
_COLUMNS = "vec_id bigint, label bigint, vector array<bigint>, norm double, angles array<double>"


def references(size: int) -> np.ndarray:
    """The reference directions, the same in every task."""
    directions = np.random.default_rng(_SEED).standard_normal((size, REFERENCES))
    return directions / np.linalg.norm(directions, axis=0)


def _measured(batches):
    for batch in batches:
        if batch.num_rows:
            x = matrix(batch["vector"])
            norms = np.linalg.norm(x, axis=1)
            angles = np.arccos(np.clip(x @ references(x.shape[1]) / np.maximum(norms, 1e-9)[:, None], -1, 1))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["vector"], pa.array(norms), pa.array(list(angles))],
                ["vec_id", "label", "vector", "norm", "angles"])


def bounds(norms: np.ndarray, angles: np.ndarray, run_norms: np.ndarray, run_angles: np.ndarray):
    """Lowest and highest score of each anchor with any row of each run.

    ``run_norms`` and ``run_angles`` hold the smallest and the largest value in each run.
    """
    low, high = run_angles
    apart = np.maximum(np.maximum(low - angles[:, None], angles[:, None] - high), 0).max(axis=2)
    together = np.minimum(np.minimum(angles[:, None] + high, 2 * np.pi - angles[:, None] - low), np.pi).min(axis=2)
    most, least = np.cos(apart), np.cos(together)
    slack = SLACK * norms[:, None] * run_norms[1] + 1
    return (norms[:, None] * np.where(least > 0, run_norms[0], run_norms[1]) * least - slack,
            norms[:, None] * np.where(most > 0, run_norms[1], run_norms[0]) * most + slack)


def _search(rows: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` best rows of the same or another label for each anchor and each range in its ``ranges``."""
    def prepare(held: pa.Table):
        x = matrix(held["vector"].combine_chunks())  # whole numbers
        ids, labels, norms = (held[c].to_numpy() for c in ("vec_id", "label", "norm"))
        angles = matrix(held["angles"].combine_chunks())
        closest = np.argmin(angles, axis=1)
        order = np.lexsort((angles[np.arange(len(ids)), closest], closest))
        x, ids, labels, norms, angles = (v[order] for v in (x, ids, labels, norms, angles))
        starts = np.arange(0, len(ids), RUN)
        run_norms = np.minimum.reduceat(norms, starts), np.maximum.reduceat(norms, starts)
        run_angles = np.minimum.reduceat(angles, starts), np.maximum.reduceat(angles, starts)

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            a = matrix(batch["vector"])
            own, label = np.asarray(batch["vec_id"]), np.asarray(batch["label"])
            ranges = batch["ranges"].to_pylist()
            anchor = np.repeat(np.arange(len(own)), [len(r) for r in ranges])
            low, high = np.array([(r["low"], r["high"]) for some in ranges for r in some], float).reshape(-1, 2).T
            least, most = bounds(np.asarray(batch["norm"]), matrix(batch["angles"]), run_norms, run_angles)
            best = Best(len(anchor), k)
            for run in np.argsort(-most.max(axis=0, initial=0), kind="stable"):
                wanted = np.maximum(low, best.least)
                search = np.flatnonzero((most[anchor, run] >= wanted) & (least[anchor, run] <= high))
                if not len(search):
                    continue
                part = slice(starts[run], starts[run] + RUN)
                some, place = np.unique(anchor[search], return_inverse=True)
                scores = a[some] @ x[part].T
                fits = ((label[some][:, None] == labels[part]) == same) & (own[some][:, None] != ids[part])
                values = scores[place]
                i, j = np.nonzero(fits[place] & (values >= wanted[search][:, None]) & (values <= high[search][:, None]))
                best.add(search[i], values[i, j], ids[part][j])
            number = np.array([r["number"] for some in ranges for r in some], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(own[anchor[best.search]]), pa.array(number[best.search]), pa.array(best.ids),
                 pa.array(best.scores.astype(np.int64))], ["anchor_id", "number", "vec_id", "score"])

        return answer

    n_blocks = max(-(-rows.count() // BLOCK), 1)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
    asking = anchors.withColumn("block", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")))
    found = answered(dealt, asking, prepare, "anchor_id bigint, number bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, *, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding, ``anchors`` the vec_id of those
    to mine for. Components are multiplied by SCALE and rounded down; scores
    are inner products of the results, exact while two vectors' lengths have a
    product below 2**53. An anchor's positives are its ``positives`` best rows
    of the same label. Its negatives have another
    label and ``low`` to ``high`` percent of the positive's score. Higher scores
    come first, and of equal ones the smaller vec_id.

    Rows with a null label, or a vector that is null or empty, holds a null,
    infinite or undefined component or has another length than most, take no
    part. Of rows that share a vec_id the smallest counts. Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    whole = usable(vectors, F.col("label").cast("bigint").alias("label")).where("label is not null").groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select(
        "vec_id", "row.label", F.transform("row.vector", lambda x: F.floor(x * SCALE)).alias("vector"))
    rows = stored(whole.mapInArrow(_measured, _COLUMNS), "vectors")
    chosen = rows.join(anchors.select(F.col("vec_id").cast("bigint").alias("vec_id")).distinct(), "vec_id")
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("number"), F.lit(float("-inf")).alias("low"),
                                  F.lit(float("inf")).alias("high")))
    best = stored(_search(rows, chosen.withColumn("ranges", everything), positives, True), "positives")
    # The range in whole scores: its lower end rounded up, its upper end down.
    down = F.col("score") * high - F.pmod(F.col("score") * high, F.lit(100))
    up = F.col("score") * low + F.pmod(-F.col("score") * low, F.lit(100))
    ranges = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("rank").cast("bigint").alias("number"), (up / 100).alias("low"), (down / 100).alias("high"))).alias("ranges"))
    found = _search(rows, chosen.join(ranges, "vec_id"), negatives, False)
    known = best.select("anchor_id", F.col("rank").cast("bigint").alias("number"), F.col("vec_id").alias("positive_id"),
                        F.col("score").alias("positive_score"))
    return found.join(known, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
