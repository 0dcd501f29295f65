"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each hash projects a vector on a random direction and cuts the line into
cells; the cells of a few hashes name a bucket, and there are several tables
of buckets. A neighbour of a query need not share its bucket, so the query
also visits others, in the order of their estimated chance to hold one. The
candidates of all tables are merged and ranked by their exact distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.texts import stored
from orderlens.llm.vectors import BLOCK, Best, answered, matrix, usable

TABLES, HASHES, CELLS = 3, 6, 3
BUCKETS = CELLS**HASHES  # of each table
#: Rows that the index is fitted on, and queries among them.
SAMPLE, TRIALS = 4096, 256
#: Share of the sample's neighbours that the visited buckets have to hold.
FOUND = 0.97
_SEED = 12


@dataclass(frozen=True)
class Index:
    """Hash functions, and how far a query goes down its list of buckets.

    ``near`` is the spread of a neighbour's projection around the query's,
    ``visited`` the summed chance at which a query stops in each table.
    """

    directions: np.ndarray
    offsets: np.ndarray
    width: np.ndarray
    near: float
    visited: float = 1.0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table. Cells beyond the outermost count as that."""
        cells = np.floor((vectors @ self.directions + self.offsets) / self.width)
        cells = np.clip(cells, -1, CELLS - 2).astype(np.int64) + 1
        return cells.reshape(-1, TABLES, HASHES) @ CELLS ** np.arange(HASHES)[::-1]

    def order(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The buckets of each table, likeliest first, and the chances summed up to each."""
        edges = np.r_[-np.inf, np.arange(CELLS - 1), np.inf]
        at = (vectors @ self.directions + self.offsets)[:, :, None]
        below = np.tanh(0.851 * (edges * self.width[:, None] - at) / self.near)  # close to the normal distribution
        cell = np.diff(below / 2, axis=2).reshape(-1, TABLES, HASHES, CELLS)
        chance = cell[:, :, 0]
        for i in range(1, HASHES):
            chance = (chance[..., None] * cell[:, :, i, None]).reshape(len(vectors), TABLES, -1)
        best = np.argsort(-chance, axis=2, kind="stable")
        return best, np.cumsum(np.take_along_axis(chance, best, 2), axis=2)


def fit(vectors: DataFrame, k: int = 10) -> Index:
    """Choose the hash functions, and how many buckets to visit, by at most SAMPLE rows.

    Neighbours in the sample lie farther from one another than those in all
    rows, so the whole index finds a larger share of them than FOUND.
    """
    drawn = usable(vectors).orderBy(F.xxhash64("vec_id"), "vector").limit(SAMPLE).select("vector").toArrow()
    x = matrix(drawn["vector"].combine_chunks()) if drawn.num_rows else np.zeros((1, 1))
    random = np.random.default_rng(_SEED)
    directions = random.standard_normal((x.shape[1], TABLES * HASHES))
    directions /= np.linalg.norm(directions, axis=0)
    projected = x @ directions
    width = 2 * projected.std(axis=0) + 1e-9
    offsets = random.random(TABLES * HASHES) * width - projected.mean(axis=0)
    trials = x[:TRIALS]
    apart = (trials**2).sum(1)[:, None] + (x**2).sum(1) - 2 * trials @ x.T
    apart[np.arange(len(trials)), np.arange(len(trials))] = np.inf
    nearest = np.argsort(apart, axis=1, kind="stable")[:, :min(k, len(x) - 1)]
    if not nearest.size:
        return Index(directions, offsets, width, 1.0)
    near = np.sqrt(max(np.median(np.take_along_axis(apart, nearest, 1)), 0) / x.shape[1]) + 1e-9
    index = Index(directions, offsets, width, float(near))
    order, total = index.order(trials)
    reached = np.empty_like(total)  # by bucket, not by place
    np.put_along_axis(reached, order, total, 2)
    own = index.buckets(x)[nearest]
    needed = np.take_along_axis(reached[:, None], own[..., None], 3)[..., 0].min(axis=2)
    return Index(directions, offsets, width, float(near), float(np.quantile(needed, FOUND)))


def _keys(index: Index, vectors: np.ndarray) -> np.ndarray:
    return index.buckets(vectors) + np.arange(TABLES) * BUCKETS


def nearest(vectors: DataFrame, queries: DataFrame, *, k: int = 10, index: Index | None = None) -> DataFrame:
    """The ``k`` nearest rows found for each query, by Euclidean distance.

    Both tables have vec_id and embedding; other columns are ignored. A vector
    that is null, empty or zero, holds a null, infinite or undefined component
    or has another length than most takes no part. A row is no neighbour of a
    query with its own vec_id. Of rows that share a vec_id the smallest vector
    counts. Every query visits buckets with more than ``k`` rows, or all, so it
    gets ``k`` rows if there are as many.

    Returns query_id, rank (from 1; of equally near rows the smallest vec_id
    comes first), vec_id and score, the distance.
    """
    def distinct(table: DataFrame) -> DataFrame:
        some = F.exists("vector", lambda x: x != 0)
        return usable(table).where(some).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    index = index or fit(vectors, k)
    rows, asked = stored(distinct(vectors), "vectors"), distinct(queries)

    def keyed(batches):
        for batch in batches:
            keys = _keys(index, matrix(batch["vector"])).ravel() if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys)], ["key"])

    sizes = np.zeros(TABLES * BUCKETS, np.int64)
    for row in rows.mapInArrow(keyed, "key bigint").groupBy("key").count().collect():  # one for each bucket
        sizes[row.key] = row["count"]
    # Buckets lie one after another and are cut into blocks, large ones into several.
    first = np.cumsum(sizes) - sizes
    blocks = first // BLOCK, np.maximum(first + sizes - 1, first) // BLOCK

    def dealt(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = _keys(index, matrix(batch["vector"]))
            spread = (np.asarray(batch["vec_id"]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)
            place = first[keys] + (spread[:, None] % sizes[keys].astype(np.uint64)).astype(np.int64)
            some = batch.take(pa.array(np.repeat(np.arange(len(keys)), TABLES)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((place // BLOCK).ravel()), some["vec_id"], some["vector"], pa.array(keys.ravel())],
                ["block", "vec_id", "vector", "key"])

    def probing(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                order, total = index.order(matrix(part["vector"]))
                order += np.arange(TABLES)[:, None] * BUCKETS
                held = np.cumsum(sizes[order], axis=2)
                going_on = (total < index.visited) | (held <= k)
                visited = np.concatenate([np.ones_like(going_on[..., :1]), going_on[..., :-1]], axis=2)
                out = {"block": [], "at": [], "visits": []}
                for i in range(part.num_rows):
                    keys = order[i][visited[i]]
                    keys = keys[sizes[keys] > 0]
                    low, high = blocks[0][keys], blocks[1][keys]
                    for block in np.unique(np.concatenate([np.arange(a, b + 1) for a, b in {*zip(low.tolist(), high.tolist())}])):
                        out["block"].append(block)
                        out["at"].append(i)
                        out["visits"].append(keys[(low <= block) & (block <= high)])
                some = part.take(pa.array(out["at"], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["block"], pa.int64()), some["vec_id"], some["vector"],
                     pa.array(out["visits"], pa.list_(pa.int64()))], ["block", "vec_id", "vector", "visits"])

    def prepare(held: pa.Table):
        ids, keys = held["vec_id"].to_numpy(), held["key"].to_numpy()
        x = matrix(held["vector"].combine_chunks())

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            own, q = np.asarray(batch["vec_id"]), matrix(batch["vector"])
            best = Best(len(own), k)
            for i, visits in enumerate(batch["visits"].to_pylist()):
                visited = np.zeros(TABLES * BUCKETS, bool)
                visited[visits] = True
                at = np.flatnonzero(visited[keys] & (ids != own[i]))
                apart = np.sqrt(((x[at] - q[i])**2).sum(axis=1))
                if len(at) > k:  # a row may stand here once for each table
                    some = apart <= np.partition(apart, min(k * TABLES, len(at)) - 1)[min(k * TABLES, len(at)) - 1]
                    at, apart = at[some], apart[some]
                order = np.lexsort((apart, ids[at]))
                at, apart = at[order], apart[order]
                once = np.r_[True, ids[at][1:] != ids[at][:-1]][:len(at)]
                best.add(np.full(once.sum(), i), -apart[once], ids[at[once]])
            return pa.RecordBatch.from_arrays(
                [pa.array(own[best.search]), pa.array(best.ids), pa.array(-best.scores)], ["query_id", "vec_id", "score"])

        return answer

    shape = "block bigint, vec_id bigint, vector array<double>"
    found = answered(rows.mapInArrow(dealt, f"{shape}, key bigint"),
                     asked.mapInArrow(probing, f"{shape}, visits array<bigint>"),
                     prepare, "query_id bigint, vec_id bigint, score double")
    merged = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return merged.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

