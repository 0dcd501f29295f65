"""What the vector searches share: usable rows, and queries answered block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import run_starts

#: Rows in a block, which one task holds at a time.
BLOCK = 16_384


def usable(vectors: DataFrame, *more: str) -> DataFrame:
    """Rows (vec_id, vector as doubles, and ``more``) that can be compared.

    Left out are null ids, vectors that are null or empty or hold null,
    infinite or undefined components, and vectors of another length than most.
    """
    rows = vectors.where("vec_id is not null").select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), *more)
    good = rows.where(F.coalesce((F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (length.n if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


class Best:
    """The ``k`` highest scores of each of ``n`` searches; of equal ones the smallest ids."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.least = np.full(n, -np.inf)  # below it nothing counts any more
        self.search, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.scores = np.zeros(0)

    def add(self, search: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        search, scores, ids = np.r_[self.search, search], np.r_[self.scores, scores], np.r_[self.ids, ids]
        order = np.lexsort((ids, -scores, search))
        search, scores, ids = search[order], scores[order], ids[order]
        starts = run_starts(search)
        place = np.arange(len(search)) - np.repeat(starts, np.diff(np.r_[starts, len(search)]))
        last = place == self.k - 1
        self.least[search[last]] = scores[last]
        some = place < self.k
        self.search, self.scores, self.ids = search[some], scores[some], ids[some]


def answered(rows: DataFrame, queries: DataFrame, prepare: Callable, schema: str) -> DataFrame:
    """Answer queries against rows of the same ``block``.

    Both tables have block and vec_id; a column that one of them lacks is null
    there. In each task the rows of a block come first and are held, then its
    queries stream past. ``prepare`` turns the held rows, an Arrow table with
    one row for each vec_id, into a function from a batch of queries to a
    batch of answers.
    """
    both = rows.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)), True)

    def run(batches):
        block, held, answer = None, [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            blocks, asks = np.asarray(batch["block"]), np.asarray(batch["asks"])
            starts = run_starts(blocks.astype(np.int64) * 2 + asks)
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(start, end - start)
                if blocks[start] != block:
                    block, held, answer = blocks[start], [], None
                if not asks[start]:
                    held.append(part)
                elif held:
                    if answer is None:
                        answer = prepare(pa.Table.from_batches(held).combine_chunks())
                    for k in range(0, part.num_rows, 1000):
                        yield answer(part.slice(k, 1000))

    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)
