"""Joins of a large fact table to a lookup table, safe against hot keys.

A lookup side whose estimated size is under a cap is broadcast.  Above the
cap the join shuffles, and keys that carry a large share of the fact rows
(a best-selling product, say) are split: their fact rows are spread over
``salts`` sub-keys by a deterministic hash and the matching lookup rows are
copied once per sub-key, so no single task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and pruning)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


#: Stored bytes whose rows one task can sort and add up in memory.
BYTES_PER_TASK = 8 << 20


def tasks_for(*tables: DataFrame) -> int | None:
    """How many tasks should share the work on large ``tables``.

    A session's number of shuffle partitions stays the same however large the tables are, so that tasks would sort
    more and more rows on disk. None leaves the number to the session: the tables are small, or Spark can't tell their size.
    """
    tasks = -(-sum(estimated_bytes(t) for t in tables) // BYTES_PER_TASK)
    return tasks if tables[0].sparkSession.sparkContext.defaultParallelism < tasks < 100_000 else None


def dealt_out(df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """``df`` with equal keys in one task, in so many tasks or in the session's number."""
    return df.repartition(tasks, key) if tasks else df.repartition(key)


def broadcast_cap(spark) -> int:
    """Spark's broadcast limit in bytes, 0 if broadcasts are off."""
    return max(spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(), 0)


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01, min_share: float = 0.001,
             min_sampled: int = 100, max_keys: int = 1000, seed: int = 7) -> list:
    """Keys holding at least ``min_share`` of a sample of ``df``'s rows (and
    at least ``min_sampled`` sampled rows, so tiny samples flag nothing).

    The result is bounded by ``max_keys`` (at most 1/min_share keys can
    qualify).  Sampling only chooses which keys get split; the join result
    does not depend on the choice.
    """
    counts = (df.select(key).sample(fraction=fraction, seed=seed)
              .groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).scalar()
    rows = (counts.where(F.col("n") >= F.greatest(F.lit(min_sampled), total * F.lit(min_share)))
            .orderBy(F.desc("n")).limit(max_keys).collect())
    return [r[0] for r in rows]


def skew_aware_join(fact: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                    salts: int = 32, broadcast_bytes: int | None = None,
                    spread_by: list[str] | None = None,
                    sample_from: DataFrame | None = None) -> DataFrame:
    """Join ``fact`` to ``lookup`` (unique on ``key``) without hot-key tasks.

    ``sample_from`` is where hot keys are looked for (default ``fact``); pass
    the raw input when ``fact`` is itself the result of a shuffle, so the
    sample is a cheap scan.
    """
    cap = broadcast_cap(fact.sparkSession) if broadcast_bytes is None else broadcast_bytes
    if cap > 0 and estimated_bytes(lookup) <= cap:
        return fact.join(F.broadcast(lookup), key, how)
    hot = hot_keys(fact if sample_from is None else sample_from, key)
    if not hot:
        return fact.join(lookup, key, how)
    spread = [F.col(c) for c in (spread_by or [c for c in fact.columns if c != key])]
    is_hot = F.col(key).isin(hot)
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*spread), F.lit(salts))).otherwise(F.lit(0)))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                           .otherwise(F.array(F.lit(0)))))
    return salted_fact.join(salted_lookup, [key, "_salt"], how).drop("_salt")
