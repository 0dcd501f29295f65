"""Small helpers that the text operators share."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import run_dir


#: Spark's setting for the size of the batches that Python workers get, and a size that suits texts.
_BATCH_BYTES, _FOR_TEXTS = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"


def small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python workers in batches of 2 MB, unless it has a limit of its own.

    Each batch is held several times over, in the executor and in its
    workers. Spark's default of 64 MB costs hundreds of MB and saves no time.
    """
    if _BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES, _FOR_TEXTS)


def whole_texts(documents: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (null as empty) and the columns in ``more``; no other column."""
    small_batches(documents.sparkSession)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read finished files, so a lost executor costs no step
    that has already run.
    """
    spark: SparkSession = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Memo(dict):
    """``make(key)`` for every key asked for; short keys are kept, up to a fixed number.

    Python workers outlive their tasks, so a task clears what it has filled.
    """

    def __init__(self, make, most: int = 300_000, longest: int = 48):
        super().__init__()
        self.make, self.most, self.longest = make, most, longest

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.longest and len(self) < self.most:
            self[key] = value
        return value


def slices(sizes, most: int):
    """Consecutive (start, end) ranges whose summed sizes stay near ``most``."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def portions(batches, most: int = 8_000_000):
    """The Arrow batches cut into parts with about ``most`` bytes of text each, one row at least.

    At the end of the task, memory that is free goes back to the system.
    """
    try:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()
            for start, end in slices(sizes, most):
                yield batch.slice(start, end - start)
    finally:
        give_back()


def give_back() -> None:
    """Return free memory to the system. Python workers outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Positions at which a new value begins in a sorted array."""
    if not len(keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
