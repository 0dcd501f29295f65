"""Writers for job outputs.

Writers never delete a folder they were handed unless the caller asks for
``mode="overwrite"``; jobs write into fresh per-run folders they create.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREDICTION_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
])


def write_predictions(scored: DataFrame, path: str, fmt: str = "csv",
                      mode: str = "errorifexists") -> None:
    """Write ``(order_id, prediction)`` to ``path``; CSV gets a header line."""
    out = scored.select("order_id", scored["prediction"].cast("double").alias("prediction"))
    writer = out.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def publish_predictions(scored: DataFrame, folder: str) -> DataFrame:
    """Make ``scored`` the current predictions in ``folder``, and return them as stored.

    Each run writes a CSV folder of its own there, and the newest one replaces
    the others for :func:`current_predictions`. Nothing is deleted: earlier
    runs stay until the folder's owner removes them.
    """
    write_predictions(scored, f"{folder.rstrip('/')}/run={time.time_ns():020d}")
    return current_predictions(scored.sparkSession, folder)


def current_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The predictions of the newest finished run in ``folder``."""
    files = spark.read.schema(PREDICTION_SCHEMA).csv(folder).inputFiles()
    return read_predictions(spark, max(f.rsplit("/", 1)[0] for f in files))


def read_predictions(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Read predictions written by :func:`write_predictions`."""
    reader = spark.read.schema(PREDICTION_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    return reader.load(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    Reading the written files back cuts the lineage, so later jobs start
    from stored data instead of recomputing the whole plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
