"""Session helpers: sane defaults and the shared folder for job outputs."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "orderlens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    On a cluster, pass the cluster's master and leave the shared checkpoint
    folder (``spark.checkpoint.dir``) to the cluster configuration.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:  # otherwise the cluster's own setting holds
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not folder and current.isDefined():
        folder = current.get()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="orderlens-")
    if not current.isDefined():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the shared folder for one run."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/orderlens/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpointed(df):
    """``df`` stored in the shared checkpoint folder, with its lineage cut.

    Reliable checkpoints survive the loss of executors (unlike local ones),
    so later stages re-read stored data instead of recomputing the plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
