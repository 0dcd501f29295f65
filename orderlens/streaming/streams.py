"""Structured Streaming jobs that keep keyed order tables current.

Each job reads a folder of raw Parquet files as a stream (new files are new
rows, in any split, repeats and late rows included). The stream's checkpoint
records progress, and a restarted stream resumes from it.

Rows that never change once written, clean orders and scores, go through
Spark's streaming deduplication to its file sink. Latest reviews and payment
totals change with later rows: each micro-batch is stored in the job's
history, the keys it touches are recomputed from the history with the batch
functions of the full jobs, and the results are appended as the keys' newest
rows. A replayed batch changes no current row.

No watermark is used: a row may arrive arbitrarily late (a repeated order, a
review id reused months later), so state cannot be dropped by event time.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators import payments as PY
from orderlens.operators import reviews as RV
from orderlens.plans import basetable as B
from orderlens.session import checkpointed, shared_dir
from orderlens.sources.schemas import ORDER_SCHEMA, PAYMENT_SCHEMA, REVIEW_SCHEMA
from orderlens.sources.tables import OrderTables
from orderlens.streaming import history as K


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output, history and checkpoint."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def history_by_review(self) -> str:
        return f"{self.root}/history_by_review"


def _history_of(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame,
                key: str, buckets: int) -> DataFrame:
    """History rows whose ``key`` is among ``keys``, reading only their buckets."""
    only = K.buckets_holding(keys, key, buckets)
    return K.read_history(spark, path, schema, only).join(keys.select(key), key, "left_semi")


def _arriving(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    return spark.readStream.schema(schema).parquet(source)


def _started(writer, paths: StreamPaths, available_now: bool = True, processing_time: str | None = None):
    writer = writer.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def _append(rows: DataFrame, paths: StreamPaths, **kw):
    """Write new rows to the output folder; Spark's file sink adds each batch exactly once."""
    shared_dir(rows.sparkSession)
    return _started(rows.writeStream.format("parquet").option("path", paths.table), paths, **kw)


def _run(spark: SparkSession, source: str, schema: T.StructType, paths: StreamPaths, handler, **kw):
    """Start a stream over ``source`` whose micro-batches go to ``handler``."""
    shared_dir(spark)
    return _started(_arriving(spark, source, schema).writeStream.foreachBatch(handler), paths, **kw)


# ---------------------------------------------------------------- orders

def stream_clean_orders(spark: SparkSession, source: str, paths: StreamPaths, **kw):
    """Append each complete order once, typed, as order rows arrive."""
    return _append(B.clean_orders(_arriving(spark, source, ORDER_SCHEMA)), paths, **kw)


def clean_orders_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table)


# ---------------------------------------------------------------- reviews

def latest_reviews_handler(spark: SparkSession, paths: StreamPaths, buckets: int = K.BUCKETS):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The history is kept twice: bucketed by order and by review id.
        K.append_history(batch, paths.history, batch_id, "order_id", buckets)
        K.append_history(batch, paths.history_by_review, batch_id, "review_id", buckets)
        # Orders touched: those in the batch and those sharing a review id
        # with it (a reused id removes the other order's review too).
        batch_ids = batch.select("review_id").dropDuplicates()
        sharing = _history_of(spark, paths.history_by_review, REVIEW_SCHEMA, batch_ids,
                              "review_id", buckets)
        touched = checkpointed(batch.select("order_id").unionByName(sharing.select("order_id"))
                                 .dropDuplicates())
        reviews_of_touched = _history_of(spark, paths.history, REVIEW_SCHEMA, touched,
                                         "order_id", buckets)
        ids = checkpointed(reviews_of_touched.select("review_id").dropDuplicates())
        candidates = _history_of(spark, paths.history_by_review, REVIEW_SCHEMA, ids,
                                 "review_id", buckets)
        unique = RV.unique_review_ids(candidates).join(touched, "order_id", "left_semi")
        K.append_changes(spark, paths.table, touched, RV.latest_review_per_order(unique), "order_id")
    return handle


def stream_latest_reviews(spark: SparkSession, source: str, paths: StreamPaths,
                          buckets: int = K.BUCKETS, **kw):
    """Keep each order's latest usable review as review rows arrive."""
    return _run(spark, source, REVIEW_SCHEMA, paths, latest_reviews_handler(spark, paths, buckets),
                **kw)


def latest_reviews_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    empty = spark.createDataFrame([], REVIEW_SCHEMA)
    schema = RV.latest_review_per_order(RV.unique_review_ids(empty)).schema
    return K.current_rows(spark, paths.table, schema, "order_id")


# ---------------------------------------------------------------- payments

def used_type_rollup(valid: DataFrame) -> DataFrame:
    """Payment rollup whose type map holds only the types each order used.

    Per-type counts are aggregated first (one row per order and type), so
    the per-order map is built from at most one entry per type.
    """
    per_type = (valid.where(F.col("payment_type").isNotNull())
                .groupBy("order_id", "payment_type").agg(F.count(F.lit(1)).alias("n")))
    maps = per_type.groupBy("order_id").agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct("payment_type", "n")))).alias("payment_type_counts"))
    totals = PY.payment_rollup(valid, []).drop("payment_type_counts")
    empty = F.create_map().cast(T.MapType(T.StringType(), T.LongType()))
    return totals.join(maps, "order_id", "left").select(
        "order_id", "payment_sequential_count", "max_payment_installments",
        "sum_payment_value", F.coalesce("payment_type_counts", empty).alias("payment_type_counts"),
        "payment_by_installment")


def payment_rollup_handler(spark: SparkSession, paths: StreamPaths, buckets: int = K.BUCKETS):
    def handle(batch: DataFrame, batch_id: int) -> None:
        K.append_history(batch, paths.history, batch_id, "order_id", buckets)
        touched = checkpointed(batch.select("order_id").dropDuplicates())
        history = _history_of(spark, paths.history, PAYMENT_SCHEMA, touched, "order_id", buckets)
        rows = used_type_rollup(PY.valid_payments(history))
        K.append_changes(spark, paths.table, touched, rows, "order_id")
    return handle


def stream_payment_rollup(spark: SparkSession, source: str, paths: StreamPaths,
                          buckets: int = K.BUCKETS, **kw):
    """Keep per-order payment totals current as payment rows arrive."""
    return _run(spark, source, PAYMENT_SCHEMA, paths, payment_rollup_handler(spark, paths, buckets),
                **kw)


def payment_rollup_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = used_type_rollup(PY.valid_payments(spark.createDataFrame([], PAYMENT_SCHEMA))).schema
    return K.current_rows(spark, paths.table, schema, "order_id")


# ---------------------------------------------------------------- scoring

def stream_score_orders(spark: SparkSession, source: str, paths: StreamPaths, model,
                        holdout: OrderTables, **kw):
    """Append a score for each scorable holdout order as orders arrive.

    The model is loaded already. Items, products and payments are complete
    tables, rolled up once before the stream starts.
    """
    parts = B.base_parts(holdout.with_tables(reviews=None), model.vocabulary)
    parts = replace(parts, items=checkpointed(parts.items), payments=checkpointed(parts.payments),
                    orders=B.clean_orders(_arriving(spark, source, ORDER_SCHEMA)))
    table = B.finish_model_table(B.base_join(parts), B.HOLDOUT_REQUIRED, labelled=False)
    return _append(model.score(table), paths, **kw)


def scores_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table)
