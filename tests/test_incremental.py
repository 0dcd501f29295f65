"""Streams and increment loads end equal to the batch jobs over all rows."""

import tempfile
from decimal import Decimal

from orderlens.operators import payments, reviews
from orderlens.sources.schemas import PAYMENT_SCHEMA, REVIEW_SCHEMA
from orderlens.streaming import streams as S


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def _stream_in_batches(spark, batches, start):
    root = tempfile.mkdtemp(prefix="orderlens-stream-test-")
    paths = S.StreamPaths(root)
    for i, rows in enumerate(batches):
        rows.write.parquet(f"{root}/incoming/b{i}")
        # A new query per batch: each start resumes from the checkpoint.
        start(f"{root}/incoming/*", paths).awaitTermination()
    return paths


def test_review_stream_handles_later_id_reuse(spark):
    def batch(rows):
        return spark.createDataFrame(
            [(rid, oid, score, None, None, created, None) for rid, oid, score, created in rows],
            REVIEW_SCHEMA)
    b1 = batch([("r1", "a", 5, "2021-01-05 00:00:00"), ("r0", "a", 1, "2021-01-01 00:00:00"),
                ("r5", "c", 4, "2021-01-01 00:00:00")])
    # r1 comes back for another order: both uses of r1 are dropped, so order a
    # falls back to its older review and order b gets none.
    b2 = batch([("r1", "b", 2, "2021-01-06 00:00:00"), ("r5", "c", 4, "2021-01-01 00:00:00")])
    paths = _stream_in_batches(spark, [b1, b2],
                               lambda src, p: S.stream_latest_reviews(spark, src, p))
    got = {r.order_id: r.review_id for r in S.latest_reviews_table(spark, paths).collect()}
    assert got == {"a": "r0", "c": "r5"}
    expected = reviews.latest_review_per_order(reviews.unique_review_ids(b1.unionByName(b2)))
    assert _rows(S.latest_reviews_table(spark, paths)) == _rows(expected)


def test_payment_stream_counts_repeats_once(spark):
    def batch(rows):
        return spark.createDataFrame(rows, PAYMENT_SCHEMA)
    b1 = batch([("o1", 1, "card", 2, Decimal("5.00")), ("o2", 1, "voucher", 1, Decimal("1.00"))])
    b2 = batch([("o1", 1, "card", 2, Decimal("5.00")), ("o1", 2, "VOUCHER ", 3, Decimal("2.50")),
                ("o2", 2, "card", 0, Decimal("9.00"))])
    paths = _stream_in_batches(spark, [b1, b2],
                               lambda src, p: S.stream_payment_rollup(spark, src, p))
    got = {r.order_id: r for r in S.payment_rollup_table(spark, paths).collect()}
    assert got["o1"].payment_sequential_count == 2
    assert got["o1"].sum_payment_value == Decimal("7.50")
    assert got["o1"].payment_type_counts == {"card": 1, "voucher": 1}
    assert got["o2"].payment_type_counts == {"voucher": 1}


def test_stream_replay_of_a_batch_changes_nothing(spark):
    rows = spark.createDataFrame([("o1", 1, "card", 2, Decimal("5.00"))], PAYMENT_SCHEMA)
    root = tempfile.mkdtemp(prefix="orderlens-replay-test-")
    paths = S.StreamPaths(root)
    handle = S.payment_rollup_handler(spark, paths)
    handle(rows, 0)
    handle(rows, 0)
    got = S.payment_rollup_table(spark, paths).collect()
    assert len(got) == 1 and got[0].payment_sequential_count == 1
