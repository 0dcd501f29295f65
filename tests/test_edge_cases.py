"""Hand-written rows, odd values included, for the cleaning and feature rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions import columns as C
from orderlens.operators import cleaning, items, payments, profiling, reviews
from orderlens.plans import base_reports, basetable
from orderlens.sources.schemas import (
    ITEM_SCHEMA, ORDER_SCHEMA, PAYMENT_SCHEMA, PRODUCT_SCHEMA, REVIEW_SCHEMA,
)


def test_timestamps_parse_only_exact_layout(spark):
    # Made-up timestamp texts, malformed on purpose.
    df = spark.createDataFrame([("2021-01-01",), ("2021-01-01 13:00:00.5",),
                                ("2021-01-01T13:00:00",), ("2021/01/01 13:00:00",),
                                ("2021-02-30 10:00:00",), ("2021-01-01 13:00:00",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(C.parse_timestamp("t")).collect()]
    assert got[:5] == [None] * 5 and got[6] is None
    assert got[5] == dt.datetime(2021, 1, 1, 13, 0, 0)


def test_missing_profile_counts_na_text_and_nulls(spark):
    df = spark.createDataFrame([("NA", 1), (None, 2), ("na", None), ("x", 4)], "s string, n int")
    rows = {r.column_name: r for r in profiling.missing_profile(df).collect()}
    assert (rows["s"].na_count, rows["s"].null_count, rows["s"].missing_count) == (1, 1, 2)
    assert (rows["n"].na_count, rows["n"].null_count) == (0, 1)


def test_surface_area_and_amount(spark):
    df = spark.createDataFrame([(2, 3, 4, Decimal("1.10"), Decimal("2.05")),
                                (2, None, 4, None, Decimal("1.00"))],
                               "l int, w int, h int, p decimal(18,2), s decimal(18,2)")
    got = df.select(C.surface_area("l", "w", "h"), C.amount("p", "s")).collect()
    assert got[0][0] == 52 and got[0][1] == Decimal("3.15")
    assert got[1][0] is None and got[1][1] is None


def test_item_rollup_counts_rows_and_unknown_products(spark):
    prods = spark.createDataFrame(
        [("p1", "toys", 10, 100, 1, 300, 10, 10, 10), ("p1", "toys", 10, 100, 1, 300, 10, 10, 10)],
        PRODUCT_SCHEMA)
    its = spark.createDataFrame([("o1", 1, "p1", Decimal("1.00"), Decimal("0.50")),
                                 ("o1", 2, "p1", Decimal("1.00"), Decimal("0.50")),
                                 ("o1", 3, "zz", Decimal("2.00"), None),
                                 ("o1", 3, "zz", Decimal("2.00"), None)], ITEM_SCHEMA)
    r = items.item_rollup(items.enrich_items(its, prods)).first()
    assert (r.order_item_count, r.product_id_count, r.product_category_name_count) == (3, 2, 1)
    assert r.order_weight == 600 and r.sum_amount == Decimal("3.00")
    base = spark.createDataFrame([r]).select(
        C.avg_product_weight("order_weight", "order_item_count").alias("w"))
    assert base.first().w == 200.0


def test_dominant_category_ties_to_smallest(spark):
    df = spark.createDataFrame([("o", c) for c in ["b", "a", "c", None, None]],
                               "order_id string, product_category_name string")
    got = df.groupBy("order_id").agg(F.mode("product_category_name", deterministic=True)).first()
    assert got[1] == "a"


def test_payment_rollup_and_unknown_types(spark):
    pays = spark.createDataFrame([("o1", 1, " Card ", 4, Decimal("10")),
                                  ("o1", 2, "card", 1, Decimal("5")),
                                  ("o1", 3, "voucher", 0, Decimal("3")),
                                  ("o2", 1, "mobile", 2, Decimal("7")),
                                  ("o2", 2, "card\t", None, Decimal("1"))], PAYMENT_SCHEMA)
    valid = payments.valid_payments(pays)
    rows = {r.order_id: r for r in payments.payment_rollup(valid, ["card", "voucher"]).collect()}
    o1, o2 = rows["o1"], rows["o2"]
    assert (o1.payment_sequential_count, o1.max_payment_installments) == (2, 4)
    assert o1.sum_payment_value == Decimal("15.00")
    assert o1.payment_type_counts == {"card": 2, "voucher": 0}
    assert o2.payment_sequential_count == 1 and o2.payment_type_counts == {"card": 0, "voucher": 0}
    assert payments.learn_vocabulary(valid) == ["card", "mobile"]


def test_payment_type_keeps_tabs(spark):
    pays = spark.createDataFrame([("o", 1, "\tCARD ", 1, Decimal("1")),
                                  ("o", 2, "NA", 1, Decimal("1"))], PAYMENT_SCHEMA)
    got = sorted((r.payment_type or "") for r in payments.valid_payments(pays).collect())
    assert got == ["", "\tcard"]


def _reviews(spark, rows):
    return spark.createDataFrame([(rid, oid, 5, None, None, created, "2021-02-01 00:00:00")
                                  for rid, oid, created in rows], REVIEW_SCHEMA)


def test_reused_review_ids_are_removed_before_latest_pick(spark):
    df = _reviews(spark, [("1", "a", "2021-01-01 00:00:00"), ("1", "b", "2021-01-02 00:00:00"),
                          ("2", "c", "2021-01-03 00:00:00"), ("2", "c", "2021-01-03 00:00:00"),
                          ("old", "a", "2020-12-01 00:00:00")])
    unique = reviews.unique_review_ids(df)
    assert sorted(r.review_id for r in unique.collect()) == ["2", "old"]
    latest = {r.order_id: r.review_id for r in reviews.latest_review_per_order(unique).collect()}
    assert latest == {"a": "old", "c": "2"}


def test_latest_review_ties_and_missing_dates(spark):
    # Made-up reviews; "NA" and "bad" are deliberately unusable dates.
    df = _reviews(spark, [("r2", "o", "2021-01-05 00:00:00"), ("r1", "o", "2021-01-05 00:00:00"),
                          ("r0", "o", "NA"), ("r9", "p", "bad"), ("r8", "p", None)])
    latest = {r.order_id: r.review_id
              for r in reviews.latest_review_per_order(reviews.unique_review_ids(df)).collect()}
    assert latest == {"o": "r1", "p": "r8"}


def _base(spark, rows):
    schema = ("order_id string, review_id string, avg_product_name_length double, "
              "review_score int, payment_sequential_count long, "
              "review_creation_date timestamp, review_answer_timestamp timestamp")
    return spark.createDataFrame(rows, schema)


def test_answer_gap_truncates_and_imputation_drops_time(spark):
    t = dt.datetime
    base = _base(spark, [
        ("a", "ra", 1.0, 5, 1, t(2021, 1, 1), t(2021, 1, 3, 10)),
        ("b", "rb", 1.0, 5, 1, t(2021, 1, 1), t(2021, 1, 4, 1)),
        ("c", "rc", 1.0, 5, 1, t(2021, 1, 1, 13), None),
        ("d", "rd", None, 5, 1, t(2021, 1, 1), None),
    ])
    gap = base_reports.review_answer_gap(base).first()
    assert (gap.reviews_used, gap.mean_gap_days, gap.gap_days) == (2, 2.5, 2)
    filled = {r.order_id: r for r in base_reports.impute_review_answers(base).collect()}
    assert set(filled) == {"a", "b", "c"}
    assert filled["c"].review_answer_timestamp == t(2021, 1, 3) and filled["c"].imputed == 1
    assert filled["a"].imputed == 0


def test_status_and_reconciliation_rules(spark):
    df = spark.createDataFrame([("canceled",), ("Canceled",), (None,)], "order_status string")
    assert [r[0] for r in cleaning.exclude_status(df, drop=False).collect()] == ["Canceled"]
    amounts = spark.createDataFrame([(Decimal("10.01"), Decimal("10.99")),
                                     (Decimal("9.99"), Decimal("10.00")),
                                     (None, Decimal("5.00")), (Decimal("-1.50"), Decimal("-1.01"))],
                                    "sum_payment_value decimal(28,2), sum_amount decimal(28,2)")
    kept = cleaning.reconcile_amounts(amounts, drop_paid=False).collect()
    assert [r.sum_payment_value for r in kept] == [Decimal("10.01"), Decimal("-1.50")]


def test_delivery_day_counts_ignore_time_of_day(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2021, 1, 3, 23, 59), t(2021, 1, 3)),
                                (t(2021, 1, 4, 0, 1), t(2021, 1, 3)), (None, t(2021, 1, 3))],
                               "d timestamp, e timestamp")
    got = df.select(C.delivery_delay("d", "e").alias("x")).select(
        "x", C.is_late_delivery("x")).collect()
    assert [tuple(r) for r in got] == [(0, 0), (1, 1), (None, 0)]


def test_instalment_and_weight_flags(spark):
    df = spark.createDataFrame([(1, 10), (2, 11), (3, None), (4, 5)], "n int, w int")
    got = df.select(C.payment_by_installment("n"), C.high_installments("n"),
                    C.heavy_order("w")).collect()
    assert [tuple(r) for r in got] == [(0, 0, 0), (1, 0, 1), (1, 0, 0), (1, 1, 0)]


def test_calendar_flags(spark):
    t = dt.datetime
    days = [t(2021, 1, 2), t(2021, 1, 3), t(2021, 1, 4), t(2021, 1, 25), t(2021, 1, 26),
            t(2021, 2, 22), t(2021, 2, 23), t(2020, 2, 23), t(2020, 2, 24), t(2021, 11, 1)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp")
    got = df.select(C.order_weekday("ts"), C.is_weekend("ts"), C.is_end_of_month("ts"),
                    C.days_since_start_of_month("ts"), C.is_holiday_season("ts")).collect()
    assert [r[0] for r in got[:3]] == [7, 1, 2] and [r[1] for r in got[:3]] == [1, 1, 0]
    assert [r[2] for r in got[3:9]] == [0, 1, 0, 1, 0, 1]
    assert got[9][3] == 1 and got[9][4] == 1 and got[0][4] == 0


def test_review_label_threshold(spark):
    df = spark.createDataFrame([(3,), (4,), (5,), (None,)], "s int")
    assert [r[0] for r in df.select(C.review_score_label("s")).collect()] == [0, 1, 1, 0]


def test_clean_orders_drop_incomplete_before_parsing(spark):
    # Made-up orders: o2 is undelivered (NA), o3 has a malformed purchase time.
    rows = [("o1", "c", "delivered", "2021-01-01 10:00:00", "2021-01-01 11:00:00",
             "2021-01-02 10:00:00", "2021-01-05 10:00:00", "2021-01-06 00:00:00"),
            ("o1", "c", "delivered", "2021-01-01 10:00:00", "2021-01-01 11:00:00",
             "2021-01-02 10:00:00", "2021-01-05 10:00:00", "2021-01-06 00:00:00"),
            ("o2", "c", "shipped", "2021-01-01 10:00:00", "2021-01-01 11:00:00",
             "2021-01-02 10:00:00", "NA", "2021-01-06 00:00:00"),
            ("o3", "c", "delivered", "2021-01-01T10:00:00", "2021-01-01 11:00:00",
             "2021-01-02 10:00:00", "2021-01-05 10:00:00", "2021-01-06 00:00:00")]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    clean = {r.order_id: r for r in basetable.clean_orders(df).collect()}
    assert set(clean) == {"o1", "o3"}
    assert clean["o3"].order_purchase_timestamp is None
    assert basetable.typed_orders(df).count() == 3


def test_dominant_category_helper_and_mean_gap(spark):
    df = spark.createDataFrame([("o", "b"), ("o", "a"), ("o", "b"), ("p", None)],
                               "order_id string, product_category_name string")
    got = {r.order_id: r.mode_product_category_name for r in items.dominant_category(df).collect()}
    assert got == {"o": "b", "p": None}
    t = dt.datetime
    gaps = spark.createDataFrame([(t(2021, 1, 1), t(2021, 1, 1, 23)), (t(2021, 1, 1), t(2021, 1, 2)),
                                  (None, t(2021, 1, 9))], "s timestamp, e timestamp")
    assert gaps.select(cleaning.mean_day_gap(gaps, "s", "e")).first()[0] == 0
