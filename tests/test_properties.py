"""Properties that hold on the stored tables whatever their content."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.operators import evaluation as E
from orderlens.operators import items, payments, reviews
from orderlens.plans import basetable
from orderlens.sources.tables import load_training


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_training(spark, f"{data_root}/odd")


def test_item_rollup_conserves_money_and_rows(tables):
    enriched = items.enrich_items(tables.items, tables.products)
    rolled = items.item_rollup(enriched)
    totals = enriched.agg(F.sum("amount"), F.count(F.lit(1))).first()
    rolled_totals = rolled.agg(F.sum("sum_amount"), F.sum("order_item_count")).first()
    assert Decimal(rolled_totals[0]) == Decimal(totals[0])
    assert rolled_totals[1] == totals[1]
    assert rolled.count() == rolled.select("order_id").distinct().count()


def test_payment_rollup_conserves_money(tables):
    valid = payments.valid_payments(tables.payments)
    rolled = payments.payment_rollup(valid, payments.learn_vocabulary(valid))
    assert (rolled.agg(F.sum("sum_payment_value")).first()[0]
            == valid.agg(F.sum("payment_value")).first()[0])
    per_type = rolled.select(F.explode("payment_type_counts")).agg(F.sum("value")).first()[0]
    assert per_type == valid.where(F.col("payment_type").isNotNull()).count()


def test_review_steps_are_idempotent(tables):
    once = reviews.unique_review_ids(tables.reviews)
    twice = reviews.unique_review_ids(once)
    key = ["review_id", "order_id"]
    assert sorted(map(tuple, once.select(key).collect())) == sorted(
        map(tuple, twice.select(key).collect()))
    latest = reviews.latest_review_per_order(once)
    again = reviews.latest_review_per_order(latest.select(*once.columns[:3], F.lit(None).cast(
        "string").alias("review_comment_title"), F.lit(None).cast("string").alias(
        "review_comment_message"), "review_creation_date", "review_answer_timestamp")
        .select(*once.columns))
    assert sorted(map(tuple, latest.collect())) == sorted(map(tuple, again.collect()))


def test_base_table_one_row_per_order(tables):
    base = basetable.training_base_join(tables)
    assert base.count() == base.select("order_id").distinct().count()
    assert base.count() == basetable.clean_orders(tables.orders).count()


def test_confusion_cells_sum_to_rows(tables):
    table = basetable.training_table(tables)
    scored = table.select(F.col("review_score_label").cast("double").alias("label"),
                          F.when(F.col("is_late_delivery") == 1, 0.0).otherwise(1.0)
                          .alias("prediction"))
    cells = E.confusion_matrix(scored).agg(F.sum(F.col("pred_0") + F.col("pred_1"))).first()[0]
    assert cells == table.count()
