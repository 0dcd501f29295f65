"""The large-data code paths give the same answers as the simple ones."""

import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.operators import items, joins
from orderlens.plans import basetable
from orderlens.sources.schemas import TABLE_SCHEMAS
from orderlens.sources.sinks import read_predictions, write_predictions
from orderlens.sources.tables import load_training


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_salted_join_equals_plain_join(spark, data_root):
    t = load_training(spark, f"{data_root}/sf0.01")
    fact, lookup = items.clean_items(t.items), items.clean_products(t.products)
    # A hot product: a third of the rows point at one id.
    hot_id = lookup.select("product_id").first()[0]
    fact = fact.withColumn("product_id", F.when(F.pmod(F.col("order_item_id") + F.length(
        "order_id"), F.lit(3)) == 0, F.lit(hot_id)).otherwise(F.col("product_id")))
    salted = joins.skew_aware_join(fact, lookup, "product_id", broadcast_bytes=0,
                                   spread_by=items.ITEM_KEY)
    assert "_salt" not in salted.columns
    assert _rows(salted) == _rows(fact.join(lookup, "product_id", "left"))
    assert joins.hot_keys(fact, "product_id", fraction=1.0)[0] == hot_id


def test_model_table_ignores_row_order_and_partitioning(spark, data_root):
    t = load_training(spark, f"{data_root}/sf0.001")
    shuffled = t.with_tables(**{n: getattr(t, n).repartition(7).orderBy(F.rand(1))
                                for n in ("orders", "items", "products", "payments", "reviews")})
    cols = [c for c in basetable.MODEL_TABLE_COLUMNS if c != "payment_type_counts"]
    assert _rows(basetable.training_table(t).select(cols)) == _rows(
        basetable.training_table(shuffled).select(cols))


def test_tasks_of_the_base_table_grow_with_the_input(spark, tmp_path, monkeypatch):
    day = "2018-01-0{} 10:00:00"
    raw = {
        "customer_orders": [(f"o{i}", f"c{i}", "delivered", *[day.format(d) for d in range(1, 6)]) for i in range(40)],
        "order_items": [(f"o{i}", n, f"p{(i + n) % 3}", Decimal(5), Decimal(1)) for i in range(39) for n in range(1, 1 + i % 5)],
        "products": [("p0", "toys", 4, 9, 1, 7, 1, 2, 3), ("p1", "art", 5, 8, 1, 6, 1, 1, 1), ("p2", "NA", None, 7, 1, 5, 2, 2, 2)],
        "order_payments": [(f"o{i}", n, "card", 1, Decimal(6)) for i in range(40) for n in (1, 2)],
        "order_reviews": [(f"r{i // 2 if i < 6 else i}", f"o{i % 30}", 1 + i % 5, None, None, day.format(1 + i % 9), None) for i in range(40)],
    }
    for name, rows in raw.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    t = load_training(spark, str(tmp_path))
    small = basetable.training_base_join(t)
    monkeypatch.setattr(joins, "BYTES_PER_TASK", 1000)
    tasks = joins.tasks_for(t.orders, t.items, t.payments, t.reviews)
    large = basetable.training_base_join(t)
    assert tasks > 8 and large.rdd.getNumPartitions() == tasks
    assert _rows(large) == _rows(small) and small.count() == 40


def test_prediction_csv_round_trip(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "order_id string, prediction double")
    out = f"{tempfile.mkdtemp(prefix='orderlens-csv-test-')}/predictions"
    write_predictions(df, out)
    write_predictions(df, out, mode="overwrite")
    assert _rows(read_predictions(spark, out)) == _rows(df)
    with open(next(p for p in __import__("glob").glob(f"{out}/*.csv"))) as fh:
        assert fh.readline().strip() == "order_id,prediction"


def test_csv_extracts_read_like_parquet(spark, data_root):
    from orderlens.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix="orderlens-csv-src-")
    for name in ("customer_orders", "order_payments"):
        df = read_table(spark, f"{data_root}/sf0.001", name)
        (df.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{name}.csv"))
        back = read_table(spark, folder, name, fmt="csv")
        assert back.schema == df.schema
        assert _rows(back) == _rows(df)


def test_command_line_runner(spark, data_root, capsys):
    from orderlens.__main__ import main
    main(["payment_vocabulary", f"{data_root}/sf0.001", "--show", "3"])
    assert "payment_type" in capsys.readouterr().out
