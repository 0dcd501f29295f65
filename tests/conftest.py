import os
import tempfile

import pytest

from orderlens.session import build_session

TABLES = ["products", "holdout_products", "order_items", "holdout_order_items",
          "customer_orders", "holdout_orders", "order_payments", "holdout_order_payments",
          "order_reviews"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", 8, "orderlens-tests", {
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="orderlens-test-ckpt-"),
        "spark.driver.memory": "8g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def duck():
    import duckdb

    def connect(folder):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return con
    return connect
