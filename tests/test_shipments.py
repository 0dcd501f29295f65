"""Delivery and loyalty reports: equal to SQL, and right in small cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans.shipments_sql import SHIPMENT_SQL
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SHIPMENT_SQL))
def test_reports_match_reference_sql(spark, duck, data_root, folder, name):
    root = f"{data_root}/{folder}"
    con = duck(root)
    for table in ("item_sellers", "sellers", "buyers"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    result, expected = getattr(jobs, name)(spark, root), con.sql(SHIPMENT_SQL[name])
    assert result.columns == expected.columns
    rounded = [F.round(c, 3).alias(c) if c.endswith("distance_km") else c for c in result.columns]
    assert_same_rows(result.select(*rounded).collect(), expected.fetchall())
