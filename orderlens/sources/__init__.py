"""Declared schemas, readers and writers for the raw order tables."""

from orderlens.sources.schemas import (
    ITEM_SCHEMA, ORDER_SCHEMA, PAYMENT_SCHEMA, PRODUCT_SCHEMA, REVIEW_SCHEMA,
    TABLE_KEYS, TABLE_SCHEMAS, TIMESTAMP_COLUMNS,
)
from orderlens.sources.tables import (
    OrderTables, load_holdout, load_training, read_csv, read_table,
)
from orderlens.sources.sinks import read_predictions, write_predictions, write_table

__all__ = [
    "ITEM_SCHEMA", "ORDER_SCHEMA", "PAYMENT_SCHEMA", "PRODUCT_SCHEMA", "REVIEW_SCHEMA",
    "TABLE_KEYS", "TABLE_SCHEMAS", "TIMESTAMP_COLUMNS", "OrderTables", "load_holdout",
    "load_training", "read_csv", "read_table", "read_predictions", "write_predictions",
    "write_table",
]
