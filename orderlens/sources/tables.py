"""Readers for the raw tables and the dataset bundles the jobs consume."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.schemas import TABLE_SCHEMAS

TRAINING_TABLES = {
    "orders": "customer_orders",
    "items": "order_items",
    "products": "products",
    "payments": "order_payments",
    "reviews": "order_reviews",
}
HOLDOUT_TABLES = {
    "orders": "holdout_orders",
    "items": "holdout_order_items",
    "products": "holdout_products",
    "payments": "holdout_order_payments",
}


@dataclass(frozen=True)
class OrderTables:
    """One dataset: orders with their items, products, payments and reviews.

    The holdout set has no reviews (``reviews`` is ``None``).  Training and
    holdout go through the same code path.
    """

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    payments: DataFrame
    reviews: DataFrame | None = None

    def with_tables(self, **tables: DataFrame) -> "OrderTables":
        return replace(self, **tables)


# Tables whose texts may hold newlines.  Such files can't be split into parts
# for several tasks, so other tables are read line by line.
MULTILINE_TABLES = {"order_reviews"}


def _listed(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of a file, or of the files in a folder; empty if there is none."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(where):
        return ""
    return "\n".join(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in store.listStatus(where))


def raw_files(spark: SparkSession, root: str) -> tuple[str, ...]:
    """What identifies the present raw tables under ``root``: it changes when any of their files does."""
    return tuple(_listed(spark, f"{root.rstrip('/')}/{name}.{fmt}")
                 for name in TABLE_SCHEMAS for fmt in ("parquet", "csv"))


def read_table(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one stored raw table ``<root>/<name>.<fmt>`` with its declared schema.

    Without ``fmt`` the Parquet table is read, or the CSV extract if there is only that.
    """
    schema = TABLE_SCHEMAS[name]
    if fmt is None:
        csv_only = not _listed(spark, f"{root.rstrip('/')}/{name}.parquet") \
            and _listed(spark, f"{root.rstrip('/')}/{name}.csv")
        fmt = "csv" if csv_only else "parquet"
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return read_csv(spark, path, schema=schema, multiline=name in MULTILINE_TABLES)
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_token: str | None = None, multiline: bool = False) -> DataFrame:
    """Read a CSV with a header line.

    With ``schema`` its columns are taken by their names in the header, in
    whatever order, and values that don't fit their type are NULL; without it
    types are inferred, which costs an extra scan.  ``multiline`` allows
    newlines within quotes.  ``null_token``
    turns that exact text into NULL at read time; the default keeps ``NA``
    as text so that data-quality reports can count it.
    """
    # Spaces around values are data here (payment types carry them).
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("multiLine", multiline).option("escape", '"')
              # An empty field is NULL, a quoted one is empty text: Spark tells them
              # apart only if its mark for NULL is no empty text itself.
              .option("nullValue", "\0").option("emptyValue", "")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    if schema is not None:
        text = reader.csv(path)
        return text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema])
    return reader.option("inferSchema", True).csv(path)


def load_training(spark: SparkSession, root: str, fmt: str | None = None) -> OrderTables:
    """The five raw training tables stored under ``root``."""
    return OrderTables(**{k: read_table(spark, root, v, fmt) for k, v in TRAINING_TABLES.items()})


def load_holdout(spark: SparkSession, root: str, fmt: str | None = None) -> OrderTables:
    """The four raw holdout tables stored under ``root`` (no reviews)."""
    return OrderTables(**{k: read_table(spark, root, v, fmt) for k, v in HOLDOUT_TABLES.items()})
