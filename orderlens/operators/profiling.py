"""Data-quality profiling: statistics, missing values, repeated keys and rows.

Each report runs as few aggregations as possible: all columns of a table
are profiled in one pass, and repeated keys are found with one partially
aggregated shuffle per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def describe_columns(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """One typed row per column: non-NULL count, mean, sample stddev, min, max.

    All statistics come from a single aggregation over the table.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(F.col(c)).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("non_null_count"),
        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
        F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
    ) for c in columns])
    return stats.select(F.lit(table_name).alias("table_name"), F.inline(rows))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def column_contents(df: DataFrame, table_name: str, token: str = "NA") -> DataFrame:
    """Per column: rows, NULL cells, distinct values, and characters of text, with ``token`` as NULL.

    Equal figures before and after a transfer show that no cell got lost or
    changed its length. Cells are counted by value first, so a value that
    fills a column is no burden.
    """
    text = {f.name: isinstance(f.dataType, T.StringType) for f in df.schema}
    cells = df.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(text[c]).alias("text"), F.lit(1).cast("long").alias("n"),
        (F.nullif(F.col(c), F.lit(token)) if text[c] else F.col(c).cast("string")).alias("value")) for c in df.columns])))
    # A row that counts nothing for each column keeps the columns of an empty table.
    none = df.sparkSession.createDataFrame([(c, text[c], 0, None) for c in df.columns],
                                           "column_name string, text boolean, n bigint, value string")
    counts = cells.unionByName(none).groupBy("column_name", "text", "value").agg(F.sum("n").alias("n"))
    return counts.groupBy(F.lit(table_name).alias("table_name"), "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_values"),
        F.sum(F.when(F.col("text"), F.coalesce(F.length("value") * F.col("n"), F.lit(0)))).alias("characters"))


def missing_profile(df: DataFrame, token: str = "NA") -> DataFrame:
    """Per column: NULL cells, cells equal to ``token`` (text columns only)
    and their sum, plus the table's row count, from one aggregation."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        na = F.count_if(F.col(c) == F.lit(token)) if c in strings else F.lit(0).cast("long")
        aggs.append(na.alias(f"{c}__na"))
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col("__rows").alias("rows"),
        F.col(f"{c}__null").alias("null_count"), F.col(f"{c}__na").alias("na_count"),
    ) for c in df.columns])
    return (counts.select(F.inline(rows))
            .withColumn("missing_count", F.col("null_count") + F.col("na_count")))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values on more than one row, with their row count (``occurrences``)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows repeated across all columns (NULL equals NULL), with their count."""
    return duplicate_keys(df, df.columns)


def duplicate_sample(dups: DataFrame, group: str, key: str, n: int = 3) -> DataFrame:
    """Up to ``n`` repeated keys per ``group``, smallest first, ranked 1..n.

    The ranking window is partitioned by group, and the window-group limit
    keeps only ``n`` candidates per task before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(F.col(key))
    return (dups.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def table_quality(df: DataFrame, table_name: str, key: str | None, token: str = "NA") -> DataFrame:
    """Rows, repeated rows, repeated keys and missing values per column.

    One shuffle of the table: rows are grouped on all columns (partially
    aggregated, so copies combine on the map side) into distinct rows with
    their multiplicity.  Row, NULL and ``token`` counts are multiplicity-
    weighted sums over the distinct rows, and repeated keys come from a
    second, smaller grouping of the distinct rows by key.
    """
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    aggs = [F.sum(n).alias("__rows"), F.count(F.lit(1)).alias("__distinct")]
    for c in df.columns:
        aggs.append(F.sum(F.when(F.col(c).isNull(), n).otherwise(0)).alias(f"{c}__null"))
        na = (F.sum(F.when(F.col(c) == F.lit(token), n).otherwise(0)) if c in strings
              else F.lit(0))
        aggs.append(na.alias(f"{c}__na"))
    counts = distinct.agg(*aggs)
    if key is not None:
        repeated = (distinct.groupBy(key).agg(F.sum(n).alias("__k")).where(F.col("__k") > 1)
                    .agg(F.count(F.lit(1))).scalar())
    else:
        repeated = F.lit(None).cast("long")
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__null").cast("long").alias("null_count"),
        F.col(f"{c}__na").cast("long").alias("na_count")) for c in df.columns])
    return counts.select(
        F.lit(table_name).alias("table_name"), F.coalesce(F.col("__rows"), F.lit(0))
        .cast("long").alias("row_count"),
        (F.coalesce(F.col("__rows"), F.lit(0)) - F.col("__distinct")).cast("long")
        .alias("repeated_rows"),
        repeated.alias("repeated_keys"), F.inline(rows)).select(
        "table_name", "column_name", "row_count", "repeated_rows", "repeated_keys",
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
        F.coalesce("na_count", F.lit(0)).cast("long").alias("na_count"),
        (F.coalesce("null_count", F.lit(0)) + F.coalesce("na_count", F.lit(0))).cast("long")
        .alias("missing_count"))
