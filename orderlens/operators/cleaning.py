"""Row-level cleaning of the raw tables.

Raw extracts carry exact copies of rows, the text ``NA`` for missing values
and timestamps as text.  These operators are narrow (no shuffle) except
:func:`distinct_rows`, which shuffles once on the table's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import null_if_token, parse_timestamp


def distinct_rows(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Count exact copies once.

    Without ``key`` whole rows are compared; this runs as a hash aggregate
    whose shuffle spreads even a very frequent key over many tasks.  With
    ``key`` (for tables where rows equal in the key are copies) the result
    is the same, but it comes out partitioned on the key, which a following
    join or aggregation on that key reuses without another shuffle.
    """
    return df.dropDuplicates(key) if key else df.dropDuplicates()


def sentinel_to_null(df: DataFrame, token: str = "NA",
                     columns: list[str] | None = None) -> DataFrame:
    """Exact, case-sensitive ``token`` becomes NULL in the string columns."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = [c for c in strings if columns is None or c in columns]
    return df.withColumns({c: null_if_token(c, token) for c in targets})


def parse_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse timestamp text in place; malformed text becomes NULL."""
    return df.withColumns({c: parse_timestamp(c) for c in columns})


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``columns`` (default: all)."""
    return df.dropna(how="any", subset=columns)


def exclude_status(df: DataFrame, status: str = "canceled", column: str = "order_status",
                   drop: bool = True) -> DataFrame:
    """Drop rows whose status is exactly ``status`` (case matters) or NULL."""
    out = df.where(F.col(column) != F.lit(status))
    return out.drop(column) if drop else out


def amounts_reconcile(paid: str = "sum_payment_value", billed: str = "sum_amount") -> Column:
    """True when both totals are known and their integer parts, truncated
    toward zero, are equal: 10.01 matches 10.99, 9.99 does not match 10.00."""
    p, b = F.col(paid), F.col(billed)
    # Written as a difference, not an equality of the two sides, so the
    # optimizer keeps it a filter instead of adding it to the join keys on
    # order_id (which would re-shuffle both sides on the amount).
    return p.isNotNull() & b.isNotNull() & ((p.cast("long") - b.cast("long")) == 0)


def reconcile_amounts(df: DataFrame, paid: str = "sum_payment_value",
                      billed: str = "sum_amount", drop_paid: bool = True) -> DataFrame:
    """Keep orders whose paid and billed totals agree in whole units."""
    out = df.where(amounts_reconcile(paid, billed))
    return out.drop(paid) if drop_paid else out


def mean_day_gap(df: DataFrame, start: str, end: str) -> Column:
    """Scalar subquery: mean calendar days from ``start`` to ``end`` over rows
    where both are known, truncated toward zero (NULL if there are none)."""
    known = df.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    return known.agg(F.avg(F.datediff(end, start).cast("double")).cast("int")).scalar()


def impute_timestamp(df: DataFrame, target: str, anchor: str, gap_days: Column,
                     flag_column: str | None = None) -> DataFrame:
    """Fill NULL ``target`` with midnight of ``anchor``'s date plus ``gap_days``.

    ``gap_days`` is usually a one-row scalar subquery such as
    :func:`mean_day_gap`, so nothing is collected to the driver.
    """
    filled = F.to_timestamp(F.date_add(F.to_date(anchor), gap_days))
    if flag_column:
        df = df.withColumn(flag_column, F.when(F.col(target).isNull() & filled.isNotNull(), 1)
                           .otherwise(0))
    return df.withColumn(target, F.coalesce(F.col(target), filled))
