"""Running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import checkpointed


def running_totals(rows: DataFrame, order: Column, sums: dict[str, str], by: list[str] | None = None) -> DataFrame:
    """``rows`` with the totals of the columns in ``sums`` (column: name of its total) up to each row.

    ``order`` puts the rows of each ``by`` group in order and has no ties.
    Rows are dealt to tasks by ranges of it. Each task adds up its own range,
    and the ranges before it count by their totals, of which there is one for
    each task and group. The ranges are stored, as Spark would draw them anew
    if a task had to be repeated.
    """
    by = by or []
    ranged = checkpointed(rows.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()))
    totals = ranged.groupBy(*by, "_range").agg(*[F.sum(c).alias(c) for c in sums])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*by, "_range", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    within = Window.partitionBy(*by, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(before, [*by, "_range"]).select(*rows.columns, *[
        (F.col(f"_before_{c}") + F.sum(c).over(within)).alias(total) for c, total in sums.items()])
