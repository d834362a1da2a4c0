"""Totals along a global order, without moving all rows through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainfeed.storage import cut_lineage


def running_totals(df: DataFrame, order: list[Column], value: Column | str, name: str) -> DataFrame:
    """``df`` with column ``name``: the sum of ``value`` over all rows that come before.

    Rows are dealt to partitions by ranges of ``order`` (which must tell rows
    apart for a repeatable result) and summed in each; only one total per
    partition is then summed up in a single task.  Pass narrow rows: they are
    shuffled twice and written to the checkpoint folder once.
    """
    part, before = "__part", "__before"
    dealt = cut_lineage(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()))
    totals = dealt.groupBy(part).agg(F.sum(value).alias("__total"))
    offsets = totals.select(part, F.coalesce(
        F.sum("__total").over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias(before))
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this side is small whatever the input holds.
    joined = dealt.join(F.broadcast(offsets), part)
    return joined.withColumn(
        name, F.col(before) + F.coalesce(F.sum(value).over(inside), F.lit(0))
    ).drop(part, before)
