"""Running sums over ordered groups of any length.

A group is cut into slices that follow each other. Every slice works out its
own running sum, starting from zero, and leaves one row: its total and the
extremes on the way. A small table of these rows then tells each slice where it
really starts, which shifts its extremes by the same amount. So no task holds a
whole group, and no row is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_extremes(df: DataFrame, keys: list[str], slice_by: str, order: str, value: str, totals: tuple[str, ...] = ()) -> DataFrame:
    """One row per group and slice: how the running sum of ``value`` moves in it.

    ``before`` and ``after`` are the group's running sum before and after the
    slice, ``lowest`` and ``highest`` its extremes within. Rows of equal
    ``order`` count together. Columns named in ``totals`` are summed per slice.
    ``slice_by`` must not fall as ``order`` rises.
    """
    # Combined before the shuffle, so a place in the order costs one record per task, however many rows it has.
    placed = df.groupBy(*keys, slice_by, order).agg(*[F.sum(name).alias(name) for name in (value, *totals)])
    so_far = Window.partitionBy(*keys, slice_by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    slices = placed.withColumn("_sum", F.sum(value).over(so_far)).groupBy(*keys, slice_by).agg(
        F.min("_sum").alias("_low"), F.max("_sum").alias("_high"), *[F.sum(name).alias(name) for name in (value, *totals)]
    )
    earlier = Window.partitionBy(*keys).orderBy(slice_by).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum(value).over(earlier), F.lit(0.0)))
    shifted = {"after": value, "lowest": "_low", "highest": "_high"}
    return slices.select(*keys, slice_by, "before", *[(F.col("before") + F.col(own)).alias(name) for name, own in shifted.items()], *totals)
