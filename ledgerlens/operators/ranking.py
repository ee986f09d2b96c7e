"""Exact ranks within groups without sending a whole group to one task.

Rows are first collapsed to distinct (group, value) pairs with their counts,
which map-side combining makes cheap even when one value repeats millions of
times. Each group's distinct values are then cut into buckets at approximate
quantiles, so a large group spans many buckets of similar size. Each bucket
adds up its own counts in value order, and a small table of per-bucket totals
gives every bucket its offset within the group. Buckets are a deterministic
function of the data, so every branch of the plan, and any recomputation after
a lost executor, assigns rows to the same bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 64


def value_ranks(df: DataFrame, group: list[str], value: str, buckets: int = BUCKETS) -> DataFrame:
    """One row per distinct non-NULL (group, value) of a numeric value.

    Columns: the group keys, ``value``, ``n`` (rows with that value), ``below``
    (rows of the group with a strictly smaller value) and ``total`` (rows of the
    group with a non-NULL value).
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fractions = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    cuts = counts.groupBy(*group).agg(F.percentile_approx(value, fractions, 10_000).alias("_cuts"))
    keyed = counts.join(cuts, group).withColumn(
        "_b", F.size(F.filter("_cuts", lambda c: c < F.col(value)))
    ).drop("_cuts")
    before = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_below_local", F.coalesce(F.sum("n").over(before), F.lit(0)))
    per_bucket = keyed.groupBy(*group, "_b").agg(F.sum("n").alias("_bucket_n"))
    earlier = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn(
        "_offset", F.coalesce(F.sum("_bucket_n").over(earlier), F.lit(0))
    ).withColumn("total", F.sum("_bucket_n").over(Window.partitionBy(*group)))
    return local.join(offsets, [*group, "_b"]).select(
        *group,
        value,
        F.col("n").cast("bigint").alias("n"),
        (F.col("_offset") + F.col("_below_local")).cast("bigint").alias("below"),
        F.col("total").cast("bigint").alias("total"),
    )


def lower_median(df: DataFrame, group: list[str], value: str, alias: str = "median") -> DataFrame:
    """Per group, the smallest value with at least half of the group's rows at or below it."""
    ranks = value_ranks(df, group, value)
    at_or_below = F.col("below") + F.col("n")
    return ranks.where(
        (F.col("below") * 2 < F.col("total")) & (at_or_below * 2 >= F.col("total"))
    ).select(*group, F.col(value).alias(alias))


def percent_rank_in_group(df: DataFrame, group: list[str], value: str, alias: str = "pct") -> DataFrame:
    """Each row with the share of its group's other rows that have a strictly smaller value.

    Rows with a NULL value are left out; a group of one row gets 0.
    """
    ranks = value_ranks(df, group, value).select(
        *group,
        value,
        F.when(F.col("total") > 1, F.col("below") / (F.col("total") - 1))
        .otherwise(F.lit(0.0))
        .alias(alias),
    )
    return df.where(F.col(value).isNotNull()).join(ranks, [*group, value])
