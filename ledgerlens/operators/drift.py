"""How far the values of each column move from one month to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import utc_date
from ledgerlens.operators.running import running_extremes

NUMBERS = ("amount", "login_frequency", "session_duration", "risk_score")
TEXTS = ("transaction_type", "location_region", "ip_prefix", "purchase_pattern", "age_group", "anomaly")
# Slices of values for each factor of e in size: neighbours in a slice differ by less than 0.03%.
_SLICES = 4096


def _value_slice(value: Column) -> Column:
    """The slice of a number; it never falls as the number rises."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * _SLICES)).cast("long")


def column_drift(clean: DataFrame) -> DataFrame:
    """Per UTC month and column, the distance between its values and those of the month with rows before it.

    For numbers it is the largest difference between the two months' shares of
    values up to some value (Kolmogorov-Smirnov), for texts half the sum of the
    differences between the shares of each text (total variation). Shares leave
    out NULL. The drift lies between 0 and 1 and is NULL if either month has
    only NULL. The first month has no row.

    Rows are reduced to counts per month and value first. A value's share
    counts up in its own month and down in the next, so both kinds of drift are
    sums of signed shares, and no month is held in one task.
    """
    cell = lambda name: F.struct(
        F.lit(name).alias("column_name"), (F.col(name) if name in NUMBERS else F.lit(None)).cast("double").alias("number"),
        (F.col(name) if name in TEXTS else F.lit(None)).cast("string").alias("text"),
    )
    dated = clean.where(F.col("timestamp").isNotNull())
    cells = dated.select(F.trunc(utc_date("timestamp"), "month").alias("month"), F.explode(F.array(*[cell(name) for name in (*NUMBERS, *TEXTS)])).alias("cell"))
    counts = cells.select("month", "cell.*").groupBy("month", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()

    by_month = Window.partitionBy("column_name").orderBy("month")
    totals = counts.groupBy("month", "column_name").agg(F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("total"))
    totals = totals.select("*", F.lag("total").over(by_month).alias("total_before"), F.lead("month").over(by_month).alias("next_month"))

    share = F.col("n") / F.col("total")
    signed = F.array(
        F.struct(F.when(F.col("total_before").isNotNull(), F.col("month")).alias("month"), share.alias("share")),
        F.struct(F.col("next_month").alias("month"), (-share).alias("share")),
    )
    shares = counts.where(known).join(totals, ["month", "column_name"]).select("column_name", "number", "text", F.explode(signed).alias("signed"))
    shares = shares.select("column_name", "number", "text", "signed.*").where("month IS NOT NULL")

    numbers = shares.where("number IS NOT NULL").withColumn("slice", _value_slice(F.col("number")))
    numbers = running_extremes(numbers, ["month", "column_name"], "slice", "number", "share")
    numbers = numbers.groupBy("month", "column_name").agg(F.max(F.greatest(F.abs("lowest"), F.abs("highest"))).alias("drift"))
    texts = shares.where("text IS NOT NULL").groupBy("month", "column_name", "text").agg(F.sum("share").alias("share"))
    texts = texts.groupBy("month", "column_name").agg((F.sum(F.abs("share")) / 2).alias("drift"))

    compared = totals.where("total_before IS NOT NULL").join(numbers.unionByName(texts), ["month", "column_name"], "left")
    drift = F.when((F.col("total") > 0) & (F.col("total_before") > 0), F.least("drift", F.lit(1.0)))
    return compared.select("month", "column_name", drift.alias("drift"))


def _drift_sql() -> str:
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL

    parts = []
    for name in (*NUMBERS, *TEXTS):
        up_to = "<=" if name in NUMBERS else "="
        distance = "max(abs(now - earlier))" if name in NUMBERS else "sum(abs(now - earlier)) / 2"
        share = lambda month: f'(SELECT avg(CAST(c."{name}" {up_to} v.value AS INT)) FROM clean c WHERE c.month = {month} AND c."{name}" IS NOT NULL)'
        parts.append(
            f"SELECT month, '{name}' AS column_name, (SELECT {distance} FROM (SELECT {share('m.month')} AS now, {share('m.previous')} AS earlier "
            f'FROM (SELECT DISTINCT "{name}" AS value FROM clean WHERE "{name}" IS NOT NULL) v)) AS drift FROM months m WHERE previous IS NOT NULL'
        )
    return (
        f"WITH clean AS MATERIALIZED (SELECT *, CAST(date_trunc('month', \"timestamp\") AS DATE) AS month FROM ({CLEAN_ROWS_SQL}) "
        'WHERE "timestamp" IS NOT NULL), '
        "months AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM clean)) " + " UNION ALL ".join(parts)
    )


# DuckDB equivalent: both months' shares looked up for every value.
MONTHLY_COLUMN_DRIFT_SQL = _drift_sql()
