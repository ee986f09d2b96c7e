"""The feed through time: which version of each transaction was current when, and what that changes in past reports.

A version counts from its first arrival. One window over a transaction's few
versions gives the periods in which each was current, so any past state of the
feed is a filter on these periods and needs no replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import utc_date
from ledgerlens.operators.feed import first_arrivals, is_usable
from ledgerlens.schema import RAW_COLUMNS


def transaction_history(messages: DataFrame) -> DataFrame:
    """One row per version that ever was current, with ``valid_from`` and ``valid_to``.

    A version becomes current when it first arrives, unless a higher one is
    there already. ``valid_to`` is NULL for the version that still is current.
    A transaction's periods follow each other without gap or overlap.
    """
    in_order = Window.partitionBy("txn_id").orderBy("ingest_ts", F.desc("version"))
    seen = F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    current = first_arrivals(messages).withColumn("_seen", seen).where(F.col("_seen").isNull() | (F.col("version") > F.col("_seen")))
    valid_to = F.lead("ingest_ts").over(Window.partitionBy("txn_id").orderBy("ingest_ts"))
    return current.select("txn_id", "version", F.col("ingest_ts").alias("valid_from"), valid_to.alias("valid_to"), *RAW_COLUMNS)


def current_at(instant: dt.datetime | Column) -> Column:
    """Whether a row of the history was current at an instant; a version is from its very arrival on."""
    at = instant if isinstance(instant, Column) else F.lit(instant)
    return (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))


def as_of(history: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """The versions that were current at an instant, one row per transaction known by then."""
    return history.where(current_at(instant)).drop("valid_from", "valid_to")


def monthly_restatement(history: DataFrame, kind: str = "sale") -> DataFrame:
    """Per UTC month: its sales as known when it closed, and as known now.

    A month closes at the first instant of the next one, and knows what arrived
    before that. Since a version belongs to one month, each row of the history
    is held against one closing time only, and all months take a single pass.
    """
    month = F.trunc(utc_date("timestamp"), "month")
    closes = F.unix_date(F.add_months(month, 1)).cast("bigint") * 86_400_000_000
    at_close = (F.unix_micros("valid_from") < closes) & (F.col("valid_to").isNull() | (F.unix_micros("valid_to") >= closes))
    sales = history.where(is_usable() & (F.col("transaction_type") == kind))
    sales = sales.select(month.alias("month"), "amount", at_close.alias("at_close"), F.col("valid_to").isNull().alias("now"))
    columns = []
    for view, suffix in (("at_close", "at_close"), ("now", "now")):
        columns.append(F.count_if(view).cast("bigint").alias(f"sales_{suffix}"))
        columns.append(F.coalesce(F.sum(F.when(F.col(view), F.col("amount"))), F.lit(0.0)).alias(f"amount_{suffix}"))
    return sales.where("at_close OR now").groupBy("month").agg(*columns)


_FIRSTS = """
WITH firsts AS (
    SELECT * EXCLUDE (place) FROM (
        SELECT *, row_number() OVER (PARTITION BY txn_id, version ORDER BY ingest_ts) AS place FROM txn_feed
    ) WHERE place = 1
)"""
_COLUMNS = ", ".join(f'f."{c}"' for c in RAW_COLUMNS)
_USABLE = " AND ".join(f'"{c}" IS NOT NULL' for c in RAW_COLUMNS) + " AND NOT isnan(amount) AND amount > 0"

# DuckDB equivalent: every version that was ever current, found by looking up all others of its transaction.
VERSION_PERIODS_SQL = f"""{_FIRSTS}
SELECT f.txn_id, f.version, f.ingest_ts AS valid_from,
    (SELECT min(g.ingest_ts) FROM firsts g WHERE g.txn_id = f.txn_id AND g.version > f.version) AS valid_to, {_COLUMNS}
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM firsts g WHERE g.txn_id = f.txn_id AND g.version > f.version AND g.ingest_ts <= f.ingest_ts)
"""

# DuckDB equivalent: the whole feed read again for every month, up to its close.
SALES_AT_CLOSE_AND_NOW_SQL = f"""{_FIRSTS},
months AS (SELECT DISTINCT date_trunc('month', "timestamp") AS month FROM firsts WHERE "timestamp" IS NOT NULL),
views AS (
    SELECT month, 'close' AS view, f.*, row_number() OVER (PARTITION BY month, txn_id ORDER BY version DESC) AS place
    FROM months JOIN firsts f ON f.ingest_ts < month + INTERVAL 1 MONTH
    UNION ALL
    SELECT month, 'now', f.*, row_number() OVER (PARTITION BY month, txn_id ORDER BY version DESC) FROM months CROSS JOIN firsts f
)
SELECT CAST(month AS DATE) AS month,
    count(*) FILTER (WHERE view = 'close') AS sales_at_close, coalesce(sum(amount) FILTER (WHERE view = 'close'), 0.0) AS amount_at_close,
    count(*) FILTER (WHERE view = 'now') AS sales_now, coalesce(sum(amount) FILTER (WHERE view = 'now'), 0.0) AS amount_now
FROM views
WHERE place = 1 AND date_trunc('month', "timestamp") = month AND transaction_type = 'sale' AND {_USABLE}
GROUP BY 1
"""
