"""What payments look like next to others of the same address: a sender's past, and money that is passed on.

Busy addresses hold a large share of all rows. So no step groups rows by
address alone: time is cut into slices, an address's rows are grouped within a
slice, and what a slice needs from others arrives as a few added rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schema import RAW_COLUMNS
from ledgerlens.session import checkpoint_root

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def _slice(micros: Column, length: int) -> Column:
    return F.floor((micros - F.pmod(micros, F.lit(length))) / F.lit(length))


def sender_history(clean: DataFrame, hours: int = 24) -> DataFrame:
    """Every clean row that has a timestamp, with what its sender had done strictly before it.

    ``n_24h`` and ``amount_24h`` cover the last ``hours`` (their start
    included), ``seconds_since_last`` the time since the sender's last earlier
    row, and ``new_receiver`` is true if no earlier row has the same receiver.

    A row needs the sender's hour slice so far, the full slices of the hours
    before, and what falls into the span from the oldest slice. The full ones
    come as one row of totals for each slice, the oldest as rows moved on by
    the length of the span.
    """
    rows = clean.where(F.col("timestamp").isNotNull())
    at = F.unix_micros("timestamp")
    none = F.lit(None)
    own = rows.select(
        F.col("sending_address").alias("sender"), _slice(at, _HOUR).alias("slice"), at.alias("at"), F.lit(1).cast("long").alias("n"), "amount",
        at.alias("last"), F.lit(0).cast("long").alias("old_n"), F.lit(0.0).alias("old_amount"), F.struct(*RAW_COLUMNS).alias("row"),
    )
    row_type = own.schema["row"].dataType
    moved = own.select(
        "sender", (F.col("slice") + hours).alias("slice"), (F.col("at") + hours * _HOUR).alias("at"), F.lit(0).cast("long").alias("n"),
        F.lit(0.0).alias("amount"), none.cast("long").alias("last"), F.col("n").alias("old_n"), F.col("amount").alias("old_amount"),
        none.cast(row_type).alias("row"),
    )
    slices = own.groupBy("sender", "slice").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max("last").alias("last"))
    by_slice = Window.partitionBy("sender").orderBy("slice")
    recent, past = by_slice.rangeBetween(-(hours - 1), -1), by_slice.rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(
        "sender", "slice", (F.col("slice") * _HOUR - 1).alias("at"), F.coalesce(F.sum("n").over(recent), F.lit(0)).alias("n"),
        F.coalesce(F.sum("amount").over(recent), F.lit(0.0)).alias("amount"), F.max("last").over(past).alias("last"),
        F.lit(0).cast("long").alias("old_n"), F.lit(0.0).alias("old_amount"), none.cast(row_type).alias("row"),
    )
    within = Window.partitionBy("sender", "slice")
    before = within.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    not_expired = within.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0)) + F.sum(f"old_{name}").over(not_expired)
    known = own.unionByName(moved).unionByName(carried).select(
        "row", total("n").alias("n_24h"), total("amount").alias("amount_24h"),
        F.floor((F.col("at") - F.max("last").over(before)) / F.lit(1_000_000)).cast("bigint").alias("seconds_since_last"),
    )
    known = known.where(F.col("row").isNotNull()).select("row.*", "n_24h", "amount_24h", "seconds_since_last")
    # The timestamp is part of the key, so even a pair with very many payments is spread.
    pair = ["sending_address", "receiving_address"]
    first = rows.groupBy(*pair).agg(F.min("timestamp").alias("timestamp")).withColumn("_first", F.lit(True))
    joined = known.join(first, [*pair, "timestamp"], "left")
    return joined.select(*RAW_COLUMNS, "n_24h", "amount_24h", "seconds_since_last", F.col("_first").isNotNull().alias("new_receiver"))


def forwarded_payments(clean: DataFrame, least_percent: int = 90, hours: int = 24) -> DataFrame:
    """Payments that their receiver passes on: a later one within ``hours``, of at least ``least_percent`` of the amount and no more than it.

    Of several onward payments the earliest counts, then the larger amount,
    then the smaller address. Amounts are compared in whole cents.

    Payments meet by address, time slice and band of amounts. A slice is as
    long as the span and a band as wide as the tolerance, so a payment looks
    into two of either and a busy address is spread over its slices and bands.
    """
    at, cents = F.unix_micros("timestamp"), F.round(F.col("amount") * 100)
    # Slightly wider than the tolerance, so that rounding cannot skip a band.
    width = math.log(100 / least_percent) * 1.01
    band = F.floor(F.log(F.greatest(cents, F.lit(1.0))) / F.lit(width))
    rows = clean.where(F.col("timestamp").isNotNull() & (F.col("sending_address") != F.col("receiving_address")))
    rows = rows.select("sending_address", "receiving_address", "timestamp", "amount", at.alias("at"), cents.alias("cents"), _slice(at, hours * _HOUR).alias("slice"), band.alias("band"))
    # Both payments in and payments out come from these rows, which are cleaned only once.
    checkpoint_root(clean.sparkSession)
    rows = rows.checkpoint()
    # What a search depends on, so equal ones are made once, and the rest of a payment stays out of it.
    searched = rows.select(F.col("receiving_address").alias("address"), F.col("at").alias("in_at"), F.col("cents").alias("in_cents"), "slice", "band")
    searched = searched.withColumn("slice", F.explode(F.array("slice", F.col("slice") + 1)))
    searched = searched.withColumn("band", F.explode(F.array("band", F.col("band") - 1)))
    # Of equal payments of one instant only the first in order can be chosen.
    sent = rows.withColumnRenamed("sending_address", "address").groupBy("address", "slice", "band", "at", "cents").agg(
        F.min(F.struct((-F.col("amount")).alias("minus"), F.col("receiving_address").alias("to_address"))).alias("onward")
    )
    later = (F.col("at") > F.col("in_at")) & (F.col("at") <= F.col("in_at") + hours * _HOUR)
    fits = (F.col("cents") <= F.col("in_cents")) & (F.col("cents") * 100 >= F.col("in_cents") * least_percent)
    met = searched.join(sent, ["address", "slice", "band"]).where(later & fits)
    chosen = met.groupBy("address", "in_at", "in_cents").agg(F.min(F.struct("at", "onward")).alias("next"))
    received = rows.select(
        F.col("receiving_address").alias("address"), F.col("sending_address").alias("from_address"), F.col("timestamp").alias("received_at"),
        F.col("amount").alias("amount_in"), F.col("at").alias("in_at"), F.col("cents").alias("in_cents"),
    )
    return received.join(chosen, ["address", "in_at", "in_cents"]).select(
        "address", "from_address", "received_at", "amount_in", F.timestamp_micros("next.at").alias("sent_at"),
        F.col("next.onward.to_address").alias("to_address"), (-F.col("next.onward.minus")).alias("amount_out"),
    )


def _clean_cte() -> str:
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL

    return f'WITH clean AS ({CLEAN_ROWS_SQL}), dated AS (SELECT row_number() OVER () AS id, * FROM clean WHERE "timestamp" IS NOT NULL)'


# DuckDB equivalent: each payment held against every other one of its sender.
PAYMENTS_WITH_SENDER_PAST_SQL = f"""{_clean_cte()}
SELECT {", ".join(f'r."{c}"' for c in RAW_COLUMNS)},
    count(p.id) FILTER (WHERE p."timestamp" >= r."timestamp" - INTERVAL 24 HOUR) AS n_24h,
    coalesce(sum(p.amount) FILTER (WHERE p."timestamp" >= r."timestamp" - INTERVAL 24 HOUR), 0.0) AS amount_24h,
    CAST(epoch(any_value(r."timestamp")) - epoch(max(p."timestamp")) AS BIGINT) AS seconds_since_last,
    count(p.id) FILTER (WHERE p.receiving_address = r.receiving_address) = 0 AS new_receiver
FROM dated r LEFT JOIN dated p ON p.sending_address = r.sending_address AND p."timestamp" < r."timestamp"
GROUP BY r.id, {", ".join(f'r."{c}"' for c in RAW_COLUMNS)}
"""

# DuckDB equivalent: each payment held against everything that its receiver sends.
PAYMENTS_PASSED_ON_SQL = f"""{_clean_cte()},
moves AS (SELECT *, round(amount * 100) AS cents FROM dated WHERE sending_address <> receiving_address),
pairs AS (
    SELECT i.id, i.receiving_address AS address, i.sending_address AS from_address, i."timestamp" AS received_at, i.amount AS amount_in,
        o."timestamp" AS sent_at, o.receiving_address AS to_address, o.amount AS amount_out
    FROM moves i JOIN moves o ON o.sending_address = i.receiving_address AND o."timestamp" > i."timestamp"
        AND o."timestamp" <= i."timestamp" + INTERVAL 24 HOUR AND o.cents <= i.cents AND o.cents * 100 >= i.cents * 90
)
SELECT * EXCLUDE (id) FROM pairs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at, amount_out DESC, to_address) = 1
"""
