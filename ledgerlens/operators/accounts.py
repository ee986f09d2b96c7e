"""Money by address: monthly statements, and the trail of money that started at a marked payment."""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import utc_date
from ledgerlens.operators.running import running_extremes
from ledgerlens.session import checkpoint_in_place, shuffle_partitions, work_dir

_DAY = 86_400_000_000


def account_statements(clean: DataFrame) -> DataFrame:
    """One row per address and UTC month with payments: opening balance, received, sent, closing and lowest balance.

    Every address starts with 0 and may fall below it. Payments of one instant
    count together, so the lowest balance is one that stood after an instant.
    Rows without a timestamp are left out, and a payment to oneself counts as
    both received and sent.

    Balances run in slices of a day, which hold at most one row per instant.
    """
    side = lambda address, received, sent: F.struct(F.col(address).alias("address"), received.alias("received"), sent.alias("sent"))
    amount, nothing = F.col("amount"), F.lit(0.0)
    sides = F.explode(F.array(side("receiving_address", amount, nothing), side("sending_address", nothing, amount)))
    moves = clean.where(F.col("timestamp").isNotNull()).select("timestamp", utc_date("timestamp").alias("day"), sides.alias("side"))
    moves = moves.select("timestamp", "day", "side.*").withColumn("change", F.col("received") - F.col("sent"))
    days = running_extremes(moves, ["address"], "day", "timestamp", "change", totals=("received", "sent"))
    return days.groupBy("address", F.trunc("day", "month").alias("month")).agg(
        F.min_by("before", "day").alias("opening"), F.sum("received").alias("received"), F.sum("sent").alias("sent"),
        F.max_by("after", "day").alias("closing"), F.min("lowest").alias("lowest"),
    )


def _openings(arrived: DataFrame, span: int) -> DataFrame:
    """From when and until when arrived money lets its receiver's payments join the trail, by slices as long as ``span``.

    In the slice of an arrival, all payments after it join. In the next one, those up to the end of the span.
    """
    opening = lambda number, after, until: F.struct(number.alias("slice"), after.cast("long").alias("after"), until.cast("long").alias("until"))
    both = F.array(opening(F.col("slice"), F.col("at"), F.lit(None)), opening(F.col("slice") + 1, F.lit(None), F.col("at") + span))
    return arrived.select(F.col("receiving_address").alias("sending_address"), F.explode(both).alias("opening")).select("sending_address", "opening.*")


def money_trail(clean: DataFrame, mark: str = "high", days: int = 7) -> DataFrame:
    """Payments that may pass on money from a payment whose anomaly is ``mark``, with the fewest steps from one.

    Marked payments have ``steps`` 0. Another payment is on the trail if its
    sender received one on the trail before it, at most ``days`` earlier.
    Payments without a timestamp or to oneself are left out.

    Each round adds the payments that are one step further. What earlier rounds
    let through is kept as one row per paying address and time slice, the earliest
    start and the latest end, since nothing else matters for later payments. So
    a round meets the payments only where such a row has changed, and every
    payment is found once. Payments and these rows stay where they are from round
    to round; only what a round has found is shuffled. A round's finds are written to the shared folder.
    """
    spark, span = clean.sparkSession, days * _DAY
    folder = work_dir(spark, "money_trail", uuid.uuid4().hex)
    rows = clean.where(F.col("timestamp").isNotNull() & (F.col("sending_address") != F.col("receiving_address")))
    rows = rows.withColumn("at", F.unix_micros("timestamp"))
    moves = rows.groupBy("sending_address", "receiving_address", "at").agg(F.max(F.col("anomaly") == mark).alias("marked"))
    number = F.floor((F.col("at") - F.pmod("at", F.lit(span))) / F.lit(span))
    moves = checkpoint_in_place(moves.withColumn("slice", number).repartition(shuffle_partitions(spark), "sending_address", "slice"))

    def joins(after: str, until: str) -> Column:
        return F.coalesce(F.col("at") > F.col(after), F.lit(False)) | F.coalesce(F.col("at") <= F.col(until), F.lit(False))

    unknown = F.lit(None).cast("long")
    found = "sending_address string, receiving_address string, at bigint, slice bigint"
    place = ["sending_address", "slice"]
    slices = moves.select(*place).distinct().withColumns({"after": unknown, "until": unknown})
    openings = _openings(moves.where("marked"), span)
    for steps in count(1):
        fresh = openings.groupBy(*place).agg(F.min("after").alias("new_after"), F.max("until").alias("new_until"))
        opened = checkpoint_in_place(slices.join(fresh, place, "left").select(
            *place, F.least("after", "new_after").alias("after"), F.greatest("until", "new_until").alias("until"),
            F.col("after").alias("old_after"), F.col("until").alias("old_until"),
        ))
        changed = opened.where("coalesce(after < old_after, after IS NOT NULL) OR coalesce(until > old_until, until IS NOT NULL)")
        reached = moves.join(changed, place).where(joins("after", "until") & ~joins("old_after", "old_until"))
        path = f"{folder}/steps={steps}"
        reached.select("sending_address", "receiving_address", "at", "slice").write.parquet(path)
        arrived = spark.read.schema(found).parquet(path)
        if arrived.isEmpty():
            break
        slices, openings = opened.select(*place, "after", "until"), _openings(arrived, span)
    # A sender's payments of one instant are reached in the same round.
    times = spark.read.schema(f"{found}, steps int").parquet(folder).groupBy("sending_address", "at").agg(F.min("steps").alias("steps"))
    trail = rows.join(times, ["sending_address", "at"], "left").withColumn("steps", F.when(F.col("anomaly") == mark, 0).otherwise(F.col("steps")))
    return trail.where("steps IS NOT NULL").select("timestamp", "sending_address", "receiving_address", "amount", "anomaly", "steps")


def _clean_cte() -> str:
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL

    return f'clean AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({CLEAN_ROWS_SQL}) WHERE "timestamp" IS NOT NULL)'


# DuckDB equivalent: the balance after every instant of each address, then its months.
MONTHLY_STATEMENTS_SQL = f"""WITH {_clean_cte()},
moves AS (
    SELECT receiving_address AS address, "timestamp" AS moment, amount AS received, 0.0 AS sent FROM clean
    UNION ALL SELECT sending_address, "timestamp", 0.0, amount FROM clean
),
balances AS (SELECT *, sum(received - sent) OVER (PARTITION BY address ORDER BY moment) AS balance FROM moves)
SELECT address, CAST(date_trunc('month', moment) AS DATE) AS month, arg_max(balance, moment) - sum(received) + sum(sent) AS opening,
    sum(received) AS received, sum(sent) AS sent, arg_max(balance, moment) AS closing, min(balance) AS lowest
FROM balances GROUP BY 1, 2
"""

# DuckDB equivalent: every chain of payments that starts at a marked one.
PAYMENTS_AFTER_HIGH_ANOMALIES_SQL = f"""WITH RECURSIVE {_clean_cte()},
moves AS MATERIALIZED (SELECT * FROM clean WHERE sending_address <> receiving_address),
trail(id, steps) AS (
    SELECT id, 0 FROM moves WHERE anomaly = 'high'
    UNION
    SELECT o.id, t.steps + 1 FROM trail t JOIN moves i ON i.id = t.id JOIN moves o ON o.sending_address = i.receiving_address
        AND o."timestamp" > i."timestamp" AND o."timestamp" <= i."timestamp" + INTERVAL 7 DAY AND o.anomaly <> 'high'
)
SELECT m."timestamp", m.sending_address, m.receiving_address, m.amount, m.anomaly, s.steps
FROM moves m JOIN (SELECT id, min(steps) AS steps FROM trail GROUP BY id) s USING (id)
"""
