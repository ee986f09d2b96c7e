"""The feed's past against a replay message by message, and payments of busy addresses against plain loops."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.history import as_of, monthly_restatement, transaction_history
from ledgerlens.operators.payments import forwarded_payments, sender_history
from ledgerlens.schema import FEED_SCHEMA, RAW_COLUMNS, TRANSACTION_SCHEMA
from tests.compare import normalize

START = dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc)


def payment(at, sender, receiver, amount, kind="sale"):
    return (at, sender, receiver, amount, kind, "Asia", "10.0", 3, 1.5, "steady", "new", 50.0, "low")


def random_feed(seed):
    """Messages out of order, with redeliveries and several versions at one instant."""
    numbers = random.Random(seed)
    messages = []
    for txn in range(60):
        for version in range(1, numbers.randint(1, 4) + 1):
            amount = numbers.choice([None, float("nan"), -1.0, 10.0, 20.0])
            for _ in range(numbers.randint(1, 2)):
                arrival = START + dt.timedelta(hours=numbers.randint(0, 90))
                event = START + dt.timedelta(hours=numbers.randint(0, 60))
                messages.append((txn, version, arrival, *payment(event, "a", "b", amount, numbers.choice(["sale", "refund"]))))
    # Rows with the same id, version and arrival are copies.
    unique = {row[:3]: row for row in messages}
    rows = [*unique.values(), *list(unique.values())[:20]]
    numbers.shuffle(rows)
    return rows


def known_at(rows, instant, strictly_before=False):
    """The current version of each transaction, by going through all messages up to an instant."""
    current = {}
    for row in sorted(rows, key=lambda row: row[2]):
        if row[2] < instant or row[2] == instant and not strictly_before:
            if row[0] not in current or row[1] > current[row[0]][1]:
                current[row[0]] = row
    return current


@pytest.mark.parametrize("seed", [1, 2])
def test_any_past_state_equals_a_replay(spark, seed):
    rows = random_feed(seed)
    history = transaction_history(spark.createDataFrame(rows, FEED_SCHEMA)).cache()
    for hours in (0, 1, 17, 40, 90, 500):
        instant = START + dt.timedelta(hours=hours)
        want = [(r[0], r[1], *r[3:]) for r in known_at(rows, instant).values()]
        got = as_of(history, instant).select("txn_id", "version", *RAW_COLUMNS).collect()
        assert sorted(normalize(got), key=repr) == sorted(normalize(want), key=repr)
    periods = {}
    for row in history.collect():
        periods.setdefault(row.txn_id, []).append(row)
    for own in periods.values():
        own.sort(key=lambda row: row.valid_from)
        assert [row.valid_to for row in own] == [row.valid_from for row in own[1:]] + [None]
        assert [row.version for row in own] == sorted({row.version for row in own})


@pytest.mark.parametrize("seed", [1, 2])
def test_restatement_equals_a_replay_month_by_month(spark, seed):
    rows = random_feed(seed)
    views = {}
    for month, close in ((dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)), (dt.date(2024, 2, 1), dt.datetime(2024, 3, 1))):
        figures = []
        for instant in (close.replace(tzinfo=dt.timezone.utc), START + dt.timedelta(days=999)):
            sales = [r[6] for r in known_at(rows, instant, True).values() if r[3].month == month.month and r[7] == "sale" and (r[6] or 0) > 0]
            figures += [len(sales), sum(sales)]
        views[month] = tuple(figures)
    got = monthly_restatement(transaction_history(spark.createDataFrame(rows, FEED_SCHEMA))).collect()
    assert {row.month: tuple(row)[1:] for row in got} == views


def test_restatement_reads_the_feed_once(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/txn_feed.parquet")
    plan = monthly_restatement(transaction_history(feed))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1


def busy_payments(seed):
    """One address sends most payments, many at the same instants and of similar amounts."""
    numbers = random.Random(seed)
    names = ["busy"] * 6 + ["b", "c", "d"]
    times = [START + dt.timedelta(minutes=20 * numbers.randint(0, 250)) for _ in range(250)]
    rows = [payment(at, numbers.choice(names), numbers.choice(names), float(numbers.choice([90, 95, 99.995, 100, 111.11, 0.004]))) for at in times]
    return rows + rows[:10] + [payment(None, "busy", "b", 5.0)]


@pytest.mark.parametrize("seed", [3, 4])
def test_sender_history_equals_a_loop(spark, seed):
    rows = busy_payments(seed)
    want = []
    for row in rows:
        if row[0] is None:
            continue
        earlier = [r for r in rows if r[0] and r[1] == row[1] and r[0] < row[0]]
        recent = [r[3] for r in earlier if r[0] >= row[0] - dt.timedelta(hours=24)]
        last = int((row[0] - max(r[0] for r in earlier)).total_seconds()) if earlier else None
        want.append((*row, len(recent), round(sum(recent), 6), last, row[2] not in {r[2] for r in earlier}))
    got = sender_history(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).withColumn("amount_24h", F.round("amount_24h", 6))
    assert sorted(normalize(got.collect()), key=repr) == sorted(normalize(want), key=repr)


@pytest.mark.parametrize("seed", [3, 4])
def test_forwarded_payments_equal_a_loop(spark, seed):
    rows = [r for r in busy_payments(seed) if r[0] and r[1] != r[2]]
    cents = lambda amount: int(amount * 100 + 0.5)
    want = []
    for at, sender, receiver, amount, *_ in rows:
        onward = [
            (r[0], -r[3], r[2]) for r in rows
            if r[1] == receiver and at < r[0] <= at + dt.timedelta(hours=24) and cents(amount) * 90 <= cents(r[3]) * 100 <= cents(amount) * 100
        ]
        if onward:
            sent_at, minus, to = min(onward)
            want.append((receiver, sender, at, amount, sent_at, to, -minus))
    got = forwarded_payments(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    assert len(want) > 50 and sorted(normalize(got), key=repr) == sorted(normalize(want), key=repr)


def test_a_busy_sender_is_spread_over_tasks(spark):
    rows = spark.range(4000).selectExpr("timestamp_seconds(1700000000 + id * 600) AS timestamp", "'busy' AS sending_address", "'b' || id % 9 AS receiving_address", "1.0D AS amount")
    rows = rows.selectExpr("*", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in TRANSACTION_SCHEMA.fields[4:]])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in sender_history(rows).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 8 and max(sizes) < 1000
