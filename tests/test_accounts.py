"""Statements, the trail of marked money and column drift against plain loops, with busy addresses and long chains."""

import datetime as dt
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.accounts import account_statements, money_trail
from ledgerlens.operators.drift import NUMBERS, TEXTS, column_drift
from ledgerlens.operators.running import running_extremes
from ledgerlens.schema import RAW_COLUMNS, TRANSACTION_SCHEMA
from tests.compare import normalize
from tests.test_history import START, busy_payments, payment


@pytest.mark.parametrize("seed", [5, 6])
def test_statements_equal_a_loop(spark, seed):
    rows = busy_payments(seed) + [payment(START + dt.timedelta(days=70), "busy", "late", 1000.0)]
    balances, months = Counter(), {}
    for instant in sorted({r[0] for r in rows if r[0]}):
        now = [r for r in rows if r[0] == instant]
        month = dt.date(instant.year, instant.month, 1)
        touched = {r[1] for r in now} | {r[2] for r in now}
        for address in touched:
            own = months.setdefault((address, month), {"opening": balances[address], "received": 0.0, "sent": 0.0, "lowest": float("inf")})
            own["received"] += sum(r[3] for r in now if r[2] == address)
            own["sent"] += sum(r[3] for r in now if r[1] == address)
            balances[address] += sum(r[3] for r in now if r[2] == address) - sum(r[3] for r in now if r[1] == address)
            own["closing"] = balances[address]
            own["lowest"] = min(own["lowest"], balances[address])
    got = {(r.address, r.month): r.asDict() for r in account_statements(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()}
    assert got.keys() == months.keys()
    for key, own in months.items():
        assert {name: round(got[key][name], 6) for name in own} == {name: round(value, 6) + 0.0 for name, value in own.items()}


def trail_by_loop(rows, days=7):
    """Fewest steps of each payment, by going through the payments in time order."""
    rows = sorted((r for r in rows if r[0] and r[1] != r[2]), key=lambda r: r[0])
    steps = []
    for i, row in enumerate(rows):
        before = [steps[j] for j in range(i) if steps[j] is not None and rows[j][2] == row[1] and rows[j][0] < row[0] <= rows[j][0] + dt.timedelta(days=days)]
        steps.append(0 if row[12] == "high" else min(before) + 1 if before else None)
    return [(*row[:4], row[12], n) for row, n in zip(rows, steps) if n is not None]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_trail_equals_a_loop(spark, seed):
    numbers = random.Random(seed)
    names = ["busy"] * 5 + [f"a{i}" for i in range(25)]
    rows = []
    for _ in range(500):
        at = START + dt.timedelta(hours=12 * numbers.randint(0, 160))
        row = payment(at, numbers.choice(names), numbers.choice(names), 10.0)
        rows.append((*row[:12], "high" if numbers.random() < 0.03 else "low"))
    rows += rows[:20] + [payment(None, "busy", "a1", 1.0)]
    want = trail_by_loop(rows)
    got = money_trail(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    assert max(row[5] for row in want) > 2
    assert sorted(normalize(got), key=repr) == sorted(normalize(want), key=repr)


def test_trail_follows_a_long_chain_and_keeps_its_limits(spark):
    """Each hand waits the full seven days; one that waits a second longer, or pays at the same instant, ends the trail."""
    week = dt.timedelta(days=7)
    chain = [payment(START + i * week, f"h{i}", f"h{i + 1}", 5.0) for i in range(12)]
    chain[0] = (*chain[0][:12], "high")
    over = payment(START + 12 * week + dt.timedelta(seconds=1), "h12", "late", 5.0)
    same = payment(START + 3 * week, "h4", "early", 5.0)
    got = money_trail(spark.createDataFrame([*chain, over, same], TRANSACTION_SCHEMA)).collect()
    assert sorted((row.steps, row.sending_address) for row in got) == [(i, f"h{i}") for i in range(12)]


def test_trail_without_marked_payments_is_empty(spark):
    assert money_trail(spark.createDataFrame([payment(START, "a", "b", 1.0)], TRANSACTION_SCHEMA)).collect() == []
    assert money_trail(spark.createDataFrame([], TRANSACTION_SCHEMA)).collect() == []


def test_drift_equals_a_loop(spark):
    """Months with a gap between them, one of which has no risk scores at all."""
    numbers = random.Random(8)
    rows = []
    for month, size in ((1, 60), (2, 90), (5, 40), (6, 40)):
        for _ in range(size):
            risk = None if month == 5 or numbers.random() < 0.1 else numbers.choice([-3.5, 0.0, 0.25, 50.0, 1e6])
            kind, amount = numbers.choice(["sale", "refund"] + ["gift"] * (month == 2)), round(numbers.lognormvariate(3, month / 3), 2)
            at = dt.datetime(2024, month, numbers.randint(1, 28), tzinfo=dt.timezone.utc)
            rows.append((at, "a", "b", amount, kind, "Asia", "10.0", numbers.randint(1, 4), 1.5, "steady", "new", risk, "low"))
    months = {m: [r for r in rows if r[0].month == m] for m in (1, 2, 5, 6)}
    want = {}
    for earlier, month in ((1, 2), (2, 5), (5, 6)):
        for name in (*NUMBERS, *TEXTS):
            place = RAW_COLUMNS.index(name)
            old, new = ([r[place] for r in months[m] if r[place] is not None] for m in (earlier, month))
            if not old or not new:
                drift = None
            elif name in NUMBERS:
                drift = max(abs(sum(x <= v for x in new) / len(new) - sum(x <= v for x in old) / len(old)) for v in old + new)
            else:
                drift = sum(abs(new.count(v) / len(new) - old.count(v) / len(old)) for v in set(old + new)) / 2
            want[dt.date(2024, month, 1), name] = drift if drift is None else round(drift, 9)
    got = column_drift(spark.createDataFrame(rows, TRANSACTION_SCHEMA)).collect()
    assert {(r.month, r.column_name): r.drift if r.drift is None else round(r.drift, 9) for r in got} == want
    assert want[dt.date(2024, 5, 1), "risk_score"] is None and want[dt.date(2024, 2, 1), "location_region"] == 0


def test_a_long_group_runs_in_many_tasks(spark):
    rows = spark.range(20_000).selectExpr("'one' || id div 1000000 AS name", "id", "id div 100 AS slice", "CAST(id % 7 - 3 AS DOUBLE) AS step")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        slices = running_extremes(rows, ["name"], "slice", "id", "step")
        plan = slices._jdf.queryExecution().executedPlan().toString()
        got = slices.orderBy("slice").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Rows are ordered within name and slice; only the table of slices is ordered by name alone.
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert [re.findall("name|slice|id", shuffle) for shuffle in shuffles] == [["name"], ["name", "slice"]]
    running, total = [], 0
    for i in range(20_000):
        total += i % 7 - 3
        running.append(total)
    assert [(r.lowest, r.highest, r.after) for r in got] == [(min(part), max(part), part[-1]) for part in (running[i : i + 100] for i in range(0, 20_000, 100))]
