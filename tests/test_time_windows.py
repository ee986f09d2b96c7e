"""Bucketed time-window searches against brute force, with rows placed across bucket edges.

The rows are made up for the test; a small bucket size makes most windows cross
a bucket boundary, which is where the overlap copies matter.
"""

import datetime as dt
import random

from pyspark.sql import types as T

from ledgerlens.operators.analytics import rapid_repeats, sender_bursts

SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("sending_address", T.StringType()),
        T.StructField("receiving_address", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

BASE = dt.datetime(2024, 3, 1, 23, 50, 0)


def make_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        sender = rng.choice(["a", "a", "a", "b", "c"])
        receiver = rng.choice(["x", "y"])
        amount = rng.choice([1.0, 2.0])
        ts = BASE + dt.timedelta(seconds=rng.randint(0, 4000))
        rows.append((ts, sender, receiver, amount))
    rows.append((None, "a", "x", 1.0))
    rows.append((BASE, "a", "x", 1.0))
    rows.append((BASE, "a", "x", 1.0))
    return rows


def brute_repeats(rows, within=60):
    out = []
    dated = [r for r in rows if r[0] is not None]
    for i, (ts, s, r, a) in enumerate(dated):
        earlier = [
            t2 for j, (t2, s2, r2, a2) in enumerate(dated)
            if (s2, r2, a2) == (s, r, a) and (t2 < ts or (t2 == ts and j < i))
        ]
        if earlier:
            gap = (ts - max(earlier)).total_seconds()
            if gap <= within:
                out.append((s, r, a, ts, int(gap)))
    return sorted(out)


def brute_bursts(rows, min_rows, span=3600):
    by_sender = {}
    for ts, s, _, _ in rows:
        if ts is not None:
            by_sender.setdefault(s, []).append(ts)
    out = []
    for s, times in by_sender.items():
        counts = [(sum(1 for u in times if t <= u < t + dt.timedelta(seconds=span)), t) for t in times]
        best = max(c for c, _ in counts)
        if best >= min_rows:
            out.append((s, best, min(t for c, t in counts if c == best)))
    return sorted(out)


def test_rapid_repeats_match_brute_force(spark):
    for seed in range(3):
        rows = make_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        got = sorted(tuple(r) for r in rapid_repeats(df, bucket_micros=300_000_000).collect())
        assert got == brute_repeats(rows)
        default = sorted(tuple(r) for r in rapid_repeats(df).collect())
        assert default == got


def test_sender_bursts_match_brute_force(spark):
    for seed in range(3):
        rows = make_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA)
        for min_rows in (5, 100):
            want = brute_bursts(rows, min_rows)
            got = sorted(tuple(r) for r in sender_bursts(df, min_rows=min_rows, bucket_micros=900_000_000).collect())
            assert got == want
            got_day = sorted(tuple(r) for r in sender_bursts(df, min_rows=min_rows).collect())
            assert got_day == want
