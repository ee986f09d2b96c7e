"""Exact in-group ranks against brute force, with skewed groups and many ties (made-up values)."""

import random

from ledgerlens.operators.ranking import lower_median, value_ranks


def test_value_ranks_and_median_match_brute_force(spark):
    rng = random.Random(3)
    rows = [("big", float(rng.randint(0, 300))) for _ in range(3000)]
    rows += [("big", 7.0)] * 500 + [("small", 1.0), ("small", 2.0), ("one", 5.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): (r.n, r.below, r.total) for r in value_ranks(df, ["g"], "v", buckets=16).collect()}
    by_group = {}
    for g, v in rows:
        if v is not None:
            by_group.setdefault(g, []).append(v)
    want = {}
    for g, values in by_group.items():
        for v in set(values):
            want[(g, v)] = (values.count(v), sum(1 for x in values if x < v), len(values))
    assert got == want
    medians = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    for g, values in by_group.items():
        ordered = sorted(values)
        assert medians[g] == ordered[(len(ordered) + 1) // 2 - 1]
