"""Graph jobs against plain-Python computations, sketch guarantees, and model quality."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.operators import graph, sketches
from ledgerlens.plans import jobs
from ledgerlens.plans.quality_log import append_scorecard
from ledgerlens.operators.quality import quality_report


def _edges(clean):
    return [(r.sending_address, r.receiving_address, r.amount) for r in clean.select(
        "sending_address", "receiving_address", "amount").collect()]


def test_components_match_union_find(spark, data_dir):
    clean = jobs.clean_table(spark, data_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, r, _ in _edges(clean):
        a, b = find(s), find(r)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.address: (r.component, r.size) for r in graph.connected_components(clean).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    # Made-up chain of 40 addresses plus a separate pair: many rounds of label passing would be needed.
    rows = [(f"a{i:03d}", f"a{i + 1:03d}", 1.0) for i in range(40)] + [("z1", "z2", 1.0), ("z3", "z3", 1.0)]
    df = spark.createDataFrame(rows, "sending_address string, receiving_address string, amount double")
    got = {r.address: (r.component, r.size) for r in graph.connected_components(df).collect()}
    assert got["a040"] == ("a000", 41) and got["z2"] == ("z1", 2) and got["z3"] == ("z3", 1)


def test_pagerank_matches_power_iteration(spark, small_dir):
    clean = jobs.clean_table(spark, small_dir)
    weights = {}
    for s, r, a in _edges(clean):
        weights[(s, r)] = weights.get((s, r), 0.0) + a
    nodes = sorted({n for pair in weights for n in pair})
    index = {n: i for i, n in enumerate(nodes)}
    out = [0.0] * len(nodes)
    for (s, _), w in weights.items():
        out[index[s]] += w
    n = len(nodes)
    rank = [1.0 / n] * n
    for _ in range(300):
        dangling = sum(rank[i] for i in range(n) if out[i] == 0)
        nxt = [0.15 / n + 0.85 * dangling / n] * n
        for (s, r), w in weights.items():
            nxt[index[r]] += 0.85 * rank[index[s]] * w / out[index[s]]
        rank = nxt
    got = {r.address: r.rank for r in graph.address_rank(clean).collect()}
    assert len(got) == n
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for node, i in index.items():
        assert math.isclose(got[node], rank[i], rel_tol=1e-6, abs_tol=1e-9)


def test_quantiles_within_rank_tolerance(spark, data_dir):
    clean = jobs.clean_table(spark, data_dir)
    amounts = {}
    for r in clean.select("transaction_type", "amount").collect():
        amounts.setdefault(r.transaction_type, []).append(r.amount)
    for r in sketches.approx_amount_quantiles(clean).collect():
        values = sorted(amounts[r.transaction_type])
        n = len(values)
        lo = sum(1 for v in values if v < r.amount)
        hi = sum(1 for v in values if v <= r.amount)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_stratified_sample_reproducible_and_sized(spark, data_dir):
    raw = jobs.raw_table(spark, data_dir)
    first = sorted(map(tuple, sketches.stratified_sample(raw, 0.2, seed=5).collect()), key=repr)
    again = sorted(map(tuple, sketches.stratified_sample(raw.repartition(3), 0.2, seed=5).collect()), key=repr)
    assert first == again
    other = sketches.stratified_sample(raw, 0.2, seed=6).count()
    assert other != len(first) or sorted(map(tuple, sketches.stratified_sample(raw, 0.2, seed=6).collect()), key=repr) != first
    per_region = {r.location_region: r["count"] for r in jobs.clean_table(spark, data_dir).groupBy("location_region").count().collect()}
    sampled = {}
    for row in first:
        sampled[row[5]] = sampled.get(row[5], 0) + 1
    for region, m in per_region.items():
        expect = 0.2 * m
        assert abs(sampled.get(region, 0) - expect) <= 4 * math.sqrt(expect * 0.8) + 1


def test_quality_log_appends(spark, small_dir):
    card = quality_report(jobs.raw_table(spark, small_dir))
    url = "jdbc:derby:memory:ledgerlens_test_log;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    append_scorecard(card, url, "data_quality_logs", props)
    log = append_scorecard(card, url, "data_quality_logs", props).collect()
    assert len(log) == 2 and tuple(log[-1]) == tuple(card.first())


def _power_iteration(edges):
    weights = {}
    for s, r, a in edges:
        weights[(s, r)] = weights.get((s, r), 0.0) + a
    nodes = sorted({n for pair in weights for n in pair})
    index = {n: i for i, n in enumerate(nodes)}
    out = [0.0] * len(nodes)
    for (s, _), w in weights.items():
        out[index[s]] += w
    n = len(nodes)
    rank = [1.0 / n] * n
    for _ in range(300):
        dangling = sum(rank[i] for i in range(n) if out[i] == 0)
        nxt = [0.15 / n + 0.85 * dangling / n] * n
        for (s, r), w in weights.items():
            nxt[index[r]] += 0.85 * rank[index[s]] * w / out[index[s]]
        rank = nxt
    return {node: rank[i] for node, i in index.items()}


def test_monthly_pagerank_matches_power_iteration(spark, small_dir):
    clean = jobs.clean_table(spark, small_dir).where(F.col("timestamp").isNotNull())
    by_month = {}
    for r in clean.select("timestamp", "sending_address", "receiving_address", "amount").collect():
        month = r.timestamp.replace(day=1).date()
        by_month.setdefault(month, []).append((r.sending_address, r.receiving_address, r.amount))
    got = {}
    for r in graph.address_rank_by_month(clean).collect():
        got.setdefault(r.month, {})[r.address] = r.rank
    assert set(got) == set(by_month)
    for month, edges in by_month.items():
        want = _power_iteration(edges)
        assert set(got[month]) == set(want)
        assert math.isclose(sum(got[month].values()), 1.0, rel_tol=1e-9)
        for node, value in want.items():
            assert math.isclose(got[month][node], value, rel_tol=1e-6, abs_tol=1e-9)
