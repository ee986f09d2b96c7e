import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm.hard_negatives import bit_planes, inner_products, mine_hard_negatives

SCHEMA = "id long, label long, vector array<long>, rank string"


def brute_force(rows, is_anchor, positives=5, negatives=3):
    """Every anchor against every row, with Python's own numbers."""
    found = set()
    usable = [(i, l, v) for i, l, v, _ in rows if i is not None and l is not None and v is not None and None not in v]
    for anchor, label, vector in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, l, v in usable if i != anchor)
        for minus, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fitting = [row for row in scored if row[2] != label and 50 * -minus <= 100 * -row[0] <= 95 * -minus]
            found |= {(anchor, positive, n, i, -minus, -s) for n, (s, i, _) in enumerate(fitting[:negatives], 1)}
    return found


def test_scores_are_exact_inner_products():
    random_numbers = np.random.default_rng(1)
    anchors, rows = (random_numbers.integers(-300, 301, (n, 24)) for n in (150, 1100))
    assert (inner_products(anchors, bit_planes(rows, 10)) == anchors @ rows.T).all()


def test_same_as_comparing_everything(spark, monkeypatch):
    from ledgerlens.llm import hard_negatives

    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 40)
    numbers = random.Random(5)
    # Few distinct components, so that many scores are equal; label 0 holds most rows.
    rows = [(i, numbers.choice([0, 0, 0, 1, 2]), [numbers.randint(-3, 4) for _ in range(11)], "x") for i in range(200)]
    rows += [(200, 3, [5] * 11, None), (201, None, [1] * 11, None), (202, 1, None, None), (205, 1, [1, None], None), (None, 1, [1], None)]
    rows += [(210, 1, [9, 9], None), (215, 1, [], None)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 5 == 0)
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert len(want) > 200 and sorted(map(tuple, got.collect())) == sorted(want)


def test_repeated_rows_count_once(spark):
    rows = [(5, 1, [4, 4], None)] * 2 + [(6, 1, [4, 5], None)] * 2 + [(7, 2, [4, 4], None)] * 3
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 5).collect()
    assert [tuple(r) for r in got] == [(5, 6, 1, 7, 36, 32)]


def test_nothing_to_compare(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") == 5).collect() == []
    assert mine_hard_negatives(spark.createDataFrame([(5, 1, [1], None)], SCHEMA), F.col("id") == 6).collect() == []
