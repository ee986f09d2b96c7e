import hashlib
from collections import defaultdict

import pyarrow as pa

from ledgerlens.llm.exact_dedup import _chain_texts, mark_copies, split_buckets
from tests.llm.rows import SCHEMA, documents

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_groups_of_equal_texts(spark):
    texts = ["Same text", "same TEXT", "same text ", None, "", "École", "école", "x" * 300_000, "x" * 300_000 + "y"]
    texts += ["hot copy"] * 500 + [f"text {i % 40}" for i in range(200)]
    groups = defaultdict(list)
    for i, text in enumerate(texts, 1):
        groups[(text or "").translate(A_TO_Z)].append(i)
    want = {}
    for text, ids in groups.items():
        want |= {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    for sizes in ({}, {"bucket_bytes": 200, "max_depth": 6}):
        got = mark_copies(documents(spark, texts), **sizes).collect()
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
        assert all(r.gone == f"extra {r.doc_id}" for r in got)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(i, "a", None, None, None, None) for i in (None, 7, 7, 3)] + [(None, "b", None, None, None, None)]
    got = mark_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text, r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        ("a", 0, 7, 4, False), ("a", 3, 7, 4, False), ("a", 7, 7, 4, True), ("a", 7, 7, 4, True), ("b", 0, 0, 1, True),
    ]
    assert mark_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_only_overfull_buckets_split():
    assert split_buckets({}, 4, 10) == [0]
    assert split_buckets({0: 8, 15: 8}, 4, 10) == [0, 1]
    assert split_buckets({0: 8, 4: 8, 15: 8}, 4, 10) == [0, 1, 2, 2]
    assert split_buckets({3: 50}, 2, 10) == [0, 0, 1, 2]


def test_colliding_fingerprints_stay_apart():
    names = ["bucket", "fingerprint", "text", "keep_id", "group_size"]
    first = pa.RecordBatch.from_pydict(dict(zip(names, [[0, 0], [5, 5], ["a", "b"], [1, 2], [1, 1]])))
    second = pa.RecordBatch.from_pydict(dict(zip(names, [[0, 0], [5, 6], ["a", "c"], [9, 3], [4, 1]])))
    got = [tuple(r.values())[3:] for b in _chain_texts(iter([first, second])) for r in b.to_pylist()]
    assert got == [(9, 5), (2, 1), (3, 1)]
