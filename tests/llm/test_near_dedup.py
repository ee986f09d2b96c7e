import numpy as np

from ledgerlens.llm.near_dedup import dart_signatures, near_classes
from tests.llm.rows import SCHEMA, documents


def test_classes_of_near_copies(spark):
    base = [f"w{i}" for i in range(200)]
    edited = [" ".join(["new", str(k), *base[: 100 + k], "x", *base[101 + k :]]) for k in range(40)]
    cut = " ".join(base[:120])
    texts = [" ".join(base), *edited, cut, None, "", " ", "one two", "one  two\n", "two one", " ".join(f"v{i}" for i in range(30_000))]
    got = near_classes(documents(spark, texts)).collect()
    keep = {r.doc_id: (r.keep_id, r.class_size, r.kept) for r in got}
    assert len(got) == len(texts) and all(r.gone == f"extra {r.doc_id}" for r in got)
    assert all(keep[i] == (41, 41, i == 41) for i in range(1, 42))
    assert keep[46] == (47, 2, False) and keep[47] == (47, 2, True)
    assert all(keep[i] == (i, 1, True) for i in (42, 43, 44, 45, 48, 49))


def test_near_copies_that_resemble_no_leader(spark):
    # Texts of common clauses: with one coordinate to a band, most texts of a bucket are unlike each other.
    rng = np.random.default_rng(3)
    clauses = [" ".join(f"c{i}w{k}" for k in range(12)) for i in range(24)]
    texts = []
    for pair in range(100):
        chosen = [clauses[i] for i in sorted(rng.choice(24, 12, replace=False))]
        texts += [" ".join([*chosen, *(f"p{pair}w{k}" for k in range(30)), f"end{side}"]) for side in range(2)]
    got = {r.doc_id: r.keep_id for r in near_classes(documents(spark, texts), bands=8, rows=1).collect()}
    assert got == {i: i + i % 2 for i in range(1, 201)}


def test_repeated_rows_and_empty_table(spark):
    rows = [(i, "a b c d e f", None, None, None, None) for i in (None, 7, 7, 3)]
    got = near_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.class_size, r.kept) for r in got) == [(0, 7, 4, False), (3, 7, 4, False), (7, 7, 4, True), (7, 7, 4, True)]
    assert near_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_near_copies_without_ids(spark):
    base = " ".join(f"w{i}" for i in range(100))
    rows = [(i, text, None, None, None, None) for i, text in ((None, base), (None, f"{base} x"), (5, f"{base} y"))]
    got = near_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.keep_id, r.class_size, r.kept) for r in got) == [(0, 5, 3, False), (0, 5, 3, False), (5, 5, 3, True)]


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 300).astype(np.uint64)
    first, second = rng.integers(1, 5, 300), rng.integers(1, 5, 300)
    want = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    owner = np.repeat([0, 1], 300)
    found = dart_signatures(np.concatenate([items, items]), np.concatenate([first, second]), owner, 2, 4000)
    assert abs((found[0] == found[1]).mean() - want) < 0.04
