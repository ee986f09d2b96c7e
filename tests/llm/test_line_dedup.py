from collections import defaultdict

from ledgerlens.llm.line_dedup import drop_shared_lines
from tests.llm.rows import SCHEMA, documents

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FOOTER = "All rights reserved by the owners"


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(A_TO_Z)


def expected(texts, min_docs=3, min_chars=20):
    holders = defaultdict(set)
    for i, text in enumerate(texts, 1):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in enumerate(texts, 1):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_shared_lines_stay_in_the_largest_document_only(spark):
    texts = [
        f"one\n{FOOTER}",
        f"\t {FOOTER.upper()} \r\ntwo\n",
        f"{FOOTER}\n{FOOTER}\nthree",
        None,
        "",
        "short\nshort",
        "short",
        "short",
        "a line that only two documents hold",
        "a line that only two documents hold",
        "ÉCOLE a line with an accent in front",
        "école a line with an accent in front",
        "École a line with an accent in front",
        "\n".join(f"line number {i} of a very long text" for i in range(3000)),
        "\n".join(f"line number {i} of a very long text" for i in range(0, 3000, 2)),
        "\n".join(f"line number {i} of a very long text" for i in range(0, 3000, 3)),
    ]
    for batches in (1, 5):
        got = drop_shared_lines(documents(spark, texts), batches=batches).collect()
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == expected(texts)
        assert all(r.gone == f"extra {r.doc_id}" for r in got)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(i, FOOTER, None, None, None, None) for i in (None, 7, 7, 3)]
    got = drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in got) == [(0, 1), (3, 1), (7, 0), (7, 0)]


def test_empty_table(spark):
    got = drop_shared_lines(spark.createDataFrame([], SCHEMA))
    assert got.collect() == [] and got.columns[:2] == ["doc_id", "text"]
