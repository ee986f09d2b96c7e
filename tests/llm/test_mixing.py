from collections import defaultdict

import pytest

from ledgerlens.llm.mixing import mix_sources, plan_mix
from tests.llm.rows import SCHEMA, documents


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what exceeds a limit is shared again among the others."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        rate = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if weight[s] * rate > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * rate for s in open_sources}
        target |= {s: float(most * sizes[s]) for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_sources -= over
    return target


def test_sources_reach_their_targets(spark):
    sources = (["b"] * 200 + ["a"] * 5 + ["é"] * 60 + [None] * 30 + ["Z"] * 10) * 2
    texts = [" ".join(["word"] * (1 + i * 37 % 90)) for i in range(len(sources))]
    texts[3], texts[4], texts[5] = None, "", "word " * 3000
    docs = documents(spark, texts, sources)
    rows = plan_mix(docs).collect()
    size = {i: len((t or "").split()) for i, t in enumerate(texts, 1)}
    source_size, taken = defaultdict(int), defaultdict(int)
    for i, s in enumerate(sources, 1):
        source_size[s] += size[i]
    targets = expected_targets(source_size)
    for r in rows:
        s = sources[r.doc_id - 1]
        assert (r.size, r.source_size) == (size[r.doc_id], source_size[s]) and r.target == pytest.approx(targets[s])
        assert r.taken <= 3 * r.size and (r.taken == 0 if r.size == 0 else r.taken % r.size == 0)
        taken[s] += r.taken
    assert len(rows) == len(texts) and sum(targets.values()) == pytest.approx(sum(size.values()))
    for s, target in targets.items():
        assert target - 90 <= taken[s] <= target + 1e-6, s
    again = {r.doc_id: r.taken for r in plan_mix(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}

    mix = defaultdict(int)
    for r in mix_sources(docs).collect():
        assert r.gone == f"extra {r.doc_id}" and r.text == texts[r.doc_id - 1]
        mix[r.doc_id] += size[r.doc_id]
    assert mix == {i: n for i, n in again.items() if n}


def test_draws_until_no_document_fits(spark):
    """Sizes are powers of two, so the gap left by one pass takes many more to fill."""
    sizes = [2 ** (i % 12) for i in range(240)] + [5000]
    docs = documents(spark, ["w " * size for size in sizes], ["a"] * 240 + ["b"])
    rows = plan_mix(docs, weights=(1, 1)).collect()
    for source in ("a", "b"):
        own = [r for r in rows if (r.doc_id > 240) == (source == "b")]
        whole = own[0].target // own[0].source_size
        left = own[0].target - sum(r.taken for r in own)
        assert left >= 0 and all(r.size > left for r in own if r.taken == whole * r.size)


def test_empty_table_and_no_words(spark):
    assert plan_mix(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [r.taken for r in plan_mix(documents(spark, [None, "", " "])).collect()] == [0, 0, 0]
