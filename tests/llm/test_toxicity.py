import numpy as np

from ledgerlens.llm.toxicity import fit_chain, fit_linear, judge_toxicity, predict
from tests.llm.rows import SCHEMA, documents


def test_unlabelled_toxic_texts_are_found(spark):
    # Made-up insults, so that only the labels can tell which words are toxic.
    clean = [f"the river {i} runs past mill {i % 17} and garden {i % 13}" for i in range(200)]
    toxic = [f"{text} you {('grobnik', 'Flarp')[i % 2]}" + " grobnik" * (i % 5) for i, text in enumerate(clean[:60])]
    texts = clean + toxic + [None, "", "river " * 100_000]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "INT(doc_id BETWEEN 201 AND 260) AS toxic").where("doc_id % 3 > 0")
    got = judge_toxicity(docs, labels).collect()
    assert {r.doc_id for r in got if r.is_toxic} == set(range(201, 261)) and len(got) == len(texts)
    assert all(r.gone == f"extra {r.doc_id}" for r in got)


def test_no_toxic_labels_and_empty_table(spark):
    docs = documents(spark, ["a b", None])
    assert [r.is_toxic for r in judge_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic")).collect()] == [False, False]
    empty = spark.createDataFrame([], SCHEMA)
    assert judge_toxicity(empty, empty.selectExpr("doc_id", "0 AS toxic")).collect() == []


def test_later_categories_use_earlier_ones():
    rng = np.random.default_rng(5)
    values = rng.normal(size=(2000, 3))
    first = (values[:, 0] + 0.3 * rng.normal(size=2000) > 0).astype(float)
    chain = fit_chain(values, np.stack([first, first], axis=1))
    seen = np.hstack([values, predict(values, chain[0])[:, None]])
    assert chain[1][3] > 1 and ((predict(seen, chain[1]) > 0.5) == first).mean() > 0.85


def test_words_with_combining_marks_count_whole(spark):
    # Made-up labels: any text with one Hindi word is called toxic here.
    texts = [f"{'हिन्दी' if i % 3 == 0 else 'शान्ति'} text number {i}" for i in range(90)]
    labels = spark.createDataFrame([(i, int((i - 1) % 3 == 0)) for i in range(1, 91)], "doc_id long, toxic int")
    got = judge_toxicity(documents(spark, texts), labels).collect()
    assert [r.is_toxic for r in sorted(got, key=lambda r: r.doc_id)] == [i % 3 == 0 for i in range(90)]


def test_newton_weights_have_no_slope_left():
    numbers = np.random.default_rng(3)
    values = numbers.random((2500, 4))
    labels = (values @ [3.0, -2.0, 0.0, 1.0] + numbers.normal(size=2500) > 1).astype(float)
    counts = np.arange(2500) % 5 != 0
    weights = fit_linear(values, labels, counts)
    rows = np.hstack([values, np.ones((2500, 1))])[counts]
    slope = rows.T @ (labels[counts] - 1 / (1 + np.exp(-rows @ weights))) - weights
    assert np.abs(slope).max() < 1e-6
