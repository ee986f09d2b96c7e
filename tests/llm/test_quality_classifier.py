import numpy as np

from ledgerlens.llm.quality_classifier import fit_quality, fit_trees, score_quality
from tests.llm.rows import SCHEMA, documents


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    values = rng.random((4000, 5))
    labels = ((values[:, 1] > 0.4) ^ (values[:, 3] > 0.6)).astype(float)
    trees = fit_trees(values[:3000], labels[:3000])
    assert ((trees.score(values[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_held_out_texts_and_odd_rows(spark):
    prose = [f"The river {i} runs past mill {i * 7} and garden {i * 3} in the evening." for i in range(120)]
    junk = [p.upper().replace(" ", "!! ") for p in prose]
    docs = documents(spark, prose + junk + [None, "", "x" * 1_000_000])
    labels = docs.selectExpr("doc_id", "IF(doc_id <= 120, 1, 0) AS label").where("doc_id <= 240 AND doc_id % 2 = 0")
    got = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all(got[i].score > 0.5 for i in range(1, 121)) and all(got[i].score < 0.5 for i in range(121, 241))
    assert got[241].score == got[242].score and 0 <= got[243].score <= 1 and got[5].gone == "extra 5"


def test_no_labels_and_no_rows(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, label int")
    assert [r.score for r in score_quality(docs, fit_quality(docs, none)).collect()] == [0.5, 0.5]
    empty = spark.createDataFrame([], SCHEMA)
    assert score_quality(empty, fit_quality(empty, none)).collect() == []
