import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_model
from ledgerlens.llm.language_model import packed, score_texts, unpacked
from tests.llm.rows import documents

TEXTS = [
    "the cat sat on the mat", "The CAT sat on a mat", "", None, " \n\t", "a b a b a b a b", "ÄÖ the é x cat", "unseen words here",
    "the cat sat on the mat", "sat on the cat the mat on", "x" * 5000 + " the", " ".join(f"w{i % 7} v{i % 3}" for i in range(900)),
]


def brute_force(texts, training, order, prior):
    """The smoothing formula, word by word, from plain counters."""
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter()
    for own, learn in zip(tokens, training):
        for n in range(1, order + 1):
            counts.update(tuple(own[i : i + n]) for i in range(len(own) - n + 1) if learn)
    total = sum(n for gram, n in counts.items() if len(gram) == 1)
    distinct = sum(len(gram) == 1 for gram in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (distinct + 1))
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    for own in tokens:
        yield (
            len(own), sum(counts[(t,)] > 0 for t in own), total, sum(math.log10(chance((t,))) for t in own),
            sum(math.log10(chance(tuple(own[max(0, i - order + 1) : i + 1]))) for i in range(len(own))),
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_same_as_the_formula(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 60)
    monkeypatch.setattr(language_model, "PART_WORDS", 4)
    docs = documents(spark, TEXTS).withColumnRenamed("gone", "score").repartition(3)
    got = score_texts(docs, F.col("doc_id") % 4 != 0, order=order, prior=2.0).orderBy("doc_id").collect()
    want = brute_force(TEXTS, [i % 4 != 0 for i in range(1, len(TEXTS) + 1)], order, 2.0)
    for row, expected in zip(got, want, strict=True):
        assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row["score"]) == pytest.approx(expected, rel=1e-9)
        assert "text" not in row.asDict()


def test_context_helps_on_texts_it_did_not_learn_from(spark):
    sentences = [f"{who} {what} the {thing} today" for who in ("anna", "ben", "carl") for what in ("opens", "sees") for thing in ("door", "old house")]
    got = score_texts(documents(spark, sentences * 5), F.col("doc_id") % 6 != 0).where("doc_id % 6 = 0").collect()
    assert len(got) == 10 and all(row["score"] > row.base_score for row in got)


def test_without_training_texts_or_rows(spark):
    got = score_texts(documents(spark, ["a b", None]), F.lit(None).cast("boolean")).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(3, 0, 0), (1, 0, 0)]
    assert got[0]["score"] == pytest.approx(got[0].base_score)
    assert score_texts(documents(spark, []), F.lit(True)).collect() == []


def test_packing_round_trip():
    numbers = np.array([0, 1, 255, 256, 2**63, 2**64 - 1], np.uint64)
    assert (unpacked(packed(numbers)) == numbers).all() and len(unpacked(packed(numbers[:0]))) == 0
