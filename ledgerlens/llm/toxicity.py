"""Toxicity by category, with a chain of linear models.

The models run in a fixed order, and each also sees the probabilities of the
categories before it. While the chain is trained these come from models that
have not seen the text in question (out-of-fold), so a later model learns to
trust an earlier one as far as it deserves.

The features are words that set toxic texts apart, chosen by their counts over
the labelled texts that the models are fitted on, so they follow the language
of the labels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import labelled_sample, numbered, place, renamed

# Letters with their combining marks, digits and connectors, as Spark's (?U)\w+ finds them.
TERM = regex.compile(r"[\p{Alphabetic}\p{M}\p{Nd}\p{Pc}\u200c\u200d]+")
FOLDS = 5


def telling_words(texts: DataFrame, most: int) -> list[str]:
    """The words whose presence says most about the column ``toxic`` (chi-squared), for at most ``most`` words."""
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))
    totals = texts.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    n, n_toxic = totals.n, float(totals.toxic or 0)
    if n_toxic in (0.0, float(n)):
        return []
    words = texts.select("toxic", F.explode(found).alias("word"))
    words = words.groupBy("word").agg(F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("seen"))
    expected = F.col("seen") * (n_toxic / n)
    excess = F.pow(F.col("hits") - expected, 2) / expected
    telling = words.where((F.col("hits") >= 3) & (F.col("hits") > 2 * expected) & (excess > 8))
    return [row.word for row in telling.orderBy(excess.desc(), "word").limit(most).collect()]


def _hits(text: str | None, places: dict[str, int]) -> tuple[list[int], float]:
    """Which of the words occur, and their share of all words on a logarithmic scale."""
    terms = TERM.findall((text or "").lower())
    hits = [places[term] for term in terms if term in places]
    return sorted(set(hits)), float(np.log1p(1000 * len(hits) / max(len(terms), 1)))


def _features(hits: list[tuple[list[int], float]], n_words: int) -> np.ndarray:
    """A row for each text: 1 for each word that occurs, then the share."""
    values = np.zeros((len(hits), n_words + 1))
    values[np.repeat(np.arange(len(hits)), [len(found) for found, _ in hits]), [at for found, _ in hits for at in found]] = 1.0
    values[:, -1] = [share for _, share in hits]
    return values


def fit_linear(values: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant, by Newton's method.

    Only rows where ``counts`` is true take part, if it is given.
    """
    counts = np.ones(len(values), bool) if counts is None else counts
    weights = np.zeros(values.shape[1] + 1)
    for _ in range(12):
        chance = predict(values, weights)
        error, bend = np.where(counts, labels - chance, 0), np.where(counts, chance * (1 - chance), 0)
        slope = np.append(error @ values, error.sum()) - penalty * weights
        curve = penalty * np.eye(len(weights))
        # Some rows at a time, so that no second copy of all of them is needed.
        for start in range(0, len(values), 1000):
            part = np.hstack([values[start : start + 1000], np.ones((len(values[start : start + 1000]), 1))])
            curve += (part * bend[start : start + 1000, None]).T @ part
        weights += np.linalg.solve(curve, slope)
    return weights


def predict(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values @ weights[:-1] + weights[-1], -30, 30)))


def fit_chain(values: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Weights for each category (column of ``labels``), in order."""
    chain = []
    fold = np.arange(len(values)) % FOLDS
    for wanted in labels.T:
        chain.append(fit_linear(values, wanted))
        unseen = np.zeros(len(values))
        for k in range(FOLDS):
            unseen[fold == k] = predict(values[fold == k], fit_linear(values, wanted, fold != k))
        values = np.hstack([values, unseen[:, None]])
    return chain


def judge_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000, most_words: int = 400) -> DataFrame:
    """Every document with the probability of each category and a verdict.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The categories are
    ``severe`` (of the toxic texts, the half with the larger share of telling
    words) and ``toxic``; ``is_toxic`` is true from a probability of one half.
    The chain is fitted on at most ``most`` labelled documents and knows the
    ``most_words`` most telling words in them.

    A missing text counts as empty. Rows are judged one by one, so repeated
    rows agree. Without toxic labels nothing is toxic, and an empty table gives
    an empty table.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels.select("doc_id", "toxic").where("toxic IS NOT NULL"), most)
    words = telling_words(sample, most_words)
    places = {word: i for i, word in enumerate(words)}

    @F.pandas_udf("hits array<int>, share double")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_hits(text, places) for text in texts], columns=["hits", "share"])

    rows = sample.select("toxic", features("text").alias("found")).select("toxic", "found.*").collect() if words else []
    chain = None
    if rows:
        values, toxic = _features([(r.hits, r.share) for r in rows], len(words)), np.array([float(r.toxic) for r in rows])
        severe = toxic * (values[:, -1] > np.median(values[toxic > 0, -1]))
        chain = fit_chain(values, np.stack([severe, toxic], axis=1))

    @F.pandas_udf("severe double, toxic double")
    def chances(texts: pd.Series) -> pd.DataFrame:
        if chain is None or len(texts) == 0:
            return pd.DataFrame({"severe": np.zeros(len(texts)), "toxic": np.zeros(len(texts))})
        seen = _features([_hits(text, places) for text in texts], len(places))
        for weights in chain:
            seen = np.hstack([seen, predict(seen, weights)[:, None]])
        return pd.DataFrame({"severe": seen[:, -2], "toxic": seen[:, -1]})

    judged = numbered(docs).withColumn("chances", chances(F.col(place(docs, "text"))))
    severe, toxic = F.col("chances.severe"), F.col("chances.toxic")
    return renamed(judged, docs, severe=severe, toxic=toxic, is_toxic=toxic >= 0.5)


def toxicity_report(spark, data_dir: str) -> DataFrame:
    """For each document: the probability of each category of toxicity, and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).drop("text")
