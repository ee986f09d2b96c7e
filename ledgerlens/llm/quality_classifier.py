"""A quality score for texts from gradient-boosted trees over text statistics.

Training bins every statistic once, so the best split of a node comes from
histograms of gradients. All trees have the same depth and are kept as arrays
of split columns, split values and leaf values, which lets numpy walk a batch
of texts through all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import labelled_sample, numbered, place, renamed

STATISTICS = 16


def text_statistics(text: str | None) -> list[float]:
    """Sizes, shares of kinds of characters, and repetition of words and lines."""
    text = text or ""
    data = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(data, minlength=256)
    n = max(len(data), 1)
    words, lines = text.split(), text.split("\n")
    n_words = max(len(words), 1)
    kinds = (
        counts[65:91], counts[97:123], counts[48:58], counts[[35, 36, 37, 38, 42, 60, 62, 124]], counts[33], counts[[44, 46, 58, 59, 63]],
        counts[[9, 10, 11, 12, 13, 32]], counts[128:], counts[[34, 39, 40, 41, 45, 47, 61, 64, 91, 93, 95, 123, 125]],
    )
    return [
        np.log1p(len(data)), np.log1p(len(words)), len(data) / n_words, *(float(np.sum(kind)) / n for kind in kinds),
        len(set(words)) / n_words, len(set(lines)) / len(lines), np.log1p(len(lines)),
        sum(map(str.__eq__, words, words[1:])) / n_words,
    ]


@dataclass
class BoostedTrees:
    """Trees of one depth: the children of node i are 2i + 1 (value up to the split) and 2i + 2."""

    start: float
    columns: np.ndarray
    splits: np.ndarray
    leaves: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of the label 1 for each row."""
        trees, rows = np.arange(len(self.columns)), np.arange(len(values))[:, None]
        node = np.zeros((len(values), len(trees)), np.int64)
        while (node < self.columns.shape[1]).all():
            node = 2 * node + 1 + (values[rows, self.columns[trees, node]] > self.splits[trees, node])
        total = self.start + self.leaves[trees, node - self.columns.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    values: np.ndarray, labels: np.ndarray, n_trees: int = 60, depth: int = 4, n_bins: int = 64, rate: float = 0.2
) -> BoostedTrees:
    """Trees that lower the logistic loss one after the other; without any row the score is one half."""
    n_rows, n_columns = values.shape
    share = (labels.sum() + 1) / (n_rows + 2)
    start = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    trees = BoostedTrees(start, np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1)))
    if n_rows == 0:
        return trees
    edges = [np.unique(np.quantile(values[:, c], np.linspace(0, 1, n_bins + 1)[1:-1])) for c in range(n_columns)]
    bins = np.stack([np.searchsorted(e, values[:, c], side="left") for c, e in enumerate(edges)], axis=1)
    offset = np.arange(n_columns) * n_bins
    total = np.full(n_rows, start)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(n_rows, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * n_columns * n_bins + offset + bins).ravel()
            sums = [np.bincount(cell, np.repeat(x, n_columns), width * n_columns * n_bins) for x in (slope, bend)]
            left_s, left_b = (np.cumsum(x.reshape(width, n_columns, n_bins), axis=2) for x in sums)
            all_s, all_b = left_s[:, :, -1:], left_b[:, :, -1:]
            gain = left_s**2 / (left_b + 1) + (all_s - left_s) ** 2 / (all_b - left_b + 1) - all_s**2 / (all_b + 1)
            for c, e in enumerate(edges):
                gain[:, c, len(e) :] = -1.0
            best = gain.reshape(width, -1).argmax(axis=1)
            column, at = best // n_bins, best % n_bins
            useful = gain.reshape(width, -1).max(axis=1) > 1e-6
            trees.columns[tree, first : first + width] = column
            trees.splits[tree, first : first + width] = [edges[c][b] if ok else np.inf for c, b, ok in zip(column, at, useful)]
            right = values[np.arange(n_rows), trees.columns[tree, node]] > trees.splits[tree, node]
            node = 2 * node + 1 + right
        leaf = node - inner
        sums = [np.bincount(leaf, x, inner + 1) for x in (slope, bend)]
        trees.leaves[tree] = rate * sums[0] / (sums[1] + 1)
        total += trees.leaves[tree, leaf]
    return trees


def _measured(texts: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([text_statistics(text.as_py()) for text in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), values], ["label", "statistics"])

    return texts.select("label", "text").mapInArrow(measure, "label double, statistics array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> BoostedTrees:
    """Trees fitted on labelled documents: ``labels`` has ``doc_id`` and ``label`` (0 or 1).

    Takes at most ``most`` of them; only their statistics reach the driver.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels.where("label IS NOT NULL"), most)
    rows = _measured(sample.select(F.col("label").cast("double"), "text")).collect()
    values = np.array([row.statistics for row in rows]).reshape(len(rows), STATISTICS)
    return fit_trees(values, np.array([row.label for row in rows]))


def score_quality(docs: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Every document with ``score``, the probability of good quality, from its text alone.

    A missing text scores as an empty one. Equal texts score alike, and an
    empty table gives an empty table.
    """
    arrays = (trees.start, trees.columns, trees.splits, trees.leaves)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        values = np.array([text_statistics(text) for text in texts]).reshape(len(texts), STATISTICS)
        return pd.Series(BoostedTrees(*arrays).score(values))

    return renamed(numbered(docs), docs, score=score(F.col(place(docs, "text"))))


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the fifth of all documents that no model learns from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def quality_score_report(spark, data_dir: str) -> DataFrame:
    """For each document: whether its label was held out, its quality score and the prediction."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, fit_quality(docs, labels.where(~held_out("doc_id"))))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
