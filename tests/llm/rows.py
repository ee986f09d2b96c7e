"""Small document tables for the tests, with a clashing extra column."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, gone string"


def documents(spark, texts, sources=None):
    """One row for each text, numbered from 1; every column but the id and text may be NULL."""
    sources = sources or [None] * len(texts)
    rows = [(i, t, None, s, None, f"extra {i}") for i, (t, s) in enumerate(zip(texts, sources), 1)]
    return spark.createDataFrame(rows, SCHEMA)
