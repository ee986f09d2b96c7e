"""Text measures and work tables shared by the corpus operators.

Words are runs of characters other than space and the control characters from
tab to carriage return. A missing text counts as an empty one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_dir

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str | Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and every other character as it was."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, letters, letters.lower()))


def words(text: Column) -> Column:
    """The words of the text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word, in order."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def windows(hashes: str, size: int) -> Column:
    """A hash of each run of ``size`` words, from a column of word hashes; empty when there are fewer.

    Select the word hashes as a column first: the windows look up its elements by position.
    """
    last = F.size(hashes) - size
    joined = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
    return F.when(last >= 0, joined).otherwise(F.array().cast("array<bigint>"))


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with their columns named c0, c1, ... so that work columns cannot clash with them."""
    return docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])


def renamed(df: DataFrame, docs: DataFrame, **columns: Column) -> DataFrame:
    """The numbered columns under the names they have in ``docs``, then the given ones.

    A given column replaces one of the same name, in its place.
    """
    own = [columns.pop(name, F.col(f"c{i}")).alias(name) for i, name in enumerate(docs.columns)]
    return df.select(*own, *[column.alias(name) for name, column in columns.items()])


def place(docs: DataFrame, name: str) -> str:
    """What ``numbered`` calls the column ``name``."""
    return f"c{docs.columns.index(name)}"


def new_folder(df: DataFrame, purpose: str) -> str:
    """The path of a folder that does not exist yet, in the cluster's shared checkpoint folder."""
    return os.path.join(work_dir(df.sparkSession, "llm"), f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str, *partition_by: str, **options: str) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read back from there.

    Cuts lineage, so that a lost executor costs a read and not a recomputation,
    and gives Spark the table's true size.
    """
    path = new_folder(df, purpose)
    df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Documents that have a label, at most ``most`` of them, the same ones in every run.

    The bound makes the labels safe to broadcast, so the documents are not shuffled.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.join(F.broadcast(chosen), "doc_id")
