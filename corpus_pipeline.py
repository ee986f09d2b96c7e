"""A text corpus made ready for training: judged, deduplicated, mixed and encoded.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read back as the ``docs`` of the next. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.byte_bpe import encode_texts
from ledgerlens.llm.common import stored
from ledgerlens.llm.line_dedup import drop_shared_lines
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_dedup import near_classes
from ledgerlens.llm.quality_rules import judge_quality


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules let stay."""
    return judge_quality(docs).where("kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that three or more of them share; the last one keeps them."""
    return drop_shared_lines(docs).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_classes(docs).where("kept").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mix_sources(docs).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
