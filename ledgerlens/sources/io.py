"""Scans and sinks: CSV, Parquet and JDBC, plus the read check's sample.

Readers take their paths as arguments. Writers replace or append whole tables
through Spark's own writer, so reruns are idempotent and appends never lose
earlier rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import RAW_COLUMNS, TRANSACTION_SCHEMA


def _files_by_header(spark: SparkSession, path: str | list[str]) -> dict[str, list[str]]:
    """The paths of the files behind each header line."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"),
        "value",
    )
    files: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "at").alias("header")).collect():
        files.setdefault(row.header, []).append(unquote(row.file))
    return files


def read_csv(spark: SparkSession, path: str | list[str], infer: bool = False) -> DataFrame:
    """Comma-separated files, each read by its own header line and joined by column name.

    Names are compared in lower case, without a byte-order mark or blanks
    around them; a file without some column has NULL there. With ``infer=False``
    every column is text, so tokens such as ``172.10`` keep their spelling; with
    ``infer=True`` Spark guesses the types with an extra pass, and a column
    whose type differs between headers stays text.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("inferSchema", infer)
    parts = []
    for _, files in sorted(_files_by_header(spark, path).items()):
        part = reader.csv(sorted(files))
        parts.append(part.toDF(*[name.lstrip("\ufeff").strip().lower() for name in part.columns]))
    if not parts:
        return reader.csv(path)
    types: dict[str, set[str]] = {}
    for part in parts:
        for name, kind in part.dtypes:
            types.setdefault(name, set()).add(kind)
    whole = None
    for part in parts:
        part = part.select(*[F.col(f"`{n}`").cast("string" if len(types[n]) > 1 else k).alias(n) for n, k in part.dtypes])
        whole = part if whole is None else whole.unionByName(part, allowMissingColumns=True)
    return whole


def read_raw_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A landed transaction CSV as the 13 text columns, bound by header name."""
    return select_raw(read_csv(spark, path, infer=False))


def read_raw_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A landed transaction table stored as Parquet text columns."""
    return select_raw(spark.read.parquet(path))


def select_raw(df: DataFrame) -> DataFrame:
    """The 13 raw columns by name, as text; a missing column is an error."""
    missing = [c for c in RAW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks transaction columns: {', '.join(missing)}")
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


def read_declared_parquet(
    spark: SparkSession, path: str, schema: T.StructType = TRANSACTION_SCHEMA
) -> DataFrame:
    """Typed transaction Parquet under the declared schema.

    Columns are bound by name and returned in declared order; other stored
    columns are pruned at the scan. A stored column whose type differs from the
    declared one raises instead of being converted.
    """
    stored = spark.read.parquet(path)
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    for field in schema.fields:
        found = stored_types.get(field.name)
        if found is None:
            raise ValueError(f"column {field.name} is missing from {path}")
        if found != field.dataType:
            raise TypeError(
                f"column {field.name} is stored as {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return stored.select(*[f.name for f in schema.fields])


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing any earlier output at the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, path: str) -> None:
    """Append rows to a table, keeping what is there."""
    df.write.mode("append").parquet(path)


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str = "data_quality_logs",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append rows to a relational table; credentials come in ``properties``."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def read_jdbc(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None
) -> DataFrame:
    """A relational table as a DataFrame."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Name a table for the session and query it with SQL."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def sample_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows of the table, unchanged; which rows is not fixed."""
    return df.limit(n)
