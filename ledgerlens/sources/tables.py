"""Maintained tables: partition-replacing writes and an append-only table with a commit log.

These are plain Parquet folders written through Spark's writer; no table format
beyond Parquet is assumed.

* ``write_partitions`` replaces only the partitions present in a batch
  (dynamic partition overwrite).
* ``CommittedTable`` adds immutable batches and records each in a commit log.
  A batch becomes visible only when its log row lands, so readers see the old
  or the new table, never half of a batch; the log also names the source files
  each batch merged.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("batch", T.StringType(), False),
        T.StructField("sources", T.ArrayType(T.StringType()), False),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write a batch partitioned by ``partition_by``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_or_none(reader: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return reader()
    except AnalysisException as error:
        # Only a table that is not there yet, or has no files yet, counts as absent.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@dataclass
class CommittedTable:
    """An append-only Parquet table whose visible batches are listed in a commit log.

    All batches live under one folder partitioned by ``_batch`` (a unique id
    per write attempt) and, with ``day_of``, by a derived ``_day``. Readers keep
    only the batch ids in the commit log, so a write that failed before its
    commit is never seen, and readers that need only some days prune the rest
    at the scan.
    """

    spark: SparkSession
    root: str
    schema: T.StructType
    day_of: Callable[[], Column] | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def commits(self) -> DataFrame | None:
        return read_or_none(lambda: self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path))

    def _committed(self) -> list:
        log = self.commits()
        return [] if log is None else log.orderBy("version").collect()

    def merged_sources(self) -> set[str]:
        """Source names recorded by every commit so far."""
        return {s for row in self._committed() for s in row.sources}

    def _stored_schema(self) -> T.StructType:
        extra = [T.StructField("_batch", T.StringType(), True), T.StructField("_day", T.DateType(), True)]
        return T.StructType([*self.schema.fields, *extra])

    def read(self, with_day: bool = False) -> DataFrame | None:
        """The committed table, or None before the first commit."""
        batches = [row.batch for row in self._committed()]
        if not batches:
            return None
        stored = self.spark.read.schema(self._stored_schema()).parquet(self.data_path)
        visible = stored.where(F.col("_batch").isin(batches)).drop("_batch")
        return visible if with_day else visible.drop("_day")

    def read_days_of(self, batch: DataFrame) -> DataFrame | None:
        """The committed rows on the days present in ``batch``; other days are pruned at the scan."""
        stored = self.read(with_day=True)
        if stored is None or self.day_of is None:
            return None if stored is None else stored.drop("_day")
        days = batch.select(self.day_of().alias("_day")).distinct()
        dated = stored.join(days, "_day", "left_semi")
        undated = stored.where(F.col("_day").isNull())
        return dated.unionByName(undated).drop("_day")

    def commit(self, batch: DataFrame, sources: list[str]) -> int:
        """Write a batch under a fresh batch id, then make it visible with one log row."""
        done = self._committed()
        version = (done[-1].version if done else 0) + 1
        batch_id = f"{version:08d}-{uuid.uuid4().hex[:12]}"
        day = self.day_of() if self.day_of is not None else F.lit(None).cast("date")
        rows = batch.select(*[f.name for f in self.schema.fields]).withColumn("_batch", F.lit(batch_id))
        rows = rows.withColumn("_day", day)
        if self.day_of is not None:
            # A task then writes a few days, not a small file for every day, and a busy day is split over several tasks.
            rows = rows.repartitionByRange("_day", F.xxhash64(*[f.name for f in self.schema.fields]))
        rows.write.mode("append").partitionBy("_batch", "_day").parquet(self.data_path)
        entry = self.spark.createDataFrame(
            [(version, batch_id, sorted(sources), dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version
