"""Maintained tables: invisible uncommitted writes, idempotent reruns and partition-only replacement."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.functions.parsing import utc_date
from ledgerlens.plans import jobs
from ledgerlens.schema import TRANSACTION_SCHEMA
from ledgerlens.sources import tables
from tests.compare import normalize


def rows(df):
    return sorted(normalize(df.collect()), key=repr)


def test_uncommitted_write_is_invisible(spark, small_dir):
    clean = jobs.clean_table(spark, small_dir)
    table = tables.CommittedTable(spark, tempfile.mkdtemp(prefix="committed-"), TRANSACTION_SCHEMA, lambda: utc_date("timestamp"))
    assert table.read() is None
    table.commit(clean, ["first"])
    # A write that dies before its commit row: files under a batch id the log does not name.
    clean.limit(10).withColumn("_batch", F.lit("99999999-failed")).withColumn("_day", utc_date("timestamp")).write.mode(
        "append"
    ).partitionBy("_batch", "_day").parquet(table.data_path)
    assert rows(table.read()) == rows(clean)
    assert table.merged_sources() == {"first"}


def test_incremental_merge_rerun_changes_nothing(spark, small_dir):
    first = rows(jobs.incremental_clean_merge(spark, small_dir))
    again = rows(jobs.incremental_clean_merge(spark, small_dir))
    assert first == again
    root = jobs.state_dir(spark, "incremental_clean_merge", small_dir, "raw_txn", "csv_lines")
    log = spark.read.parquet(f"{root}/_commits").orderBy("version").collect()
    assert len(log) == 2 and "raw_txn" in log[0].sources


def test_feed_upsert_twice_is_the_same(spark, small_dir):
    assert rows(jobs.feed_upsert(spark, small_dir)) == rows(jobs.feed_upsert(spark, small_dir))


def test_partition_write_replaces_only_its_days(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="by-day-"), "t")
    clean = jobs.clean_table(spark, small_dir).withColumn("event_date", utc_date("timestamp"))
    tables.write_partitions(clean, path, ["event_date"])
    one_day = clean.where(F.col("event_date").isNotNull()).select("event_date").orderBy("event_date").first().event_date
    replacement = clean.where(F.col("event_date") == F.lit(one_day)).limit(1)
    tables.write_partitions(replacement, path, ["event_date"])
    stored = spark.read.parquet(path)
    assert stored.where(F.col("event_date") == F.lit(one_day)).count() == 1
    others = clean.where((F.col("event_date") != F.lit(one_day)) | F.col("event_date").isNull()).count()
    assert stored.where((F.col("event_date") != F.lit(one_day)) | F.col("event_date").isNull()).count() == others
