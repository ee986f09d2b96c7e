"""The daily job for many landing dates at once, each date from its own files and with its own results.

A date's rows never mix with those of another: copies, scorecard, regions and
the latest instant are all judged within the date. So one pass serves any set of
dates, and any date can run again alone.

Tables are partitioned by ``landing_date``, and a run replaces the partitions of
its dates only. Which run is valid for a date stands in the summary table, which
is written last: rows of a run that broke off, or that a later run has no
replacement for, are not seen by readers. A date whose run broke off after it
had replaced some of its tables is missing from these until it runs again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.parsing import utc_date
from ledgerlens.operators.cleaning import first_copy_reason, typed_columns
from ledgerlens.operators.quality import scorecard_of_counts
from ledgerlens.plans.daily_run import AUDIT_SCHEMA
from ledgerlens.schema import RAW_COLUMNS, STAGES
from ledgerlens.sources import landed
from ledgerlens.sources.io import append_parquet
from ledgerlens.sources.tables import read_or_none, write_partitions

TABLES = ("quality_report", "clean_transactions", "region_risk", "latest_top_sales")
BACKFILL_AUDIT_SCHEMA = T.StructType([T.StructField("landing_date", T.DateType(), True), *AUDIT_SCHEMA.fields])
SUMMARY = "landing_date date, files bigint, rows_read bigint, rows_clean bigint, conformity_percentage double, riskiest_region string, top_sale double"


def landing_date(file_name: str = "file_name") -> Column:
    """The date in ``landing/<date>/...``; NULL if there is none."""
    return F.regexp_extract(file_name, r"^landing/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")


class LandingBackfill:
    """Runs landing dates into the tables under ``out_dir`` and reads them back."""

    def __init__(self, spark: SparkSession, out_dir: str, pipeline_name: str = "txn_backfill") -> None:
        self.spark, self.out_dir, self.pipeline_name = spark, out_dir, pipeline_name

    def _valid(self) -> DataFrame | None:
        return read_or_none(lambda: self.spark.read.schema(f"{SUMMARY}, run_id string").parquet(f"{self.out_dir}/summary"))

    def summary(self) -> DataFrame:
        """One row per landing date that has run."""
        none, found = self.spark.createDataFrame([], SUMMARY), self._valid()
        return none if found is None else found.select(*none.columns)

    def table(self, name: str) -> DataFrame:
        """One of the tables, for all dates, with the column ``landing_date``."""
        return self._of_run(self.spark.read.parquet(f"{self.out_dir}/{name}"), self._valid().select("landing_date", "run_id"))

    def _of_run(self, stored: DataFrame, runs: DataFrame) -> DataFrame:
        own = runs.select(F.col("landing_date").alias("_date"), F.col("run_id").alias("_run"))
        same = F.col("landing_date").eqNullSafe(F.col("_date")) & (F.col("run_id") == F.col("_run"))
        return stored.join(own, same, "left_semi").drop("run_id")

    def audit(self) -> DataFrame:
        """One row per run, landing date and stage, only ever added to."""
        return self.spark.read.schema(BACKFILL_AUDIT_SCHEMA).parquet(f"{self.out_dir}/audit")

    def run(self, lines: DataFrame, dates: Iterable[dt.date | None] | None = None) -> str:
        """Run every landing date that has a file in ``lines``, or only the given ones; returns the run's id.

        A stage that fails is logged as failed for each of these dates, and the error is raised again.
        """
        run_id = uuid.uuid4().hex
        lines = lines.withColumn("landing_date", landing_date())
        if dates is not None:
            wanted = [F.col("landing_date").eqNullSafe(F.lit(date).cast("date")) for date in dates]
            lines = lines.where(F.array_contains(F.array(*wanted), True) if wanted else F.lit(False))
        files = lines.where("line_no = 1").groupBy("landing_date").agg(F.count(F.lit(1)).alias("files"))

        def stage(number: int, counts: Callable[[], DataFrame]) -> None:
            """Runs a stage that returns rows by landing date, and logs it for every date."""
            outcome = [F.lit(run_id), F.lit(number), F.lit(dict(STAGES)[number])]
            try:
                done = counts().select(F.col("landing_date").alias("_date"), "rows")
                logged = files.join(done, F.col("landing_date").eqNullSafe(F.col("_date")), "left")
                outcome += [F.lit("success"), F.lit(None), F.lit(self.pipeline_name), F.coalesce("rows", F.lit(0))]
                self._log(logged, outcome)
            except Exception as error:
                self._log(files, [*outcome[:3], F.lit("failed"), F.lit(f"{type(error).__name__}: {error}"), F.lit(self.pipeline_name), F.lit(None)])
                raise

        def write(name: str, rows: DataFrame) -> DataFrame:
            """Replaces the table's partitions of these dates; returns the rows written by date."""
            write_partitions(rows.withColumn("run_id", F.lit(run_id)), f"{self.out_dir}/{name}", ["landing_date"])
            return written(name).groupBy("landing_date").agg(F.count(F.lit(1)).alias("rows"))

        def written(name: str) -> DataFrame:
            stored = read_or_none(lambda: self.spark.read.parquet(f"{self.out_dir}/{name}"))
            return rows_of[name].limit(0) if stored is None else stored.where(F.col("run_id") == run_id).drop("run_id")

        raw = landed.ingest(landed.with_whole_headers(lines)).withColumn("landing_date", landing_date())
        counted = raw.groupBy("landing_date", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).persist(StorageLevel.MEMORY_AND_DISK)
        rows_of = {
            "quality_report": scorecard_of_counts(counted, ["landing_date"]),
            "clean_transactions": counted.where(first_copy_reason().isNull()).select("landing_date", *typed_columns()),
        }
        try:
            stage(1, lambda: counted.groupBy("landing_date").agg(F.sum("copies").alias("rows")))
            stage(2, lambda: write("quality_report", rows_of["quality_report"]))
            # Ranges keep a date in few files and split a large one over several tasks.
            by_range = lambda: rows_of["clean_transactions"].repartitionByRange("landing_date", "timestamp", F.xxhash64(*RAW_COLUMNS))
            stage(3, lambda: write("clean_transactions", by_range()))
        finally:
            counted.unpersist()
        rows_of["region_risk"] = written("clean_transactions").groupBy("landing_date", "location_region").agg(F.avg("risk_score").alias("avg_risk_score"))
        stage(4, lambda: write("region_risk", rows_of["region_risk"]))
        rows_of["latest_top_sales"] = top_sales_by_date(written("clean_transactions"))
        stage(5, lambda: write("latest_top_sales", rows_of["latest_top_sales"]))

        by_risk = F.struct(F.col("avg_risk_score").isNull(), -F.col("avg_risk_score"), F.col("location_region"))
        parts = [
            written("quality_report").select("landing_date", F.col("total_records").alias("rows_read"), "conformity_percentage"),
            written("clean_transactions").groupBy("landing_date").agg(F.count(F.lit(1)).alias("rows_clean")),
            written("region_risk").groupBy("landing_date").agg(F.min_by("location_region", by_risk).alias("riskiest_region")),
            written("latest_top_sales").groupBy("landing_date").agg(F.max("amount").alias("top_sale")),
        ]
        summary = files
        for part in parts:
            part = part.withColumnRenamed("landing_date", "_date")
            summary = summary.join(part, F.col("landing_date").eqNullSafe(F.col("_date")), "left").drop("_date")
        none = F.lit(0).cast("bigint")
        summary = summary.select(
            "landing_date", "files", F.coalesce("rows_read", none).alias("rows_read"), F.coalesce("rows_clean", none).alias("rows_clean"),
            "conformity_percentage", "riskiest_region", "top_sale", F.lit(run_id).alias("run_id"),
        )
        write_partitions(summary, f"{self.out_dir}/summary", ["landing_date"])
        return run_id

    def _log(self, dates: DataFrame, outcome: list[Column]) -> None:
        columns = zip(["landing_date", *outcome, F.current_timestamp()], BACKFILL_AUDIT_SCHEMA.fields, strict=True)
        rows = dates.select(*[(F.col(c) if isinstance(c, str) else c).cast(field.dataType).alias(field.name) for c, field in columns])
        append_parquet(rows, f"{self.out_dir}/audit")


def top_sales_by_date(clean: DataFrame, k: int = 3, kind: str = "sale") -> DataFrame:
    """Per landing date, the ``k`` largest sales at the latest instant of the date's clean rows."""
    latest = clean.groupBy(F.col("landing_date").alias("_date")).agg(F.max("timestamp").alias("_latest"))
    at_latest = F.col("landing_date").eqNullSafe(F.col("_date")) & (F.col("timestamp") == F.col("_latest"))
    order = Window.partitionBy("landing_date").orderBy(F.desc("amount"), "receiving_address")
    sales = clean.join(latest, at_latest).where(F.col("transaction_type") == kind)
    ranked = sales.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return ranked.select("landing_date", utc_date("timestamp").alias("data"), "amount", "receiving_address")
