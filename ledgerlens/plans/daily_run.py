"""The daily run: landed transactions in, Parquet tables and an audit trail out.

``DailyRun`` holds the stages, which can also run one by one: the read check,
the scorecard of the raw rows, the clean table with the rejected rows beside it,
and two reports that read the written clean table back under the declared
schema. Every stage appends one audit row with its real outcome and the rows it
wrote, counted on the executors while the write runs. A failing stage logs a
``failed`` row and re-raises, so it stops the stages after it.

Outputs are replaced on every run, so a rerun into the same folder gives the
same tables; the audit table is only ever appended to.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.cleaning import REJECTION_REASONS, clean_from_counts, count_copies, rejected_from_counts
from ledgerlens.operators.quality import scorecard_of_counts
from ledgerlens.operators.reports import latest_top_sales, region_risk
from ledgerlens.schema import RAW_COLUMNS, RAW_SCHEMA, STAGES
from ledgerlens.sources import landed
from ledgerlens.sources.io import (
    append_parquet,
    overwrite_parquet,
    read_declared_parquet,
    read_raw_csv,
    read_raw_parquet,
    sample_rows,
)
from ledgerlens.sources.tables import read_or_none

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("stage_no", T.IntegerType(), False),
        T.StructField("task_name", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("message", T.StringType(), True),
        T.StructField("pipeline_name", T.StringType(), False),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

OUTPUT_TABLES = ("clean_transactions", "quality_report", "region_risk", "latest_top_sales")
STAGE_NUMBERS = {name: number for number, name in STAGES}


def write_counted(df: DataFrame, path: str) -> int:
    """Overwrite a Parquet table and return the rows written, counted during the write."""
    seen = Observation()
    overwrite_parquet(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return int(seen.get["rows"])


@dataclass
class StageAudit:
    """Appends one row per stage attempt to an audit table."""

    spark: SparkSession
    path: str
    pipeline_name: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def log(self, stage_no: int, task_name: str, status: str, message: str | None, rows: int | None) -> None:
        row = self.spark.createDataFrame(
            [(self.run_id, stage_no, task_name, status, message, self.pipeline_name, rows, None)],
            AUDIT_SCHEMA,
        ).withColumn("timestamp", F.current_timestamp())
        append_parquet(row, self.path)

    def run(self, stage_no: int, task_name: str, step: Callable[[], int | tuple[int, str]]) -> int:
        """Run a stage that returns its rows written, and a message if it has one; log its outcome and re-raise failures."""
        try:
            done = step()
        except Exception as err:
            self.log(stage_no, task_name, "failed", f"{type(err).__name__}: {err}", None)
            raise
        rows, message = done if isinstance(done, tuple) else (done, None)
        self.log(stage_no, task_name, "success", message, rows)
        return rows


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The audit table as written."""
    return spark.read.schema(AUDIT_SCHEMA).parquet(path)


@dataclass
class DailyRun:
    """The stages of one run over the raw rows that ``read`` returns, with all tables under ``out_dir``."""

    spark: SparkSession
    read: Callable[[], DataFrame]
    out_dir: str
    pipeline_name: str = "txn_daily"
    formula: str = "corrected"
    grain: str = "instant"

    def __post_init__(self) -> None:
        self.audit = StageAudit(self.spark, self.path("audit"), self.pipeline_name)
        self._counted: DataFrame | None = None

    def path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"

    def _run(self, stage: str, step: Callable[[], int | tuple[int, str]]) -> int:
        return self.audit.run(STAGE_NUMBERS[stage], stage, step)

    @contextmanager
    def shared_rows(self) -> Iterator[None]:
        """Within this, the scorecard and the clean table share one scan and one whole-row shuffle of the raw rows."""
        self._counted = count_copies(self.read()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield
        finally:
            self._counted.unpersist()
            self._counted = None

    def _distinct_rows(self) -> DataFrame:
        return count_copies(self.read()) if self._counted is None else self._counted

    def read_check(self, sample_size: int = 20) -> DataFrame:
        """A few raw rows, unchanged. Fails only if the input cannot be read."""
        shown: list = []

        def step() -> int:
            shown.extend(sample_rows(self.read(), sample_size).collect())
            return len(shown)

        self._run("read_check", step)
        return self.spark.createDataFrame(shown, RAW_SCHEMA)

    def quality_report(self) -> int:
        """Writes the one-row scorecard of the raw rows."""
        card = lambda: scorecard_of_counts(self._distinct_rows(), formula=self.formula).coalesce(1)
        return self._run("quality_report", lambda: write_counted(card(), self.path("quality_report")))

    def clean_transactions(self, with_quarantine: bool = True) -> int:
        """Writes the clean table, and beside it the rows that cleaning rejects.

        The audit row's message then holds the number of rejected rows per reason, as JSON.
        """

        def step() -> int | tuple[int, str]:
            if with_quarantine and self._counted is None:
                with self.shared_rows():
                    return step()
            kept = write_counted(clean_from_counts(self._distinct_rows()), self.path("clean_transactions"))
            if not with_quarantine:
                return kept
            seen = Observation()
            counts = [F.count_if(F.col("reason") == reason).alias(reason) for reason in REJECTION_REASONS]
            overwrite_parquet(rejected_from_counts(self._counted).observe(seen, *counts), self.path("quarantine"))
            return kept, json.dumps({reason: int(seen.get[reason]) for reason in REJECTION_REASONS})

        return self._run("clean_transactions", step)

    def written_clean(self) -> DataFrame:
        """The written clean table under the declared schema; cleans first if there is none yet."""
        if read_or_none(lambda: self.spark.read.parquet(self.path("clean_transactions"))) is None:
            self.clean_transactions(with_quarantine=False)
        return read_declared_parquet(self.spark, self.path("clean_transactions"))

    def region_risk(self) -> int:
        """Writes the mean risk by region of the written clean table."""
        return self._run("region_risk", lambda: write_counted(region_risk(self.written_clean()).coalesce(1), self.path("region_risk")))

    def latest_top_sales(self) -> int:
        """Writes the largest latest sales of the written clean table."""
        report = lambda: latest_top_sales(self.written_clean(), grain=self.grain).coalesce(1)
        return self._run("latest_top_sales", lambda: write_counted(report(), self.path("latest_top_sales")))

    def run_all(self, sample_size: int = 20) -> dict[str, int]:
        """Runs the five stages in order; returns the rows written per output table."""
        self.read_check(sample_size)
        with self.shared_rows():
            written = {"quality_report": self.quality_report(), "clean_transactions": self.clean_transactions()}
        return written | {"region_risk": self.region_risk(), "latest_top_sales": self.latest_top_sales()}

    def quarantine(self) -> DataFrame:
        """This run's rejected rows with its id and, from its audit row, the number of rows with the same reason."""
        audit = read_audit(self.spark, self.path("audit")).where(
            (F.col("run_id") == self.audit.run_id) & (F.col("task_name") == "clean_transactions") & (F.col("status") == "success")
        )
        counts = audit.select("run_id", F.explode(F.from_json("message", "map<string,bigint>")).alias("reason", "reason_rows"))
        rejected = self.spark.read.parquet(self.path("quarantine"))
        return rejected.join(F.broadcast(counts), "reason").select(*RAW_COLUMNS, "reason", "run_id", "reason_rows")


def run_daily(
    spark: SparkSession,
    raw_path: str,
    out_dir: str,
    fmt: str = "parquet",
    pipeline_name: str = "txn_daily",
    sample_size: int = 20,
    formula: str = "corrected",
    grain: str = "instant",
) -> tuple[str, dict[str, int]]:
    """Run the five stages on a Parquet table or CSV files; return the run id and the rows written per output table."""
    readers = {"parquet": read_raw_parquet, "csv": read_raw_csv}
    if fmt not in readers:
        raise ValueError("fmt must be 'parquet' or 'csv'")
    run = DailyRun(spark, lambda: readers[fmt](spark, raw_path), out_dir, pipeline_name, formula, grain)
    return run.audit.run_id, run.run_all(sample_size)


def run_daily_lines(spark: SparkSession, lines: DataFrame, out_dir: str, pipeline_name: str = "txn_daily_csv") -> tuple[str, dict[str, int]]:
    """The daily run over landed CSV files that are held as lines (``file_name``, ``line_no``, ``line``).

    The read check looks at the files themselves and fails if a header lacks a
    column. Then the lines are parsed once, into raw rows and ``csv_quarantine``;
    this has an audit row of its own. All other stages read these raw rows.
    """
    parsed = f"{out_dir}/landed_rows"
    check = DailyRun(spark, lambda: landed.ingest(landed.with_whole_headers(lines)).select(*RAW_COLUMNS), out_dir, pipeline_name)
    check.read_check()
    run = DailyRun(spark, lambda: read_raw_parquet(spark, parsed), out_dir, pipeline_name)
    run.audit = check.audit
    rejected = check.path("csv_quarantine")

    def parse() -> int:
        landed.write_ingest(lines, parsed, rejected)
        return spark.read.parquet(rejected).count()

    written = {"csv_quarantine": run.audit.run(len(STAGES) + 1, "csv_quarantine", parse)}
    with run.shared_rows():
        written |= {"quality_report": run.quality_report(), "clean_transactions": run.clean_transactions()}
    return run.audit.run_id, written | {"region_risk": run.region_risk(), "latest_top_sales": run.latest_top_sales()}


def run_summary(spark: SparkSession, written: dict[str, int]) -> DataFrame:
    """One row per output table with the rows written to it."""
    schema = "table_name string, rows_written bigint"
    return spark.createDataFrame(sorted((name, int(rows)) for name, rows in written.items()), schema)


def _outputs_sql() -> str:
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL
    from ledgerlens.operators.reports import TOP_SALES_AT_LATEST_INSTANT_SQL

    return (
        f"WITH clean AS ({CLEAN_ROWS_SQL}) "
        "SELECT 'clean_transactions' AS table_name, count(*) AS rows_written FROM clean "
        "UNION ALL SELECT 'quality_report', CAST(1 AS BIGINT) "
        "UNION ALL SELECT 'region_risk', count(DISTINCT location_region) FROM clean "
        f"UNION ALL SELECT 'latest_top_sales', (SELECT count(*) FROM ({TOP_SALES_AT_LATEST_INSTANT_SQL}))"
    )


# DuckDB equivalent: rows written to each output table of the daily run.
DAILY_RUN_OUTPUT_ROWS_SQL = _outputs_sql()
