"""Publishing landed files by their quality: good files go into the clean table, others are held back whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import drop_incomplete, keep_positive, typed_columns
from ledgerlens.operators.quality import scorecard
from ledgerlens.plans.daily_run import AUDIT_SCHEMA, StageAudit, write_counted
from ledgerlens.schema import RAW_COLUMNS
from ledgerlens.sources import landed
from ledgerlens.sources.io import append_parquet, overwrite_parquet, read_declared_parquet

STAGE_NO, STAGE = 1, "checked_publish"
DECISIONS = "file_name string, conformity_percentage double, published boolean"


class CheckedPublish:
    """Judges landed files, which are held as lines, and publishes the good ones under ``out_dir``.

    A file is published if the conformity percentage of its own rows is at
    least ``min_conformity``. A file without any row is held back. All decisions
    are written before the first row is published, and every run judges all
    files it is given and replaces the tables of the run before.
    """

    def __init__(self, spark: SparkSession, out_dir: str, min_conformity: float = 90.0, pipeline_name: str = "txn_publish") -> None:
        self.spark, self.out_dir, self.min_conformity = spark, out_dir, min_conformity
        self.audit = StageAudit(spark, self.path("audit"), pipeline_name)

    def path(self, table: str) -> str:
        return f"{self.out_dir}/{table}"

    def run(self, lines: DataFrame) -> DataFrame:
        """Judge, publish and log; returns one row per file with its decision and the rows that only it adds."""
        self.audit.run(STAGE_NO, STAGE, lambda: self._publish(lines))
        report = self.report()
        self._log_decisions(report)
        return report

    def _publish(self, lines: DataFrame) -> int:
        rows = landed.write_ingest(lines, self.path("landed_rows"), self.path("rejected_lines"))
        cards = scorecard(rows, {"file_name": F.col("file_name")}).select("file_name", "conformity_percentage")
        good = F.coalesce(F.col("conformity_percentage") >= self.min_conformity, F.lit(False))
        files = lines.select("file_name").distinct().join(cards, "file_name", "left")
        overwrite_parquet(files.withColumn("published", good).coalesce(1), self.path("decisions"))

        decisions = self.decisions()
        held = decisions.where("NOT published")
        overwrite_parquet(lines.join(held, "file_name", "left_semi"), self.path("held_back"))
        # A row that several published files hold belongs to the first of them.
        firsts = rows.join(decisions.where("published"), "file_name", "left_semi").groupBy(*RAW_COLUMNS).agg(F.min("file_name").alias("file_name"))
        clean = firsts.transform(drop_incomplete).transform(keep_positive).select(*typed_columns(), "file_name")
        return write_counted(clean, self.path("clean_transactions"))

    def _log_decisions(self, report: DataFrame) -> None:
        """One audit row per file, written in one go."""
        columns = {
            "run_id": F.lit(self.audit.run_id), "stage_no": F.lit(STAGE_NO), "task_name": F.lit(f"{STAGE}.file"),
            "status": F.when(F.col("published"), "published").otherwise("held_back"),
            "message": F.to_json(F.struct("file_name", "conformity_percentage")),
            "pipeline_name": F.lit(self.audit.pipeline_name), "rows_written": F.col("new_rows"), "timestamp": F.current_timestamp(),
        }
        append_parquet(report.select(*[columns[field.name].cast(field.dataType).alias(field.name) for field in AUDIT_SCHEMA]), self.path("audit"))

    def decisions(self) -> DataFrame:
        """Each file's conformity percentage and whether it was published."""
        return self.spark.read.schema(DECISIONS).parquet(self.path("decisions"))

    def published(self) -> DataFrame:
        """The clean table of all published files."""
        return read_declared_parquet(self.spark, self.path("clean_transactions"))

    def held_back(self) -> DataFrame:
        """The unchanged lines of the files that were held back."""
        return self.spark.read.parquet(self.path("held_back"))

    def report(self) -> DataFrame:
        """Per file: the decision and how many published rows no earlier published file holds."""
        clean = self.spark.read.schema("file_name string").parquet(self.path("clean_transactions"))
        added = clean.groupBy("file_name").agg(F.count(F.lit(1)).alias("new_rows"))
        new_rows = F.coalesce("new_rows", F.lit(0)).alias("new_rows")
        return self.decisions().join(added, "file_name", "left").select("file_name", "conformity_percentage", "published", new_rows)


def _publish_sql() -> str:
    from ledgerlens.functions.parsing import NUMBER_SQL
    from ledgerlens.operators.cleaning import _complete_sql
    from ledgerlens.sources.landed import PARSED_LANDED_ROWS_SQL, SCORECARD_PER_FILE_SQL

    raw = ", ".join(f'"{name}"' for name in RAW_COLUMNS)
    return (
        f"WITH landed AS MATERIALIZED ({PARSED_LANDED_ROWS_SQL}), cards AS ({SCORECARD_PER_FILE_SQL}), "
        "files AS (SELECT f.file_name, conformity_percentage, coalesce(conformity_percentage >= 90, false) AS published "
        "FROM (SELECT DISTINCT file_name FROM csv_lines) f LEFT JOIN cards USING (file_name)), "
        f"firsts AS (SELECT {raw}, min(file_name) AS file_name FROM landed JOIN files USING (file_name) WHERE published "
        f"AND {_complete_sql()} AND {NUMBER_SQL.format('amount')} > 0 GROUP BY {raw}) "
        "SELECT file_name, conformity_percentage, published, "
        "(SELECT count(*) FROM firsts WHERE firsts.file_name = files.file_name) AS new_rows FROM files"
    )


# DuckDB equivalent: each file's decision and the clean rows that it is the first to bring.
FILES_BY_QUALITY_SQL = _publish_sql()
