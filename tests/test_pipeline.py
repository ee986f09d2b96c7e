"""The daily run end to end: outputs, reruns and the audit trail."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean, rejected_rows
from ledgerlens.operators.quality import quality_report
from ledgerlens.operators.reports import latest_top_sales, region_risk
from ledgerlens.plans import jobs
from ledgerlens.plans.daily_run import OUTPUT_TABLES, DailyRun, read_audit, run_daily, run_daily_lines
from ledgerlens.schema import RAW_COLUMNS
from ledgerlens.sources import landed
from ledgerlens.sources.io import read_declared_parquet, read_raw_parquet
from tests.compare import normalize


def sorted_rows(df):
    return sorted(normalize(df.collect()), key=repr)


def test_two_runs_same_tables_twice_the_audit(spark, small_dir):
    out = tempfile.mkdtemp(prefix="daily-run-")
    raw = os.path.join(small_dir, "raw_txn.parquet")
    first_id, first = run_daily(spark, raw, out)
    second_id, second = run_daily(spark, raw, out)
    assert first == second and first_id != second_id
    assert first["clean_transactions"] == clean(read_raw_parquet(spark, raw)).count()
    for name in OUTPUT_TABLES:
        assert spark.read.parquet(f"{out}/{name}").count() == first[name]
    audit = read_audit(spark, f"{out}/audit")
    assert audit.count() == 10
    rows = audit.where(audit.run_id == second_id).orderBy("stage_no").collect()
    assert [r.stage_no for r in rows] == [1, 2, 3, 4, 5]
    assert all(r.status == "success" for r in rows)
    assert rows[0].rows_written == 20
    assert rows[2].rows_written == first["clean_transactions"]
    typed = read_declared_parquet(spark, f"{out}/clean_transactions")
    assert typed.count() == first["clean_transactions"]


def test_missing_input_logs_failure_and_raises(spark):
    out = tempfile.mkdtemp(prefix="daily-run-")
    with pytest.raises(Exception):
        run_daily(spark, os.path.join(out, "no_such_table.parquet"), out)
    rows = read_audit(spark, f"{out}/audit").collect()
    assert len(rows) == 1 and rows[0].status == "failed" and rows[0].rows_written is None
    assert rows[0].task_name == "read_check"


@pytest.mark.parametrize("job,table", [(jobs.clean_transactions, "clean_transactions"), (jobs.quality_report, "quality_report"),
                                       (jobs.region_risk, "region_risk"), (jobs.latest_top_sales, "latest_top_sales")])
def test_single_stages_write_their_table_and_an_audit_row(spark, small_dir, job, table):
    stages = jobs.daily_stages(spark, small_dir)
    job(spark, small_dir)
    before = read_audit(spark, stages.path("audit")).where(F.col("task_name") == table).count()
    returned = sorted_rows(job(spark, small_dir))
    assert returned == sorted_rows(spark.read.parquet(stages.path(table)))
    logged = read_audit(spark, stages.path("audit")).where(F.col("task_name") == table).orderBy("timestamp").collect()
    assert len(logged) == before + 1 and logged[-1].rows_written == len(returned)


def test_read_check_returns_rows_of_the_table_and_logs(spark, small_dir):
    raw = jobs.raw_table(spark, small_dir)
    shown = jobs.read_check(spark, small_dir)
    assert shown.count() == 20 and shown.exceptAll(raw).count() == 0
    audit = read_audit(spark, jobs.daily_stages(spark, small_dir).path("audit"))
    assert audit.where("task_name = 'read_check' AND rows_written = 20").count() > 0


def test_reports_read_the_written_clean_table(spark, small_dir):
    stages = DailyRun(spark, lambda: jobs.raw_table(spark, small_dir), tempfile.mkdtemp(prefix="stages-"))
    stages.clean_transactions()
    # Without its input, a report can only come from the written table.
    stages.read = lambda: pytest.fail("the raw rows were read again")
    stages.region_risk()
    want = region_risk(clean(jobs.raw_table(spark, small_dir)))
    assert sorted_rows(spark.read.parquet(stages.path("region_risk"))) == sorted_rows(want)


def test_changed_input_gets_a_new_clean_table(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="changing-")
    raw = jobs.raw_table(spark, small_dir)
    raw.limit(50).write.parquet(f"{folder}/raw_txn.parquet")
    first = jobs.daily_stages(spark, folder).out_dir
    assert jobs.daily_stages(spark, folder).out_dir == first
    raw.limit(60).write.mode("overwrite").parquet(f"{folder}/raw_txn.parquet")
    assert jobs.daily_stages(spark, folder).out_dir != first


def test_quarantine_holds_the_rejected_rows_with_audited_counts(spark, data_dir):
    raw = jobs.raw_table(spark, data_dir)
    got = jobs.quarantine_table(spark, data_dir).cache()
    assert sorted_rows(got.select(*RAW_COLUMNS, "reason")) == sorted_rows(rejected_rows(raw))
    counts = {row.reason: row["count"] for row in got.groupBy("reason").count().collect()}
    assert {(row.reason, row.reason_rows) for row in got.select("reason", "reason_rows").distinct().collect()} == set(counts.items())
    assert got.select("run_id").distinct().count() == 1 and got.count() + clean(raw).count() == raw.count()


def test_quarantine_without_rejected_rows(spark, small_dir):
    good = jobs.raw_table(spark, small_dir).exceptAll(rejected_rows(jobs.raw_table(spark, small_dir)).drop("reason")).distinct()
    run = DailyRun(spark, lambda: good, tempfile.mkdtemp(prefix="stages-"))
    run.clean_transactions()
    assert run.quarantine().collect() == []
    assert read_audit(spark, run.path("audit")).first().message == '{"duplicate": 0, "incomplete": 0, "not_numeric": 0, "not_positive": 0}'


def test_daily_run_from_landed_lines(spark, data_dir):
    lines = jobs.csv_lines_table(spark, data_dir)
    out = tempfile.mkdtemp(prefix="daily-csv-")
    run_id, written = run_daily_lines(spark, lines, out)
    raw = landed.ingest(lines).select(*RAW_COLUMNS).cache()
    kept = clean(raw)
    want = {
        "clean_transactions": kept, "quality_report": quality_report(raw), "region_risk": region_risk(kept),
        "latest_top_sales": latest_top_sales(kept), "csv_quarantine": landed.quarantine(lines),
    }
    assert set(written) == set(want)
    for name, rows in want.items():
        stored = sorted_rows(spark.read.parquet(f"{out}/{name}"))
        assert len(stored) == written[name] == rows.count()
        if name in ("clean_transactions", "csv_quarantine"):
            assert stored == sorted_rows(rows)
    assert read_audit(spark, f"{out}/audit").where(F.col("run_id") == run_id).count() == 6


def test_landed_lines_without_a_column_stop_at_the_read_check(spark):
    lines = spark.createDataFrame([("landing/a.csv", 1, "timestamp,amount")], "file_name string, line_no long, line string")
    out = tempfile.mkdtemp(prefix="daily-csv-")
    with pytest.raises(ValueError, match="landing/a.csv"):
        run_daily_lines(spark, lines, out)
    assert [(r.task_name, r.status) for r in read_audit(spark, f"{out}/audit").collect()] == [("read_check", "failed")]
