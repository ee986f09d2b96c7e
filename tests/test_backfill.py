"""Landing dates run together, alone and again: each keeps to its own files and results."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.quality import quality_report
from ledgerlens.operators.reports import latest_top_sales, region_risk
from ledgerlens.plans.backfill import LandingBackfill, landing_date
from ledgerlens.schema import RAW_COLUMNS
from ledgerlens.sources import landed
from tests.compare import normalize

HEADER = ",".join(RAW_COLUMNS)


def line_table(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def sale(amount, region="Asia", risk="10.0", at="2024-05-01 10:00:00"):
    return f"{at},a,b,{amount},sale,{region},10.0,3,1.5,steady,new,{risk},low"


def contents(backfill):
    tables = [backfill.summary(), *[backfill.table(name) for name in ("quality_report", "clean_transactions", "region_risk", "latest_top_sales")]]
    return [sorted(normalize(t.select(*sorted(t.columns)).collect()), key=repr) for t in tables]


def test_each_date_equals_a_run_of_its_own(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/csv_lines.parquet")
    backfill = LandingBackfill(spark, tempfile.mkdtemp(prefix="backfill-"))
    backfill.run(lines)
    rows = {row.landing_date: row for row in backfill.summary().collect()}
    dates = [row[0] for row in lines.select(landing_date()).distinct().collect()]
    assert sorted(map(str, rows)) == sorted(map(str, dates))
    for date in dates[:3]:
        own = lines.where(landing_date().eqNullSafe(F.lit(date)))
        raw = landed.ingest(own).select(*RAW_COLUMNS).cache()
        kept = clean(raw)
        card, risks, sales = quality_report(raw).first(), region_risk(kept).collect(), latest_top_sales(kept).collect()
        assert tuple(rows[date]) == (
            date, own.select("file_name").distinct().count(), raw.count(), kept.count(), pytest.approx(card.conformity_percentage),
            risks[0].location_region if risks else None, sales[0].amount if sales else None,
        )


def test_running_one_date_again_changes_no_other(spark):
    files = {
        "landing/2024-05-01/a.csv": [sale(5), sale(5), sale(7, "Europe", "90.0")],
        "landing/2024-05-01/b.csv": [sale(5)],
        "landing/2024-05-02/a.csv": [sale(5)],
        "landing/2024-05-03/a.csv": [],
        "other/a.csv": [sale(-1), sale("x")],
    }
    lines = line_table(spark, files)
    backfill = LandingBackfill(spark, tempfile.mkdtemp(prefix="backfill-"))
    backfill.run(lines)
    first = contents(backfill)
    got = {str(r.landing_date): tuple(r)[1:] for r in backfill.summary().collect()}
    assert got["2024-05-01"] == (2, 4, 2, 50.0, "Europe", 7.0)
    assert got["2024-05-03"] == (1, 0, 0, None, None, None) and got["None"] == (1, 2, 0, 0.0, None, None)
    assert backfill.audit().count() == 5 * 4

    backfill.run(lines, [dt.date(2024, 5, 1), None])
    assert contents(backfill) == first and backfill.audit().count() == 5 * 6

    # The date's new delivery has no usable row: the old ones must be gone, and only they.
    backfill.run(line_table(spark, files | {"landing/2024-05-02/a.csv": [sale("none")]}), [dt.date(2024, 5, 2)])
    after = contents(backfill)
    assert len(after[2]) == len(first[2]) - 1 and {str(r.landing_date) for r in backfill.table("clean_transactions").collect()} == {"2024-05-01"}


def test_a_failing_run_is_logged_and_changes_nothing(spark):
    backfill = LandingBackfill(spark, tempfile.mkdtemp(prefix="backfill-"))
    lines = line_table(spark, {"landing/2024-05-01/a.csv": [sale(5)]})
    backfill.run(lines)
    before = contents(backfill)
    broken = lines.withColumn("line", F.when(F.col("line_no") > 1, F.raise_error(F.lit("disk gone")).cast("string")).otherwise(F.col("line")))
    with pytest.raises(Exception, match="disk gone"):
        backfill.run(broken)
    assert contents(backfill) == before
    assert [r.task_name for r in backfill.audit().where("status = 'failed' AND message LIKE '%disk gone%'").collect()] == ["read_check"]


def test_header_without_a_column_stops_the_run(spark):
    lines = line_table(spark, {"landing/2024-05-01/a.csv": []}).withColumn("line", F.lit("timestamp,amount"))
    with pytest.raises(ValueError, match="landing/2024-05-01/a.csv"):
        LandingBackfill(spark, tempfile.mkdtemp(prefix="backfill-")).run(lines)
