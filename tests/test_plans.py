"""Physical plans: single scans, bounded top-k, pushed filters and no Python in the row path."""

import contextlib
import io

import pytest

from ledgerlens.operators import cleaning, quality, reports
from ledgerlens.plans import jobs


# What the stages of the daily run compute before they write it; their jobs return the written tables.
def scorecard(spark, data_dir):
    return quality.quality_report(jobs.raw_table(spark, data_dir))


def rejected_rows(spark, data_dir):
    return cleaning.rejected_rows(jobs.raw_table(spark, data_dir))


def region_risk(spark, data_dir):
    return reports.region_risk(jobs.clean_table(spark, data_dir))


def latest_top_sales(spark, data_dir):
    return reports.latest_top_sales(jobs.clean_table(spark, data_dir))


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scorecard_scans_once(spark, small_dir):
    plan = plan_of(scorecard(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_top_sales_is_a_bounded_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(latest_top_sales(spark, small_dir))


def test_top_k_per_region_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(jobs.top_receivers_per_region(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_null_checks_reach_the_scan(spark, small_dir):
    plan = plan_of(region_risk(spark, small_dir))
    assert "PushedFilters: [IsNotNull(timestamp)" in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.clean_table,
        scorecard,
        region_risk,
        latest_top_sales,
        jobs.latest_day_top_sales,
        rejected_rows,
        jobs.sender_history,
        jobs.forwarded_payments,
        jobs.transaction_history,
        jobs.sender_bursts,
        jobs.rapid_repeats,
        jobs.risk_percentile_rank,
        jobs.csv_quarantine,
        jobs.resume_plan,
        jobs.approx_distinct_senders,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_udf(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
