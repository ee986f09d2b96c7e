"""Properties of cleaning and the scorecard that hold for any input."""

from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import clean
from ledgerlens.operators.quality import quality_report
from ledgerlens.operators.reports import region_risk
from ledgerlens.plans import jobs
from tests.compare import normalize


def rows(df):
    return sorted(normalize(df.collect()), key=repr)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    raw = jobs.raw_table(spark, data_dir)
    shuffled = raw.repartition(7, F.rand(11)).sortWithinPartitions(F.rand(12))
    assert rows(quality_report(raw)) == rows(quality_report(shuffled))
    assert rows(clean(raw)) == rows(clean(shuffled))
    assert [tuple(r) for r in region_risk(clean(raw)).collect()] == [tuple(r) for r in region_risk(clean(shuffled)).collect()]


def test_one_more_copy_adds_one_duplicate(spark, data_dir):
    raw = jobs.raw_table(spark, data_dir)
    extra = raw.unionByName(raw.limit(1))
    before, after = quality_report(raw).first(), quality_report(extra).first()
    assert after.total_records == before.total_records + 1
    assert after.duplicate_count == before.duplicate_count + 1
    assert rows(clean(extra)) == rows(clean(raw))


def test_clean_amounts_are_positive_and_complete(spark, data_dir):
    cleaned = clean(jobs.raw_table(spark, data_dir))
    assert cleaned.where(~(F.col("amount") > 0) | F.col("amount").isNull()).count() == 0
    assert cleaned.where(F.col("sending_address").isNull() | F.col("location_region").isNull()).count() == 0
