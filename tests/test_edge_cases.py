"""A hand-made 13-row landed file that pins the cleaning, scorecard and report rules.

The rows are made up for the test: one exact copy, a receiver twice in the top
three, a tie at the cut, a larger non-sale, a later-day but earlier-instant sale,
an amount below 1, zero, negative, non-numeric and NaN amounts, and a latest row
with two NULLs that cleaning removes.
"""

import datetime as dt

import pytest

from ledgerlens.operators.cleaning import clean, rejection_summary
from ledgerlens.operators.quality import quality_report
from ledgerlens.operators.reports import latest_top_sales, region_risk
from ledgerlens.sources.io import read_raw_csv

EDGE_CSV = """timestamp,sending_address,receiving_address,amount,transaction_type,location_region,ip_prefix,login_frequency,session_duration,purchase_pattern,age_group,risk_score,anomaly
2024-03-02 10:00:00,s01,r1,500.0,sale,north,192.168,3,40,p1,a1,20.0,low
2024-03-02 10:00:00,s01,r1,500.0,sale,north,192.168,3,40,p1,a1,20.0,low
2024-03-02 10:00:00,s03,r1,300.0,sale,east,10.0,2,35,p2,a2,60.0,low
2024-03-02 10:00:00,s04,r4,100.0,sale,east,172.10,5,90,p1,a1,80.0,high
2024-03-02 10:00:00,s05,r3,100.0,sale,north,10.0,1,25,p3,a3,40.0,low
2024-03-02 10:00:00,s06,r6,900.0,transfer,south,10.0,4,60,p2,a1,30.0,low
2024-03-02 09:00:00,s07,r7,800.0,sale,north,10.0,6,70,p1,a2,30.0,low
2024-03-01 08:00:00,s08,r8,0.5,sale,west,10.0,2,30,p3,a3,none,low
2024-03-01 08:00:00,s09,r9,0,sale,east,10.0,2,30,p3,a3,10.0,low
2024-03-01 08:00:00,s10,r9,-5.0,sale,east,10.0,2,30,p3,a3,10.0,low
2024-03-01 08:00:00,s11,r9,none,sale,east,10.0,2,30,p3,a3,10.0,low
2024-03-01 08:00:00,s12,r9,NaN,sale,east,10.0,2,30,p3,a3,10.0,low
2024-03-03 12:00:00,s13,r9,,sale,,10.0,2,30,p3,a3,10.0,low
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "txn_edge.csv"
    path.write_text(EDGE_CSV)
    return read_raw_csv(spark, str(path))


def test_clean_keeps_seven_rows(edge):
    rows = clean(edge).collect()
    assert sorted(r.sending_address for r in rows) == ["s01", "s03", "s04", "s05", "s06", "s07", "s08"]
    s04 = next(r for r in rows if r.sending_address == "s04")
    assert s04.ip_prefix == "172.10"
    s08 = next(r for r in rows if r.sending_address == "s08")
    assert s08.amount == 0.5 and s08.risk_score is None


def test_scorecards(edge):
    corrected = quality_report(edge).first()
    assert tuple(corrected)[:5] == (13, 2, 1, 3, 7)
    assert corrected.conformity_percentage == pytest.approx(53.846153846, rel=1e-9)
    literal = quality_report(edge, formula="literal").first()
    assert tuple(literal)[:5] == (13, 2, 1, 12, -2)
    assert literal.conformity_percentage == pytest.approx(-15.384615384, rel=1e-9)


def test_region_risk_order(edge):
    got = [tuple(r) for r in region_risk(clean(edge)).collect()]
    assert got == [("east", 70.0), ("north", 30.0), ("south", 30.0), ("west", None)]


def test_top_sales_both_grains(edge):
    day = dt.date(2024, 3, 2)
    instant = [tuple(r) for r in latest_top_sales(clean(edge)).collect()]
    assert instant == [(day, 500.0, "r1"), (day, 300.0, "r1"), (day, 100.0, "r3")]
    by_day = [tuple(r) for r in latest_top_sales(clean(edge), grain="day").collect()]
    assert by_day == [(day, 800.0, "r7"), (day, 500.0, "r1"), (day, 300.0, "r1")]


def test_rejection_counts_sum_to_rows(edge):
    got = {r.reason: r.n for r in rejection_summary(edge).collect()}
    assert got == {"duplicate": 1, "incomplete": 1, "not_numeric": 2, "not_positive": 2, "kept": 7}


def test_empty_input(spark):
    empty = spark.createDataFrame([], edge_schema())
    card = quality_report(empty).first()
    assert tuple(card) == (0, 0, 0, 0, 0, None)
    assert latest_top_sales(clean(empty)).count() == 0
    assert region_risk(clean(empty)).count() == 0


def test_transfer_alone_at_latest_instant_gives_no_sales(spark):
    rows = [
        ("2024-03-02 10:00:00", "s1", "r1", "5", "transfer", "x", "10.0", "1", "1", "p", "a", "1", "low"),
        ("2024-03-02 09:00:00", "s2", "r2", "7", "sale", "x", "10.0", "1", "1", "p", "a", "1", "low"),
    ]
    df = spark.createDataFrame(rows, edge_schema())
    assert latest_top_sales(clean(df)).count() == 0


def test_epoch_and_negative_fraction(spark):
    rows = [
        ("1700000000", "s1", "r1", "-0.5", "sale", "x", "10.0", "1", "1", "p", "a", "1", "low"),
        ("1700000000", "s1", "r1", "0.25", "sale", "x", "10.0", "1", "1", "p", "a", "1", "low"),
    ]
    df = spark.createDataFrame(rows, edge_schema())
    got = clean(df).collect()
    assert len(got) == 1 and got[0].amount == 0.25
    assert got[0].timestamp == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert quality_report(df).first().invalid_count == 1


def edge_schema():
    from ledgerlens.schema import RAW_SCHEMA

    return RAW_SCHEMA


def test_hot_copy_group_is_expanded_whole(spark):
    # A made-up landed row repeated 10,000 times, plus one distinct row.
    hot = ("2024-03-02 10:00:00", "s1", "r1", "5", "sale", "x", "10.0", "1", "1", "p", "a", "1", "low")
    other = ("2024-03-02 10:00:00", "s2", "r1", "-5", "sale", "x", "10.0", "1", "1", "p", "a", "1", "low")
    df = spark.range(10_000).selectExpr(*[f"'{v}' AS {c}" for v, c in zip(hot, edge_schema().names)])
    df = df.unionByName(spark.createDataFrame([other], edge_schema()))
    from ledgerlens.operators.cleaning import rejected_rows

    counts = {r.reason: r["count"] for r in rejected_rows(df).groupBy("reason").count().collect()}
    assert counts == {"duplicate": 9_999, "not_positive": 1}
    summary = {r.reason: r.n for r in rejection_summary(df).collect()}
    assert summary == {"duplicate": 9_999, "incomplete": 0, "not_numeric": 0, "not_positive": 1, "kept": 1}
    card = quality_report(df).first()
    assert (card.total_records, card.duplicate_count, card.invalid_count) == (10_001, 9_999, 1)
