"""Landed files published or held back by their quality, on made-up files."""

import json
import tempfile

import pytest

from ledgerlens.plans.daily_run import read_audit
from ledgerlens.plans.publish import CheckedPublish
from ledgerlens.schema import RAW_COLUMNS
from tests.compare import normalize
from tests.test_landed import DECLARED, lines_df


def row(receiver, amount="12.5"):
    return f"2024-01-01 00:00:00,s1,{receiver},{amount},sale,Europe,10.0,3,40,steady,new,50.00,low"


GOOD = {
    "b.csv": [DECLARED, *[row(f"r{i}") for i in range(10)]],
    # Two rows are in b.csv as well; one of 12 rows is not positive, which the scorecard does not count.
    "c.csv": [DECLARED, row("r1"), row("r2"), row("new", "0"), *[row(f"c{i}") for i in range(9)]],
}
BAD = {
    # Shares its good rows with b.csv, and comes before it.
    "a.csv": [DECLARED, row("r1"), row("r2"), row("r3", "none")],
    "header.csv": [DECLARED],
    "short.csv": [DECLARED, "2024-01-01 00:00:00,s1"],
}


def everything(table):
    return sorted(normalize(table.collect()), key=repr)


def test_bad_files_are_held_back_whole(spark):
    out = tempfile.mkdtemp(prefix="publish-")
    publish = CheckedPublish(spark, out)
    lines = lines_df(spark, GOOD | BAD)
    report = {r.file_name: tuple(r)[1:] for r in publish.run(lines).collect()}
    assert {name: (published, new) for name, (_, published, new) in report.items()} == {
        "a.csv": (False, 0), "b.csv": (True, 10), "c.csv": (True, 9), "header.csv": (False, 0), "short.csv": (False, 0),
    }
    assert report["header.csv"][0] is None and report["short.csv"][0] is None and round(report["a.csv"][0], 2) == 66.67
    published = everything(publish.published())
    assert publish.published().columns == list(RAW_COLUMNS) and len(published) == 19
    assert everything(publish.held_back()) == everything(lines_df(spark, BAD))

    logged = read_audit(spark, publish.path("audit")).where("task_name = 'checked_publish.file'").collect()
    assert {json.loads(r.message)["file_name"]: (r.status, r.rows_written) for r in logged} == {
        name: ("published" if good else "held_back", new) for name, (_, good, new) in report.items()
    }

    # Neither a second run nor the held-back files change what is published.
    CheckedPublish(spark, out).run(lines)
    assert everything(publish.published()) == published
    CheckedPublish(spark, out).run(lines_df(spark, GOOD))
    assert everything(publish.published()) == published and publish.held_back().count() == 0


def test_limit_is_inclusive_and_no_files_publish_nothing(spark):
    nine_of_ten = {"x.csv": [DECLARED, *[row(f"r{i}") for i in range(9)], row("r9", "none")]}
    for least, published in ((90, True), (90.1, False)):
        publish = CheckedPublish(spark, tempfile.mkdtemp(prefix="publish-"), min_conformity=least)
        assert [r.published for r in publish.run(lines_df(spark, nine_of_ten)).collect()] == [published]
    publish = CheckedPublish(spark, tempfile.mkdtemp(prefix="publish-"))
    empty = spark.createDataFrame([], "file_name string, line_no bigint, line string")
    assert publish.run(empty).collect() == [] and publish.published().collect() == []


def test_failed_run_is_logged(spark):
    publish = CheckedPublish(spark, tempfile.mkdtemp(prefix="publish-"))
    with pytest.raises(Exception, match="header lacks column"):
        publish.run(lines_df(spark, {"x.csv": ["timestamp,amount", "2024-01-01 00:00:00,1"]})).collect()
    assert [r.status for r in read_audit(spark, publish.path("audit")).collect()] == ["failed"]
