"""Landed CSV lines: splitting, header binding and quarantine on made-up files."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from ledgerlens.schema import RAW_COLUMNS
from ledgerlens.sources import landed

DECLARED = ",".join(RAW_COLUMNS)
# A reordered header with a memo column, upper case after a byte-order mark, CRLF endings.
REORDERED = "﻿" + ",".join(c.upper() for c in ["amount"] + [c for c in RAW_COLUMNS if c != "amount"] + ["memo"]) + "\r"


def lines_df(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def body(values):
    return ",".join(values)


def test_binding_quotes_and_quarantine(spark):
    plain = ["2024-01-01 00:00:00", "s1", "r1", "12.5", "sale", "Europe", "10.0", "3", "40", "steady", "new", "50.00", "low"]
    files = {
        "a.csv": [
            DECLARED,
            body(plain),
            body(plain[:3] + ['"1,234"'] + plain[4:]),
            body(plain[:1] + ['"s ""quoted"", x"'] + plain[2:]),
            body(plain[:5] + [""] + plain[6:]),
            "",
            DECLARED,
            body(plain[:4]),
            body(plain + ["extra"]),
        ],
        "b.csv": [
            REORDERED,
            body(["7.25"] + [v for i, v in enumerate(plain) if i != 3] + ['"memo, with comma"']) + "\r",
            "\r",
        ],
    }
    df = lines_df(spark, files)
    got = {(r.file_name, r.line_no): r for r in landed.ingest(df).collect()}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("a.csv", 5), ("b.csv", 2)]
    assert got[("a.csv", 3)].amount == "1,234"
    assert got[("a.csv", 4)].sending_address == 's "quoted", x'
    assert got[("a.csv", 5)].location_region is None
    b = got[("b.csv", 2)]
    assert (b.amount, b.timestamp, b.anomaly) == ("7.25", "2024-01-01 00:00:00", "low")
    reasons = {(r.file_name, r.line_no): r.reason for r in landed.quarantine(df).collect()}
    assert reasons == {
        ("a.csv", 6): "blank",
        ("a.csv", 7): "header",
        ("a.csv", 8): "short",
        ("a.csv", 9): "long",
        ("b.csv", 3): "blank",
    }
    drift = {r.file_name: r for r in landed.header_drift(df).collect()}
    assert list(drift) == ["b.csv"]
    d = drift["b.csv"]
    assert (d.missing, d.extra, d.reordered, d.bom, d.crlf) == ([], ["memo"], True, True, True)


def test_missing_column_fails_clearly(spark):
    header = ",".join(c for c in RAW_COLUMNS if c != "risk_score")
    df = lines_df(spark, {"c.csv": [header, ",".join(["x"] * 12)]})
    with pytest.raises((Py4JJavaError, PySparkException)) as err:
        landed.ingest(df).collect()
    assert "header lacks column risk_score" in str(err.value)


def test_line_cut_inside_its_last_quoted_field_keeps_all_fields(spark):
    rows = [('a,"b,c",d', ["a", "b,c", "d"]), ('a,"b, ""c', ["a", '"b, ""c']), (",,", [None, None, None]), ("", [None]), ('"",x"y,z"w', [None, 'x"y,z"w'])]
    df = spark.createDataFrame([(line,) for line, _ in rows], "line string").select("line", landed.split_fields(F.col("line")).alias("fields"))
    assert {r.line: r.fields for r in df.collect()} == dict(rows)
