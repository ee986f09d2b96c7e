import pytest

from ledgerlens.functions.parsing import parse_number
from ledgerlens.operators.graph import address_rank
from ledgerlens.operators.quality import row_totals
from ledgerlens.plans.daily_run import StageAudit, read_audit
from ledgerlens.schema import RAW_COLUMNS
from ledgerlens.sources.io import read_csv, read_raw_csv


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    turned = list(reversed(RAW_COLUMNS))
    (tmp_path / "a b.csv").write_text(",".join(RAW_COLUMNS) + "\n" + ",".join(f"v_{c}" for c in RAW_COLUMNS) + "\n")
    (tmp_path / "c=%2F.csv").write_text("﻿" + ",".join(turned).upper() + ",memo\n" + ",".join(f"v_{c}" for c in turned) + ",m\n")
    rows = read_raw_csv(spark, str(tmp_path)).collect()
    assert [r.asDict() for r in rows] == [{c: f"v_{c}" for c in RAW_COLUMNS}] * 2
    assert sorted(r.memo or "" for r in read_csv(spark, str(tmp_path)).collect()) == ["", "m"]


def test_a_line_break_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("12.5",), ("12.5\n",)], "amount string")
    assert [r[0] for r in rows.select(parse_number("amount")).collect()] == [12.5, None]


def test_long_failure_messages_are_kept(spark, tmp_path):
    audit = StageAudit(spark, str(tmp_path / "audit"), "daily")
    with pytest.raises(ValueError):
        audit.run(1, "read_check", lambda: (_ for _ in ()).throw(ValueError("x" * 9000)))
    assert read_audit(spark, audit.path).first().message == "ValueError: " + "x" * 9000


def test_ranks_that_do_not_converge_are_an_error(spark):
    flows = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("c", "b", 1.0)], "sending_address string, receiving_address string, amount double")
    with pytest.raises(RuntimeError):
        address_rank(flows, max_rounds=2)


def test_plain_totals_need_no_grouping(spark, small_dir):
    totals = row_totals(spark.read.parquet(f"{small_dir}/raw_txn.parquet"))
    assert "hashpartitioning" not in totals._jdf.queryExecution().executedPlan().toString()
