"""Jobs that join the same table again and again, or write it by day, move no more rows than they need (made-up payments)."""

import datetime as dt
import glob
import random

from pyspark.sql import functions as F

from ledgerlens.operators.cleaning import count_copies, deduplicate
from ledgerlens.operators.graph import address_rank
from ledgerlens.operators.payments import forwarded_payments
from ledgerlens.functions.parsing import utc_date
from ledgerlens.schema import RAW_COLUMNS
from ledgerlens.session import checkpoint_in_place
from ledgerlens.sources.tables import CommittedTable

START = dt.datetime(2024, 3, 1)


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_money_that_stays_with_an_address_takes_no_extra_rounds(spark):
    rng = random.Random(1)
    pairs = [(f"a{i}", f"a{k}") for i in range(40) for k in rng.sample(range(40), 5)] + [("a1", "keeps"), ("keeps", "keeps")]
    clean = spark.createDataFrame([(a, b, 1.0) for a, b in pairs], "sending_address string, receiving_address string, amount double")
    ranks = {r.address: r.rank for r in address_rank(clean, max_rounds=60).collect()}
    assert len(ranks) == 41 and abs(sum(ranks.values()) - 1) < 1e-9
    # What comes in, 0.85 of a sixth of a1's rank, stays and returns: 1 / (1 - 0.85) times as much.
    assert abs(ranks["keeps"] - (0.15 / 41 + 0.85 * ranks["a1"] / 6) / 0.15) < 1e-8


def test_clusters_that_hardly_pay_each_other_take_few_rounds(spark):
    rng = random.Random(2)
    pairs = [(f"{c}{i}", f"{c}{k}") for c in "xy" for i in range(40) for k in rng.sample(range(40), 8) if k != i] + [("x0", "y0")]
    clean = spark.createDataFrame([(a, b, 1.0) for a, b in pairs], "sending_address string, receiving_address string, amount double")
    ranks = {r.address: r.rank for r in address_rank(clean, max_rounds=70).collect()}
    assert len(ranks) == 80 and abs(sum(ranks.values()) - 1) < 1e-9
    outs = {a: sum(1 for b, _ in pairs if b == a) for a in ranks}
    for address in ranks:
        assert abs(ranks[address] - 0.15 / 80 - sum(0.85 * ranks[a] / outs[a] for a, b in pairs if b == address)) < 1e-8


def test_rows_are_shuffled_before_copies_are_sought(spark, capsys):
    rows = spark.createDataFrame([("same",) * 13] * 3 + [(None,) * 13] * 2, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    for found in (deduplicate(rows), count_copies(rows)):
        plan = plan_of(found, capsys)
        assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
        assert found.count() == 2


def test_a_checkpoint_in_place_is_not_shuffled_again(spark, capsys):
    rows = spark.range(1000).select((F.col("id") % 50).alias("key"), "id")
    kept = checkpoint_in_place(rows.repartition(8, "key"))
    other = rows.groupBy("key").agg(F.max("id").alias("last")).checkpoint()
    joined = kept.join(other.hint("merge"), "key")
    assert plan_of(joined, capsys).count("Exchange") == 1
    assert joined.count() == 1000


def test_forwarded_payments_read_their_input_once(spark, tmp_path, capsys):
    minute = lambda n: START + dt.timedelta(minutes=n)
    rows = [(minute(0), "a", "b", 100.0), (minute(0), "a", "b", 100.0), (minute(5), "b", "c", 95.0), (minute(9), "c", "d", 10.0)]
    spark.createDataFrame(rows, "timestamp timestamp, sending_address string, receiving_address string, amount double").write.parquet(f"{tmp_path}/rows")
    found = forwarded_payments(spark.read.parquet(f"{tmp_path}/rows"))
    assert "FileScan" not in plan_of(found, capsys)
    assert [(r.address, r.from_address, r.to_address, r.amount_out) for r in found.collect()] == [("b", "a", "c", 95.0)] * 2


def test_a_commit_writes_few_files_for_each_day(spark, tmp_path):
    at = F.timestamp_seconds(F.lit(1_709_251_200) + F.col("id") % 20 * 86_400)
    batch = spark.range(0, 2000, 1, 16).select(at.alias("timestamp"), "id")
    table = CommittedTable(spark, str(tmp_path), batch.schema, day_of=lambda: utc_date("timestamp"))
    table.commit(batch, ["first"])
    assert len(glob.glob(f"{tmp_path}/data/*/*/*.parquet")) <= 20 + 8
    assert sorted(r.id for r in table.read().collect()) == list(range(2000))
