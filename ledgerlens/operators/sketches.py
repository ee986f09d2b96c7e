"""Bounded-memory summaries: distinct counts, quantiles, heavy receivers and a reproducible sample.

Distinct senders use Theta sketches, which are exact below their nominal size
and mergeable across tasks. Quantiles use Spark's Greenwald-Khanna summary.
Heavy receivers come from one map-side-combined count per receiver. The sample
decides each row by a seeded hash of its landed text, so it does not depend on
partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import utc_date
from ledgerlens.schema import RAW_COLUMNS

QUANTILES = (0.5, 0.9, 0.99)
_HASH_SPACE = 1 << 40


def approx_distinct_senders(clean: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct senders per UTC day and region; exact up to 2**lg_nominal_entries senders."""
    dated = clean.where(F.col("timestamp").isNotNull())
    sketch = F.theta_sketch_agg("sending_address", lg_nominal_entries)
    return dated.groupBy(utc_date("timestamp").alias("day"), "location_region").agg(
        F.theta_sketch_estimate(sketch).cast("bigint").alias("senders")
    )


def approx_amount_quantiles(clean: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Amount quantiles per transaction type, rank error at most n / accuracy."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = clean.groupBy("transaction_type").agg(
        F.percentile_approx("amount", qs, accuracy).alias("_values")
    )
    pairs = F.arrays_zip(qs.alias("q"), F.col("_values").alias("amount"))
    return summary.select("transaction_type", F.explode(pairs).alias("_p")).select(
        "transaction_type", F.col("_p.q").alias("q"), F.col("_p.amount").alias("amount")
    )


def heavy_receivers(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Receivers holding at least ``share`` of all rows, with their exact row counts."""
    counts = clean.groupBy("receiving_address").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share))


def sample_flag(fraction: float, seed: int, cols=RAW_COLUMNS):
    """True for a row chosen with probability ``fraction`` by a seeded hash of its columns."""
    cut = int(round(fraction * _HASH_SPACE))
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(_HASH_SPACE)) < F.lit(cut)


def stratified_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the clean rows, the same share in every region.

    Each clean row comes from one distinct landed row, so hashing the landed
    text decides every row independently of the others.
    """
    from ledgerlens.operators.cleaning import conform, deduplicate, drop_incomplete, keep_positive

    kept = keep_positive(drop_incomplete(deduplicate(raw.select(*RAW_COLUMNS))))
    return conform(kept.where(sample_flag(fraction, seed)))


def _clean_cte() -> str:
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL

    return f"WITH clean AS ({CLEAN_ROWS_SQL}) "


# DuckDB equivalent: exact distinct senders per UTC day and region (the sketch is exact at these sizes).
DISTINCT_SENDERS_PER_DAY_AND_REGION_SQL = _clean_cte() + (
    'SELECT CAST("timestamp" AS DATE) AS day, location_region, count(DISTINCT sending_address) AS senders '
    'FROM clean WHERE "timestamp" IS NOT NULL GROUP BY 1, 2'
)

# DuckDB equivalent: receivers with at least 1% of clean rows, exact counts.
RECEIVERS_WITH_ONE_PERCENT_SQL = _clean_cte() + (
    "SELECT receiving_address, count(*) AS n FROM clean GROUP BY 1 "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM clean)"
)
