"""Reports over the clean table: region risk and the largest recent sales.

Ties left open by a plain sort are broken by a text column, so results are the
same on every run and partitioning. The latest instant is an uncorrelated scalar
subquery that Spark evaluates once; the top-k becomes a bounded
``TakeOrderedAndProject`` that keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import utc_date

GRAINS = ("instant", "day")


def group_mean(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Unweighted mean of ``value`` per ``key``, ignoring NULLs (partial and final hash aggregation)."""
    return df.groupBy(key).agg(F.avg(value).alias(alias))


def region_risk(clean: DataFrame) -> DataFrame:
    """Mean risk score per exact region text, highest first, NULL last, ties by region."""
    return group_mean(clean, "location_region", "risk_score", "avg_risk_score").orderBy(
        F.desc_nulls_last("avg_risk_score"), F.asc("location_region")
    )


def latest_instant(df: DataFrame, ts: str = "timestamp"):
    """The largest timestamp as a scalar subquery expression; NULL on empty input."""
    return df.select(F.max(ts)).scalar()


def latest_rows(clean: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Every row at the table's largest timestamp, of any type."""
    return clean.where(F.col(ts) == latest_instant(clean, ts))


def latest_top_sales(
    clean: DataFrame,
    k: int = 3,
    kind: str = "sale",
    grain: str = "instant",
    ts: str = "timestamp",
) -> DataFrame:
    """The ``k`` largest rows of type ``kind`` at the latest instant or on the latest UTC day.

    The latest instant is taken over rows of every type before the type filter,
    so at instant grain the result is empty when no sale has that instant.
    Output: ``data`` (the UTC date), ``amount``, ``receiving_address``.
    """
    if grain == "instant":
        at_latest = F.col(ts) == latest_instant(clean, ts)
    elif grain == "day":
        latest_day = clean.select(utc_date(F.max(ts))).scalar()
        at_latest = utc_date(F.col(ts)) == latest_day
    else:
        raise ValueError(f"grain must be one of {GRAINS}")
    chosen = clean.where(at_latest & (F.col("transaction_type") == F.lit(kind)))
    return (
        chosen.orderBy(F.desc("amount"), F.asc("receiving_address"))
        .limit(k)
        .select(utc_date(ts).alias("data"), "amount", "receiving_address")
    )



def _clean_cte() -> str:
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL

    return f"WITH clean AS ({CLEAN_ROWS_SQL}) "


# DuckDB equivalent: mean risk per region, ordered.
MEAN_RISK_BY_REGION_SQL = (
    _clean_cte()
    + "SELECT location_region, avg(risk_score) AS avg_risk_score FROM clean GROUP BY location_region "
    "ORDER BY avg_risk_score DESC NULLS LAST, location_region ASC"
)

# DuckDB equivalent: clean rows at the latest instant.
ROWS_AT_LATEST_INSTANT_SQL = (
    _clean_cte() + 'SELECT * FROM clean WHERE "timestamp" = (SELECT max("timestamp") FROM clean)'
)

# DuckDB equivalent: the three largest sales at the latest instant.
TOP_SALES_AT_LATEST_INSTANT_SQL = (
    _clean_cte()
    + 'SELECT CAST("timestamp" AS DATE) AS data, amount, receiving_address FROM clean '
    "WHERE \"timestamp\" = (SELECT max(\"timestamp\") FROM clean) AND transaction_type = 'sale' "
    "ORDER BY amount DESC, receiving_address ASC LIMIT 3"
)

# DuckDB equivalent: the three largest sales on the latest UTC day.
TOP_SALES_ON_LATEST_DAY_SQL = (
    _clean_cte()
    + 'SELECT CAST("timestamp" AS DATE) AS data, amount, receiving_address FROM clean '
    "WHERE CAST(\"timestamp\" AS DATE) = (SELECT CAST(max(\"timestamp\") AS DATE) FROM clean) "
    "AND transaction_type = 'sale' ORDER BY amount DESC, receiving_address ASC LIMIT 3"
)
