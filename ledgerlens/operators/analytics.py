"""Summaries of the clean transactions: by time, region, segment, address and pair.

All are declarative aggregations that Spark combines on the map side before
shuffling, so a hot address or region costs one partial row per task. Top-k per
group uses a ranked window with a filter, which Spark turns into a partial group
limit ahead of the shuffle. Searches along time within an address are split into
day buckets with a short overlap, so one busy address spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import fold_spaces_lower, utc_date, utc_hour
from ledgerlens.operators.ranking import lower_median, percent_rank_in_group

# The six transaction types spelt as the landed data names them.
KNOWN_TYPES = ("transfer", "sale", "purchase", "withdrawal", "deposit", "refund")

_DAY_MICROS = 86_400_000_000


def _dated(clean: DataFrame, ts: str = "timestamp") -> DataFrame:
    return clean.where(F.col(ts).isNotNull())


def daily_sales(clean: DataFrame, kind: str = "sale") -> DataFrame:
    """Count, total and largest amount of one transaction type per UTC day."""
    sales = _dated(clean).where(F.col("transaction_type") == F.lit(kind))
    return sales.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def hourly_volume_by_type(clean: DataFrame) -> DataFrame:
    """Rows and amount per UTC hour and exact transaction type."""
    return _dated(clean).groupBy(utc_hour("timestamp").alias("hour"), "transaction_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total_amount")
    )


def region_risk_by_day(clean: DataFrame) -> DataFrame:
    """Rows and mean risk score per UTC day and exact region."""
    return _dated(clean).groupBy(utc_date("timestamp").alias("day"), "location_region").agg(
        F.count(F.lit(1)).alias("n"), F.avg("risk_score").alias("avg_risk_score")
    )


def region_risk_normalized(clean: DataFrame) -> DataFrame:
    """Mean risk score per region name with case and white space folded, highest first."""
    return (
        clean.groupBy(fold_spaces_lower("location_region").alias("region"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("risk_score").alias("avg_risk_score"))
        .orderBy(F.desc_nulls_last("avg_risk_score"), F.asc("region"))
    )


def anomaly_rate_by_region(clean: DataFrame) -> DataFrame:
    """Share of rows labelled high, and high or medium, per exact region."""
    counted = clean.groupBy("location_region").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("anomaly") == "high").cast("bigint").alias("high"),
        F.count_if(F.col("anomaly") == "medium").cast("bigint").alias("medium"),
    )
    return counted.withColumn("high_rate", F.col("high") / F.col("n")).withColumn(
        "flagged_rate", (F.col("high") + F.col("medium")) / F.col("n")
    )


def risk_by_segment(clean: DataFrame) -> DataFrame:
    """Rows, mean risk, amount and session length per age group, purchase pattern and IP prefix."""
    return clean.groupBy("age_group", "purchase_pattern", "ip_prefix").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("risk_score").alias("avg_risk_score"),
        F.avg("amount").alias("avg_amount"),
        F.avg("session_duration").alias("avg_session"),
    )


def amount_stats_by_type(clean: DataFrame) -> DataFrame:
    """Count, extremes, mean, sample standard deviation and exact lower median of amounts per type."""
    stats = clean.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("stddev_amount"),
    )
    median = lower_median(clean, ["transaction_type"], "amount", "median_amount")
    return stats.join(median, "transaction_type", "left")


def _ranked(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)


def top_senders(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders moving the most money, ties by address; rank 1..k."""
    totals = clean.groupBy("sending_address").agg(
        F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n")
    )
    order = [F.desc("total_amount"), F.asc("sending_address")]
    top = totals.orderBy(*order).limit(k)
    return _ranked(top, [], order, k).select(
        F.col("rank").cast("int"), "sending_address", "total_amount", "n"
    ).orderBy("rank")


def top_receivers_per_region(clean: DataFrame, k: int = 3, kind: str = "sale") -> DataFrame:
    """Per region, the ``k`` receivers with the largest totals of one type; rank 1..k."""
    totals = (
        clean.where(F.col("transaction_type") == F.lit(kind))
        .groupBy("location_region", "receiving_address")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n"))
    )
    ranked = _ranked(
        totals, ["location_region"], [F.desc("total_amount"), F.asc("receiving_address")], k
    )
    return ranked.select(
        "location_region", F.col("rank").cast("int"), "receiving_address", "total_amount", "n"
    )


def latest_top_sales_by_region(clean: DataFrame, k: int = 3, kind: str = "sale") -> DataFrame:
    """Per region, the ``k`` largest sales at that region's own latest instant."""
    latest = _dated(clean).groupBy("location_region").agg(F.max("timestamp").alias("timestamp"))
    at_latest = clean.join(latest, ["location_region", "timestamp"], "left_semi")
    sales = at_latest.where(F.col("transaction_type") == F.lit(kind))
    ranked = _ranked(sales, ["location_region"], [F.desc("amount"), F.asc("receiving_address")], k)
    return ranked.select(
        "location_region",
        F.col("rank").cast("int"),
        utc_date("timestamp").alias("data"),
        "amount",
        "receiving_address",
    )


def sender_profile(clean: DataFrame) -> DataFrame:
    """Activity per exact sender text: rows, total, distinct receivers and types, first and last seen."""
    return clean.groupBy("sending_address").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct("receiving_address").alias("receivers"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("transaction_type").alias("types"),
        F.count_if(F.col("anomaly") == "high").cast("bigint").alias("high_anomaly"),
    )


def net_flow_by_address(clean: DataFrame) -> DataFrame:
    """Money sent, received and net per address, from one aggregation over both sides."""
    zero = F.lit(0.0)
    sides = clean.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("sending_address").alias("address"),
                    F.col("amount").alias("sent"),
                    zero.alias("received"),
                    F.lit(1).alias("is_sender"),
                ),
                F.struct(
                    F.col("receiving_address").alias("address"),
                    zero.alias("sent"),
                    F.col("amount").alias("received"),
                    F.lit(0).alias("is_sender"),
                ),
            )
        ).alias("side")
    ).select("side.*")
    flows = sides.groupBy("address").agg(
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.sum("is_sender").cast("bigint").alias("n_sent"),
        F.sum(1 - F.col("is_sender")).cast("bigint").alias("n_received"),
    )
    return flows.select(
        "address", "sent", "received", (F.col("received") - F.col("sent")).alias("net"), "n_sent", "n_received"
    )


def repeated_pairs(clean: DataFrame, min_rows: int = 5) -> DataFrame:
    """Sender and receiver pairs with at least ``min_rows`` rows, their total and active days."""
    pairs = clean.groupBy("sending_address", "receiving_address").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total_amount"),
        F.count_distinct(utc_date("timestamp")).alias("days"),
    )
    return pairs.where(F.col("n") >= min_rows).withColumn(
        "self_transfer", F.col("sending_address") == F.col("receiving_address")
    )


def _bucketed(df: DataFrame, micros: Column, bucket: int) -> DataFrame:
    us = F.col("_us")
    return df.withColumn("_us", micros).withColumn(
        "_bucket", ((us - F.pmod(us, F.lit(bucket))) / F.lit(bucket)).cast("bigint")
    )


def _carry(own: DataFrame, bucket: int, reach: int, forward: bool) -> DataFrame:
    """Copies of rows into the neighbouring buckets whose rows can reach them within ``reach`` micros.

    Forward copies serve searches for earlier rows (a row is copied into later
    buckets that start at most ``reach`` after it); backward copies serve
    searches for later rows (into earlier buckets that end at most ``reach``
    before it). With a reach shorter than a bucket, each row has at most one copy.
    """
    hops = -(-reach // bucket)
    step = F.explode(F.sequence(F.lit(1), F.lit(hops))).alias("_hop")
    copies = own.select("*", step)
    if forward:
        target = F.col("_bucket") + F.col("_hop")
        near = target * F.lit(bucket) - F.col("_us") <= F.lit(reach)
    else:
        target = F.col("_bucket") - F.col("_hop")
        near = F.col("_us") - (target + 1) * F.lit(bucket) < F.lit(reach) + 1
    return (
        copies.where(near)
        .withColumn("_bucket", target)
        .withColumn("_own", F.lit(False))
        .drop("_hop")
    )


def rapid_repeats(clean: DataFrame, within_seconds: int = 60, bucket_micros: int = _DAY_MICROS) -> DataFrame:
    """Rows that follow an earlier row of the same sender, receiver and amount by at most ``within_seconds``.

    Rows are grouped by key and UTC day; a row in the last ``within_seconds`` of
    its day is also copied into the next day's group so the nearest earlier row
    is always at hand. gap_seconds is the difference to that nearest earlier row.
    """
    key = ["sending_address", "receiving_address", "amount"]
    reach = within_seconds * 1_000_000
    own = _bucketed(_dated(clean).select(*key, "timestamp"), F.unix_micros("timestamp"), bucket_micros)
    own = own.withColumn("_own", F.lit(True))
    carried = _carry(own, bucket_micros, reach, forward=True)
    both = own.unionByName(carried)
    window = Window.partitionBy(*key, "_bucket").orderBy("_us", "_own")
    with_prev = both.withColumn("_prev", F.lag("_us").over(window))
    gap = F.col("_us") - F.col("_prev")
    return with_prev.where(F.col("_own") & F.col("_prev").isNotNull() & (gap <= F.lit(reach))).select(
        *key, "timestamp", F.floor(gap / F.lit(1_000_000)).cast("bigint").alias("gap_seconds")
    )


def sender_bursts(
    clean: DataFrame, min_rows: int = 20, span_seconds: int = 3600, bucket_micros: int = _DAY_MICROS
) -> DataFrame:
    """Senders with at least ``min_rows`` rows inside some span [t, t + span).

    For every row the window count covers the sender's rows in [t, t + span);
    rows are grouped by sender and UTC day, with the first span of each day also
    copied into the previous day's group. max_in_hour is the largest count and
    burst_start the earliest instant reaching it.
    """
    span = span_seconds * 1_000_000
    own = _bucketed(
        _dated(clean).select("sending_address", "timestamp"), F.unix_micros("timestamp"), bucket_micros
    ).withColumn("_own", F.lit(True))
    carried = _carry(own, bucket_micros, span - 1, forward=False)
    window = (
        Window.partitionBy("sending_address", "_bucket").orderBy("_us").rangeBetween(0, span - 1)
    )
    counted = own.unionByName(carried).withColumn("_count", F.count(F.lit(1)).over(window))
    best = (
        counted.where("_own")
        .groupBy("sending_address")
        .agg(F.max(F.struct(F.col("_count"), (-F.col("_us")).alias("_neg_us"))).alias("_best"))
    )
    return best.where(F.col("_best._count") >= min_rows).select(
        "sending_address",
        F.col("_best._count").cast("bigint").alias("max_in_hour"),
        F.timestamp_micros(-F.col("_best._neg_us")).alias("burst_start"),
    )


def type_mix_by_region(clean: DataFrame) -> DataFrame:
    """Rows per region for each of the six known types, and for any other spelling."""
    t = F.col("transaction_type")
    return clean.groupBy("location_region").agg(
        *[F.count_if(t == F.lit(kind)).cast("bigint").alias(kind) for kind in KNOWN_TYPES],
        F.count_if(~t.isin(*KNOWN_TYPES)).cast("bigint").alias("other"),
    )


def risk_percentile_rank(clean: DataFrame) -> DataFrame:
    """Each row with a risk score and its exact percent rank of risk within its region."""
    return percent_rank_in_group(clean, ["location_region"], "risk_score", "pct").select(
        *clean.columns, "pct"
    )



def _clean_cte() -> str:
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL

    return f"WITH clean AS ({CLEAN_ROWS_SQL}) "


# Unicode white space as a DuckDB (RE2) character class.
_WHITE_SPACE_SQL = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

# DuckDB equivalent: sales per UTC day.
SALES_PER_DAY_SQL = _clean_cte() + (
    'SELECT CAST("timestamp" AS DATE) AS day, count(*) AS sales, sum(amount) AS total_amount, '
    "max(amount) AS max_amount FROM clean WHERE \"timestamp\" IS NOT NULL AND transaction_type = 'sale' GROUP BY 1"
)

# DuckDB equivalent: rows and amount per UTC hour and type.
VOLUME_PER_HOUR_AND_TYPE_SQL = _clean_cte() + (
    "SELECT date_trunc('hour', \"timestamp\") AS hour, transaction_type, count(*) AS n, "
    'sum(amount) AS total_amount FROM clean WHERE "timestamp" IS NOT NULL GROUP BY 1, 2'
)

# DuckDB equivalent: rows and mean risk per UTC day and region.
RISK_PER_DAY_AND_REGION_SQL = _clean_cte() + (
    'SELECT CAST("timestamp" AS DATE) AS day, location_region, count(*) AS n, avg(risk_score) AS avg_risk_score '
    'FROM clean WHERE "timestamp" IS NOT NULL GROUP BY 1, 2'
)

# DuckDB equivalent: mean risk per folded region name, ordered.
RISK_PER_FOLDED_REGION_SQL = _clean_cte() + (
    f"SELECT lower(trim(regexp_replace(location_region, '{_WHITE_SPACE_SQL}', ' ', 'g'))) AS region, "
    "count(*) AS n, avg(risk_score) AS avg_risk_score FROM clean GROUP BY 1 "
    "ORDER BY avg_risk_score DESC NULLS LAST, region ASC"
)

# DuckDB equivalent: anomaly shares per region.
ANOMALY_SHARE_PER_REGION_SQL = _clean_cte() + (
    "SELECT location_region, count(*) AS n, count(*) FILTER (WHERE anomaly = 'high') AS high, "
    "count(*) FILTER (WHERE anomaly = 'medium') AS medium, "
    "(count(*) FILTER (WHERE anomaly = 'high')) / count(*) AS high_rate, "
    "(count(*) FILTER (WHERE anomaly IN ('high', 'medium'))) / count(*) AS flagged_rate "
    "FROM clean GROUP BY 1"
)

# DuckDB equivalent: summary per age group, pattern and IP prefix.
SEGMENT_SUMMARY_SQL = _clean_cte() + (
    "SELECT age_group, purchase_pattern, ip_prefix, count(*) AS n, avg(risk_score) AS avg_risk_score, "
    "avg(amount) AS avg_amount, avg(session_duration) AS avg_session FROM clean GROUP BY 1, 2, 3"
)

# DuckDB equivalent: amount distribution per type with the lower median.
AMOUNT_DISTRIBUTION_PER_TYPE_SQL = _clean_cte() + (
    "SELECT transaction_type, count(*) AS n, min(amount) AS min_amount, max(amount) AS max_amount, "
    "avg(amount) AS mean_amount, stddev_samp(amount) AS stddev_amount, "
    "quantile_disc(amount, 0.5) AS median_amount FROM clean GROUP BY 1"
)

# DuckDB equivalent: the ten senders moving the most money.
TOP_TEN_SENDERS_SQL = _clean_cte() + (
    "SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, sending_address) AS INTEGER) AS rank, "
    "sending_address, total_amount, n FROM (SELECT sending_address, sum(amount) AS total_amount, "
    "count(*) AS n FROM clean GROUP BY 1) ORDER BY rank LIMIT 10"
)

# DuckDB equivalent: three receivers with the largest sale totals per region.
TOP_SALE_RECEIVERS_PER_REGION_SQL = _clean_cte() + (
    "SELECT * FROM (SELECT location_region, CAST(row_number() OVER (PARTITION BY location_region "
    "ORDER BY total_amount DESC, receiving_address) AS INTEGER) AS rank, receiving_address, total_amount, n "
    "FROM (SELECT location_region, receiving_address, sum(amount) AS total_amount, count(*) AS n "
    "FROM clean WHERE transaction_type = 'sale' GROUP BY 1, 2)) WHERE rank <= 3"
)

# DuckDB equivalent: three largest sales at each region's latest instant.
TOP_SALES_AT_REGION_LATEST_SQL = _clean_cte() + (
    "SELECT * FROM (SELECT c.location_region, CAST(row_number() OVER (PARTITION BY c.location_region "
    "ORDER BY amount DESC, receiving_address) AS INTEGER) AS rank, CAST(c.\"timestamp\" AS DATE) AS data, "
    "amount, receiving_address FROM clean c JOIN (SELECT location_region, max(\"timestamp\") AS m "
    "FROM clean GROUP BY 1) l ON c.location_region = l.location_region AND c.\"timestamp\" = l.m "
    "WHERE transaction_type = 'sale') WHERE rank <= 3"
)

# DuckDB equivalent: activity per sender.
SENDER_ACTIVITY_SQL = _clean_cte() + (
    "SELECT sending_address, count(*) AS n, sum(amount) AS total_amount, "
    "count(DISTINCT receiving_address) AS receivers, min(\"timestamp\") AS first_seen, "
    "max(\"timestamp\") AS last_seen, count(DISTINCT transaction_type) AS types, "
    "count(*) FILTER (WHERE anomaly = 'high') AS high_anomaly FROM clean GROUP BY 1"
)

# DuckDB equivalent: money in, out and net per address.
NET_FLOW_PER_ADDRESS_SQL = _clean_cte() + (
    "SELECT address, sum(sent) AS sent, sum(received) AS received, sum(received) - sum(sent) AS net, "
    "CAST(sum(is_sender) AS BIGINT) AS n_sent, CAST(sum(1 - is_sender) AS BIGINT) AS n_received FROM ("
    "SELECT sending_address AS address, amount AS sent, 0.0 AS received, 1 AS is_sender FROM clean "
    "UNION ALL SELECT receiving_address, 0.0, amount, 0 FROM clean) GROUP BY 1"
)

# DuckDB equivalent: pairs with at least five rows.
FREQUENT_PAIRS_SQL = _clean_cte() + (
    "SELECT sending_address, receiving_address, count(*) AS n, sum(amount) AS total_amount, "
    "count(DISTINCT CAST(\"timestamp\" AS DATE)) AS days, sending_address = receiving_address AS self_transfer "
    "FROM clean GROUP BY 1, 2 HAVING count(*) >= 5"
)

# DuckDB equivalent: repeats of the same payment within a minute.
REPEATS_WITHIN_A_MINUTE_SQL = _clean_cte() + (
    "SELECT sending_address, receiving_address, amount, \"timestamp\", "
    "CAST((epoch_us(\"timestamp\") - prev) // 1000000 AS BIGINT) AS gap_seconds FROM ("
    "SELECT *, lag(epoch_us(\"timestamp\")) OVER (PARTITION BY sending_address, receiving_address, amount "
    "ORDER BY \"timestamp\") AS prev FROM clean WHERE \"timestamp\" IS NOT NULL) "
    "WHERE prev IS NOT NULL AND epoch_us(\"timestamp\") - prev <= 60000000"
)

# DuckDB equivalent: senders with twenty rows inside some hour.
HOURLY_BURST_SENDERS_SQL = _clean_cte() + (
    ", w AS (SELECT sending_address, \"timestamp\", count(*) OVER (PARTITION BY sending_address "
    "ORDER BY epoch_us(\"timestamp\") RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS c "
    "FROM clean WHERE \"timestamp\" IS NOT NULL), m AS (SELECT sending_address, max(c) AS mc FROM w GROUP BY 1) "
    "SELECT w.sending_address, CAST(m.mc AS BIGINT) AS max_in_hour, min(w.\"timestamp\") AS burst_start "
    "FROM w JOIN m ON w.sending_address = m.sending_address AND w.c = m.mc WHERE m.mc >= 20 GROUP BY 1, 2"
)

# DuckDB equivalent: counts per region and known type.
TYPE_COUNTS_PER_REGION_SQL = _clean_cte() + (
    "SELECT location_region, "
    + ", ".join(f"count(*) FILTER (WHERE transaction_type = '{k}') AS {k}" for k in KNOWN_TYPES)
    + ", count(*) FILTER (WHERE transaction_type NOT IN ("
    + ", ".join(f"'{k}'" for k in KNOWN_TYPES)
    + ")) AS other FROM clean GROUP BY 1"
)

# DuckDB equivalent: percent rank of risk within region.
RISK_PERCENT_RANK_SQL = _clean_cte() + (
    "SELECT *, percent_rank() OVER (PARTITION BY location_region ORDER BY risk_score) AS pct "
    "FROM clean WHERE risk_score IS NOT NULL"
)
