"""Column layouts of the transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 business columns of a transaction, in their declared order.
RAW_COLUMNS = (
    "timestamp",
    "sending_address",
    "receiving_address",
    "amount",
    "transaction_type",
    "location_region",
    "ip_prefix",
    "login_frequency",
    "session_duration",
    "purchase_pattern",
    "age_group",
    "risk_score",
    "anomaly",
)

# Declared types of the clean table.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("sending_address", T.StringType(), True),
        T.StructField("receiving_address", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("transaction_type", T.StringType(), True),
        T.StructField("location_region", T.StringType(), True),
        T.StructField("ip_prefix", T.StringType(), True),
        T.StructField("login_frequency", T.IntegerType(), True),
        T.StructField("session_duration", T.DoubleType(), True),
        T.StructField("purchase_pattern", T.StringType(), True),
        T.StructField("age_group", T.StringType(), True),
        T.StructField("risk_score", T.DoubleType(), True),
        T.StructField("anomaly", T.StringType(), True),
    ]
)

# The landed file as the text reader sees it: every column a string.
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# A message of the typed transaction feed: identity and arrival, then the 13 columns.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("ingest_ts", T.TimestampType(), True),
    ]
    + list(TRANSACTION_SCHEMA.fields)
)

FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)

# One row per logged stage attempt.
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), True),
        T.StructField("run_id", T.StringType(), True),
        T.StructField("stage_no", T.IntegerType(), True),
        T.StructField("task_name", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("dag_name", T.StringType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# Stage numbers and names of the daily run, in the order they execute.
STAGES = (
    (1, "read_check"),
    (2, "quality_report"),
    (3, "clean_transactions"),
    (4, "region_risk"),
    (5, "latest_top_sales"),
)

# The scorecard's columns.
SCORECARD_COLUMNS = (
    "total_records",
    "null_counts",
    "duplicate_count",
    "invalid_count",
    "valid_records",
    "conformity_percentage",
)
