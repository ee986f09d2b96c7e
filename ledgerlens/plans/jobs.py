"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per name: ``raw_txn`` (landed transactions as
text), ``txn_feed`` (the typed message feed), ``csv_lines`` (landed CSV files as
lines) and ``run_log`` (stage attempts of earlier runs). Every job returns a
lazy DataFrame unless it must write tables as part of its work; those write
under the shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import __version__
from ledgerlens.operators import accounts, analytics, cleaning, drift, feed, graph, history, models, payments, quality, reports, runlog, sketches
from ledgerlens.plans import daily_run as pipeline
from ledgerlens.plans.backfill import LandingBackfill
from ledgerlens.plans.publish import CheckedPublish
from ledgerlens.session import work_dir
from ledgerlens.schema import FEED_COLUMNS, TRANSACTION_SCHEMA
from ledgerlens.sources import io, landed, tables
from ledgerlens.streaming import feed as feed_stream


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def state_dir(spark: SparkSession, job: str, data_dir: str, *names: str) -> str:
    """A job's own folder for the tables it maintains, one per state of its input tables and library version.

    The files' paths, sizes and modification times, as Spark lists them on any
    file system, tell changed input. Changed input or changed rules get a fresh
    folder, so a maintained table is never carried over from different input.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(data_dir, name) for name in names])
    state = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return work_dir(spark, job, hashlib.sha1(f"{__version__}|{data_dir}|{state}".encode()).hexdigest()[:12])


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed transactions, 13 text columns."""
    return io.read_raw_parquet(spark, table_path(data_dir, "raw_txn"))


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean, typed transactions derived from the landed ones."""
    return cleaning.clean(raw_table(spark, data_dir))


def daily_stages(spark: SparkSession, data_dir: str, **options: str) -> pipeline.DailyRun:
    """The stages of the daily run on the landed transactions.

    All jobs that run single stages on the same input share a folder, so reports find the clean table that an earlier job has written.
    """
    return pipeline.DailyRun(spark, lambda: raw_table(spark, data_dir), state_dir(spark, "daily_stages", data_dir, "raw_txn"), **options)


# Cleaning and typing


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, complete, positive-amount transactions in their declared types, as written to the clean table."""
    stages = daily_stages(spark, data_dir)
    stages.clean_transactions(with_quarantine=False)
    return stages.written_clean()


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row in the declared types, with the names of values that failed to parse."""
    return cleaning.conform_flagged(raw_table(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row that cleaning removes, with the first reason, as written beside the clean table."""
    stages = daily_stages(spark, data_dir)
    stages.clean_transactions()
    return spark.read.parquet(stages.path("quarantine"))


def quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that a whole daily run rejects, with the run's id and the count per reason from its audit row."""
    run = pipeline.DailyRun(spark, lambda: raw_table(spark, data_dir), work_dir(spark, "quarantine_table"))
    run.run_all()
    return run.quarantine()


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many landed rows each cleaning rule removes, and how many are kept."""
    return cleaning.rejection_summary(raw_table(spark, data_dir))


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose amount is a negative number, with the parsed value."""
    return cleaning.find_negative(raw_table(spark, data_dir))


# Quality


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row scorecard of the landed table, invalid amounts by the corrected rule, as written."""
    stages = daily_stages(spark, data_dir)
    stages.quality_report()
    return spark.read.parquet(stages.path("quality_report"))


def quality_report_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard with the literal rule, which counts convertible amounts as invalid."""
    return quality.quality_report(raw_table(spark, data_dir), formula="literal")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells per landed column."""
    return quality.null_profile(raw_table(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that occur more than once, with their number of copies."""
    return quality.duplicate_rows(raw_table(spark, data_dir))


# Reports


def amount_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-numeric amount texts with counts and shapes."""
    return quality.amount_token_audit(raw_table(spark, data_dir))


def timestamp_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per timestamp format with the span each covers."""
    return quality.timestamp_format_audit(raw_table(spark, data_dir))


def quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard per raw UTC event day."""
    return quality.quality_by_day(raw_table(spark, data_dir))


def address_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses written in more than one form in the landed data."""
    return quality.address_case_conflicts(raw_table(spark, data_dir))


# Reports


def region_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk score per region over the written clean table, highest first, as written."""
    stages = daily_stages(spark, data_dir)
    stages.region_risk()
    return spark.read.parquet(stages.path("region_risk")).orderBy(F.desc_nulls_last("avg_risk_score"), "location_region")


def latest_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest sales at the latest instant of the written clean table, as written."""
    stages = daily_stages(spark, data_dir)
    stages.latest_top_sales()
    return spark.read.parquet(stages.path("latest_top_sales")).orderBy(F.desc("amount"), "receiving_address")


def latest_day_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest sales on the latest UTC day of the clean transactions."""
    return reports.latest_top_sales(clean_table(spark, data_dir), grain="day")


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean transactions at the latest instant, of every type."""
    return reports.latest_rows(clean_table(spark, data_dir))


# Sources


def read_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 landed rows, unchanged, proving the table is readable."""
    return daily_stages(spark, data_dir).read_check(20)


def read_declared_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed feed's 13 business columns under the declared schema."""
    return io.read_declared_parquet(spark, table_path(data_dir, "txn_feed"))


# The pipeline


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five stages on the landed table; rows written per output table."""
    out = work_dir(spark, "daily_run")
    _, written = pipeline.run_daily(spark, table_path(data_dir, "raw_txn"), out)
    return pipeline.run_summary(spark, written)


def daily_run_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run over the landed CSV files, bound by their headers; rows written per output table."""
    _, written = pipeline.run_daily_lines(spark, csv_lines_table(spark, data_dir), work_dir(spark, "daily_run_csv"))
    return pipeline.run_summary(spark, written)


def landing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run of every landing date, each from its own files; one summary row per date."""
    backfill = LandingBackfill(spark, state_dir(spark, "landing_backfill", data_dir, "csv_lines"))
    backfill.run(csv_lines_table(spark, data_dir))
    return backfill.summary()


def stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, then return the audit rows it appended for that run."""
    out = work_dir(spark, "stage_audit")
    run_id, _ = pipeline.run_daily(spark, table_path(data_dir, "raw_txn"), out)
    audit = pipeline.read_audit(spark, f"{out}/audit")
    return audit.where(audit.run_id == run_id).orderBy("stage_no")


# Summaries of the clean transactions


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales per UTC day: count, total and largest amount."""
    return analytics.daily_sales(clean_table(spark, data_dir))


def hourly_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and amount per UTC hour and transaction type."""
    return analytics.hourly_volume_by_type(clean_table(spark, data_dir))


def region_risk_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk score per region and UTC day."""
    return analytics.region_risk_by_day(clean_table(spark, data_dir))


def region_risk_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk score per region name with case and white space folded."""
    return analytics.region_risk_normalized(clean_table(spark, data_dir))


def anomaly_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of clean rows labelled high or medium anomaly per region."""
    return analytics.anomaly_rate_by_region(clean_table(spark, data_dir))


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk, amount and session summary per age group, purchase pattern and IP prefix."""
    return analytics.risk_by_segment(clean_table(spark, data_dir))


def amount_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of clean amounts per transaction type, with the exact lower median."""
    return analytics.amount_stats_by_type(clean_table(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten senders moving the most money."""
    return analytics.top_senders(clean_table(spark, data_dir))


def top_receivers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three receivers with the largest sale totals in each region."""
    return analytics.top_receivers_per_region(clean_table(spark, data_dir))


def latest_top_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the three largest sales at that region's latest instant."""
    return analytics.latest_top_sales_by_region(clean_table(spark, data_dir))


def sender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity summary per sending address."""
    return analytics.sender_profile(clean_table(spark, data_dir))


def net_flow_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money sent, received and net per address."""
    return analytics.net_flow_by_address(clean_table(spark, data_dir))


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender and receiver pairs with at least five clean rows."""
    return analytics.repeated_pairs(clean_table(spark, data_dir))


def rapid_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments repeated between the same addresses for the same amount within a minute."""
    return analytics.rapid_repeats(clean_table(spark, data_dir))


def sender_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders with at least 20 clean rows inside some one-hour span."""
    return analytics.sender_bursts(clean_table(spark, data_dir))


def type_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per region and known transaction type."""
    return analytics.type_mix_by_region(clean_table(spark, data_dir))


def risk_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's percent rank of risk score within its region."""
    return analytics.risk_percentile_rank(clean_table(spark, data_dir))


def sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean transaction with what its sender had done before it."""
    return payments.sender_history(clean_table(spark, data_dir))


def forwarded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that the receiver passes on almost in full within a day."""
    return payments.forwarded_payments(clean_table(spark, data_dir))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of each address, with its lowest balance on the way."""
    return accounts.account_statements(clean_table(spark, data_dir))


def money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that may pass on money from one labelled as a high anomaly."""
    return accounts.money_trail(clean_table(spark, data_dir))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of each column moved from one month to the next."""
    return drift.column_drift(clean_table(spark, data_dir))


# Earlier runs, from the stage-attempt log


def run_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "run_log")).select(*runlog.LOG_COLUMNS)


def resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, which stages must run again after a stop."""
    return runlog.resume_plan(run_log_table(spark, data_dir))


def stage_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest logged outcome of every stage of every run."""
    return runlog.stage_status_latest(run_log_table(spark, data_dir))


def stage_failure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed attempts and failure share per UTC day and task."""
    return runlog.stage_failure_daily(run_log_table(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end, duration and final state of each run."""
    return runlog.run_durations(run_log_table(spark, data_dir))


def error_messages_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent failure first lines per task."""
    return runlog.error_messages_top(run_log_table(spark, data_dir))


def rows_written_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows written by successful cleaning, with a 7-day moving mean."""
    return runlog.rows_written_trend(run_log_table(spark, data_dir))


# Landed CSV files held as lines


def csv_lines_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "csv_lines")).select("file_name", "line_no", "line")


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines parsed by their headers into the 13 raw text columns; rejected lines go to a quarantine table."""
    root = state_dir(spark, "csv_ingest", data_dir, "csv_lines")
    return landed.write_ingest(csv_lines_table(spark, data_dir), f"{root}/rows", f"{root}/quarantine")


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV lines that cannot become a transaction, with the reason."""
    return landed.quarantine(csv_lines_table(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose header differs from the declared layout."""
    return landed.header_drift(csv_lines_table(spark, data_dir))


def quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard per landed file over the rows it yields."""
    rows = landed.ingest(csv_lines_table(spark, data_dir))
    return quality.scorecard(rows, {"file_name": rows.file_name})


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed files of good quality and hold the others back; one row per file with its decision."""
    return CheckedPublish(spark, state_dir(spark, "checked_publish", data_dir, "csv_lines")).run(csv_lines_table(spark, data_dir))


# Maintained tables


def clean_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean transactions partitioned by UTC event date and read the table back."""
    from ledgerlens.functions.parsing import utc_date

    path = os.path.join(state_dir(spark, "clean_by_day", data_dir, "raw_txn"), "table")
    batch = clean_table(spark, data_dir).withColumn("event_date", utc_date("timestamp"))
    # Range partitioning keeps each task to a few dates (few files) and splits a busy date over several tasks.
    tables.write_partitions(batch.repartitionByRange("event_date", "timestamp"), path, ["event_date"])
    schema = T.StructType([*TRANSACTION_SCHEMA.fields, T.StructField("event_date", T.DateType(), True)])
    return spark.read.schema(schema).parquet(path)


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the landed CSV files to the clean table built from raw_txn, skipping files merged before.

    Rows equal in all 13 columns share their UTC day, so a batch is compared
    only with the stored days it touches.
    """
    from ledgerlens.functions.parsing import utc_date

    table = tables.CommittedTable(
        spark,
        state_dir(spark, "incremental_clean_merge", data_dir, "raw_txn", "csv_lines"),
        TRANSACTION_SCHEMA,
        day_of=lambda: utc_date("timestamp"),
    )
    if table.read() is None:
        table.commit(clean_table(spark, data_dir), ["raw_txn"])
    lines = csv_lines_table(spark, data_dir)
    merged = table.merged_sources()
    files = [r.file_name for r in lines.select("file_name").distinct().collect() if r.file_name not in merged]
    if files:
        fresh = lines.where(lines.file_name.isin(files))
        batch = cleaning.clean(landed.ingest(fresh))
        table.commit(batch.subtract(table.read_days_of(batch)), files)
    return table.read()


def feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "txn_feed")).select(*FEED_COLUMNS)


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each transaction, from a table to which the whole feed is added as one batch."""
    merged = feed_stream.FeedTables(state_dir(spark, "feed_upsert", data_dir, "txn_feed"))
    feed_stream.add_batch(merged, feed_table(spark, data_dir), 0)
    return feed_stream.read_current(spark, merged)


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each transaction that was ever current, with its period."""
    return history.transaction_history(feed_table(spark, data_dir))


def monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales as known when the month closed, and as known now."""
    return history.monthly_restatement(transaction_history(spark, data_dir))


# Streaming over the feed


def _feed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_stream.read_feed_stream(spark, data_dir, file_glob="txn_feed.parquet")


def _maintained(spark: SparkSession, data_dir: str) -> feed_stream.FeedTables:
    maintained = feed_stream.FeedTables(state_dir(spark, "feed_stream", data_dir, "txn_feed"))
    feed_stream.maintain_feed_tables(_feed_source(spark, data_dir), maintained)
    return maintained


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed cleaned continuously: one row per transaction version from its first arrival."""
    maintained = _maintained(spark, data_dir)
    feed_stream.publish_ingested(spark, maintained)
    return feed_stream.read_clean(spark, maintained)


def stream_current_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of each transaction, kept up to date from the feed stream."""
    return feed_stream.read_current(spark, _maintained(spark, data_dir))


def stream_region_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean risk per region over usable current versions."""
    return feed.region_risk_current(feed_stream.read_current(spark, _maintained(spark, data_dir)))


def stream_latest_top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest sales at the latest event time among usable current versions."""
    return feed.latest_top_sales_current(feed_stream.read_current(spark, _maintained(spark, data_dir)))


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sale totals per region by event time, with messages over two hours late dropped."""
    return feed.hourly_sales(feed_stream.read_first_arrivals(spark, _maintained(spark, data_dir)))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profile of arrival delays of first arrivals."""
    return feed.late_arrivals(feed_stream.read_first_arrivals(spark, _maintained(spark, data_dir)))


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running data-quality counters over the feed."""
    maintained = _maintained(spark, data_dir)
    firsts = feed_stream.read_first_arrivals(spark, maintained)
    return feed.quality_counters(firsts, feed_stream.messages_seen(spark, maintained))


def stream_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of more than double what their sender ever paid before, kept up to date from the feed stream."""
    return feed_stream.publish_alerts(spark, _maintained(spark, data_dir))


def _maintained_sql() -> dict[str, str]:
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL, _clean_rows_sql
    from ledgerlens.sources.landed import PARSED_LANDED_ROWS_SQL

    landed_clean = _clean_rows_sql(f"({PARSED_LANDED_ROWS_SQL}) AS landed")
    return {
        "by_day": f'SELECT *, CAST("timestamp" AS DATE) AS event_date FROM ({CLEAN_ROWS_SQL})',
        "merge": (
            f"WITH base AS ({CLEAN_ROWS_SQL}) SELECT * FROM base UNION ALL "
            f"(SELECT * FROM ({landed_clean}) EXCEPT SELECT * FROM base)"
        ),
    }


_MAINTAINED_SQL = _maintained_sql()

# DuckDB equivalent: the clean table with its UTC event date.
CLEAN_ROWS_WITH_EVENT_DATE_SQL = _MAINTAINED_SQL["by_day"]

# DuckDB equivalent: the clean table plus new landed rows not already in it.
CLEAN_ROWS_MERGED_WITH_LANDED_SQL = _MAINTAINED_SQL["merge"]


# Bounded-memory summaries


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct senders per UTC day and region (Theta sketch, exact below 16,384)."""
    return sketches.approx_distinct_senders(clean_table(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 amount quantiles per transaction type."""
    return sketches.approx_amount_quantiles(clean_table(spark, data_dir))


def heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers taking at least 1% of clean transactions."""
    return sketches.heavy_receivers(clean_table(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of clean transactions, the same share in every region."""
    return sketches.stratified_sample(raw_table(spark, data_dir), fraction=0.01, seed=42)


# The money-flow graph


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses grouped into connected clusters by clean transactions."""
    return graph.connected_components(clean_table(spark, data_dir))


def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of addresses in the amount-weighted money-flow graph."""
    return graph.address_rank(clean_table(spark, data_dir))


def address_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of each UTC calendar month's money-flow graph."""
    return graph.address_rank_by_month(clean_table(spark, data_dir))


# Models


def anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out clean transactions scored for a high or medium anomaly label."""
    scored, _ = models.anomaly_classifier(clean_table(spark, data_dir), state_dir(spark, "anomaly_classifier", data_dir, "raw_txn"))
    return scored


def risk_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions with a learned risk score filling missing or unparseable ones."""
    filled, _ = models.risk_score_model(clean_table(spark, data_dir), state_dir(spark, "risk_score_model", data_dir, "raw_txn"))
    return filled


def sender_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders clustered by behaviour profile."""
    return models.sender_clusters(clean_table(spark, data_dir), model_dir=state_dir(spark, "sender_clusters", data_dir, "raw_txn"))


def outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions with an unsupervised outlier score."""
    return models.outlier_scores(clean_table(spark, data_dir))


# Relational log of the scorecard


def quality_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scorecard to the relational quality log named in the session settings and read it back.

    Settings: ``spark.ledgerlens.qualityLog.url`` (default: an in-memory Derby
    database inside this Spark process), ``.table``, ``.driver``, ``.user`` and
    ``.password``; credentials are never written in code.
    """
    from ledgerlens.plans.quality_log import append_scorecard, connection_from_conf

    url, table, props = connection_from_conf(spark)
    return append_scorecard(quality.quality_report(raw_table(spark, data_dir)), url, table, props)


# Single operators, each applied to the given tables


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows with no NULL in any column."""
    return cleaning.drop_incomplete(raw_table(spark, data_dir))


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose amount is a number above zero."""
    return cleaning.keep_positive(raw_table(spark, data_dir))


def keep_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose amount is a number, amount text unchanged."""
    return cleaning.keep_numeric(raw_table(spark, data_dir))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct landed row."""
    return cleaning.deduplicate(raw_table(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row in the 13 declared types."""
    return cleaning.conform(raw_table(spark, data_dir))


def parse_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed amount text with its value as a number (NULL when it is not one)."""
    from ledgerlens.functions.parsing import parse_number as number

    return raw_table(spark, data_dir).select("amount", number("amount").alias("amount_value"))


def null_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed row, whether its amount and region are missing, and the amount kept only when present."""
    raw = raw_table(spark, data_dir)
    return raw.select(
        F.col("amount").isNull().alias("amount_missing"),
        F.col("location_region").isNull().alias("region_missing"),
        F.when(F.col("amount").isNotNull(), F.col("amount")).alias("amount_present"),
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows, copies included, as one row."""
    return quality.row_totals(raw_table(spark, data_dir)).select("total_records")


def null_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells over all landed columns, as one row."""
    return quality.row_totals(raw_table(spark, data_dir)).select("null_counts")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows minus distinct landed rows, as one row."""
    return quality.scorecard(raw_table(spark, data_dir)).select("duplicate_count")


def invalid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative amounts plus non-numeric amount texts, as one row."""
    return quality.row_totals(raw_table(spark, data_dir)).select("invalid_count")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk score per region over the clean rows, unordered."""
    return reports.group_mean(clean_table(spark, data_dir), "location_region", "risk_score", "avg_risk_score")


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest clean timestamp as one row (NULL when there is none)."""
    return clean_table(spark, data_dir).agg(F.max("timestamp").alias("latest"))


def filter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose type is exactly 'sale'."""
    return clean_table(spark, data_dir).where(F.col("transaction_type") == "sale")


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows projected to their UTC date as data, amount and receiving address."""
    from ledgerlens.functions.parsing import utc_date

    return clean_table(spark, data_dir).select(utc_date("timestamp").alias("data"), "amount", "receiving_address")


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean timestamp with its UTC calendar date."""
    from ledgerlens.functions.parsing import utc_date

    return clean_table(spark, data_dir).select("timestamp", utc_date("timestamp").alias("date"))


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region risk written as SQL over a session view of the clean rows."""
    return io.sql_over_view(
        clean_table(spark, data_dir),
        "clean_transactions",
        "SELECT location_region, avg(risk_score) AS avg_risk_score FROM clean_transactions "
        "GROUP BY location_region ORDER BY avg_risk_score DESC NULLS LAST, location_region ASC",
    )


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table twice into one folder and read it back: the rerun replaces the first write."""
    path = os.path.join(state_dir(spark, "parquet_overwrite", data_dir, "raw_txn"), "clean")
    for _ in range(2):
        io.overwrite_parquet(clean_table(spark, data_dir), path)
    return io.read_declared_parquet(spark, path)


def _single_operator_sql() -> dict[str, str]:
    from ledgerlens.functions.parsing import IS_NUMBER_SQL, NUMBER_SQL
    from ledgerlens.operators.cleaning import CLEAN_ROWS_SQL, _complete_sql, _typed_select_sql
    from ledgerlens.operators.quality import SCORECARD_SQL

    clean = f"WITH clean AS ({CLEAN_ROWS_SQL}) "
    return {
        "drop_incomplete": f"SELECT * FROM raw_txn WHERE {_complete_sql()}",
        "keep_positive": f"SELECT * FROM raw_txn WHERE {NUMBER_SQL.format('amount')} > 0",
        "keep_numeric": f"SELECT * FROM raw_txn WHERE {IS_NUMBER_SQL.format('amount')}",
        "deduplicate": "SELECT DISTINCT * FROM raw_txn",
        "conform_schema": f"SELECT {_typed_select_sql()} FROM raw_txn",
        "parse_number": f"SELECT amount, {NUMBER_SQL.format('amount')} AS amount_value FROM raw_txn",
        "null_flag": (
            "SELECT amount IS NULL AS amount_missing, location_region IS NULL AS region_missing, "
            "CASE WHEN amount IS NOT NULL THEN amount END AS amount_present FROM raw_txn"
        ),
        "row_count": f"SELECT total_records FROM ({SCORECARD_SQL})",
        "null_total": f"SELECT null_counts FROM ({SCORECARD_SQL})",
        "duplicate_count": f"SELECT duplicate_count FROM ({SCORECARD_SQL})",
        "invalid_count": f"SELECT invalid_count FROM ({SCORECARD_SQL})",
        "group_mean": clean + "SELECT location_region, avg(risk_score) AS avg_risk_score FROM clean GROUP BY 1",
        "global_max": clean + 'SELECT max("timestamp") AS latest FROM clean',
        "filter_type": clean + "SELECT * FROM clean WHERE transaction_type = 'sale'",
        "project_alias": clean + 'SELECT CAST("timestamp" AS DATE) AS data, amount, receiving_address FROM clean',
        "timestamp_to_date": clean + 'SELECT "timestamp", CAST("timestamp" AS DATE) AS date FROM clean',
        "parquet_overwrite": CLEAN_ROWS_SQL,
        "read_declared_parquet": "SELECT " + ", ".join(f'"{f.name}"' for f in TRANSACTION_SCHEMA.fields) + " FROM txn_feed",
    }


_SINGLE = _single_operator_sql()

# DuckDB equivalent: landed rows without any NULL.
COMPLETE_ROWS_SQL = _SINGLE["drop_incomplete"]
# DuckDB equivalent: landed rows with a positive numeric amount.
POSITIVE_AMOUNT_ROWS_SQL = _SINGLE["keep_positive"]
# DuckDB equivalent: landed rows with a numeric amount.
NUMERIC_AMOUNT_ROWS_SQL = _SINGLE["keep_numeric"]
# DuckDB equivalent: distinct landed rows.
DISTINCT_ROWS_SQL = _SINGLE["deduplicate"]
# DuckDB equivalent: every landed row typed.
TYPED_ROWS_SQL = _SINGLE["conform_schema"]
# DuckDB equivalent: amount texts with their numeric value.
AMOUNT_VALUES_SQL = _SINGLE["parse_number"]
# DuckDB equivalent: missing-value flags per landed row.
MISSING_VALUE_FLAGS_SQL = _SINGLE["null_flag"]
# DuckDB equivalent: the landed row count.
ROW_COUNT_SQL = _SINGLE["row_count"]
# DuckDB equivalent: NULL cells over the landed table.
NULL_CELL_COUNT_SQL = _SINGLE["null_total"]
# DuckDB equivalent: repeated landed rows beyond the first copies.
DUPLICATE_COUNT_SQL = _SINGLE["duplicate_count"]
# DuckDB equivalent: invalid amounts by the corrected rule.
INVALID_COUNT_SQL = _SINGLE["invalid_count"]
# DuckDB equivalent: mean risk per region, unordered.
MEAN_RISK_PER_REGION_SQL = _SINGLE["group_mean"]
# DuckDB equivalent: the latest clean timestamp.
LATEST_TIMESTAMP_SQL = _SINGLE["global_max"]
# DuckDB equivalent: clean sales.
CLEAN_SALES_SQL = _SINGLE["filter_type"]
# DuckDB equivalent: clean rows as date, amount and receiver.
DATED_AMOUNTS_SQL = _SINGLE["project_alias"]
# DuckDB equivalent: clean timestamps with their UTC dates.
TIMESTAMPS_WITH_DATES_SQL = _SINGLE["timestamp_to_date"]
# DuckDB equivalent: the clean table as read back after two overwrites.
OVERWRITTEN_CLEAN_ROWS_SQL = _SINGLE["parquet_overwrite"]
# DuckDB equivalent: the feed's 13 business columns.
FEED_BUSINESS_COLUMNS_SQL = _SINGLE["read_declared_parquet"]
