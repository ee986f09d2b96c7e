"""Questions about earlier pipeline runs, answered from the stage-attempt log.

Log rows that differ only in ``log_id`` were written twice and count once.
Status is compared ignoring case. A spurious pair is a ``success`` row without
rows written and a ``failed`` row of the same run and stage at the same
instant; questions about outcomes drop both. "Latest" means largest timestamp,
then largest ``log_id``. Every grouping key here (run, stage, day, task) is
small, and the only per-group lists are of the five stage numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import utc_date
from ledgerlens.schema import STAGES

LOG_COLUMNS = (
    "log_id",
    "run_id",
    "stage_no",
    "task_name",
    "status",
    "message",
    "dag_name",
    "rows_written",
    "timestamp",
)
STAGE_NUMBERS = tuple(n for n, _ in STAGES)


def with_status(log: DataFrame) -> DataFrame:
    """The log with ``state``: the status in lower case."""
    return log.withColumn("state", F.lower("status"))


def distinct_attempts(log: DataFrame) -> DataFrame:
    """One row per attempt: rows equal in everything but ``log_id`` kept once (the lowest id)."""
    content = [c for c in LOG_COLUMNS if c != "log_id"]
    return log.groupBy(*content).agg(F.min("log_id").alias("log_id")).select(*LOG_COLUMNS)


def drop_spurious(log: DataFrame) -> DataFrame:
    """The log without spurious success and failure pairs logged at one instant."""
    marked = with_status(log)
    lone_success = (F.col("state") == "success") & F.col("rows_written").isNull()
    failed = F.col("state") == "failed"
    instant = Window.partitionBy("run_id", "stage_no", "timestamp")
    flagged = marked.withColumn("_s", F.max(lone_success.cast("int")).over(instant)).withColumn(
        "_f", F.max(failed.cast("int")).over(instant)
    )
    spurious = (F.col("_s") == 1) & (F.col("_f") == 1) & (lone_success | failed)
    return flagged.where(~spurious).drop("_s", "_f", "state")


def _latest(value):
    return F.max_by(value, F.struct(F.col("timestamp"), F.col("log_id")))


def resume_plan(log: DataFrame) -> DataFrame:
    """Per run with unfinished work: the first stage to run again and every stage not done."""
    outcomes = (
        with_status(drop_spurious(log))
        .groupBy("run_id", "stage_no")
        .agg(_latest(F.col("state")).alias("outcome"))
    )
    done = outcomes.groupBy("run_id").agg(
        F.collect_set(F.when(F.col("outcome") == "success", F.col("stage_no"))).alias("_done")
    )
    runs = log.select("run_id").distinct().join(done, "run_id", "left")
    all_stages = F.array(*[F.lit(n) for n in STAGE_NUMBERS])
    todo = F.array_sort(F.array_except(all_stages, F.coalesce(F.col("_done"), F.array().cast("array<int>"))))
    return (
        runs.select("run_id", todo.alias("stages"))
        .where(F.size("stages") > 0)
        .select("run_id", F.array_min("stages").alias("first_stage"), "stages")
    )


def stage_status_latest(log: DataFrame) -> DataFrame:
    """Per run and stage: latest status, distinct attempts, when, and rows written."""
    latest = F.struct(F.lower("status").alias("status"), F.col("timestamp"), F.col("rows_written"))
    content = F.struct(*[F.col(c) for c in LOG_COLUMNS if c != "log_id"])
    grouped = log.groupBy("run_id", "stage_no").agg(
        _latest(latest).alias("_last"), F.count_distinct(content).alias("attempts")
    )
    return grouped.select(
        "run_id",
        "stage_no",
        F.col("_last.status").alias("status"),
        "attempts",
        F.col("_last.timestamp").alias("last_at"),
        F.col("_last.rows_written").alias("rows_written"),
    )


def stage_failure_daily(log: DataFrame) -> DataFrame:
    """Failed attempts and the failure share per UTC day and task."""
    attempts = with_status(drop_spurious(distinct_attempts(log)))
    counted = attempts.groupBy(utc_date("timestamp").alias("day"), "task_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("state") == "failed").cast("bigint").alias("failures"),
    )
    return counted.withColumn("failure_rate", F.col("failures") / F.col("attempts"))


def run_durations(log: DataFrame, last_stage: int = STAGE_NUMBERS[-1]) -> DataFrame:
    """Per run: start, end, seconds between, pipeline name, whether the last stage succeeded, stages seen."""
    finished = (F.col("stage_no") == last_stage) & (F.lower("status") == "success")
    spans = log.groupBy("run_id").agg(
        F.min("dag_name").alias("dag_name"),
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.max(finished.cast("int")).alias("_done"),
        F.count_distinct("stage_no").alias("stages_seen"),
    )
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return spans.select(
        "run_id",
        "dag_name",
        "started_at",
        "ended_at",
        seconds.alias("seconds"),
        (F.col("_done") == 1).alias("completed"),
        "stages_seen",
    )


def first_line(message: str = "message"):
    """The text up to its first line break, without trailing spaces or carriage return."""
    head = F.split(F.col(message), "\n", 2).getItem(0)
    return F.regexp_replace(head, "[ \r]+$", "")


def error_messages_top(log: DataFrame, k: int = 5) -> DataFrame:
    """Per task, the ``k`` most frequent first lines of failure messages; rank 1..k."""
    failures = with_status(distinct_attempts(log)).where(
        (F.col("state") == "failed") & F.col("message").isNotNull()
    )
    counted = failures.groupBy("task_name", first_line().alias("first_line")).agg(
        F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy("task_name").orderBy(F.desc("n"), F.asc("first_line"))
    ranked = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("task_name", F.col("rank").cast("int"), "first_line", "n")


def rows_written_trend(log: DataFrame, task: str = "clean_transactions", days: int = 7) -> DataFrame:
    """Daily rows written by successful attempts of one task, with a mean over the last ``days`` days present."""
    good = with_status(distinct_attempts(log)).where(
        (F.col("task_name") == task) & (F.col("state") == "success") & F.col("rows_written").isNotNull()
    )
    daily = good.groupBy(utc_date("timestamp").alias("day")).agg(
        F.sum("rows_written").cast("bigint").alias("rows_written")
    )
    trailing = Window.orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("mean_7d", F.avg("rows_written").over(trailing))


def _log_sql_parts() -> dict[str, str]:
    content = ", ".join(c for c in LOG_COLUMNS if c != "log_id")
    distinct = f"SELECT min(log_id) AS log_id, {content} FROM run_log GROUP BY ALL"
    spurious = (
        "SELECT * EXCLUDE (s, f) FROM (SELECT *, "
        "max(CAST(lower(status) = 'success' AND rows_written IS NULL AS INTEGER)) OVER w AS s, "
        "max(CAST(lower(status) = 'failed' AS INTEGER)) OVER w AS f FROM {src} "
        "WINDOW w AS (PARTITION BY run_id, stage_no, \"timestamp\")) "
        "WHERE NOT (s = 1 AND f = 1 AND ((lower(status) = 'success' AND rows_written IS NULL) OR lower(status) = 'failed'))"
    )
    return {"distinct": distinct, "spurious": spurious}


_P = _log_sql_parts()

# DuckDB equivalent: stages each run must run again.
STAGES_TO_RERUN_SQL = (
    "WITH kept AS (" + _P["spurious"].format(src="run_log") + "), "
    "o AS (SELECT run_id, stage_no, arg_max(lower(status), (\"timestamp\", log_id)) AS outcome FROM kept GROUP BY ALL), "
    "r AS (SELECT DISTINCT run_id FROM run_log), s AS (SELECT unnest([1, 2, 3, 4, 5]) AS stage_no), "
    "todo AS (SELECT r.run_id, s.stage_no FROM r CROSS JOIN s LEFT JOIN o ON o.run_id = r.run_id "
    "AND o.stage_no = s.stage_no WHERE o.outcome IS DISTINCT FROM 'success') "
    "SELECT run_id, CAST(min(stage_no) AS INTEGER) AS first_stage, list_sort(list(stage_no)) AS stages FROM todo GROUP BY run_id"
)

# DuckDB equivalent: latest outcome of every stage of every run.
LATEST_STAGE_OUTCOME_SQL = (
    "SELECT run_id, stage_no, lower(arg_max(status, (\"timestamp\", log_id))) AS status, "
    "count(DISTINCT (task_name, status, message, dag_name, rows_written, \"timestamp\")) AS attempts, "
    "arg_max(\"timestamp\", (\"timestamp\", log_id)) AS last_at, "
    "arg_max(rows_written, (\"timestamp\", log_id)) AS rows_written FROM run_log GROUP BY run_id, stage_no"
)

# DuckDB equivalent: failures per UTC day and task.
FAILURES_PER_DAY_AND_TASK_SQL = (
    "WITH d AS (" + _P["distinct"] + "), kept AS (" + _P["spurious"].format(src="d") + ") "
    "SELECT CAST(\"timestamp\" AS DATE) AS day, task_name, count(*) AS attempts, "
    "count(*) FILTER (WHERE lower(status) = 'failed') AS failures, "
    "(count(*) FILTER (WHERE lower(status) = 'failed')) / count(*) AS failure_rate FROM kept GROUP BY 1, 2"
)

# DuckDB equivalent: span and outcome of each run.
RUN_SPANS_SQL = (
    "SELECT run_id, min(dag_name) AS dag_name, min(\"timestamp\") AS started_at, max(\"timestamp\") AS ended_at, "
    "(epoch_us(max(\"timestamp\")) - epoch_us(min(\"timestamp\"))) / 1000000.0 AS seconds, "
    "coalesce(bool_or(stage_no = 5 AND lower(status) = 'success'), false) AS completed, "
    "count(DISTINCT stage_no) AS stages_seen FROM run_log GROUP BY run_id"
)

# DuckDB equivalent: five most frequent failure first lines per task.
TOP_FAILURE_LINES_SQL = (
    "WITH d AS (" + _P["distinct"] + "), f AS (SELECT task_name, "
    "regexp_replace(split_part(message, chr(10), 1), '[ \\r]+$', '') AS first_line FROM d "
    "WHERE lower(status) = 'failed' AND message IS NOT NULL), c AS (SELECT task_name, first_line, count(*) AS n "
    "FROM f GROUP BY 1, 2) SELECT task_name, CAST(rank AS INTEGER) AS rank, first_line, n FROM (SELECT *, "
    "row_number() OVER (PARTITION BY task_name ORDER BY n DESC, first_line ASC) AS rank FROM c) WHERE rank <= 5"
)

# DuckDB equivalent: daily rows written by cleaning with the 7-day mean.
CLEANING_ROWS_TREND_SQL = (
    "WITH d AS (" + _P["distinct"] + "), g AS (SELECT CAST(\"timestamp\" AS DATE) AS day, "
    "CAST(sum(rows_written) AS BIGINT) AS rows_written FROM d WHERE task_name = 'clean_transactions' "
    "AND lower(status) = 'success' AND rows_written IS NOT NULL GROUP BY 1) "
    "SELECT day, rows_written, avg(rows_written) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING "
    "AND CURRENT ROW) AS mean_7d FROM g"
)
