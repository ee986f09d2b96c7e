"""Landed CSV files held as text lines: header binding, field splitting and quarantine.

Each file's first line is its header. Body lines are split on commas outside
double quotes, quoted fields lose their quotes and turn ``""`` into ``"``, and
columns are bound to the 13 transaction names by header position, so files that
reorder columns or add a memo column still load correctly. All of this is done
with built-in expressions on the executors; the per-file headers are a small
table that Spark joins to the lines (broadcast when adaptive execution sees it
is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import RAW_COLUMNS

# A field after its comma: plain characters and quoted parts. A quoted part without an end runs to the end of the line.
_FIELD = ',((?:[^",]++|"[^"]*+(?:"|$))*+)'
_BOM = "﻿"
DECLARED_HEADER = ",".join(RAW_COLUMNS)
QUARANTINE_REASONS = ("blank", "header", "short", "long")


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def split_fields(line: Column) -> Column:
    """The fields of a CSV line: unquoted, ``""`` unescaped, empty fields as NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), _strip_cr(line)), F.lit(_FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        value = F.when(quoted, inner).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def header_names(line: Column) -> Column:
    """Header names with a leading byte-order mark and trailing carriage return removed, lower-cased."""
    clean = _strip_cr(F.regexp_replace(line, f"^{_BOM}", ""))
    return F.transform(F.split(clean, ",", -1), lambda n: F.lower(n))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text without carriage return, and its normalised names."""
    return lines.where(F.col("line_no") == 1).select(
        "file_name",
        _strip_cr(F.col("line")).alias("_header"),
        header_names(F.col("line")).alias("_names"),
        F.col("line").alias("_header_line"),
    )


def with_whole_headers(lines: DataFrame) -> DataFrame:
    """The lines, once it is known that every file's header has all 13 columns; else an error names some files."""
    lacking = F.array_except(F.array(*[F.lit(c) for c in RAW_COLUMNS]), F.col("_names"))
    bad = headers(lines).select("file_name", lacking.alias("lacking")).where(F.size("lacking") > 0).orderBy("file_name").limit(5).collect()
    if bad:
        raise ValueError("header lacks columns: " + "; ".join(f"{row.file_name} ({', '.join(row.lacking)})" for row in bad))
    return lines


def classified_lines(lines: DataFrame) -> DataFrame:
    """Body lines with their split fields and the quarantine reason (NULL when accepted)."""
    body = lines.where(F.col("line_no") > 1).join(headers(lines), "file_name")
    stripped = _strip_cr(F.col("line"))
    fields = split_fields(F.col("line"))
    width = F.size("_names")
    reason = (
        F.when(stripped == "", F.lit("blank"))
        .when(stripped == F.col("_header"), F.lit("header"))
        .when(F.size(fields) < width, F.lit("short"))
        .when(F.size(fields) > width, F.lit("long"))
    )
    return body.select("file_name", "line_no", "line", "_names", fields.alias("_fields"), reason.alias("reason"))


def bind_columns(classified: DataFrame) -> DataFrame:
    """Accepted lines as file_name, line_no and the 13 raw text columns, bound by header name.

    A file whose header lacks one of the 13 names fails the job with a message naming it.
    """
    accepted = classified.where(F.col("reason").isNull())
    cols = []
    for name in RAW_COLUMNS:
        pos = F.array_position(F.col("_names"), F.lit(name))
        missing = F.raise_error(F.concat(F.lit(f"header lacks column {name}: "), F.col("file_name")))
        cols.append(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int"))).otherwise(missing).alias(name))
    return accepted.select("file_name", "line_no", *cols)


def ingest(lines: DataFrame) -> DataFrame:
    """Parsed transactions from landed lines, keeping source file and line number."""
    return bind_columns(classified_lines(lines))


def write_ingest(lines: DataFrame, rows_path: str, quarantine_path: str) -> DataFrame:
    """Parse landed lines once; write accepted rows and rejected lines as two tables, replacing earlier output.

    Returns the accepted rows as written.
    """
    from pyspark import StorageLevel

    spark = lines.sparkSession
    classified = classified_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bind_columns(classified).write.mode("overwrite").parquet(rows_path)
        rejected = classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
        rejected.write.mode("overwrite").parquet(quarantine_path)
    finally:
        classified.unpersist()
    return spark.read.parquet(rows_path)


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected body lines with the first reason: blank, header, short or long."""
    return classified_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line"
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Files whose header is not exactly the declared 13 names in order."""
    declared = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    h = headers(lines)
    names = F.col("_names")
    present_declared = F.filter(names, lambda n: n.isin(*RAW_COLUMNS))
    declared_present = F.filter(declared, lambda n: F.array_contains(names, n))
    return h.where(F.col("_header_line") != F.lit(DECLARED_HEADER)).select(
        "file_name",
        F.filter(declared, lambda n: ~F.array_contains(names, n)).alias("missing"),
        F.filter(names, lambda n: ~n.isin(*RAW_COLUMNS)).alias("extra"),
        (present_declared != declared_present).alias("reordered"),
        F.col("_header_line").startswith(_BOM).alias("bom"),
        F.col("_header_line").endswith("\r").alias("crlf"),
    )


def _landed_sql() -> dict[str, str]:
    from ledgerlens.operators.quality import _scorecard_sql

    declared = "[" + ", ".join(f"'{c}'" for c in RAW_COLUMNS) + "]"
    names = (
        r"list_transform(string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ','), "
        "lambda n: lower(n))"
    )
    classified = (
        f"WITH h AS (SELECT file_name, regexp_replace(line, '\\r$', '') AS header, {names} AS names "
        "FROM csv_lines WHERE line_no = 1), "
        "b AS (SELECT c.file_name, c.line_no, c.line, h.header, h.names, regexp_replace(c.line, '\\r$', '') AS s "
        "FROM csv_lines c JOIN h USING (file_name) WHERE c.line_no > 1), "
        "p AS (SELECT *, list_concat([0], list_filter(list_filter(range(1, length(s) + 1), "
        "lambda i: substr(s, i, 1) = ','), lambda i: (length(substr(s, 1, i)) - "
        "length(replace(substr(s, 1, i), '\"', ''))) % 2 = 0), [length(s) + 1]) AS bounds FROM b), "
        "f AS (SELECT *, list_transform(range(1, len(bounds)), "
        "lambda k: substr(s, bounds[k] + 1, bounds[k + 1] - bounds[k] - 1)) AS raw_fields FROM p), "
        "u AS (SELECT *, list_transform(raw_fields, lambda x: nullif(CASE WHEN length(x) >= 2 AND "
        "starts_with(x, '\"') AND ends_with(x, '\"') THEN replace(substr(x, 2, length(x) - 2), '\"\"', '\"') "
        "ELSE x END, '')) AS fields FROM f), "
        "r AS (SELECT *, CASE WHEN s = '' THEN 'blank' WHEN s = header THEN 'header' "
        "WHEN len(fields) < len(names) THEN 'short' WHEN len(fields) > len(names) THEN 'long' END AS reason FROM u) "
    )
    bound = ", ".join(f"fields[list_position(names, '{c}')] AS \"{c}\"" for c in RAW_COLUMNS)
    ingest_sql = classified + f"SELECT file_name, line_no, {bound} FROM r WHERE reason IS NULL"
    return {
        "ingest": ingest_sql,
        "quarantine": classified + "SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL",
        "drift": (
            f"WITH h AS (SELECT file_name, line, {names} AS names FROM csv_lines WHERE line_no = 1) "
            f"SELECT file_name, list_filter({declared}, lambda d: NOT list_contains(names, d)) AS missing, "
            f"list_filter(names, lambda n: NOT list_contains({declared}, n)) AS extra, "
            f"list_filter(names, lambda n: list_contains({declared}, n)) <> "
            f"list_filter({declared}, lambda d: list_contains(names, d)) AS reordered, "
            "starts_with(line, chr(65279)) AS bom, ends_with(line, chr(13)) AS crlf FROM h "
            f"WHERE line <> '{DECLARED_HEADER}'"
        ),
        "by_file": _scorecard_sql(f"({ingest_sql}) AS ingested", "corrected", {"file_name": "file_name"}),
    }


_SQL = _landed_sql()

# DuckDB equivalent: landed lines parsed into transactions.
PARSED_LANDED_ROWS_SQL = _SQL["ingest"]

# DuckDB equivalent: rejected landed lines with their reason.
REJECTED_LANDED_LINES_SQL = _SQL["quarantine"]

# DuckDB equivalent: files whose header drifts from the declared layout.
DRIFTING_HEADERS_SQL = _SQL["drift"]

# DuckDB equivalent: the scorecard per landed file.
SCORECARD_PER_FILE_SQL = _SQL["by_file"]
