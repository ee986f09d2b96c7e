"""The data-quality scorecard and its component counts over raw transaction text.

The scorecard needs one scan and one shuffle: rows are grouped by all 13 columns
to get each distinct row with its multiplicity, and a second, map-side-combined
aggregation turns those into the six figures. Grouping keys (a day, a file) are
added in front when the scorecard is wanted per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import is_number, parse_number, plain_double
from ledgerlens.schema import RAW_COLUMNS

FORMULAS = ("corrected", "literal")


def null_cells(cols: tuple[str, ...] = RAW_COLUMNS) -> Column:
    """Number of NULL cells in a row."""
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in cols])


def invalid_flags(amount: str = "amount", formula: str = "corrected") -> Column:
    """How many times a row counts as invalid (0, 1 or, under the literal rule, 2).

    corrected: a negative number, or text that is not NULL and not a number.
    literal: a negative number, plus any text Spark converts to a double, so a
    well-formed positive amount counts and a negative one counts twice.
    """
    negative = F.coalesce((parse_number(amount) < 0).cast("int"), F.lit(0))
    if formula == "corrected":
        bad_text = (F.col(amount).isNotNull() & ~F.coalesce(is_number(amount), F.lit(False))).cast("int")
        return F.greatest(negative, bad_text)
    if formula == "literal":
        return negative + plain_double(amount).isNotNull().cast("int")
    raise ValueError(f"formula must be one of {FORMULAS}")


def scorecard(
    raw: DataFrame,
    by: dict[str, Column] | None = None,
    amount: str = "amount",
    formula: str = "corrected",
) -> DataFrame:
    """The six scorecard columns, for the whole table or per group of ``by``.

    ``by`` maps output key names to expressions over the raw columns; duplicates
    are then counted within each group only.

    valid_records = total - (NULL cells + duplicates + invalid) and may be
    negative, because the three categories overlap; the percentage is NULL on
    empty input.
    """
    key_names = list(by or {})
    keyed = raw.select(*[(by or {})[k].alias(k) for k in key_names], *RAW_COLUMNS)
    distinct_rows = keyed.groupBy(*key_names, *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return scorecard_of_counts(distinct_rows, key_names, amount, formula)


def row_totals(raw: DataFrame) -> DataFrame:
    """The scorecard figures that need no grouping: rows, NULL cells and invalid amounts."""
    totals = scorecard_of_counts(raw.select(*RAW_COLUMNS, F.lit(1).alias("copies")), [], "amount", "corrected")
    return totals.select("total_records", "null_counts", "invalid_count")


def scorecard_of_counts(
    counted: DataFrame,
    key_names: list[str] | None = None,
    amount: str = "amount",
    formula: str = "corrected",
    copies: str = "copies",
) -> DataFrame:
    """The scorecard from distinct rows and their copy counts (see ``cleaning.count_copies``)."""
    key_names = list(key_names or [])
    n = F.col(copies)
    sums = [
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_records"),
        F.coalesce(F.sum(n * null_cells()), F.lit(0)).cast("bigint").alias("null_counts"),
        (F.coalesce(F.sum(n), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_count"),
        F.coalesce(F.sum(n * invalid_flags(amount, formula)), F.lit(0))
        .cast("bigint")
        .alias("invalid_count"),
    ]
    grouped = counted.groupBy(*key_names).agg(*sums) if key_names else counted.agg(*sums)
    valid = F.col("total_records") - (
        F.col("null_counts") + F.col("duplicate_count") + F.col("invalid_count")
    )
    out = grouped.withColumn("valid_records", valid.cast("bigint")).withColumn(
        "conformity_percentage",
        (F.try_divide(F.col("valid_records").cast("double"), F.col("total_records").cast("double")) * 100)
        .cast("double"),
    )
    return out.select(
        *key_names,
        "total_records",
        "null_counts",
        "duplicate_count",
        "invalid_count",
        "valid_records",
        "conformity_percentage",
    )


def quality_report(raw: DataFrame, amount: str = "amount", formula: str = "corrected") -> DataFrame:
    """One-row scorecard of the raw table."""
    return scorecard(raw, None, amount, formula)


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count per column, one row per column of the input, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Each whole row occurring more than once, with its number of copies."""
    return (
        raw.select(*RAW_COLUMNS)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )



def _scorecard_sql(source: str, formula: str, keys: dict[str, str] | None = None) -> str:
    from ledgerlens.functions.parsing import IS_NUMBER_SQL, NUMBER_SQL

    cols = ", ".join(f'"{c}"' for c in RAW_COLUMNS)
    nulls = " + ".join(f'CAST("{c}" IS NULL AS INTEGER)' for c in RAW_COLUMNS)
    negative = f"coalesce(CAST({NUMBER_SQL.format('amount')} < 0 AS INTEGER), 0)"
    if formula == "corrected":
        invalid = (
            f"greatest({negative}, CAST(amount IS NOT NULL AND NOT coalesce({IS_NUMBER_SQL.format('amount')}, false) AS INTEGER))"
        )
    else:
        invalid = f"{negative} + CAST(try_cast(amount AS DOUBLE) IS NOT NULL AS INTEGER)"
    keys = keys or {}
    key_select = "".join(f"{expr} AS {name}, " for name, expr in keys.items())
    key_out = "".join(f"{name}, " for name in keys)
    outer_group = f"GROUP BY {', '.join(keys)}" if keys else ""
    return (
        f"WITH k AS (SELECT {key_select}{cols} FROM {source}), "
        f"d AS (SELECT {key_out}{cols}, count(*) AS n FROM k GROUP BY ALL), "
        f"s AS (SELECT {key_out}CAST(coalesce(sum(n), 0) AS BIGINT) AS total_records, "
        f"CAST(coalesce(sum(n * ({nulls})), 0) AS BIGINT) AS null_counts, "
        f"CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_count, "
        f"CAST(coalesce(sum(n * ({invalid})), 0) AS BIGINT) AS invalid_count FROM d {outer_group}) "
        f"SELECT {key_out}total_records, null_counts, duplicate_count, invalid_count, "
        "CAST(total_records - (null_counts + duplicate_count + invalid_count) AS BIGINT) AS valid_records, "
        "CASE WHEN total_records = 0 THEN NULL ELSE "
        "CAST(total_records - (null_counts + duplicate_count + invalid_count) AS DOUBLE) / total_records * 100 END "
        "AS conformity_percentage FROM s"
    )


# DuckDB equivalent: the one-row scorecard, corrected invalid rule.
SCORECARD_SQL = _scorecard_sql("raw_txn", "corrected")

# DuckDB equivalent: the one-row scorecard, literal invalid rule.
SCORECARD_LITERAL_SQL = _scorecard_sql("raw_txn", "literal")

# DuckDB equivalent: NULL cells per landed column.
NULL_COUNTS_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count FROM raw_txn"
    for c in RAW_COLUMNS
)

# DuckDB equivalent: repeated landed rows with their copies.
REPEATED_ROWS_SQL = (
    "SELECT " + ", ".join(f'"{c}"' for c in RAW_COLUMNS) + ", count(*) AS copies FROM raw_txn "
    "GROUP BY ALL HAVING count(*) >= 2"
)


def amount_token_audit(raw: DataFrame, amount: str = "amount") -> DataFrame:
    """Distinct amount texts that are not numbers, with their count and character shape."""
    from ledgerlens.functions.parsing import token_shape

    bad = raw.where(F.col(amount).isNotNull() & ~is_number(amount))
    return bad.groupBy(F.col(amount).alias("amount")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "shape", token_shape("amount")
    )


def timestamp_format_audit(raw: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Rows per way of writing the timestamp, with the earliest and latest parsed instants."""
    from ledgerlens.functions.parsing import parse_timestamp, timestamp_format

    labelled = raw.select(timestamp_format(ts).alias("format"), parse_timestamp(ts).alias("_at"))
    return labelled.groupBy("format").agg(
        F.count(F.lit(1)).alias("n"), F.min("_at").alias("min_ts"), F.max("_at").alias("max_ts")
    )


def quality_by_day(raw: DataFrame, ts: str = "timestamp") -> DataFrame:
    """The scorecard per UTC event day; rows whose timestamp does not parse form one NULL day."""
    from ledgerlens.functions.parsing import parse_timestamp, utc_date

    return scorecard(raw, {"day": utc_date(parse_timestamp(ts))})


def address_case_conflicts(raw: DataFrame) -> DataFrame:
    """Addresses written in more than one form once trimmed and lower-cased, over both sides."""
    both = raw.select(
        F.explode(F.array(F.col("sending_address"), F.col("receiving_address"))).alias("spelling")
    ).where(F.col("spelling").isNotNull())
    canonical = F.lower(F.regexp_replace(F.col("spelling"), r"(?U)^\s+|\s+$", ""))
    per_spelling = both.groupBy(canonical.alias("canonical"), "spelling").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy("canonical")
        .agg(F.array_sort(F.collect_list("spelling")).alias("spellings"), F.sum("_n").alias("n"))
        .where(F.size("spellings") >= 2)
    )


def _raw_audit_sql() -> dict[str, str]:
    from ledgerlens.functions.parsing import IS_NUMBER_SQL, TIMESTAMP_SQL

    at = TIMESTAMP_SQL.format('"timestamp"')
    datetime_shape = "regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
    iso_shape = "regexp_full_match(\"timestamp\", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')"
    white = r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    return {
        "tokens": (
            "SELECT amount, count(*) AS n, regexp_replace(regexp_replace(amount, '[0-9]', '9', 'g'), "
            "'[A-Za-z]', 'a', 'g') AS shape FROM raw_txn WHERE amount IS NOT NULL AND NOT coalesce("
            + IS_NUMBER_SQL.format("amount")
            + ", false) GROUP BY amount"
        ),
        "formats": (
            f"SELECT format, count(*) AS n, min(parsed_at) AS min_ts, max(parsed_at) AS max_ts FROM (SELECT "
            f"CASE WHEN \"timestamp\" IS NULL THEN 'null' WHEN {datetime_shape} AND {at} IS NOT NULL THEN 'datetime' "
            f"WHEN {iso_shape} AND {at} IS NOT NULL THEN 'iso' "
            f"WHEN regexp_full_match(\"timestamp\", '[0-9]+') THEN 'epoch' ELSE 'other' END AS format, "
            f"{at} AS parsed_at FROM raw_txn) GROUP BY format"
        ),
        "by_day": _scorecard_sql("raw_txn", "corrected", {"day": f"CAST({at} AS DATE)"}),
        "spellings": (
            "WITH s AS (SELECT sending_address AS spelling FROM raw_txn WHERE sending_address IS NOT NULL "
            "UNION ALL SELECT receiving_address FROM raw_txn WHERE receiving_address IS NOT NULL), "
            f"c AS (SELECT lower(regexp_replace(spelling, '^{white}|{white}$', '', 'g')) AS canonical, spelling, "
            "count(*) AS n FROM s GROUP BY ALL) SELECT canonical, list_sort(list(spelling)) AS spellings, "
            "CAST(sum(n) AS BIGINT) AS n FROM c GROUP BY canonical HAVING count(*) >= 2"
        ),
    }


_AUDIT = _raw_audit_sql()

# DuckDB equivalent: amount texts that are not numbers.
NON_NUMERIC_AMOUNT_TOKENS_SQL = _AUDIT["tokens"]

# DuckDB equivalent: rows and parsed span per timestamp format.
TIMESTAMP_FORMAT_COUNTS_SQL = _AUDIT["formats"]

# DuckDB equivalent: the scorecard per UTC event day.
SCORECARD_PER_DAY_SQL = _AUDIT["by_day"]

# DuckDB equivalent: addresses with several spellings.
ADDRESS_SPELLINGS_SQL = _AUDIT["spellings"]
