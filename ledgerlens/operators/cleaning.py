"""Cleaning of raw transaction text into the typed clean table.

The order matters: copies are removed, incomplete rows dropped and amounts
checked on the raw text, and only then are the columns typed. Typing first would
turn bad tokens into NULLs and drop rows whose risk score merely fails to parse.

Catalyst pushes the row filters below the whole-row deduplication. Rows are
shuffled first and compared afterwards: few of them have copies, so looking for
copies in what a task has read would only fill its memory with whole rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import is_number, parse_int, parse_number, parse_timestamp
from ledgerlens.schema import RAW_COLUMNS, TRANSACTION_SCHEMA

# Reasons a raw row is removed, in the order they are checked.
REJECTION_REASONS = ("duplicate", "incomplete", "not_numeric", "not_positive")

# Largest number of repeated output rows one generated record expands into.
_EXPAND_CHUNK = 4096


def deduplicate(df: DataFrame) -> DataFrame:
    """One copy of each whole row; NULL matches NULL."""
    return df.repartition(*df.columns).distinct()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column (and, for float columns, no NaN).

    Written as one IsNotNull test per column so the tests reach the Parquet scan.
    """
    tests = []
    for field in df.schema.fields:
        ok = F.col(field.name).isNotNull()
        if field.dataType.simpleString() in ("double", "float"):
            ok = ok & ~F.isnan(field.name)
        tests.append(ok)
    return df.where(reduce(lambda a, b: a & b, tests)) if tests else df


def keep_positive(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows whose amount is a number strictly above zero."""
    return df.where(parse_number(amount) > 0)


def keep_numeric(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows whose amount is a number, leaving the column unchanged."""
    return df.where(is_number(amount))


def find_negative(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows whose amount is a number strictly below zero, with the parsed value."""
    return df.where(parse_number(amount) < 0).withColumn("amount_value", parse_number(amount))


def typed_columns() -> list[Column]:
    """The 13 raw text columns converted to their declared types, NULL where a value fails."""
    out = []
    for field in TRANSACTION_SCHEMA.fields:
        name, kind = field.name, field.dataType.simpleString()
        if kind == "timestamp":
            expr = parse_timestamp(name)
        elif kind == "double":
            expr = parse_number(name)
        elif kind == "int":
            expr = parse_int(name)
        else:
            expr = F.col(name)
        out.append(expr.alias(name))
    return out


def conform(df: DataFrame) -> DataFrame:
    """The declared 13-column typed table, one row per input row."""
    return df.select(*typed_columns())


def conform_flagged(df: DataFrame) -> DataFrame:
    """Typed columns plus ``bad_columns``: names, in declared order, of values that failed to parse."""
    typed = typed_columns()
    flags = [
        F.when(F.col(c).isNotNull() & t.isNull(), F.lit(c))
        for c, t in zip(RAW_COLUMNS, typed)
        if TRANSACTION_SCHEMA[c].dataType.simpleString() != "string"
    ]
    return df.select(*typed, F.array_compact(F.array(*flags)).alias("bad_columns"))


def clean(raw: DataFrame, amount: str = "amount") -> DataFrame:
    """The clean table: one copy per raw row, complete, with a positive numeric amount, typed."""
    return (
        raw.select(*RAW_COLUMNS)
        .transform(deduplicate)
        .transform(drop_incomplete)
        .transform(lambda d: keep_positive(d, amount))
        .transform(conform)
    )


def clean_from_counts(counted: DataFrame, amount: str = "amount") -> DataFrame:
    """The clean table from distinct raw rows with copy counts (see ``count_copies``)."""
    distinct_rows = counted.select(*RAW_COLUMNS)
    return distinct_rows.transform(drop_incomplete).transform(lambda d: keep_positive(d, amount)).transform(conform)


def _any_null(cols: tuple[str, ...] = RAW_COLUMNS) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def first_copy_reason(amount: str = "amount") -> Column:
    """Why cleaning removes the first copy of a raw row; NULL when it is kept."""
    return (
        F.when(_any_null(), F.lit("incomplete"))
        .when(~is_number(amount), F.lit("not_numeric"))
        .when(parse_number(amount) <= 0, F.lit("not_positive"))
    )


def count_copies(raw: DataFrame) -> DataFrame:
    """Each distinct raw row with its number of copies."""
    return raw.repartition(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def expand(df: DataFrame, times: str) -> DataFrame:
    """Each row repeated ``times`` times, without one task generating a huge group.

    A row is first split into chunk records of at most a few thousand repeats,
    the chunks are spread over the cluster, and only then expanded.
    """
    chunk = F.lit(_EXPAND_CHUNK)
    with_chunks = df.where(F.col(times) > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / chunk).cast("int")))
    )
    sized = with_chunks.withColumn(
        "_k", F.least(chunk, F.col(times) - F.col("_chunk") * chunk).cast("int")
    ).repartition("_chunk", *df.columns)
    return sized.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col("_k")))).drop(
        "_chunk", "_k", "_one"
    )


def rejected_rows(raw: DataFrame, amount: str = "amount") -> DataFrame:
    """Every raw row that cleaning removes, with the first reason that removes it.

    Copies beyond the first are 'duplicate'; the first copy gets 'incomplete',
    'not_numeric' or 'not_positive', or is kept and not listed.
    """
    return rejected_from_counts(count_copies(raw.select(*RAW_COLUMNS)), amount)


def rejected_from_counts(counted: DataFrame, amount: str = "amount") -> DataFrame:
    """The rejected rows from distinct raw rows with copy counts (see ``count_copies``)."""
    firsts = counted.select(*RAW_COLUMNS, first_copy_reason(amount).alias("reason")).where(
        F.col("reason").isNotNull()
    )
    extra = counted.withColumn("_extra", F.col("copies") - 1).where(F.col("_extra") > 0)
    dups = expand(extra, "_extra").select(*RAW_COLUMNS, F.lit("duplicate").alias("reason"))
    return firsts.unionByName(dups)


def rejection_summary(raw: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows removed per reason plus the kept count; zero counts included, summing to the row count."""
    counted = count_copies(raw.select(*RAW_COLUMNS)).select(
        "copies", first_copy_reason(amount).alias("reason")
    )
    totals = counted.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate"),
        *[
            F.count_if(F.col("reason") == F.lit(r)).cast("bigint").alias(r)
            for r in REJECTION_REASONS[1:]
        ],
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("kept"),
    )
    return totals.unpivot([], [*REJECTION_REASONS, "kept"], "reason", "n")



def _typed_select_sql(prefix: str = "") -> str:
    from ledgerlens.functions.parsing import INTEGER_SQL, NUMBER_SQL, TIMESTAMP_SQL

    parts = []
    for field in TRANSACTION_SCHEMA.fields:
        name, kind = field.name, field.dataType.simpleString()
        ref = f'{prefix}"{name}"'
        if kind == "timestamp":
            expr = TIMESTAMP_SQL.format(ref)
        elif kind == "double":
            expr = NUMBER_SQL.format(ref)
        elif kind == "int":
            expr = INTEGER_SQL.format(ref)
        else:
            expr = ref
        parts.append(f'{expr} AS "{name}"')
    return ", ".join(parts)


def _complete_sql() -> str:
    return " AND ".join(f'"{c}" IS NOT NULL' for c in RAW_COLUMNS)


def _clean_rows_sql(source: str) -> str:
    from ledgerlens.functions.parsing import NUMBER_SQL

    return (
        f"SELECT {_typed_select_sql()} FROM (SELECT DISTINCT {', '.join(chr(34) + c + chr(34) for c in RAW_COLUMNS)} "
        f"FROM {source}) AS d WHERE {_complete_sql()} AND {NUMBER_SQL.format('amount')} > 0"
    )


def _first_reason_sql() -> str:
    from ledgerlens.functions.parsing import IS_NUMBER_SQL, NUMBER_SQL

    any_null = " OR ".join(f'"{c}" IS NULL' for c in RAW_COLUMNS)
    return (
        f"CASE WHEN {any_null} THEN 'incomplete' "
        f"WHEN NOT {IS_NUMBER_SQL.format('amount')} THEN 'not_numeric' "
        f"WHEN {NUMBER_SQL.format('amount')} <= 0 THEN 'not_positive' END"
    )


_RAW_LIST_SQL = ", ".join(f'"{c}"' for c in RAW_COLUMNS)

# DuckDB equivalent: the clean table over the landed rows.
CLEAN_ROWS_SQL = _clean_rows_sql("raw_txn")

# DuckDB equivalent: every landed row typed, with the columns that failed to parse.
TYPED_ROWS_WITH_FAILURES_SQL = (
    f"SELECT {_typed_select_sql('r.')}, list_filter(["
    + ", ".join(
        f"CASE WHEN r.\"{f.name}\" IS NOT NULL AND t.\"{f.name}\" IS NULL THEN '{f.name}' END"
        for f in TRANSACTION_SCHEMA.fields
        if f.dataType.simpleString() != "string"
    )
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM raw_txn AS r, LATERAL (SELECT "
    + _typed_select_sql("r.")
    + ") AS t"
)

# DuckDB equivalent: landed rows removed by cleaning with their first reason.
REJECTED_ROWS_SQL = (
    f"WITH c AS (SELECT {_RAW_LIST_SQL}, count(*) AS copies FROM raw_txn GROUP BY ALL) "
    f"SELECT {_RAW_LIST_SQL}, {_first_reason_sql()} AS reason FROM c WHERE {_first_reason_sql()} IS NOT NULL "
    f"UNION ALL SELECT {_RAW_LIST_SQL}, 'duplicate' AS reason FROM c, range(c.copies - 1)"
)

# DuckDB equivalent: removed rows per reason plus the kept count.
REJECTION_COUNTS_SQL = (
    f"WITH c AS (SELECT {_RAW_LIST_SQL}, count(*) AS copies FROM raw_txn GROUP BY ALL), "
    f"r AS (SELECT copies, {_first_reason_sql()} AS reason FROM c) "
    "SELECT 'duplicate' AS reason, CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS n FROM r "
    "UNION ALL SELECT 'incomplete', CAST(count(*) FILTER (WHERE reason = 'incomplete') AS BIGINT) FROM r "
    "UNION ALL SELECT 'not_numeric', CAST(count(*) FILTER (WHERE reason = 'not_numeric') AS BIGINT) FROM r "
    "UNION ALL SELECT 'not_positive', CAST(count(*) FILTER (WHERE reason = 'not_positive') AS BIGINT) FROM r "
    "UNION ALL SELECT 'kept', CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) FROM r"
)


def _negative_sql() -> str:
    from ledgerlens.functions.parsing import NUMBER_SQL

    return (
        f"SELECT {_RAW_LIST_SQL}, {NUMBER_SQL.format('amount')} AS amount_value FROM raw_txn "
        f"WHERE {NUMBER_SQL.format('amount')} < 0"
    )


# DuckDB equivalent: landed rows with a negative numeric amount.
NEGATIVE_AMOUNTS_SQL = _negative_sql()
