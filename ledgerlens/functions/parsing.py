"""Parsing of transaction text into typed values.

Each function returns a Column built only from Spark's built-in expressions, so
it stays inside whole-stage code generation and never depends on the caller's
ANSI mode or session time zone: failed parses give NULL instead of an error, and
instants are parsed with an explicit UTC offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional point and fraction, and an
# optional exponent. NaN, none, n/a and thousands separators are not numbers.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Integer text, for counts such as login_frequency.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The three accepted ways of writing an instant.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
EPOCH_PATTERN = r"^[0-9]+\z"
# Epoch seconds of 9999-12-31 23:59:59 UTC, the last instant Spark can hold.
MAX_EPOCH_SECONDS = 253402300799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True when the text, trimmed of spaces, is a number; NULL for NULL."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """The text as a double when it is a number, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def plain_double(c: str | Column) -> Column:
    """Spark's own text-to-double conversion, NULL on failure.

    Looser than parse_number: it accepts NaN, Infinity and a trailing d or f.
    """
    return _col(c).try_cast("double")


def parse_int(c: str | Column) -> Column:
    """Integer text as an int, else NULL (also NULL when out of range)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_timestamp(c: str | Column) -> Column:
    """An instant from 'YYYY-MM-DD HH:MM:SS', 'YYYY-MM-DDTHH:MM:SSZ' or epoch seconds, all UTC.

    Impossible dates and times such as '2024-13-40 25:61:00' give NULL.
    """
    s = _col(c)
    epoch = s.try_cast("bigint")
    return (
        F.when(
            s.rlike(DATETIME_PATTERN),
            F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
        )
        .when(s.rlike(ISO_PATTERN), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
        .when(
            s.rlike(EPOCH_PATTERN) & (epoch <= F.lit(MAX_EPOCH_SECONDS)),
            F.timestamp_seconds(epoch),
        )
    )


def timestamp_format(c: str | Column) -> Column:
    """Which of the accepted formats a timestamp text uses: null, datetime, iso, epoch or other."""
    s = _col(c)
    parsed = parse_timestamp(s)
    return (
        F.when(s.isNull(), F.lit("null"))
        .when(s.rlike(DATETIME_PATTERN) & parsed.isNotNull(), F.lit("datetime"))
        .when(s.rlike(ISO_PATTERN) & parsed.isNotNull(), F.lit("iso"))
        .when(s.rlike(EPOCH_PATTERN), F.lit("epoch"))
        .otherwise(F.lit("other"))
    )


def _floor_micros(c: Column, unit: int) -> Column:
    m = F.unix_micros(c)
    return m - F.pmod(m, F.lit(unit))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    day = 86_400_000_000
    return F.date_from_unix_date((_floor_micros(_col(c), day) / F.lit(day)).cast("int"))


def utc_hour(c: str | Column) -> Column:
    """An instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(_col(c), 3_600_000_000))


def token_shape(c: str | Column) -> Column:
    """The text with every ASCII digit replaced by 9 and every ASCII letter by a."""
    return F.regexp_replace(F.regexp_replace(_col(c), "[0-9]", "9"), "[A-Za-z]", "a")


def fold_spaces_lower(c: str | Column) -> Column:
    """Every Unicode white space (no-break space included) as one plain space, ends trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


# The same rules in DuckDB SQL, for equivalent queries that check the Spark jobs.
# Each is a template over one column expression.
NUMBER_SQL = (
    "(CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') "
    "THEN try_cast(trim({0}) AS DOUBLE) END)"
)
IS_NUMBER_SQL = "regexp_full_match(trim({0}), '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?')"
INTEGER_SQL = (
    "(CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN try_cast(trim({0}) AS INTEGER) END)"
)
TIMESTAMP_SQL = (
    "(CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
    "THEN try_strptime({0}, '%Y-%m-%dT%H:%M:%SZ') "
    "WHEN regexp_full_match({0}, '[0-9]+') AND try_cast({0} AS BIGINT) <= 253402300799 "
    "THEN make_timestamp(try_cast({0} AS BIGINT) * 1000000) END)"
)
