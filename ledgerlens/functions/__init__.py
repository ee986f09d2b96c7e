"""Column expressions shared by the jobs; all are built-in Spark functions."""

from ledgerlens.functions.parsing import (
    is_number,
    parse_int,
    parse_number,
    parse_timestamp,
    plain_double,
    timestamp_format,
    token_shape,
    fold_spaces_lower,
    utc_date,
    utc_hour,
)

__all__ = [
    "is_number",
    "parse_int",
    "parse_number",
    "parse_timestamp",
    "plain_double",
    "timestamp_format",
    "token_shape",
    "fold_spaces_lower",
    "utc_date",
    "utc_hour",
]
