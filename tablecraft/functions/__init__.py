"""Column-level helpers: strict text parsing, safe statistics and conditional counts."""

from tablecraft.functions.columns import (
    approx_distinct,
    count_values,
    finite_float,
    iso_date,
    local_timestamp,
    message_timestamp,
    safe_corr,
    strict_integer,
    text_decimal,
    text_double,
    url_path,
    wall_clock_literal,
    wall_clock_micros,
)

__all__ = [
    "approx_distinct",
    "count_values",
    "finite_float",
    "iso_date",
    "local_timestamp",
    "message_timestamp",
    "safe_corr",
    "strict_integer",
    "text_decimal",
    "text_double",
    "url_path",
    "wall_clock_literal",
    "wall_clock_micros",
]
