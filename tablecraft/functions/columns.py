"""Column expressions shared by the jobs.

All parsing is strict and never raises, whatever ``spark.sql.ansi.enabled`` says:
text that does not have the expected shape becomes NULL and the row stays. Each
helper returns a Column, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Shapes accepted by the parsers below.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
LOCAL_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
MESSAGE_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
PLAIN_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """Date from ``YYYY-MM-DD`` text; NULL for missing text or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def local_timestamp(c: str | Column) -> Column:
    """``timestamp_ntz`` from ISO 8601 ``YYYY-MM-DDTHH:MM:SS[.fraction]`` text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(LOCAL_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def message_timestamp(c: str | Column) -> Column:
    """``timestamp_ntz`` from ``YYYY-MM-DD HH:MM:SS`` text, also with ``T``, a fraction
    or a trailing ``Z``; the wall-clock time is kept with no zone shift."""
    c = _col(c)
    bare = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    return F.when(c.rlike(MESSAGE_TIMESTAMP_PATTERN), bare.try_cast("timestamp_ntz"))


def strict_integer(c: str | Column, dtype: str = "bigint") -> Column:
    """Integer from text made of an optional sign and digits; ``'12.0'`` and ``'-'`` are NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(dtype))


def finite_float(c: str | Column, dtype: str = "float") -> Column:
    """Floating-point number from decimal text, an exponent allowed and blanks around it ignored.

    Anything else is NULL: other text that a cast would take (``12.5f``,
    ``0x1p3``, ``NaN``) and numbers too large for the type.
    """
    c = _col(c)
    v = F.trim(c).try_cast(dtype)
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(v) != F.lit(float("inf")).cast(dtype)), v)


def text_double(c: str | Column) -> Column:
    """Double from any numeric text; text that is not a number is NULL."""
    return finite_float(c, "double")


def text_decimal(c: str | Column, precision: int = 5, scale: int = 2) -> Column:
    """Decimal from plain decimal text, rounded half up to ``scale`` places.

    Text such as ``'free'`` or ``'$12.99'``, and values that overflow the
    precision after rounding, become NULL.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL_PATTERN), F.trim(c).try_cast(DecimalType(precision, scale)))


def safe_corr(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over the rows where both values are present.

    NULL when fewer than two such rows exist or either side is constant, where
    ``corr`` would divide by zero.
    """
    x, y = _col(x), _col(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def count_values(c: str | Column, values: dict[str, object]) -> list[Column]:
    """One count column per listed value, named by the dict key; 0 when the value is absent."""
    c = _col(c)
    return [F.count_if(c == F.lit(v)).alias(name) for name, v in values.items()]


def approx_distinct(c: str | Column, lg_k: int = 14) -> Column:
    """Approximate count of distinct non-NULL values, from a mergeable HLL sketch.

    The sketch keeps exact coupons while a group is small and switches to
    ``2**lg_k`` registers (about ``1.04 / 2**(lg_k/2)`` relative error, 0.8%
    for the default) as it grows, so memory per group stays bounded.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(_col(c), lg_k))


def wall_clock_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time, in any session time zone.

    ``F.lit`` of a naive ``datetime`` makes a zoned timestamp instead, which
    moves with the session time zone when compared with wall-clock columns.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def wall_clock_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` wall-clock value.

    Built from the date and time fields, so no session time zone or
    daylight-saving gap can shift it; differences are wall-clock durations.
    """
    t = _col(c)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * 86_400_000_000
        + F.hour(t).cast("bigint") * 3_600_000_000
        + F.minute(t).cast("bigint") * 60_000_000
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    )


def url_path(c: str | Column) -> Column:
    """The URL up to, not including, the first ``?``."""
    return F.substring_index(_col(c), "?", 1)
