"""Typing and cleaning: casts, null profiles and mean imputation.

Statistics are single aggregates. Table-wide means are scalar subqueries,
computed once and inlined as literals; per-group means are a partial
aggregate joined back on the group key, which Spark broadcasts when small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablecraft.functions import finite_float, iso_date, strict_integer, text_decimal

INTEGRAL = {"tinyint", "smallint", "int", "integer", "bigint", "long", "short", "byte"}


def text_parser(type_name: str) -> Callable[[str], Column]:
    """The strict text parser for a Spark SQL type name; other types use ``try_cast``."""
    t = type_name.strip().lower()
    decimal = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", t)
    if t == "date":
        return iso_date
    if t in INTEGRAL:
        return lambda c: strict_integer(c, "int" if t == "integer" else t)
    if t in ("float", "double", "real"):
        return lambda c: finite_float(c, "double" if t == "double" else "float")
    if decimal:
        return lambda c: text_decimal(c, int(decimal.group(1)), int(decimal.group(2)))
    return lambda c: F.col(c).try_cast(t)


def cast_columns(df: DataFrame, parsers: dict[str, str | Callable[[str], Column]]) -> DataFrame:
    """Type text columns; bad or overflowing values become NULL and the row stays.

    Each value is a type name (``"date"``, ``"int"``, ``"float"``,
    ``"decimal(5,2)"``, ...) or a parser taking the column name. Other
    columns keep their place.
    """
    resolved = {name: text_parser(p) if isinstance(p, str) else p for name, p in parsers.items()}
    return df.withColumns({name: parse(name).alias(name) for name, parse in resolved.items()})


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` for the columns that hold at least one NULL.

    One pass: a single aggregate of ``count_if(isnull(c))`` for every column,
    then an unpivot of that one row.
    """
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "null_count")
    return long.where(F.col("null_count") > 0)


def _numeric_columns(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    if cols is not None:
        return list(cols)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def impute_mean(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NULLs by the column's mean over the whole table, cast to the column type.

    By default only numeric columns are filled. An all-NULL column stays NULL.
    """
    cols = _numeric_columns(df, cols)
    if not cols:
        return df
    types = dict(df.dtypes)
    means = df.select(F.struct(*[F.avg(c).alias(c) for c in cols])).scalar()
    return df.withColumns({c: F.coalesce(F.col(c), means.getField(c).cast(types[c])) for c in cols})


def impute_group_mean(df: DataFrame, by: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """Replace NULLs by the mean of the row's group, falling back to the table mean.

    NULL group keys form their own group. The group means are a partial
    aggregate (one row per group) joined back with a null-safe equi-join.
    """
    by = list(by)
    cols = [c for c in _numeric_columns(df, cols) if c not in by]
    if not cols:
        return df
    types = dict(df.dtypes)
    stats = df.groupBy(*by).agg(*[F.avg(c).alias(f"__g_{c}") for c in cols])
    stats = stats.select(*[F.col(k).alias(f"__k_{k}") for k in by], *[f"__g_{c}" for c in cols])
    means = df.select(F.struct(*[F.avg(c).alias(c) for c in cols])).scalar()
    cond = [df[k].eqNullSafe(stats[f"__k_{k}"]) for k in by]
    joined = df.join(stats, cond, "left")
    filled = joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"__g_{c}").cast(types[c]), means.getField(c).cast(types[c])).alias(c)
            if c in cols
            else df[c]
            for c in df.columns
        ]
    )
    return filled
