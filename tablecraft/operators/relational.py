"""Relational building blocks: top-k, latest-year filter, dimension and code joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; ties at the cut are settled by ``order`` itself.

    ``orderBy`` next to ``limit`` plans as ``TakeOrderedAndProject``: each task
    keeps its own ``k`` best rows and only those reach the final merge, so there
    is no global sort and no shuffle of the input.
    """
    return df.orderBy(*order).limit(k)


def count_by(df: DataFrame, keys: Sequence[str], of: str | None = None, name: str = "count") -> DataFrame:
    """Rows per group, or with ``of`` the non-NULL values of that column per group."""
    counted = F.count(F.lit(1)) if of is None else F.count(of)
    return df.groupBy(*keys).agg(counted.alias(name))


def latest_year(df: DataFrame, date_col: str) -> DataFrame:
    """Rows in the calendar year of the table's greatest date (not the clock, not 365 days).

    The year is an uncorrelated scalar subquery, computed once by Spark and
    inlined as a literal; nothing passes through Python.
    """
    last_year = df.select(F.year(F.max(date_col))).scalar()
    return df.where(F.year(date_col) == last_year)


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: dict[str, str],
    how: str = "inner",
) -> DataFrame:
    """Attach dimension columns, renamed per role, to each fact row.

    ``columns`` maps dimension column names to output names, so one dimension
    can serve several roles (origin and destination airport). The dimension is
    projected to its key and the wanted columns before the join; Spark
    broadcasts it when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
    """
    key = f"__{fact_key}_key"
    side = dim.select(F.col(dim_key).alias(key), *[F.col(c).alias(n) for c, n in columns.items()])
    return fact.join(side, fact[fact_key] == side[key], how).drop(key)


def label_codes(df: DataFrame, lookups: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Add one label per coded column from ``(id, name)`` code tables.

    Each lookup is ``(code column, code table, label column)``. The join is
    inner, so rows with an unknown or NULL code drop out. Tables made by
    ``code_table`` carry a broadcast hint, their size being fixed by their
    literal rows; any other table is joined as Spark's size checks decide.
    """
    out = df
    for code_col, table, label in lookups:
        t = table.select(F.col("id").alias(f"__{label}_id"), F.col("name").alias(label))
        out = out.join(t, out[code_col] == t[f"__{label}_id"], "inner").drop(f"__{label}_id")
    return out
