"""Comparing two versions of a table as collections of rows, and applying the difference.

Tables without a key can only be compared row by row, repeats included. Both
versions are counted together by all their columns, so NULLs are equal to each
other and a row repeated a million times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("old_copies", "new_copies")


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that occurs a different number of times in ``old`` and ``new``.

    Returns the columns of ``old``, then ``old_copies`` and ``new_copies``. Both
    versions have the same columns, in any order. A row with a changed value is
    one row withdrawn and another added.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = old.withColumns(dict(zip(COUNTS, (one, none), strict=True))).unionByName(
        new.withColumns(dict(zip(COUNTS, (none, one), strict=True)))
    )
    counted = both.groupBy(*old.columns).agg(*[F.sum(c).alias(c) for c in COUNTS])
    return counted.where(F.col(COUNTS[0]) != F.col(COUNTS[1]))


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` brought up to date by the output of :func:`row_changes`.

    All copies of a changed row go and its new copies come in; other rows pass
    through. Only the changes are sent to the stored rows, not the new version.
    """
    names = old.columns
    gone = changes.select(*[F.col(c).alias(f"__{i}") for i, c in enumerate(names)], F.xxhash64(*names).alias("__key"))
    # One hashed key spreads the join; the columns themselves decide.
    same = [F.xxhash64(*[old[c] for c in names]) == gone["__key"], *[old[c].eqNullSafe(gone[f"__{i}"]) for i, c in enumerate(names)]]
    return old.join(gone, same, "left_anti").unionByName(repeated(changes, COUNTS[1]).select(*names))


def repeated(rows: DataFrame, copies: str, block: int = 1000) -> DataFrame:
    """Each row as often as its column ``copies`` says, without the column.

    Copies are made in blocks, so a row that occurs very often never becomes one huge array.
    """
    several = rows.where(F.col(copies) > 0).withColumn(
        "__block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(copies) - 1) / block)))
    )
    here = F.least(F.col(copies) - F.col("__block") * block, F.lit(block)).cast("int")
    return several.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), here))).drop("__block", "__copy", copies)


def take_delivery(stored: DataFrame, delivery: DataFrame, path: str) -> DataFrame:
    """Bring a stored table up to a corrected ``delivery`` and return the changes.

    Writes the changes to ``changes`` and the table's new version to ``rows``
    under ``path``, where nothing may exist yet. The stored rows stay as they are, so
    readers and a repeated run still find them.
    """
    spark = stored.sparkSession
    row_changes(stored, delivery).write.parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    apply_changes(stored, changes).write.parquet(f"{path}/rows")
    return changes
