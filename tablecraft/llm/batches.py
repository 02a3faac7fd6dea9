"""Handling many texts at once in little memory: pieces of Arrow batches, and Parquet files with large rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PIECE_BYTES = 4 << 20
ROW_GROUP_BYTES = 16 << 20


def write_wide_rows(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``rows`` of up to a few megabytes each as Parquet at ``path``.

    Parquet's writer looks at the size of what it holds only once in a hundred
    rows, and its readers take in a whole row group. Here it looks after every
    row and closes a group early, so memory does not grow with the table.
    """
    writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
    for kind in ("block", "page"):
        writer = writer.option(f"parquet.{kind}.size.row.check.min", 1).option(f"parquet.{kind}.size.row.check.max", 1)
    writer.parquet(path, compression=compression)


def with_columns(rows: DataFrame, column: str, added: str) -> StructType:
    """The schema of ``column`` of ``rows`` followed by the columns in the DDL text ``added``.

    Field names inside ``column`` may hold any characters, which DDL text would not allow.
    """
    return StructType([rows.schema[column], *StructType.fromDDL(added).fields])


def pieces(batches: Iterator[pa.RecordBatch], column: int = 1, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in runs of about ``size`` bytes of the text in ``column``.

    A run has at least one row, so a longer text comes alone. NULL texts
    become empty ones.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        batch = batch.set_column(column, batch.schema.field(column).name, texts)
        first, held = 0, 0
        for row, length in enumerate(pc.binary_length(texts).to_pylist()):
            if held and held + length > size:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += length
        if first < batch.num_rows:
            yield batch.slice(first)
