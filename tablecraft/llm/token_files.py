"""Token ids of a corpus in compact files, in document order.

Ids are replaced by their frequency rank, so common tokens become small
numbers, and each number takes one to four whole bytes. The byte counts of
four numbers share one control byte; control bytes and number bytes are kept
apart. Reading looks the control bytes up in a table and gathers all numbers
of a block at once.

A folder written here holds two Parquet tables. ``ranks`` lists the token id
of every rank. ``blocks`` has a row per run of documents: its place
(``part``, ``block``), the documents' ids and token counts, and the two byte
strings. Parquet's writer commits a file only when its task has finished, so
a lost executor leaves no half-written block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tablecraft.llm.batches import pieces, write_wide_rows
from tablecraft.llm.bpe import shared_encoder
from tablecraft.session import scratch_path, shuffle_partitions

# For each control byte, how many bytes its four numbers take.
LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)], np.uint8)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and number bytes of unsigned 32-bit integers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.append(extra, np.zeros(-len(extra) % 4, np.uint8)).reshape(-1, 4)
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.astype(np.uint8).tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    numbers = padded[starts].astype(np.uint32)
    for byte in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > byte)
        numbers[longer] |= padded[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return numbers


def write_tokens(
    docs: DataFrame, definition: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text of ``docs`` and write the ids at ``path`` in ascending order of ``id_col``.

    ``definition`` is the text of a ``tokenizers`` JSON file. ``end_id`` closes
    each document, so a NULL or empty text has one token. Documents without an
    id come first; among equal ids the order is free.
    """
    spark = docs.sparkSession
    encoded = scratch_path(spark, "token-ids")
    write_wide_rows(_encoded_blocks(docs, definition, end_id, id_col, text_col), encoded, "zstd")
    blocks = spark.read.parquet(encoded)
    by_count = _token_counts(blocks).orderBy(F.desc("count"), "token").select("token")
    # One row per token of the vocabulary, so the order fits on the driver.
    order = np.array([row["token"] for row in by_count.collect()], np.int64)
    spark.createDataFrame([(order.tolist(),)], "tokens array<int>").coalesce(1).write.parquet(f"{path}/ranks")
    write_wide_rows(_ranked_blocks(blocks, order), f"{path}/blocks", "zstd")


def _encoded_blocks(docs: DataFrame, definition: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast({"definition": definition})
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(shuffle_partitions(spark), "id").sortWithinPartitions("id")
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = shared_encoder(sent), np.uint32(end_id).tobytes(), TaskContext.get().partitionId()
        for block, piece in enumerate(pieces(batches)):
            ids = encoder.encode(piece.column(1).to_pylist())
            flat = np.frombuffer(end.join([*ids, b""]), np.uint32)
            narrow = flat.astype(np.uint16) if flat.max() < 1 << 16 else flat
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([block], pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), piece.column(0)),
                    pa.array([[len(i) // 4 + 1 for i in ids]], pa.list_(pa.int32())),
                    pa.array([narrow.itemsize], pa.int32()),
                    pa.array([narrow.tobytes()]),
                ],
                names=["part", "block", "ids", "counts", "width", "tokens"],
            )

    return rows.mapInArrow(
        run, f"part int, block int, ids array<{id_type}>, counts array<int>, width int, tokens binary"
    )


def _tokens(width: int, tokens: bytes) -> np.ndarray:
    return np.frombuffer(tokens, np.uint16 if width == 2 else np.uint32)


def _token_counts(blocks: DataFrame) -> DataFrame:
    """How often each token occurs, counted inside the tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for width, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                more = np.bincount(_tokens(width, tokens), minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["token", "count"])

    partial = blocks.select("width", "tokens").mapInArrow(run, "token bigint, count bigint")
    return partial.groupBy("token").agg(F.sum("count").alias("count"))


def _ranked_blocks(blocks: DataFrame, order: np.ndarray) -> DataFrame:
    ranks = np.zeros(order.max(initial=0) + 1, np.uint32)
    ranks[order] = np.arange(len(order))
    sent = blocks.sparkSession.sparkContext.broadcast(ranks)
    kept = blocks.select("part", "block", "ids", "counts", "width", "tokens")
    id_type = kept.schema["ids"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                width, tokens = one.column(4)[0].as_py(), one.column(5)[0].as_py()
                packed = [pa.array([part]) for part in pack(sent.value[_tokens(width, tokens)])]
                yield pa.RecordBatch.from_arrays(
                    [*one.columns[:4], *packed], names=["part", "block", "ids", "counts", "control", "data"]
                )

    return kept.mapInArrow(
        run, f"part int, block int, ids {id_type}, counts array<int>, control binary, data binary"
    )


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document written at ``path``: ``id_col``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the tokens of all documents before it. ``tokens`` holds
    the ids, the end id included, as little-endian unsigned 32-bit integers.
    """
    order = np.array(spark.read.parquet(f"{path}/ranks").first()["tokens"], np.uint32)
    sent = spark.sparkContext.broadcast(order)
    blocks = spark.read.parquet(f"{path}/blocks")
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda had, n: had + n)
    sizes = blocks.select("part", "block", total.alias("total"))

    def before(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("total").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # Parts are as many as the shuffle has partitions; only their totals meet in one task.
    parts = sizes.groupBy("part").agg(F.sum("total").alias("total"))
    parts = parts.select("part", before(Window.orderBy("part")).alias("part_start"))
    starts = sizes.withColumn("in_part", before(Window.partitionBy("part").orderBy("block"))).join(parts, "part")
    placed = blocks.join(
        starts.select("part", "block", (F.col("part_start") + F.col("in_part")).alias("start")), ["part", "block"]
    ).select("start", "ids", "counts", "control", "data")
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, counts, control, data = (batch.column(c)[row].as_py() for c in (0, 2, 3, 4))
                ends = np.cumsum(counts)
                tokens = sent.value[unpack(control, data, int(ends[-1]))].tobytes()
                offsets = pa.array(np.append(0, ends * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1)[row].values,
                        pa.array(start + ends - counts),
                        pa.array(counts, pa.int64()),
                        pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, offsets.buffers()[1], pa.py_buffer(tokens)]),
                    ],
                    names=["id", "start", "n_tokens", "tokens"],
                )

    read = placed.mapInArrow(run, f"id {id_type}, start bigint, n_tokens bigint, tokens binary")
    return read.withColumnRenamed("id", id_col)
