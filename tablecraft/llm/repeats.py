"""Removing passages that repeat an earlier document, by relative Lempel-Ziv parsing.

Documents are kept in blocks, and every block is a reference for all others.
A document is read as a list of factors: each is the longest stretch, from
where it starts, whose runs of ``window`` words all stand in one earlier
document. Where a factor ends, the runs across its end are looked up on their
own, so that a passage which goes on in another reference is not lost. Words
inside a factor are repeats.

The index of a block lists the hash of each of its runs once, with the
smallest document id that has it. Blocks look their runs up in all indexes at
once by exchanging these lists, not texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm import exchange
from tablecraft.llm.batches import pieces, write_wide_rows
from tablecraft.session import scratch_path, shuffle_partitions

BLOCK_BYTES = 4 << 20
# A range of keys is looked up in one go, so it holds no more of them than so many blocks do.
BLOCKS_PER_RANGE = 4
MULTIPLIER = 0x9E3779B97F4A7C15
RESULT = "id {id}, n_words bigint, n_removed bigint, factors array<struct<start:int,end:int,source:bigint>>, kept string"


def write_blocks(docs: DataFrame, path: str, id_col: str, text_col: str) -> None:
    """Write the texts of ``docs`` that have an id as Parquet at ``path``, many to a row."""
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, piece in enumerate(pieces(batches, size=BLOCK_BYTES)):
            piece = piece.sort_by("id")
            texts = [text.encode() for text in piece["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {
                    "block": [first + number],
                    "ids": [piece["id"].to_pylist()],
                    "sizes": pa.array([[len(t) for t in texts]], pa.list_(pa.int32())),
                    "texts": [zstandard.compress(b"".join(texts))],
                }
            )

    write_wide_rows(rows.mapInArrow(run, "block bigint, ids array<bigint>, sizes array<int>, texts binary"), path)


class Block:
    """The texts of one block as words, and its runs of ``window`` words."""

    def __init__(self, ids: np.ndarray, texts: list[bytes], window: int):
        self.ids, self.words = ids, [text.split() for text in texts]
        self.counts = np.array([len(w) for w in self.words], np.int64)
        hashes = [np.fromiter(map(xxhash.xxh64_intdigest, w), np.uint64, len(w)) for w in self.words]
        flat = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        owner = np.repeat(np.arange(len(ids)), self.counts)
        last = max(0, len(flat) - window + 1)
        rolled, factor = np.zeros(last, np.uint64), 1
        for offset in range(window if last else 0):
            rolled += flat[offset : last + offset] * np.uint64(factor)
            factor = factor * MULTIPLIER % 2**64
        #: The first word of each run, counted through the block; no run goes from one text into the next.
        self.at = np.flatnonzero(owner[:last] == owner[len(flat) - last :])
        self.owner = owner[self.at]
        self.order, self.starts = exchange.runs(rolled[self.at])
        self.keys = rolled[self.at][self.order[self.starts]]
        self.window = window

    @classmethod
    def read(cls, ids: pa.Scalar, sizes: pa.Scalar, texts: pa.Scalar, window: int) -> Block:
        whole, ends = zstandard.decompress(texts.as_py()), np.cumsum([0, *sizes.as_py()]).tolist()
        return cls(ids.values.to_numpy(), [whole[a:b] for a, b in zip(ends, ends[1:], strict=False)], window)

    def first_ids(self) -> np.ndarray:
        """The smallest id that has each key; documents stand in order of their ids."""
        return self.ids[self.owner[self.order[self.starts]]]

    def factors(self, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and source of each factor, given the smallest id anywhere that has each key."""
        source = exchange.spread(self.order, self.starts, sources)
        hit = source < self.ids[self.owner] if len(source) else np.empty(0, bool)
        goes_on = hit[1:] & hit[:-1] & (source[1:] == source[:-1]) & (np.diff(self.at) == 1)
        starts = np.flatnonzero(hit & ~np.append(False, goes_on)[: len(hit)])
        ends = np.flatnonzero(hit & ~np.append(goes_on, False)[: len(hit)])
        return self.at[starts], self.at[ends] + self.window, source[starts]

    def parsed(self, sources: np.ndarray) -> dict[str, pa.Array]:
        """The columns of the result after the id: counts, factors and the words kept of every text."""
        starts, ends, source = self.factors(sources)
        first = np.append(0, np.cumsum(self.counts))
        covered = np.zeros(first[-1] + 1, np.int32)
        np.add.at(covered, starts, 1)
        np.add.at(covered, ends, -1)
        free = np.cumsum(covered)[:-1] == 0
        kept = np.append(0, np.cumsum(free))[first]
        texts = []
        for number, words in enumerate(self.words):
            mask = free[first[number] : first[number + 1]]
            texts.append(b" ".join(words if mask.all() else compress(words, mask.tolist())))
        limits = np.searchsorted(starts, first).astype(np.int32)
        base = first[np.searchsorted(first, starts, side="right") - 1]
        columns = {"start": (starts - base).astype(np.int32), "end": (ends - base).astype(np.int32), "source": source}
        factors = pa.StructArray.from_arrays(list(map(pa.array, columns.values())), list(columns))
        return {
            "n_words": pa.array(self.counts),
            "n_removed": pa.array(self.counts - np.diff(kept)),
            "factors": pa.ListArray.from_arrays(pa.array(limits), factors),
            "kept": pa.array(texts, pa.binary()).cast(pa.string()),
        }


def without_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` without the words that repeat a document with a smaller id.

    A word goes when it lies in a run of ``window`` words that also stands in
    a document with a smaller id; runs are judged on the given texts, not on
    what is left of them. Words end at ASCII white space. Returns ``id_col``,
    ``n_words``, ``n_removed``, ``factors`` (``start`` and ``end`` as word
    numbers, end exclusive, and the id of the ``source``) and ``kept``, the other
    words joined by one space.

    Ids are integers. Rows that repeat an id are no repeats of each other, and
    rows without one neither lose words nor make others lose any. A NULL text
    has no words. Other columns of ``docs`` are not read.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "text-blocks")
    write_blocks(docs, path, id_col, text_col)
    blocks = spark.read.parquet(path)
    ranges = key_ranges(blocks)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *parts in zip(*batch.columns, strict=True):
                block = Block.read(*parts, window)
                yield from exchange.slices(number.as_py(), block.keys, block.first_ids(), ranges)

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block.read(*[table[c][0] for c in ("ids", "sizes", "texts")], window)
        return pa.table({"id": block.ids, **block.parsed(block.first_ids() + exchange.answers(answers))})

    found = exchange.ask(blocks.mapInArrow(index, exchange.SLICE_SCHEMA), steps_to_smallest)
    known = blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(parse, RESULT.format(id="bigint"))
    return known.unionByName(_without_id(docs, id_col, text_col)).withColumnRenamed("id", id_col)


def key_ranges(blocks: DataFrame) -> int:
    """How many ranges the keys of all ``blocks`` are cut into, so that none outgrows a worker's memory."""
    return max(4 * shuffle_partitions(blocks.sparkSession), blocks.count() // BLOCKS_PER_RANGE)


def steps_to_smallest(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How far each key's id lies above the smallest id that comes with the same key, as a number below 0 or 0."""
    order, starts = exchange.runs(keys)
    return exchange.spread(order, starts, np.minimum.reduceat(ids[order], starts)) - ids


def _without_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The result for rows without an id, which keep all their words."""
    rows = docs.where(F.col(id_col).isNull()).select(F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, column=0):
            words = [text.encode().split() for text in piece.column(0).to_pylist()]
            count = pa.array([len(w) for w in words], pa.int64())
            yield pa.RecordBatch.from_pydict({"n_words": count, "kept": pa.array(map(b" ".join, words), pa.binary()).cast(pa.string())})

    none = F.array().cast("array<struct<start:int,end:int,source:bigint>>")
    return rows.mapInArrow(run, "n_words bigint, kept string").select(
        F.lit(None).cast("bigint").alias("id"), "n_words", F.lit(0).cast("bigint").alias("n_removed"), none.alias("factors"), "kept"
    )
