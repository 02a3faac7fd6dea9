"""Questions that every block of a corpus asks about the keys of all others.

A block holds many documents and a sorted list of distinct 64-bit keys with a
number for each. Its keys are cut into slices by their upper bits. The slices
of one key range meet in a group of their own, which works out an answer for
each key and sends it back to the block in the order it came.

A key counts once per block, however many documents have it, and ranges hold
about equally many keys, so no frequent key makes a group large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SLICE_SCHEMA = "block bigint, range int, keys binary, numbers binary"
Answer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def pack(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: equal bytes of all numbers stand together and are compressed."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The numbers of type ``kind`` that :func:`pack` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order that sorts ``values``, and where each distinct value starts in it."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(order)])


def spread(order: np.ndarray, starts: np.ndarray, per_run: np.ndarray) -> np.ndarray:
    """A number per run of :func:`runs`, given to every value of the run in the original order."""
    result = np.empty(len(order), per_run.dtype)
    result[order] = np.repeat(per_run, np.diff(np.append(starts, len(order))))
    return result


def slices(block: int, keys: np.ndarray, numbers: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """A block's sorted distinct ``keys`` and their ``numbers``, cut into equal ranges of all 64-bit keys."""
    limits = np.array([i * 2**64 // ranges for i in range(ranges)], np.uint64)
    cuts = np.append(np.searchsorted(keys, limits), len(keys))
    for at in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[at], cuts[at + 1])
        steps = np.diff(keys[part], prepend=np.uint64(0))
        yield pa.RecordBatch.from_pydict(
            {"block": [block], "range": pa.array([at], pa.int32()), "keys": [pack(steps)], "numbers": [pack(numbers[part])]}
        )


def ask(sliced: DataFrame, answer: Answer) -> DataFrame:
    """``block``, ``range`` and ``answers`` for every slice.

    ``answer`` gets the keys and signed numbers of all slices of one range, a
    key once for each block that has it, and returns a signed number for each.
    """
    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
        numbers = np.concatenate([unpack(n.as_py(), np.int64) for n in table["numbers"]])
        answers = np.split(answer(np.concatenate(keys), numbers), np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"block": table["block"], "range": table["range"], "answers": [pack(a) for a in answers]})

    return sliced.groupBy("range").applyInArrow(run, "block bigint, range int, answers binary")


def answers(table: pa.Table) -> np.ndarray:
    """The answers that one block got, in the order of its keys."""
    parts = [unpack(a.as_py(), np.int64) for a in table.sort_by("range")["answers"]]
    return np.concatenate(parts) if parts else np.empty(0, np.int64)
