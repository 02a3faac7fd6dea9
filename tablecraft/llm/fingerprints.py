"""Document fingerprints that can be updated paragraph by paragraph.

A fingerprint is a sum of vectors, one hashed from each paragraph (line) of
the text, with every number kept modulo a power of two. So it does not
depend on the order of paragraphs, and a paragraph is added or taken out by
adding or subtracting its vector, without the rest of the text.

The first ``EXACT`` numbers, modulo 2**64, come from a cryptographic hash of
the whole paragraph: they tell whether two texts hold the same paragraphs. The
other ``LIKE`` numbers, modulo 2**32, gain or lose one for each pair of
neighbouring words: their angle tells how much two texts share. A text of up to
2 GB has fewer than 2**31 pairs, so none of these numbers overflows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.batches import pieces, with_columns

EXACT, LIKE = 8, 256
BYTES = 8 * EXACT + 4 * LIKE
MIX = np.uint64(0x9E3779B97F4A7C15)


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """A row of ``BYTES`` bytes per text; NULL counts as empty."""
    paragraphs = [(t or "").encode("utf-8", "surrogatepass").split(b"\n") for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in paragraphs])
    digests = b"".join(blake2b(p, digest_size=8 * EXACT).digest() for p in chain(*paragraphs))
    exact = np.zeros((len(texts), EXACT), np.uint64)
    np.add.at(exact, owner, np.frombuffer(digests, "<u8").reshape(-1, EXACT))

    words = [p.split() for p in chain(*paragraphs)]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain(*words)), np.uint64, counts.sum())
    last = np.zeros(len(hashes), bool)
    last[np.cumsum(counts)[counts > 0] - 1] = True
    # A pair ends with its paragraph; the last word stands for itself.
    pairs = (hashes * MIX ^ np.where(last, 0, np.roll(hashes, -1)).astype(np.uint64)) * MIX
    place = np.repeat(owner, counts) * LIKE + (pairs >> np.uint64(56)).astype(np.int64)
    signs = np.where(pairs >> np.uint64(55) & np.uint64(1), 1, -1)
    like = np.bincount(place, signs, len(texts) * LIKE).astype(np.int64).astype("<u4").reshape(-1, LIKE)
    return np.concatenate([exact.view(np.uint8), like.view(np.uint8)], axis=1)


def _parts(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prints = np.ascontiguousarray(np.atleast_2d(prints))
    cut = 8 * EXACT
    return np.ascontiguousarray(prints[:, :cut]).view("<u8"), np.ascontiguousarray(prints[:, cut:]).view("<u4")


def inserted(prints: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    """Fingerprints after adding paragraphs, given by the fingerprint of their text."""
    return np.concatenate([(a + b).view(np.uint8) for a, b in zip(_parts(prints), _parts(paragraphs), strict=True)], axis=1)


def deleted(prints: np.ndarray, paragraphs: np.ndarray) -> np.ndarray:
    """Fingerprints after taking paragraphs out, given by the fingerprint of their text."""
    return np.concatenate([(a - b).view(np.uint8) for a, b in zip(_parts(prints), _parts(paragraphs), strict=True)], axis=1)


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """From 0 for texts with nothing in common to 1 for the same paragraphs in any order."""
    (exact_a, a), (exact_b, b) = _parts(left), _parts(right)
    a, b = a.view("<i4").astype(np.float64), b.view("<i4").astype(np.float64)
    sizes = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    angle = np.clip((a * b).sum(axis=1) / np.maximum(sizes, 1e-9), 0, 1)
    return np.where((exact_a == exact_b).all(axis=1), 1.0, angle)


def compare_texts(rows: DataFrame, text_col: str, *others: str) -> DataFrame:
    """The fingerprints of several text columns, and how like the first each other one is.

    The text columns of ``rows`` are replaced by ``<column>_fingerprint``
    (binary) and, for ``others``, ``<column>_likeness`` (0 to 1). A NULL text
    counts as an empty one. All other columns are kept.
    """
    names = [text_col, *others]
    kept = [c for c in rows.columns if c not in names]
    split = rows.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), *[F.col(n).alias(f"t{i}") for i, n in enumerate(names)])
    outputs = [f"f{i} binary" for i in range(len(names))] + [f"l{i} double" for i in range(1, len(names))]
    schema = with_columns(split, "row", ", ".join(outputs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            prints = [fingerprints(column.to_pylist()) for column in piece.columns[1:]]
            binary = [pa.array([row.tobytes() for row in p], pa.binary()) for p in prints]
            like = [pa.array(likeness(prints[0], other)) for other in prints[1:]]
            yield pa.RecordBatch.from_arrays([piece.column(0), *binary, *like], names=[o.split()[0] for o in ["row", *outputs]])

    done = split.mapInArrow(run, schema)
    return done.select(
        *[F.col("row")[c].alias(c) for c in kept],
        *[F.col(f"f{i}").alias(f"{n}_fingerprint") for i, n in enumerate(names)],
        *[F.col(f"l{i}").alias(f"{n}_likeness") for i, n in enumerate(names) if i],
    )
