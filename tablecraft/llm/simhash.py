"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's fingerprint has 64 bits: each is 1 when more than half of the
text's word shingles have it set in their XXH64 hash. Texts whose
fingerprints differ in at most ``max_bits`` bits are linked.

Links are found without comparing all pairs. A fingerprint is cut into
segments; two fingerprints within ``max_bits`` must agree in one segment up
to ``max_bits // segments`` bits. So each fingerprint looks up the small
Hamming ball around each of its segments in a table keyed by segment value,
and every match is verified on all 64 bits. Equal fingerprints are searched
once, whatever the number of texts behind them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablecraft.operators.graph import connected_components
from tablecraft.session import scratch_path

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 18


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space. A text
    with fewer words is one shingle; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) <= words:
        runs = iter([b" ".join(found)])
    else:
        runs = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    count = max(1, len(found) - words + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, count)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in more than half of ``hashes``; 0 for none."""
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[start : start + SHINGLES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (the 64 bits as a bigint) for every row of ``docs``.

    A NULL text counts as empty, and an empty text has fingerprint 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [majority_bits(shingle_hashes(t.as_py(), shingle_words)) for t in batch.column(1)]
            signed = pa.array(np.array(bits, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), signed], names=["id", "fingerprint"])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def hamming_ball(width: int, radius: int) -> list[int]:
    """All ``width``-bit masks with at most ``radius`` bits set, as plain integers."""
    return [
        sum(1 << b for b in bits) for size in range(radius + 1) for bits in combinations(range(width), size)
    ]


def near_fingerprints(distinct: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits.

    A pair can be found through more than one segment and is then repeated.

    Looking up a mask with an odd number of bits turns a segment value of odd
    parity into one of even parity. Only values of odd parity look those
    masks up, so each such match is found from one side.

    Every fingerprint makes dozens of lookups, which size estimates leave out.
    The join is therefore told to shuffle both sides and broadcast neither.
    """
    width, radius = BITS // segments, max_bits // segments
    masks = hamming_ball(width, radius)
    odd = F.array(*[F.lit(m).cast("bigint") for m in masks if m.bit_count() % 2] or [F.lit(None).cast("bigint")])
    even = F.array(*[F.lit(m).cast("bigint") for m in masks if m.bit_count() % 2 == 0])
    keep = (1 << width) - 1 if width < BITS else -1
    parts = F.array(*[
        F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(keep).alias("value"))
        for s in range(segments)
    ])
    table = distinct.select("fingerprint", F.explode(parts).alias("part")).select("fingerprint", "part.*")
    parity = F.bit_count("value") % 2
    probes = table.select(
        F.col("fingerprint").alias("probe"),
        F.col("segment").alias("probe_segment"),
        F.col("value").alias("own"),
        F.explode(F.when(parity == 1, F.concat(even, odd)).otherwise(even)).alias("mask"),
    ).select("probe", "probe_segment", F.col("own").bitwiseXOR(F.col("mask")).alias("probe_value"))
    close = F.bit_count(F.col("probe").bitwiseXOR(F.col("fingerprint"))) <= max_bits
    return probes.join(
        table.hint("merge"),
        (F.col("probe_value") == F.col("value"))
        & (F.col("probe_segment") == F.col("segment"))
        & (F.col("probe") != F.col("fingerprint"))
        & close,
    ).select(F.least("probe", "fingerprint").alias("a"), F.greatest("probe", "fingerprint").alias("b"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every row's ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links between
    fingerprints at most ``max_bits`` bits apart, the row's own id included.
    Rows with a NULL or empty text share fingerprint 0 and are linked like any
    others. A NULL id gets the smallest known id of its group, or NULL if the
    group has none; repeated ids give one result row each. Other columns of
    ``docs`` are not read.
    """
    marked = _written(fingerprints(docs, shingle_words, id_col, text_col))
    firsts = _written(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    links = _written(near_fingerprints(firsts.select("fingerprint"), max_bits))
    linked = links.select(F.explode(F.array("a", "b")).alias("node"), F.xxhash64("a", "b").alias("group"))
    groups = connected_components(linked)
    named = firsts.join(groups.hint("merge"), firsts["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.select("fingerprint", "component").join(least.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(labels.hint("merge"), "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder, so that no later step repeats its work."""
    path = scratch_path(df.sparkSession, "simhash")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
