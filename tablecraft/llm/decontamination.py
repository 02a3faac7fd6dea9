"""Finding test-set passages in training texts with a positional inverted index.

The training texts are cut into segments of bounded size, and each task
stores, for its segments, every term's sorted list of word positions. A
passage is then looked up in each segment on its own: starting from its
rarest term there, the position lists, shifted by each word's offset, are
intersected until only the exact occurrences are left. The same lists also
answer proximity: all words of a passage, in any order, close together.

Test texts are sent to the tasks in blocks of bounded size, each matched
against the stored index, so neither side has to fit in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecraft.session import scratch_path

# Bytes of text in one index segment, unless a single text is longer.
SEGMENT_BYTES = 4 << 20
# Positions left out between two texts; a proximity span is at most this long.
TEXT_GAP = 64
# Words of test text that one pass over the index looks up.
BLOCK_WORDS = 1 << 20
# Words are ASCII digits and letters, lower-cased, and all characters beyond ASCII.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b > 0x7F or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def word_hashes(text: str | None) -> np.ndarray:
    """The 64-bit hash of each word of a text, in order; none for NULL."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the positional index of all texts as Parquet at ``path``, one row per segment.

    ``ids`` and ``lengths`` list the segment's texts and their word counts.
    ``terms`` holds the distinct word hashes in order, ``ends`` where each
    term's positions end in ``postings``. Positions number the segment's
    words, with ``TEXT_GAP`` numbers left out between texts, so that no match
    runs from one text into the next. Every row of ``docs`` is indexed, also
    with a NULL id or text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"segment string, ids array<{id_type}>, lengths array<int>, terms binary, ends binary, postings binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            first, size, words = 0, 0, []
            for row, text in enumerate(texts):
                words.append(word_hashes(text.as_py()))
                size += 8 * len(words[-1])
                if size >= SEGMENT_BYTES or row + 1 == len(texts):
                    yield _segment(ids.slice(first, len(words)), words)
                    first, size, words = row + 1, 0, []

    rows.mapInArrow(run, schema).write.parquet(path)


def _segment(ids: pa.Array, words: list[np.ndarray]) -> pa.RecordBatch:
    flat, counts = np.concatenate(words), [len(w) for w in words]
    order = np.argsort(flat, kind="stable")
    ordered = flat[order]
    last = np.flatnonzero(np.append(ordered[1:] != ordered[:-1], True)) if len(flat) else np.empty(0, np.int64)
    positions = order + TEXT_GAP * np.repeat(np.arange(len(words)), counts)[order]
    lists = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
    lengths = pa.array([counts], pa.list_(pa.int32()))
    blobs = [ordered[last], (last + 1).astype(np.int32), positions.astype(np.int32)]
    return pa.RecordBatch.from_arrays(
        [pa.array([uuid.uuid4().hex]), lists, lengths, *(pa.array([b.tobytes()], pa.binary()) for b in blobs)],
        names=["segment", "ids", "lengths", "terms", "ends", "postings"],
    )


class Postings:
    """One segment's position lists."""

    def __init__(self, terms: bytes, ends: bytes, postings: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.ends = np.append(0, np.frombuffer(ends, np.int32))
        self.postings = np.frombuffer(postings, np.int32)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place in the term list, -1 where the segment lacks it."""
        if not len(self.terms):
            return np.full(hashes.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def positions(self, number: int) -> np.ndarray:
        return self.postings[self.ends[number] : self.ends[number + 1]]

    def rarest_first(self, numbers: np.ndarray) -> np.ndarray:
        return np.argsort(self.ends[numbers + 1] - self.ends[numbers], kind="stable")

    def phrase(self, numbers: np.ndarray) -> np.ndarray:
        """Where the words stand one after another: the positions of the first."""
        order = self.rarest_first(numbers)
        starts = self.positions(numbers[order[0]]) - order[0]
        for offset in order[1:]:
            if not len(starts):
                break
            starts = starts[_contains(self.positions(numbers[offset]), starts + offset)]
        return starts

    def near(self, numbers: np.ndarray, span: int) -> np.ndarray:
        """Positions of the rarest word where a stretch of ``span`` words around it holds all of them."""
        distinct = np.unique(numbers)
        distinct = distinct[self.rarest_first(distinct)]
        seeds = self.positions(distinct[0])
        for number in distinct[1:]:
            if not len(seeds):
                return seeds
            seeds = seeds[_any_between(self.positions(number), seeds - span + 1, seeds + span)]
        starts = seeds[:, None] - np.arange(span)
        whole = np.ones(starts.shape, bool)
        for number in distinct:
            whole &= _any_between(self.positions(number), starts, starts + span)
        return seeds[whole.any(axis=1)]


def _contains(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)] == wanted


def _any_between(ordered: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.searchsorted(ordered, low) < np.searchsorted(ordered, high)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """All runs of ``size`` words as rows; a shorter text is one run, an empty one none."""
    if not len(words):
        return np.empty((0, size), np.uint64)
    return np.lib.stride_tricks.sliding_window_view(words, min(size, len(words)))


def _matches(index: Postings, lengths: np.ndarray, tests: list[np.ndarray], size: int, span: int) -> pa.RecordBatch:
    """Every match in a segment: test and text number, word range in the text, and whether it is exact."""
    bases = np.append(0, np.cumsum(lengths + TEXT_GAP)[:-1])
    parts = []
    for test, words in enumerate(tests):
        for numbers in index.numbers(windows(words, size)):
            if numbers.min() < 0:
                continue
            for exact, at in ((True, index.phrase(numbers)), (False, index.near(numbers, span))):
                row = np.searchsorted(bases, at, side="right") - 1
                first = at - bases[row]
                end = first + (len(numbers) if exact else 1)
                parts.append(np.stack([np.full(len(at), test), row, first, end, np.full(len(at), exact)]))
    columns = np.concatenate(parts, axis=1) if parts else np.empty((5, 0), np.int64)
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns.astype(np.int64))), names=MATCH_COLUMNS)


MATCH_COLUMNS = ["test", "row", "start", "end", "exact"]


def search_index(
    index: DataFrame,
    tests: DataFrame,
    window: int = 10,
    span: int = 15,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Every place in the indexed texts that matches a passage of ``window`` words of a test text.

    A test text with fewer words is one passage, one without words none.
    Returns ``segment`` and ``row`` (the text's place in the index), ``item``
    (the test's id as text), ``start`` and ``end`` (word numbers in the text,
    end exclusive) and ``exact``: 1 for the passage word for word, 0 where
    all its words stand within ``span`` words in any order (``start`` is then
    the rarest of them). Tests with a NULL id are looked up too.
    """
    if not window <= span <= TEXT_GAP:
        raise ValueError(f"span must be between the window and {TEXT_GAP}")
    context = index.sparkSession.sparkContext
    segments = index.select("segment", "lengths", "terms", "ends", "postings")
    schema = "segment string, item string, " + ", ".join(f"{c} bigint" for c in MATCH_COLUMNS[1:])

    def look_up(names: list[str | None], words: list[np.ndarray]) -> DataFrame:
        sent = context.broadcast((names, words))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names, words = sent.value
            for batch in batches:
                for segment, lengths, *lists in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    found = _matches(Postings(*lists), np.array(lengths, np.int64), words, window, span)
                    items = pa.array([names[t] for t in found.column(0).to_pylist()], pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([segment] * len(items), pa.string()), items, *found.columns[1:]],
                        names=["segment", "item", *MATCH_COLUMNS[1:]],
                    )

        return segments.mapInArrow(run, schema)

    results, names, words = [], [], []
    for name, text in tests.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        names.append(name)
        words.append(word_hashes(text))
        if sum(map(len, words)) >= BLOCK_WORDS:
            results.append(look_up(names, words))
            names, words = [], []
    return reduce(DataFrame.unionByName, [*results, look_up(names, words)])


def contamination(
    docs: DataFrame,
    tests: DataFrame,
    window: int = 10,
    span: int = 15,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """How far each row of ``docs`` repeats the test texts.

    Per row: ``id_col``, ``n_words``, ``n_hit`` (words inside an exact
    occurrence of a passage of ``window`` words), ``items`` (ids of the tests
    with such passages, as sorted text) and ``near_items`` (those whose
    passages occur at least loosely, within ``span`` words in any order). Rows
    with a NULL or empty text have no words and no hits; repeated rows are
    judged one by one. Columns of ``docs`` other than the two named are not
    read.
    """
    path = scratch_path(docs.sparkSession, "postings")
    build_index(docs, path, id_col, text_col)
    index = docs.sparkSession.read.parquet(path)
    hits = search_index(index, tests, window, span)
    item = F.struct("item")
    ranges = F.array_sort(F.collect_set(F.when(F.col("exact") == 1, F.struct("start", "end"))))
    covered = F.aggregate(
        ranges,
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("upto")),
        lambda had, r: F.struct(
            (had["words"] + F.greatest(r["end"] - F.greatest(r["start"], had["upto"]), F.lit(0))).alias("words"),
            F.greatest(had["upto"], r["end"]).alias("upto"),
        ),
        lambda had: had["words"],
    )

    def names(found: Column) -> Column:
        return F.transform(F.array_sort(F.collect_set(found)), lambda x: x["item"])

    judged = hits.groupBy("segment", "row").agg(
        covered.alias("n_hit"),
        names(F.when(F.col("exact") == 1, item)).alias("items"),
        names(item).alias("near_items"),
    )
    texts = index.select("segment", F.posexplode(F.arrays_zip("ids", "lengths")).alias("row", "text")).select(
        "segment", "row", F.col("text.ids").alias(id_col), F.col("text.lengths").cast("bigint").alias("n_words")
    )
    none = F.array().cast("array<string>")
    return texts.join(judged, ["segment", "row"], "left").select(
        id_col,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )
