"""How the tokens of two tokenizers lie over the same text.

Both tokenizers cut a text's bytes. A sparse matrix per tokenizer says which
token holds which byte. The product of one with the transpose of the other
links every pair of tokens that share a byte. Where both end a token at the
same byte, the text splits into groups, and the product of the matrices of
tokens and groups links all tokens of a group.

How many documents link a pair of ids says how far one id stands for the
other; these counts come from the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm import exchange
from tablecraft.llm.batches import pieces, write_wide_rows
from tablecraft.llm.bpe import ByteLevelEncoder
from tablecraft.session import scratch_path, shuffle_partitions

BLOCK_BYTES = 1 << 20
# Bytes of text whose links are worked out together, unless one group is longer.
STRETCH_BYTES = 1 << 16
# A long group links each of its tokens to all others, so these links are never held all at once.
LINKS_AT_ONCE = 1 << 20
MIX = 0x9E3779B1
# A space after something else than white space begins a part: neither tokenizer has a token that goes on across it.
PARTS, WHOLE = re.compile(r" [^ ]*(?:(?<=\s) [^ ]*)*"), re.compile(r"(?s).+")
# Text whose ids a worker remembers, with 50 bytes for each part.
REMEMBERED_BYTES = 16 << 20


@dataclass(frozen=True)
class Csr:
    """A sparse matrix of zeros and ones: row ``r`` has ones in ``columns[starts[r]:starts[r + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def ranges(cls, lengths: np.ndarray) -> Csr:
        """Rows that take the next ``lengths`` columns each."""
        starts = np.append(0, np.cumsum(lengths))
        return cls(starts, np.arange(starts[-1]))

    @classmethod
    def single(cls, columns: np.ndarray) -> Csr:
        """Rows with one column each."""
        return cls(np.arange(len(columns) + 1), columns)

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts)

    def transposed(self, width: int) -> Csr:
        """The matrix with ``width`` columns turned around."""
        rows = np.repeat(np.arange(len(self.starts) - 1), self.sizes())
        counts = np.bincount(self.columns, minlength=width)
        return Csr(np.append(0, np.cumsum(counts)), rows[np.argsort(self.columns, kind="stable")])

    def reached(self, other: Csr) -> int:
        """The ones that the product would add up, without making it."""
        return int(other.sizes()[self.columns].sum())

    def times(self, other: Csr, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of each place above 0 in the product with ``other``, which has ``width`` columns.

        Row by row: each one in a row of this matrix brings in a row of the
        other, and places that several bring in are kept once.
        """
        sizes = other.sizes()[self.columns]
        ends = np.cumsum(sizes)
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), self.sizes()), sizes)
        at = np.arange(len(rows)) + np.repeat(other.starts[self.columns] - ends + sizes, sizes)
        places = rows * width + other.columns[at]
        if (places[1:] < places[:-1]).any():
            places = np.sort(places)
        places = places[np.append(True, places[1:] != places[:-1])[: len(places)]]
        return places // width, places % width


class TokenPair:
    """Two tokenizers: a byte-level one from its JSON text (A) and a sentencepiece model (B)."""

    def __init__(self, byte_level: str, pieces_model: bytes):
        self.first = ByteLevelEncoder(byte_level, special=False)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        self.second_bytes = list(map(self._piece, range(self.second.get_piece_size())))
        vocab = self.first.vocab
        self.first_sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.first_sizes[list(vocab.values())] = list(map(len, vocab))
        self.second_sizes = np.array(list(map(len, self.second_bytes)))
        self.sizes = self.first_sizes, self.second_sizes
        # Where a token goes on after a space inside it, only whole texts can be encoded.
        whole = any(b" " in token.lstrip(b" ") for token in self.second_bytes)
        self.parts = WHOLE if whole else PARTS
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.held = 0

    def _piece(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        byte = re.fullmatch("<0x(..)>", piece) if self.second.is_byte(number) else None
        return bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Both tokenizers' ids of each text after a space, as 32-bit integers; none where their tokens' bytes differ.

        Every distinct part of the texts is encoded once.
        """
        split = [self.parts.findall(f" {text}") if text else [] for text in texts]
        new = set().union(*split).difference(self.known)
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = {}, 0
            new = set().union(*split)
        self._learn(list(new))
        found = [[self.known[part] for part in parts] for parts in split]
        found = [[] if None in ids else ids for ids in found]
        return tuple([b"".join([ids[side] for ids in text]) for text in found] for side in (0, 1))

    def _learn(self, parts: list[str]) -> None:
        """Remember both tokenizers' ids of new parts; None where the tokens' bytes differ."""
        # A part that ends with white space may not stand before another, and neither may a whole text.
        together = [part for part in parts if self.parts is PARTS and not part[-1].isspace()]
        alone = set(parts).difference(together) if self._learn_joined(together) else parts
        for part in alone:
            self._learn_joined([part])
        self.held += sum(map(len, parts)) + 50 * len(parts)

    def _learn_joined(self, parts: list[str]) -> bool:
        """Encode parts one after another and cut the ids; False if the bytes of several parts and their tokens differ."""
        # The other tokenizer adds a space to the first part only, and none to an empty text.
        joined = [" a", *parts] if self.parts is PARTS else parts
        text = "".join(joined)
        second = self.second.encode(text[1:])
        # Byte-level tokens always keep the bytes; the other tokenizer may prepare the text first.
        if b"".join(map(self.second_bytes.__getitem__, second)) != text.encode():
            self.known.update(dict.fromkeys(parts) if len(parts) == 1 else {})
            return len(parts) == 1
        ends = np.cumsum([len(part.encode()) for part in joined])
        sides = []
        for ids, sizes in ((self.first.ids(text), self.first_sizes), (np.array(second, np.int64), self.second_sizes)):
            cuts = [0, *(4 * np.searchsorted(np.cumsum(sizes[ids]), ends, "right")).tolist()]
            packed = ids.astype(np.int32).tobytes()
            sides.append([packed[i:j] for i, j in zip(cuts, cuts[1:], strict=False)])
        self.known.update(zip(joined, zip(*sides, strict=True), strict=True))
        return True


class Aligned:
    """The tokens of many documents one after another, with their groups and links."""

    def __init__(self, first: np.ndarray, second: np.ndarray, first_sizes: np.ndarray, second_sizes: np.ndarray):
        self.first, self.second = first, second
        ends = [np.cumsum(sizes[ids]) for sizes, ids in ((first_sizes, first), (second_sizes, second))]
        at_byte = np.zeros(ends[0][-1] + 1 if len(first) else 1, np.uint8)
        for e in ends:
            at_byte[e] += 1
        # Bytes between which no token ends lie in the same tokens, so one column stands for all of them.
        columns = np.cumsum(at_byte > 0)
        self.sizes = [np.diff(columns[e], prepend=0) for e in ends]
        #: Bytes at which both tokenizers end a token. Documents end at one, so no group holds two of them.
        self.cuts = np.flatnonzero(at_byte == 2)
        closes = [at_byte[e] == 2 for e in ends]
        self.groups = [np.cumsum(c) - c for c in closes]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of every overlapping pair, in order."""
        stretches = np.unique(np.searchsorted(self.cuts, np.arange(0, self.cuts[-1] if len(self.cuts) else 0, STRETCH_BYTES)))
        limits = [np.append(np.searchsorted(groups, stretches), len(groups)) for groups in self.groups]
        found = []
        for number in range(len(stretches)):
            a, b = (slice(limit[number], limit[number + 1]) for limit in limits)
            rows, others = Csr.ranges(self.sizes[0][a]), Csr.ranges(self.sizes[1][b])
            row, column = rows.times(others.transposed(int(others.starts[-1])), len(others.starts) - 1)
            found.append((row + a.start, column + b.start))
        return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2

    def group_links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token numbers of every pair in a common group, in order, about ``LINKS_AT_ONCE`` at a time."""
        first, second = map(Csr.single, self.groups)
        others = second.transposed(len(self.cuts))
        before = np.cumsum(np.append(0, others.sizes()[first.columns]))
        limits = np.unique(np.append(np.searchsorted(before, np.arange(0, before[-1], LINKS_AT_ONCE)), len(self.first)))
        for start, end in zip(limits, limits[1:], strict=False):
            row, column = Csr.single(first.columns[start:end]).times(others, len(self.second))
            yield row + start, column

    def spelled(self, first_marked: np.ndarray, second_marked: np.ndarray) -> np.ndarray:
        """Every id of both, group by group, with the mark before it, as :func:`marked_ids` spells them.

        The ids of a group are ``a1,a2|b1``, and groups are divided by ``;``.
        """
        first, second = self.groups
        # Before a token stand those of its own tokenizer and the other's of all groups up to there.
        ends = [np.append(0, np.cumsum(np.bincount(groups, minlength=len(self.cuts)))) for groups in self.groups]
        place = np.arange(len(first)) + ends[1][first]
        other = np.arange(len(second)) + ends[0][second + 1]
        texts = np.empty(len(first) + len(second), object)
        for at, ids, groups, marked in ((place, self.first, first, first_marked), (other, self.second, second, second_marked)):
            opens = np.append(True, groups[1:] != groups[:-1])[: len(groups)]
            texts[at] = marked[ids, opens.astype(int)]
        return texts


def marked_ids(count: int, mark: str) -> np.ndarray:
    """The first ``count`` ids as text, after a comma and after the ``mark`` that opens their side of a group."""
    return np.array([[f",{i}", f"{mark}{i}"] for i in range(count)], object)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit number for each pair of ids. All pairs of one first id share the upper half, which is spread evenly."""
    return (first.astype(np.uint64) * np.uint64(MIX) & np.uint64(0xFFFFFFFF)) << np.uint64(32) | second.astype(np.uint64)


def distinct_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of all distinct pairs, the key number of each pair, and an order that brings equal pairs together."""
    order = np.argsort(_narrow(second), kind="stable")
    order = order[np.argsort(_narrow(first)[order], kind="stable")]
    a, b = first[order], second[order]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(order)]
    keys = pair_keys(a[new], b[new])
    by_key = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[by_key] = np.arange(len(keys))
    number = np.empty(len(order), np.int64)
    number[order] = place[np.cumsum(new) - 1]
    return keys[by_key], number, order


def _narrow(ids: np.ndarray) -> np.ndarray:
    """Ids as 16-bit numbers where they fit, which sort several times faster."""
    return ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids


def totals_and_best(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Twice the total count of each key, plus 1 where no key with the same upper half has a higher one."""
    order, starts = exchange.runs(keys)
    totals = np.add.reduceat(counts[order], starts)
    upper = keys[order[starts]] >> np.uint64(32)
    same, firsts = exchange.runs(upper)
    best = exchange.spread(same, firsts, np.maximum.reduceat(totals[same], firsts))
    return exchange.spread(order, starts, 2 * totals + (totals == best))


def pack_ids(ids: bytes, count: int) -> bytes:
    """32-bit ids below ``count`` in few bytes. Each takes as many as the largest needs, and repeated words are written once."""
    return zstandard.compress(np.frombuffer(ids, np.int32).astype(np.min_scalar_type(count)), 5)


def unpack_ids(packed: bytes, count: int) -> np.ndarray:
    """The ids that :func:`pack_ids` was given."""
    return np.frombuffer(zstandard.decompress(packed), np.min_scalar_type(count)).astype(np.int32)


def write_tokens(docs: DataFrame, path: str, byte_level: str, pieces_model: bytes, id_col: str, text_col: str) -> None:
    """Encode every text of ``docs`` with both tokenizers and write the ids as Parquet at ``path``, many documents to a row."""
    sent = docs.sparkSession.sparkContext.broadcast({"models": (byte_level, pieces_model)})
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps broadcast values from task to task, and so what the tokenizers remember.
        if "pair" not in sent.value:
            sent.value["pair"] = TokenPair(*sent.value["models"])
        pair, first = sent.value["pair"], TaskContext.get().partitionId() << 32
        for number, piece in enumerate(pieces(batches, size=BLOCK_BYTES)):
            ids = pair.encode(piece.column(1).to_pylist())
            counts = [[len(i) // 4 for i in side] for side in ids]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([first + number]),
                    pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), piece.column(0)),
                    *[pa.array([c], pa.list_(pa.int32())) for c in counts],
                    *[pa.array([pack_ids(b"".join(side), len(sizes))]) for side, sizes in zip(ids, pair.sizes, strict=True)],
                ],
                names=["block", "ids", "first_counts", "second_counts", "first", "second"],
            )

    schema = f"block bigint, ids array<{id_type}>, first_counts array<int>, second_counts array<int>, first binary, second binary"
    write_wide_rows(rows.mapInArrow(run, schema), path)


def align(
    docs: DataFrame, byte_level: str, pieces_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How both tokenizers' tokens of each row's text lie over each other.

    ``byte_level`` is the text of a ``tokenizers`` JSON file (A) and
    ``pieces_model`` the content of a sentencepiece model (B). The text is read
    after a space, which B adds by itself; special tokens in it are plain text.

    Returns ``id_col``; ``groups``, the ids of all tokens as
    ``a1,a2|b1;a3|b2,b3``; the numbers of tokens ``n_a`` and ``n_b``, of
    ``n_groups``, of ``n_links`` between overlapping tokens and
    ``n_group_links`` between tokens of a group. A pair of ids counts once for each row
    of ``docs`` that links it. ``count_sum`` adds up these counts over a row's
    links, and ``n_best`` counts the links whose pair has the highest count of
    all pairs with its A id.

    A NULL or empty text has no tokens, and neither has one whose bytes a
    tokenizer changes. Repeated rows and rows without an id count like others.
    Other columns of ``docs`` are not read.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "token-pairs")
    write_tokens(docs, path, byte_level, pieces_model, id_col, text_col)
    blocks = spark.read.parquet(path)
    sizes = TokenPair(byte_level, pieces_model).sizes
    # Built once, as workers keep broadcast values from block to block.
    marked = [marked_ids(len(s), mark) for s, mark in zip(sizes, ";|", strict=True)]
    tables = spark.sparkContext.broadcast((sizes, marked))
    ranges = 4 * shuffle_partitions(spark)
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def read(first: pa.Scalar, second: pa.Scalar) -> Aligned:
        sizes = tables.value[0]
        return Aligned(*[unpack_ids(ids.as_py(), len(s)) for ids, s in zip((first, second), sizes, strict=True)], *sizes)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_number, counts, *ids in zip(*batch.columns, strict=True):
                block = read(*ids)
                first, second = block.links()
                owner = np.repeat(np.arange(len(counts)), counts.values)[first]
                keys, number, order = distinct_pairs(block.first[first], block.second[second])
                # A document's links of one pair stand together and count once.
                number, owner = number[order], owner[order]
                new = np.append(True, (number[1:] != number[:-1]) | (owner[1:] != owner[:-1]))[: len(order)]
                documents = np.bincount(number[new], minlength=len(keys))
                yield from exchange.slices(block_number.as_py(), keys, documents, ranges)

    def finish(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = read(table["first"][0], table["second"][0])
        first, second = block.links()
        found = exchange.answers(answers)[distinct_pairs(block.first[first], block.second[second])[1]]
        a, b = (np.append(0, np.cumsum(table[c][0].values)) for c in ("first_counts", "second_counts"))

        def per_document(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[limits])

        of_links = np.searchsorted(first, a)
        in_groups = np.zeros(len(block.first), np.int64)
        for linked, _ in block.group_links():
            in_groups += np.bincount(linked, minlength=len(in_groups))
        texts, both = block.spelled(*tables.value[1]).tolist(), (a + b).tolist()
        return pa.table(
            {
                "id": table["ids"][0].values,
                "groups": ["".join(texts[i:j])[1:] for i, j in zip(both, both[1:], strict=False)],
                "n_a": np.diff(a),
                "n_b": np.diff(b),
                "n_groups": np.diff(np.append(block.groups[0], len(block.cuts))[a]),
                "n_links": np.diff(of_links),
                "n_group_links": per_document(in_groups, a),
                "n_best": per_document(found & 1, of_links),
                "count_sum": per_document(found >> 1, of_links),
            }
        )

    keys = blocks.select("block", "first_counts", "first", "second").mapInArrow(index, exchange.SLICE_SCHEMA)
    numbers = ", ".join(f"{c} bigint" for c in ("n_a", "n_b", "n_groups", "n_links", "n_group_links", "n_best", "count_sum"))
    counted = exchange.ask(keys, totals_and_best)
    aligned = blocks.groupBy("block").cogroup(counted.groupBy("block"))
    return aligned.applyInArrow(finish, f"id {id_type}, groups string, {numbers}").withColumnRenamed("id", id_col)
