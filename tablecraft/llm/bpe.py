"""Byte-pair encoding and decoding of whole corpora.

A long text need not be encoded in one piece. Two neighbouring bytes that no
token of the vocabulary has inside it can never be merged, so a cut between
them is certain where the tokenizer also ends a word. Texts are split at such
cuts, distinct fragments are encoded once, and the token ids are put together
again. The result equals encoding the whole text.

The ``tokenizers`` library supplies the vocabulary and its merges, prepares
the text and encodes fragments that hold anything but letters. Plain words,
by far the most, are merged together in arrays, one merge per word and step.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecraft.llm.batches import pieces, with_columns

# Distinct fragments whose ids a worker remembers, about 200 bytes each.
REMEMBERED = 800_000
ASCII = [chr(b) for b in range(128)]
# How byte-level vocabularies cut text into words before they merge bytes.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The one letter whose lower case ends with a combining mark, all such marks, and a quick way past most other characters.
DOTTED_I = "\u0130"
MARKS = frozenset(c for c in map(chr, range(0x300, 0x110000)) if unicodedata.category(c)[0] == "M")
BEYOND_LATIN = re.compile("[^\0-\u02ff]+")


def has_marks(text: str) -> bool:
    """Whether a text holds combining marks, or a letter that gets one in lower case."""
    return DOTTED_I in text or not MARKS.isdisjoint("".join(BEYOND_LATIN.findall(text)))


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its JSON file, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def certain_cuts(tokenizer: Tokenizer, keeps_spaces: bool) -> set[str]:
    """ASCII character pairs between which a text may be cut without changing its tokens.

    No token has such a pair inside it, and the tokenizer starts a new word
    between the two. Where white space is kept, its own grouping depends on
    what follows, so there is no cut after it.
    """
    suffix = tokenizer.model.end_of_word_suffix or ""
    tokens = [token.removesuffix(suffix) for token in tokenizer.get_vocab(False)]
    inside = {pair for token in tokens for pair in zip(token, token[1:], strict=False)}
    pairs = set()
    for a in ASCII:
        for b in ASCII:
            low = tokenizer.normalizer.normalize_str(a + b) if tokenizer.normalizer else a + b
            if tuple(low) in inside or keeps_spaces and a.isspace():
                continue
            words = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(low)]
            if not any(start < 1 < end for start, end in words):
                pairs.add(a + b)
    return pairs


def fragment_pattern(cuts: set[str]) -> re.Pattern | None:
    """A pattern whose matches divide a text at certain cuts only, or None if words cannot be cut off.

    It matches a word with the space before it, or other characters up to the
    next word. Characters that may share a token with letters after them, such
    as an apostrophe, keep those letters.
    """
    letters, others = [c for c in ASCII if c.isalpha()], [c for c in ASCII if not c.isalpha()]
    if any(a + b not in cuts for a in letters for b in others):
        return None
    sticky = "".join(re.escape(b) for b in others if b != " " and any(b + a not in cuts for a in letters))
    return re.compile(rf" ?[^\W\d_]+|[\W\d_]*(?:[{sticky}]|[^\S ])[^\W\d_]+|[\W\d_]+?(?= ?[^\W\d_]|\Z)")


class WordMerger:
    """Applies a vocabulary's merges to many words at once."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + suffix] for c in letters])
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.none = len(pairs)
        bytes_ = np.arange(256)
        # Ranks of single-byte pairs, looked up directly: most of all lookups.
        self.first = self._rank(self.inner[bytes_[:, None]], self.inner[bytes_])
        self.first_last = self._rank(self.inner[bytes_[:, None]], self.last[bytes_])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair among the merges, ``none`` if it is not one."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), self.none - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], self.none)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word (none empty) as unsigned 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        own, tokens = np.repeat(np.arange(len(words)), lengths), self.inner[raw]
        ends = np.cumsum(lengths) - 1
        tokens[ends] = self.last[raw[ends]]
        rank = np.append(self.first[raw[:-1], raw[1:]], self.none)
        longer = ends[lengths > 1]
        rank[longer - 1] = self.first_last[raw[longer - 1], raw[longer]]
        rank[ends] = self.none
        done = []
        while len(own):
            starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(own))))
            over = best == self.none
            done.append((own[over], tokens[over]))
            own, tokens, rank, best = (x[~over] for x in (own, tokens, rank, best))
            # In every word left, the first pair of the best rank becomes one token.
            at = np.flatnonzero(rank == best)
            at = at[np.append(True, own[at][1:] != own[at][:-1])[: len(at)]]
            tokens[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]
            stay = np.ones(len(own), bool)
            stay[at + 1] = False
            own, tokens, rank = own[stay], tokens[stay], rank[stay]
            at -= np.arange(len(at))
            for left in (at, at - 1):
                left = left[(left >= 0) & (left + 1 < len(own))]
                left = left[own[left] == own[left + 1]]
                rank[left] = self._rank(tokens[left], tokens[left + 1])
        own, tokens = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (ends, ends)
        ids = tokens[np.argsort(own, kind="stable")].astype(np.uint32).tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(own, minlength=len(words)))).tolist()]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class FragmentEncoder:
    """Encodes texts by their fragments and remembers the ids of those it has met."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.merger = WordMerger(definition)
        self.added = [token["content"] for token in json.loads(definition)["added_tokens"]]
        # Some tokenizers make a space part of the next word's tokens, others drop white space.
        self.keeps_spaces = self.tokenizer.encode(" a").ids != self.tokenizer.encode("a").ids
        self.pattern = fragment_pattern(certain_cuts(self.tokenizer, self.keeps_spaces))
        normalizer = self.tokenizer.normalizer
        self.composes = normalizer is not None and normalizer.normalize_str("e\u0301") == "\u00e9"
        self.known: dict[str, bytes] = {}

    def fragments(self, text: str) -> list[str] | None:
        """The text in pieces that can be encoded on their own, or None if only the whole can be.

        That goes for special tokens, and for combining marks where the
        tokenizer composes letters: marks also change places among themselves.
        """
        if self.pattern is None or any(a in text for a in self.added):
            return None
        if self.composes and not text.isascii():
            # An accent must not be cut from the letter that it will join.
            text = unicodedata.normalize("NFC", text)
            if has_marks(text):
                return None
        return self.pattern.findall(text)

    def _learn(self, fragments: set[str]) -> None:
        """Encode new fragments and remember their ids."""
        words = [f for f in fragments if f.isalpha() or f[:1] == " " and f[1:].isalpha()]
        ready = words
        if self.tokenizer.normalizer:
            # No step of the preparation looks from one word into the next.
            ready = self.tokenizer.normalizer.normalize_str(" ".join(map(str.strip, words))).split(" ")
        if words:
            self.known.update(zip(words, self.merger.encode([w.encode() for w in ready]), strict=True))
        others = list(fragments.difference(words))
        self.known.update(zip(others, self._whole(others), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [self.fragments(text) for text in texts]
        # Subtracting the keys instead would go through all that is known.
        self._learn(set().union(*filter(None, split)).difference(self.known))
        return [
            self._whole([text])[0] if fragments is None else b"".join(map(self.known.__getitem__, fragments))
            for text, fragments in zip(texts, split, strict=True)
        ]

    def _whole(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as the library gives them."""
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]


class ByteLevelEncoder:
    """Encodes whole texts with a byte-level vocabulary, which prepares nothing and so needs no fragments.

    ``tiktoken`` merges the bytes, several times faster than the ``tokenizers``
    library and with the same result. That library takes the texts with special
    tokens in them; with ``special`` off, those are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True):
        parsed = json.loads(definition)
        added = [token["content"] for token in parsed["added_tokens"]]
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        self.vocab = {bytes(map(values.__getitem__, t)): i for t, i in parsed["model"]["vocab"].items() if t not in added}
        self.special = added if special else []
        self.tokenizer = load_tokenizer(definition)
        self.tokenizer.encode_special_tokens = not special
        # Ids follow the order of the merges, which is all that the encoding needs.
        self.encoding = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=self.vocab, special_tokens={})

    @staticmethod
    def suits(definition: str) -> bool:
        """Whether the text of a JSON file defines such a vocabulary, with the usual way to cut words."""
        parsed = json.loads(definition)
        words, model = parsed["pre_tokenizer"] or {}, parsed["model"]
        plain = not any(model.get(k) for k in ("dropout", "end_of_word_suffix", "continuing_subword_prefix", "ignore_merges"))
        byte_level = words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words["add_prefix_space"]
        return byte_level and plain and parsed["normalizer"] is None

    def ids(self, text: str) -> np.ndarray:
        """The ids of one text as unsigned 32-bit integers."""
        if not any(token in text for token in self.special):
            try:
                return self.encoding.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass  # Its search for words gives up on white space of hundreds of thousands of characters.
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers."""
        return [self.ids(text).tobytes() for text in texts]


def shared_encoder(sent: Broadcast) -> FragmentEncoder | ByteLevelEncoder:
    """The encoder for a broadcast ``{"definition": text}``.

    A Python worker keeps broadcast values from task to task, so the encoder
    stored there serves all tasks of a worker with what it remembers.
    """
    held = sent.value
    if "encoder" not in held:
        kind = ByteLevelEncoder if ByteLevelEncoder.suits(held["definition"]) else FragmentEncoder
        held["encoder"] = kind(held["definition"])
    return held["encoder"]


def encode(docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``text_col`` replaced by ``ids_col``, the token ids of the whole text.

    ``definition`` is the text of a ``tokenizers`` JSON file. Special tokens
    are not added, but recognised where a text spells them. A NULL or empty
    text has no tokens. All other columns are kept; one named ``ids_col`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    others = [c for c in docs.columns if c not in (text_col, ids_col)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), F.col(text_col).alias("text"))
    schema = with_columns(rows, "row", "ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent)
        for piece in pieces(batches):
            ids = encoder.encode(piece.column(1).to_pylist())
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), np.int32))
            yield pa.RecordBatch.from_arrays(
                [piece.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], names=["row", "ids"]
            )

    return rows.mapInArrow(run, schema).select(*[F.col("row")[c].alias(c) for c in others], F.col("ids").alias(ids_col))


def decoder(definition: str) -> Callable[[Sequence[int]], str]:
    """A function from token ids to text that spells out special tokens."""
    tokenizer = load_tokenizer(definition)
    if tokenizer.decoder:
        return lambda ids: tokenizer.decode(list(ids), skip_special_tokens=False)
    # Without a decoder the library sets a space between tokens and skips unknown ids.
    vocab = tokenizer.get_vocab()
    spelled = np.full(max(vocab.values()) + 1, None, object)
    spelled[list(vocab.values())] = list(vocab)
    known = np.array([s is not None for s in spelled])

    def join(ids: Sequence[int]) -> str:
        ids = np.asarray(ids, np.int64)
        ids = ids[(ids >= 0) & (ids < len(spelled))]
        return " ".join(spelled[ids[known[ids]]].tolist())

    return join


def decode(tokens: DataFrame, definition: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with a column ``text_col`` holding the decoded ``ids_col``; special tokens are spelled out.

    NULL or empty ids give an empty text. A column named ``text_col`` is replaced.
    """
    sent = tokens.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in tokens.columns if c != text_col]
    rows = tokens.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), F.col(ids_col).alias("ids"))
    schema = with_columns(rows, "row", "text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_one = decoder(sent.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                some = batch.slice(first, 100)
                texts = [decode_one(ids.values.to_numpy() if ids.is_valid else []) for ids in some.column(1)]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    return rows.mapInArrow(run, schema).select(*[F.col("row")[c].alias(c) for c in kept], F.col("text").alias(text_col))
