"""The Merkle manifest, repeated passages and token alignment against plain Python."""

import hashlib
import io
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablecraft.llm import alignment, bpe, exchange, manifest, repeats
from tablecraft.llm.queries import tokenizer_definition


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, place):
    found = []
    for level in tree[:-1]:
        pair = place // 2 * 2
        found.append(tuple(level[j] if j != place and j < len(level) else "" for j in (pair, pair + 1)))
        place //= 2
    return found


@pytest.fixture(params=[12, 2])
def levels_at_once(request, monkeypatch):
    """Slot arrays of 4096 places, and of 4, so that a small table needs several rounds."""
    monkeypatch.setattr(manifest, "LEVELS", request.param)
    monkeypatch.setattr(manifest, "SLOTS", 1 << request.param)


def test_proofs_equal_those_of_a_plain_tree(spark, levels_at_once):
    rng = random.Random(1)
    # Ids far apart, below zero and next to each other; groups of one leaf, and one without a name.
    ids = rng.sample([*range(-70, 70), 2**40, 2**40 + 1, 2**62, -(2**62)], 60)
    rows = [(i, rng.choice(["de", "é", "", None]), sha(str(i)), "kept") for i in ids] + [(2**50, "one", sha("x"), "kept")]
    records = spark.createDataFrame(rows, "doc_id bigint, lang string, leaf string, record string")
    found = manifest.prove(records, "leaf", "doc_id", "lang").withColumn("top", manifest.folded("record.leaf"))
    groups = {}
    for i, lang, leaf, _ in sorted(rows):
        groups.setdefault(lang, []).append((i, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([leaf for _, leaf in groups[g]]) for g in order}
    top = levels([trees[g][-1][0] for g in order])
    got = {r["record"]["doc_id"]: r for r in found.collect()}
    assert len(got) == len(rows) and {r["record"]["record"] for r in got.values()} == {"kept"}
    for number, group in enumerate(order):
        for place, (i, _) in enumerate(groups[group]):
            row = got[i]
            assert list(zip(row["left"], row["right"], strict=True)) == siblings(trees[group], place) + siblings(top, number)
            assert (row["subroot"], row["root"], row["top"]) == (trees[group][-1][0], top[-1][0], top[-1][0])


def test_repeated_and_missing_ids_in_a_manifest(spark):
    leaves = [(1, sha("a")), (1, sha("a")), (2, sha("b")), (2, sha("c")), (None, sha("d")), (None, sha("e")), (None, sha("e"))]
    records = spark.createDataFrame([(i, "x", leaf) for i, leaf in leaves], "doc_id bigint, lang string, leaf string")
    rows = manifest.prove(records, "leaf", "doc_id", "lang").withColumn("ok", manifest.folded("record.leaf") == F.col("root")).collect()
    assert len(rows) == len(leaves) and len({r["root"] for r in rows}) == 1
    # Of the two leaves with id 2 the tree holds the smaller one.
    assert [r["record"]["leaf"] for r in rows if not r["ok"]] == [max(sha("b"), sha("c"))]
    assert manifest.prove(records.limit(0), "leaf", "doc_id", "lang").count() == 0


def test_record_digests_tell_missing_from_empty(spark):
    row = spark.createDataFrame([(1, None, "", "é:1")], "a int, b string, c string, d string")
    assert row.select(manifest.record_digest("a", "b", "c", "d")).first()[0] == sha("1:1", "-", "0:", "4:é:1")


def without_repeats(docs, window):
    """Kept words and number of words per row, by looking at all earlier documents."""
    runs = [(i, {tuple(w[k : k + window]) for k in range(len(w) - window + 1)}) for i, w in docs]
    found = []
    for i, words in docs:
        seen = set().union(*[r for j, r in runs if None not in (i, j) and j < i])
        gone = {k + n for k in range(len(words) - window + 1) if tuple(words[k : k + window]) in seen for n in range(window)}
        found.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return found


@pytest.mark.parametrize("block_bytes", [200, 4 << 20])
def test_repeated_passages_go(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    passages = [[rng.choice(["a", "b", "Ä", "<|x|>"]) for _ in range(12)] for _ in range(6)]
    docs = [(i, sum(rng.choices(passages, k=rng.randint(0, 5)), []) + [f"own{i}"]) for i in rng.sample(range(-20, 40), 40)]
    docs += [(docs[0][0], docs[0][1]), (docs[1][0], docs[2][1]), (None, docs[3][1]), (50, []), (51, ["a"] * 30)]
    rows = [(i, "\n ".join(w), "x") for i, w in docs] + [(52, None, "x")]
    table = spark.createDataFrame(rows, "doc_id int, text string, words string").repartition(5)
    got = repeats.without_repeats(table, window=5).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in got) == Counter(without_repeats([*docs, (52, [])], 5))
    twice = {docs[0][0], docs[1][0]}
    words = {i: w for i, w in docs if i not in twice}
    for r in got:
        for start, end, source in r["factors"]:
            # A factor is a stretch that its source really holds.
            if r["doc_id"] in words and source in words:
                text, other = words[r["doc_id"]], words[source]
                runs = {tuple(other[k : k + 5]) for k in range(len(other) - 4)}
                assert source < r["doc_id"] and all(tuple(text[k : k + 5]) in runs for k in range(start, end - 4))
    assert repeats.without_repeats(table.limit(0)).count() == 0


def test_ranges_of_keys_grow_in_number_with_the_corpus(spark):
    few, many = (repeats.key_ranges(spark.range(n)) for n in (10, 100 * repeats.BLOCKS_PER_RANGE))
    assert few < many == 100


def test_packed_numbers_and_slices_are_restored():
    rng = np.random.default_rng(1)
    for count in (0, 1, 1000):
        keys = np.unique(rng.integers(0, 2**64, count, np.uint64))
        assert (exchange.unpack(exchange.pack(keys), np.uint64) == keys).all()
        parts = [np.cumsum(exchange.unpack(b["keys"][0].as_py(), np.uint64), dtype=np.uint64) for b in exchange.slices(7, keys, keys.astype(np.int64), 5)]
        assert np.concatenate([*parts, np.empty(0, np.uint64)]).tolist() == keys.tolist()


def test_matrix_products_equal_dense_ones():
    rng = np.random.default_rng(2)
    for _ in range(20):
        left, right = (rng.random(shape) < 0.3 for shape in ((7, 9), (5, 9)))
        first, second = (alignment.Csr(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in (left, right))
        rows, columns = first.times(second.transposed(9), 5)
        dense = left.astype(int) @ right.T.astype(int)
        assert list(zip(rows.tolist(), columns.tolist(), strict=True)) == list(zip(*map(np.ndarray.tolist, np.nonzero(dense)), strict=True))
        assert first.reached(second.transposed(9)) == dense.sum()


@pytest.mark.parametrize("at_once", [1, 7, 1000])
def test_all_tokens_of_a_group_are_linked_a_few_at_a_time(monkeypatch, at_once):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", at_once)
    # Made-up tokens by their lengths: groups end after 2, 9 and 12 bytes.
    sizes = np.arange(9)
    block = alignment.Aligned(np.array([2, 3, 4, 3]), np.array([1, 1, 2, 5, 1, 1, 1]), sizes, sizes)
    parts = [list(zip(*map(np.ndarray.tolist, part), strict=True)) for part in block.group_links()]
    assert sum(parts, []) == [(0, 0), (0, 1), (1, 2), (1, 3), (2, 2), (2, 3), (3, 4), (3, 5), (3, 6)]
    assert max(map(len, parts)) < at_once + 3
    none = alignment.Aligned(np.array([], int), np.array([], int), sizes, sizes)
    assert list(none.group_links()) == []


def tokens(text, first, second):
    """The ids and bytes of both tokenizers, or None where their bytes differ."""
    letters = {letter: byte for byte, letter in enumerate(bpe.byte_letters())}
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [bytes.fromhex(second.id_to_piece(i)[3:5]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
    same = b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode()
    return (a, b, np.cumsum([0, *map(len, a_bytes)]), np.cumsum([0, *map(len, b_bytes)])) if text and same else None


def test_token_pairs_encode_distinct_parts_once(monkeypatch):
    byte_level, trained, rng = tokenizer_definition("byte_bpe_50k.json"), io.BytesIO(), random.Random(8)
    # A vocabulary with tokens that go on after a space.
    sentences = [f"of the {w} in the {w}" for w in ("house", "street", "garden")] * 20
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(sentences), model_writer=trained, vocab_size=60, model_type="bpe", split_by_whitespace=False,
        normalization_rule_name="identity", remove_extra_whitespaces=False, hard_vocab_limit=False, minloglevel=2,
    )
    words = ["of the", " house", " in", " the", "garden", " ", "  ", "\n", "\t", "é", "▁", "'s", "</s>", "中文"]
    texts = ["".join(rng.choices(words[: rng.choice([5, 9, 14])], k=rng.randint(0, 9))) for _ in range(2000)]
    for model in (Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes(), trained.getvalue()):
        pair, plain = alignment.TokenPair(byte_level, model), sentencepiece.SentencePieceProcessor(model_proto=model)
        assert (pair.parts is alignment.WHOLE) == (model == trained.getvalue())
        for some in (texts[:1000], texts[1000:]):
            for text, first, second in zip(some, *pair.encode(some), strict=True):
                ids = plain.encode(text)
                same = text and b"".join(map(pair.second_bytes.__getitem__, ids)) == f" {text}".encode()
                assert np.frombuffer(second, np.int32).tolist() == (ids if same else []), text
                assert np.frombuffer(first, np.int32).tolist() == (pair.first.ids(f" {text}").tolist() if same else []), text
            pair.held = alignment.REMEMBERED_BYTES + 1  # The next texts start with nothing remembered.
    pair, given = alignment.TokenPair(byte_level, Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()), []
    ids = pair.first.ids
    monkeypatch.setattr(pair.first, "ids", lambda text: given.append(len(text)) or ids(text))
    pair.encode(["the house in the garden " * 1000])
    assert sum(given) < 100


def test_packed_ids_write_repeated_words_once():
    rng = random.Random(3)
    words = [rng.choices(range(50_000), k=rng.randint(1, 5)) for _ in range(3000)]
    ids = np.array([i for _ in range(30_000) for i in rng.choice(words)], np.int32)
    for count in (50_000, 70_000):
        assert (alignment.unpack_ids(alignment.pack_ids(ids.tobytes(), count), count) == ids).all()
        assert alignment.unpack_ids(alignment.pack_ids(b"", count), count).tolist() == []
    assert len(alignment.pack_ids(ids.tobytes(), 50_000)) < 0.8 * len(exchange.pack(ids))


def test_alignment_equals_comparing_all_token_pairs(spark, monkeypatch):
    monkeypatch.setattr(alignment, "STRETCH_BYTES", 20)
    rng, folder = random.Random(5), os.environ["TOKENIZER_DIR"]
    pieces = ["the ", "Übung", "  ", "\n", "<|endoftext|>", "</s>", "中文", "😀", "tokenization", "don't", "0123", "▁", "é", "\t"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(60)] + [None, "", " ", "▁", "the the", "the the"]
    first, second = Tokenizer.from_str(tokenizer_definition("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor()
    first.encode_special_tokens = True
    model = Path(folder, "piece_bpe_32k.model").read_bytes()
    second.LoadFromSerializedProto(model)
    aligned, counts = [tokens(t or "", first, second) for t in texts], Counter()
    links = []
    for found in aligned:
        a, b, x, y = found or ([], [], [], [])
        links.append([(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if x[i] < y[j + 1] and y[j] < x[i + 1]])
        counts.update(set(links[-1]))
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, groups int").repartition(3)
    got = {r["doc_id"]: r for r in alignment.align(docs, tokenizer_definition("byte_bpe_50k.json"), model).collect()}
    assert len(got) == len(texts) and sum(found is None for found in aligned) > 3
    for i, (found, linked) in enumerate(zip(aligned, links, strict=True)):
        a, b, x, y = found or ([], [], [0], [0])
        cuts = [c for c in x[1:] if c in y[1:]] if found else []
        groups = [([t for t, e in zip(a, x[1:], strict=True) if s < e <= c], [t for t, e in zip(b, y[1:], strict=True) if s < e <= c])
                  for s, c in zip([0, *cuts], cuts, strict=False)]
        row = got[i]
        assert row["groups"] == ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups)
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a), len(b), len(groups), len(linked))
        assert row["n_group_links"] == sum(len(p) * len(q) for p, q in groups)
        assert row["count_sum"] == sum(counts[p] for p in linked)
        assert row["n_best"] == sum(counts[p] == best[p[0]] for p in linked)
    assert alignment.align(docs.limit(0), tokenizer_definition("byte_bpe_50k.json"), model).count() == 0
