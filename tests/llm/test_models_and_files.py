"""Tokens, archives, conversations and toxicity on small tables made for the tests."""

import base64
import hashlib
import io
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablecraft.llm import batches, bpe, chat, token_files, toxicity, warc
from tablecraft.llm.queries import tokenizer_definition
from tablecraft.session import scratch_path

PIECES = [
    "a", "B", "re", "'", "'s", "'S", " ", "  ", "\n", "\n\n", "\t", ".", ",", "1", "23", "é", "é", "Σ", "\x1f", "\xa0", "​",
    "<|endoftext|>", "😀", "don't", "ll", "_", "the ", "́", "中", "(", "!!", "\r\n", "²",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_fragments_encode_like_whole_texts(name):
    definition, rng = tokenizer_definition(name), random.Random(1)
    encoder, whole, decode = bpe.FragmentEncoder(definition), bpe.load_tokenizer(definition), bpe.decoder(definition)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 12)))
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], np.uint32).tolist() == ids, text
        assert decode(ids) == whole.decode(ids, skip_special_tokens=False)


def test_large_rows_are_written_in_small_row_groups(spark, scratch):
    digests = F.expr("transform(sequence(1, 20000), i -> sha2(concat(id, '-', i), 512))")
    rows = spark.range(0, 40, numPartitions=1).withColumn("data", F.array_join(digests, "").cast("binary"))
    batches.write_wide_rows(rows, f"{scratch}/wide")
    found = pq.ParquetDataset(f"{scratch}/wide").fragments[0].metadata
    assert found.num_rows == 40
    # Each row has 2.5 MB, half of which is left after compression.
    assert max(found.row_group(i).num_rows for i in range(found.num_row_groups)) < 20


def test_byte_level_texts_encode_like_the_library():
    definition, rng = tokenizer_definition("byte_bpe_50k.json"), random.Random(2)
    whole, encoder, plain = bpe.load_tokenizer(definition), bpe.ByteLevelEncoder(definition), bpe.ByteLevelEncoder(definition, special=False)
    assert bpe.ByteLevelEncoder.suits(definition) and not bpe.ByteLevelEncoder.suits(tokenizer_definition("word_bpe_49k.json"))
    letters = [chr(c) for c in range(0x20000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(rng.choices(PIECES + rng.choices(letters, k=20), k=rng.randint(0, 12))) for _ in range(3000)]
    texts.append("a" + " " * 1_000_000 + "b")  # Too long for the quick way.
    for special, found in ((True, encoder.encode(texts)), (False, plain.encode(texts))):
        whole.encode_special_tokens = not special
        want = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in found] == want


TEXTS = [(2, "Hello  world"), (1, None), (3, ""), (None, "x"), (5, "long words " * 20_000), (2, "Hello  world")]


def test_encoding_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in TEXTS], "doc_id int, text string, row string")
    definition = tokenizer_definition("word_bpe_49k.json")
    got = bpe.decode(bpe.encode(docs, definition), definition).collect()
    assert len(got) == len(TEXTS) and {r["row"] for r in got} == {"kept"}
    assert {r["text"] for r in got if r["doc_id"] == 2} == {"hello</w> world</w>"}
    assert all(r["text"] == "" for r in got if r["doc_id"] in (1, 3))


def test_packed_numbers_are_restored():
    for count in (0, 1, 3, 4, 5, 1000):
        rng = np.random.default_rng(count)
        numbers = rng.integers(0, 2**32, count, dtype=np.uint32) >> rng.integers(0, 32, count).astype(np.uint32)
        assert (token_files.unpack(*token_files.pack(numbers), count) == numbers).all()


@pytest.mark.parametrize("rows", [TEXTS, []])
def test_token_files_hold_all_documents_in_order(spark, rows):
    definition, path = tokenizer_definition("byte_bpe_50k.json"), scratch_path(spark, "test-tokens")
    whole = bpe.load_tokenizer(definition)
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id int, text string"), definition, path, end_id=2)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in got]
    assert ids == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for r in got:
        text = next(t for i, t in rows if i == r["doc_id"])
        want = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r["start"], np.frombuffer(r["tokens"], "<u4").tolist()) == (at, want)
        at += r["n_tokens"]


def test_pages_survive_the_archive(spark):
    pages = [(1, "http://a/ b", "<p>é</p>"), (3, None, "<p>é</p>"), (2, "http://c", "\r\n\r\nWARC/1.1\r\n\r\n"), (4, "d", None), (5, "d", "")]
    path = scratch_path(spark, "test-warc")
    warc.write_pages(spark.createDataFrame(pages, "page_id int, url string, html string"), path, "2024-01-01T00:00:00Z", least_bytes=1)
    got = {r["metadata"]["page-id"]: r for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert {i: r["response"]["type"] for i, r in got.items()} == {
        "1": "revisit", "2": "response", "3": "response", "4": "response", "5": "response"
    }
    assert got["1"]["metadata"]["repeats-page"] == "3"
    assert got["1"]["response"]["payload_digest"] == got["3"]["response"]["payload_digest"]
    assert got["1"]["response"]["payload_bytes"] == len("<p>é</p>".encode())
    assert bytes(got["2"]["response"]["payload"]).decode() == pages[2][2]
    assert all(r["request"] is not None for r in got.values())


def test_archives_are_cut_by_size_and_read_from_any_record(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 3000)
    pages = [(i, f"http://a/{i}", random.Random(i % 30).randbytes(300).hex()) for i in range(40)]
    path = scratch_path(spark, "test-warc")
    warc.write_pages(spark.createDataFrame(pages, "page_id int, url string, html string").coalesce(1), path, "2024-01-01T00:00:00Z")
    files = [bytes(r["content"]) for r in spark.read.format("binaryFile").load(path).collect()]
    assert len(files) > 5 and max(map(len, files)) < 6000
    records = {}
    for content in files:
        while content:
            member = zlib.decompressobj(wbits=31)
            (record,) = warc.parse_records(io.BytesIO(member.decompress(content)))
            assert member.eof
            content, records[record["record_id"]] = member.unused_data, record
    assert len(records) == 3 * len(pages)
    revisits = [dict(r["fields"]) for r in records.values() if r["type"] == "revisit"]
    assert len(revisits) == 10
    for fields in revisits:
        original = records[fields["warc-refers-to"]]
        digest = base64.b32encode(hashlib.sha1(original["payload"]).digest()).decode()
        assert original["type"] == "response" and fields["warc-payload-digest"] == f"sha1:{digest}"
        assert dict(original["fields"])["warc-target-uri"] == fields["warc-refers-to-target-uri"]


def test_equal_pages_are_captures_of_their_own(spark):
    pages = spark.createDataFrame([(1, "http://a", "same")] * 3 + [(None, None, None)] * 2, "page_id int, url string, html string")
    path = scratch_path(spark, "test-warc")
    warc.write_pages(pages, path, "2024-01-01T00:00:00Z")
    got = warc.captures(warc.read_records(spark, path)).collect()
    assert sorted(r["metadata"].get("page-id", "") for r in got) == ["", "", "1", "1", "1"]
    assert all(r["request"] is not None for r in got)


# Made-up chat turns that imitate the template's marks.
TURNS = ["<|end|>\n", "<", "<\\", "<\\|x", "<\\\\|turn|>$1", "", None, "é<|<|", "\n"]


def test_chat_text_restores_every_turn(spark):
    rows = [(1, i, "assistant" if i % 2 else "u<|", t) for i, t in enumerate(TURNS)]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    formatted = chat.format_turns(messages.withColumn("parts", chat.text_part("text")))
    turns = chat.read_turns(formatted)
    for r in turns.collect():
        text = TURNS[r["turn"]] or ""
        assert (r["text"], r["learnt"]) == (text, text if r["role"] == "assistant" else "")
    digest = chat.conversation_digests(turns).collect()
    assert [(r["n_turns"], r["loss_chars"]) for r in digest] == [(9, sum(len(t or "") for t in TURNS[1::2]))]
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_attachments_leave_placeholders_and_token_counts(spark):
    parts = [("text", "see <|image|>", None, None, None, None, None), ("image", None, "i.png", 57, 28, None, None),
             ("audio", None, "a.wav", None, None, 1.5, None), ("document", None, "d.pdf", None, None, None, None)]
    messages = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    row = chat.format_turns(messages).first()
    assert row["formatted"] == "<|turn|>user<|says|>see <\\|image|><|image|><|audio|><|document|><|end|>\n"
    assert [tuple(a) for a in row["attachments"]] == [("image", "i.png", 3), ("audio", "a.wav", 38), ("document", "d.pdf", 1)]


def test_messages_come_back_part_by_part(spark):
    # Made-up texts that would form a mark together, and one that quotes a placeholder.
    rng, texts = random.Random(5), ["<", "|end|>\n", "<\\", "|turn|>assistant", "<|image|>", "a|>", "x\n", "<|text|>", "\\"]
    rows, want = [], {}
    for turn in range(200):
        kinds = [rng.choice(["text", "text", "image", "audio"]) for _ in range(rng.randint(0, 6))]
        parts = [(kind, rng.choice(texts) if kind == "text" else None) for kind in kinds]
        want[turn] = parts
        rows.append((1, turn, "assistant", [(k, t, None, None, None, None, None) for k, t in parts]))
    messages = spark.createDataFrame(rows, f"conv_id int, turn int, role string, parts array<{chat.PART}>")
    turns = chat.read_turns(chat.format_turns(messages)).collect()
    assert {r["turn"]: [tuple(p) for p in r["parts"]] for r in turns} == want
    assert all(r["text"] == r["learnt"] for r in turns)


def test_toxicity_is_learnt_and_tolerates_inserted_letters():
    rng, clean = random.Random(3), "the of and river stone walking table green light morning paper under".split()
    samples = []
    for i in range(400):
        words = rng.choices(clean, k=12)
        if i % 4 == 0:
            words[rng.randrange(12)] = rng.choice(["blockhead", "nitwit", "dunderhead"])
        samples.append((" ".join(words), int(i % 4 == 0)))
    model = toxicity.fit(samples[:300], 0.25)
    held_out = samples[300:]
    predicted = model.scores([t for t, _ in held_out]) >= 0.3
    assert (predicted == np.array([y for _, y in held_out], bool)).mean() > 0.95
    plain, inserted, spaced, fine, none = model.scores(
        ["the nitwit", "the nit.w.it", "the n i t w i t", "the green paper", None]
    )
    assert min(plain, inserted, spaced) > 0.3 > max(fine, none)


def test_toxicity_of_many_words_needs_little_memory():
    rng = np.random.default_rng(7)
    model = toxicity.ToxicityModel(rng.normal(size=toxicity.TABLE_SIZE).astype(np.float32), 1.0, 0.0)
    words = ["".join(letters) for letters in rng.choice(list("abcdefghijklmnopqrstuvwxyz"), (50_000, 9))] + ["", "a"]
    tracemalloc.start()
    margins = model.margins(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 << 20
    assert margins[::997].tolist() == [model.margins([w])[0] for w in words[::997]]
    assert len(margins) == len(words) and margins[-2] == -1 and len(model.margins([])) == 0


def test_toxicity_with_one_class_gives_the_prior():
    assert toxicity.fit([("a b", 0)], 0.1).scores(["x", ""]).round(3).tolist() == [0.1, 0.1]


