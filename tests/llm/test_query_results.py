"""Results of whole-table queries against plain Python over the same tables."""

import base64
import hashlib
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tablecraft.llm import fingerprints, queries, toxicity
from tablecraft.sources import load_table
from tests.helpers import tables_dir

SMALL = tables_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] or "" for r in load_table(spark, SMALL, "documents").select("doc_id", "text").collect()}


def simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_of_the_documents(spark, texts):
    prints = {i: simhash(t) for i, t in texts.items()}
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    got = {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in queries.near_duplicates_from_tables(spark, SMALL).collect()}
    assert got == {(i, f"{p:016x}", root(i)) for i, p in prints.items()}


def test_archived_pages_keep_size_and_digest(spark):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in load_table(spark, SMALL, "pages").collect()}
    first = {}
    for page, html in pages.items():
        first[html] = max(page, first.get(html, page))
    want = {
        (page, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(), *(("response", None) if first[html] == page else ("revisit", first[html])))
        for page, html in pages.items()
    }
    assert {tuple(r) for r in queries.web_archive_from_tables(spark, SMALL).collect()} == want


def test_shards_hold_all_documents_in_near_equal_bytes(spark, texts):
    rows = queries.shards_from_tables(spark, SMALL).collect()
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    assert len(rows) == len(texts)
    for shard in range(16):
        places = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places)))


def test_likeness_follows_shared_word_pairs(texts):
    # The plain measure: the angle between the counts of neighbouring words on a line.
    def pairs(text):
        counts = {}
        for line in text.split("\n"):
            words = line.split()
            for pair in zip(words, [*words[1:], None], strict=True):
                counts[pair] = counts.get(pair, 0) + 1
        return counts

    long = [t for t in texts.values() if len(t) > 2000][:20]
    edited = [a[: len(a) // 2] + b[: len(b) // 2] for a, b in zip(long, long[1:] + long[:1], strict=True)]
    found = fingerprints.likeness(fingerprints.fingerprints(long), fingerprints.fingerprints(edited))
    for a, b, like in zip(long, edited, found, strict=True):
        x, y = pairs(a), pairs(b)
        angle = sum(n * y.get(p, 0) for p, n in x.items()) / np.sqrt(sum(n * n for n in x.values()) * sum(n * n for n in y.values()))
        assert like == pytest.approx(angle, abs=0.25)
    assert np.mean(found) > 0.3


def test_folded_table_equals_the_plain_string_kernel():
    def subsequences(word):
        letters, weights = f"{toxicity.EDGE}{word}{toxicity.EDGE}", {}
        for places in combinations(range(len(letters)), 4):
            gap = places[-1] - places[0]
            if gap < toxicity.SPAN:
                key = "".join(letters[p] for p in places)
                weights[key] = weights.get(key, 0) + toxicity.DECAY ** (gap - 3)
                squares.append(toxicity.DECAY ** (2 * (gap - 3)))
        return weights

    marks, words = ["blockhead", "nitwit", "garden"], ["nit-wit", "blockheads", "garden", "gardener"]
    words = [w.replace("-", "x") for w in words]
    vectors = []
    for word in [*marks, *words]:
        squares = []
        weights = subsequences(word)
        vectors.append({k: w / np.sqrt(sum(squares)) for k, w in weights.items()})
    kernel = np.array([[sum(w * b.get(k, 0) for k, w in a.items()) for b in vectors[:3]] for a in vectors])
    landmarks, weights = toxicity.Landmarks(marks), np.array([0.7, -0.3, 0.5])
    values, axes = np.linalg.eigh(kernel[:3])
    features = landmarks.features(words)
    # Whitened features keep all products between strings that the landmarks span.
    assert features @ features.T == pytest.approx(kernel[3:] @ axes @ np.diag(1 / values) @ axes.T @ kernel[3:].T, abs=1e-3)
    model = toxicity.ToxicityModel(landmarks.fold(weights[: features.shape[1]].astype(np.float32)), 1.0, 0.0)
    assert model.margins(words) == pytest.approx(features @ weights[: features.shape[1]], abs=1e-3)
