"""Fingerprints, near duplicates, decontamination, secrets and shards on small tables made for the tests."""

import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from tablecraft.llm import decontamination, fingerprints, secret_scan, sharding, simhash
from tablecraft.session import scratch_path
from tests.test_plans import plan_of

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def text(seed: int, count: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


def documents(spark, rows):
    """Rows with an id and a text, and columns whose names operators use for themselves."""
    marked = [(i, t, "x", 1) for i, t in rows]
    return spark.createDataFrame(marked, "doc_id bigint, text string, fingerprint string, row int")


ODD = [(1, text(1, 300)), (2, text(1, 300)), (3, None), (4, ""), (None, text(2, 40)), (6, "one"), (7, "Ä\n\nö " * 9000), (8, text(1, 299) + " end")]


def test_fingerprints_follow_insertions_and_ignore_order():
    whole, turned, first, second, none, empty = fingerprints.fingerprints(["a b\nc d e", "c d e\na b", "a b", "c d e", None, ""])
    assert (whole == turned).all() and (none == empty).all()
    assert (fingerprints.inserted(first, second)[0] == whole).all()
    assert (fingerprints.deleted(whole, second)[0] == first).all()
    assert fingerprints.likeness(whole, turned)[0] == 1
    assert 0 < fingerprints.likeness(whole, second)[0] < 1


def test_a_line_repeated_very_often_still_counts_as_shared():
    whole, edited = fingerprints.fingerprints(["same line\n" * 40_000, "same line\n" * 26_666 + "another text\n" * 13_334])
    # Two pairs of words per line: the angle between (3, 0) and (2, 1).
    assert fingerprints.likeness(whole, edited)[0] == pytest.approx(2 / 5**0.5, abs=0.01)


def test_compared_texts_keep_other_columns(spark):
    rows = documents(spark, ODD).withColumnRenamed("fingerprint", "other")
    got = fingerprints.compare_texts(rows, "text", "other").collect()
    assert len(got) == len(ODD) and {r["row"] for r in got} == {1}
    by_id = {r["doc_id"]: r["text_fingerprint"] for r in got}
    assert by_id[1] == by_id[2] != by_id[8] and by_id[3] == by_id[4]


@pytest.mark.parametrize("rows", [ODD, []])
def test_near_duplicate_groups_match_comparing_all_pairs(spark, rows):
    near = [(100 + i, text(5, 400) + f" tail{i}") for i in range(6)] if rows else []
    docs = documents(spark, rows + near)
    got = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    prints = [(i, simhash.majority_bits(simhash.shingle_hashes(t, 3))) for i, t in rows + near]
    groups = [{k} for k in range(len(prints))]
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a][1] ^ prints[b][1]).bit_count() <= 3:
            one, two = (next(g for g in groups if k in g) for k in (a, b))
            if one is not two:
                one |= two
                groups.remove(two)
    want = {}
    for group in groups:
        ids = [prints[k][0] for k in group if prints[k][0] is not None]
        want |= {(prints[k][0], f"{prints[k][1]:016x}"): min(ids, default=None) for k in group}
    assert got == want


def test_near_duplicates_with_repeated_ids_keep_every_distinct_text(spark):
    copied, single, other = text(11, 300), text(12, 300), text(13, 300)
    rows = [(1, copied), (1, copied), (2, copied), (2, single), (1, other), (3, other), (None, copied), (None, copied)]
    docs = documents(spark, rows)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect())
    assert got == sorted([(1, copied), (2, single), (1, other), (0, copied), (0, copied)])


def test_near_fingerprints_find_every_pair(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 1 << 62, 20)]
    values = {b ^ sum(1 << int(x) for x in rng.choice(63, k, replace=False)) for b in base for k in range(6)} | {-1, -2}
    found = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 3)
    got = {tuple(r) for r in found.collect()}
    near = {(a, b) for a, b in combinations(sorted(values), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert got == near


def test_no_lookup_of_fingerprints_goes_through_one_machine(spark):
    near = simhash.near_fingerprints(spark.range(1000).withColumnRenamed("id", "fingerprint"), 3)
    groups = simhash.near_duplicate_groups(documents(spark, ODD))
    for rows in (near, groups):
        assert "Broadcast" not in plan_of(rows)


def test_contamination_matches_a_plain_search(spark):
    item, short = text(9, 30), "rare words"
    rows = [*ODD, (20, f"{text(3, 50)} {item[:90]} {text(4, 9)}"), (21, f"{item.upper()}! {short}"), (22, "words rare")]
    tests = [(1, item), (2, short), (3, None), (4, ""), (1, item)]
    judged = decontamination.contamination(
        documents(spark, rows), spark.createDataFrame(tests, "item_id int, text string"), window=10, span=15
    ).collect()

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())

    want = []
    for i, t in rows:
        own, hit, items = words(t), set(), set()
        for name, test in tests:
            passage = words(test)
            for k in range(max(1, len(passage) - 9)) if passage else []:
                part = passage[k : k + 10]
                for at in range(len(own) - len(part) + 1):
                    if own[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        items.add(str(name))
        want.append((str(i), len(own), len(hit), sorted(items)))
    assert sorted((str(r[0]), r[1], r[2], r[3]) for r in judged) == sorted(want)
    assert {r["doc_id"]: r["near_items"] for r in judged}[22] == ["2"]


def test_near_matches_stay_inside_one_text(spark):
    rows = documents(spark, [(1, "one two"), (2, "three four")])
    tests = spark.createDataFrame([("t", "two three")], "item_id string, text string")
    assert all(r["near_items"] == [] for r in decontamination.contamination(rows, tests).collect())


# Made-up credentials.
SECRETS = [
    "token=token: abcdefgh12", 'x "secret" : "abc" password=ABCDEFGHIJ AKIAABCDEFGHIJKL12é', None, "",
    "AKIA" * 5 + "a" * 40 + "ü api_key: 0123456789abcdef0123456789abcdef01", "é\U0001F600 apikey='aaaaaaaa'", "a" * 100_000,
]


def test_secret_spans_match_python_and_are_scanned_once(spark):
    rows = documents(spark, list(enumerate(SECRETS)) + [(50, SECRETS[1])])
    ledger = scratch_path(spark, "test-ledger")
    secret_scan.start_ledger(spark, ledger)
    secret_scan.scan(rows, ledger)
    seen = secret_scan.read_ledger(spark, ledger).count()
    secret_scan.scan(rows, ledger)
    assert seen == secret_scan.read_ledger(spark, ledger).count() == len({s or "" for s in SECRETS})
    found = secret_scan.findings(secret_scan.read_ledger(spark, ledger))
    got = secret_scan.with_findings(rows, found).withColumn("clean", secret_scan.redacted("text")).collect()
    assert len(got) == len(SECRETS) + 1
    patterns = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    for r in got:
        want = []
        for rank, (kind, (pattern, group, least)) in enumerate(patterns.items()):
            for m in re.finditer(pattern, r["text"] or "", re.I | re.A if kind == "assign" else 0):
                if len(m[group]) >= least:
                    want.append((m.start(), rank, kind, m.end()))
        assert [(f["start"], f["kind"], f["end"]) for f in r["findings"]] == [(a, k, e) for a, _, k, e in sorted(want)]
        assert ("[SECRET]" in (r["clean"] or "")) == bool(want)


def test_new_rule_version_scans_again(spark):
    rows = documents(spark, [(1, "AKIAABCDEFGHIJKL12")])
    ledger = scratch_path(spark, "test-ledger")
    secret_scan.start_ledger(spark, ledger)
    old, new = (secret_scan.Rule("access", "AKIA[A-Z0-9]+", least, version=v) for v, least in ((1, 16), (2, 99)))
    secret_scan.scan(rows, ledger, rules=(old,))
    secret_scan.scan(rows, ledger, rules=(new,))
    table = secret_scan.read_ledger(spark, ledger)
    assert secret_scan.findings(table, (old,)).count() == 1 and secret_scan.findings(table, (new,)).count() == 0


def test_shards_balance_and_a_new_shard_moves_few_bytes(spark):
    rng = np.random.default_rng(1)
    rows = spark.createDataFrame([(i, int(s)) for i, s in enumerate(rng.integers(1, 5000, 3000))], "id int, size bigint")
    records, path = rows.withColumn("slot", sharding.virtual_slot("id")), scratch_path(spark, "test-map")
    sharding.new_map(spark, path, shards=4)
    sharding.rebalance(records, path, shards=4)
    before = sharding.assign(records, sharding.read_map(spark, path), "id").toPandas()
    sizes = before.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.01 * sizes.min()
    for _, shard in before.groupby("shard"):
        assert sorted(shard.position) == list(range(len(shard)))
    sharding.rebalance(records, path, shards=5)
    after = sharding.assign(records, sharding.read_map(spark, path), "id").toPandas()
    both = before.merge(after, on="id")
    moved = both[both.shard_x != both.shard_y]
    # The new shard needs a fifth of all bytes; hardly more may move.
    assert len(both) == 3000 and moved.size_x.sum() < 0.22 * both.size_x.sum()
    assert sharding.read_map(spark, path, version=1).count() == sharding.SLOTS
    assert sharding.assign(records.limit(0), sharding.read_map(spark, path), "id").count() == 0


