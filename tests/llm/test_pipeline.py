"""Every stage of the corpus pipeline on small tables: effects, missing values, repeated ids and clashing columns."""

import hashlib
import random

import pytest

import corpus_pipeline
from tablecraft.llm import bpe
from tablecraft.llm.queries import tokenizer_definition
from tests.test_plans import plan_of

# Columns with the names that the stages' operators use for their own.
EXTRA = ["toxicity", "findings", "key", "row", "component_id", "fingerprint", "ids_used", "blob"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"{c} string" for c in EXTRA)
CLEAN = "the of and river stone walking table green light morning paper under window garden".split()
PASSAGE = "which planet of our sun turns fastest around itself every day"
# Made-up credentials.
SECRET = "password = " + hashlib.md5(b"made up").hexdigest()


def prose(seed, count=60):
    return " ".join(random.Random(seed).choices(CLEAN, k=count))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t) if t else None, *EXTRA) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(1)
    rows, labels = [], []
    for i in range(300):
        words = prose(i, 20).split()
        if i % 4 == 0:
            words[rng.randrange(20)] = rng.choice(["blockhead", "nitwit", "dunderhead"])
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(i % 4 == 0)))
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(stage, spark, tables, rows):
    docs = documents(spark, rows)
    result = stage(spark, docs, tables)
    assert result.columns == docs.columns
    got = result.collect()
    assert all(r[c] == c for r in got for c in EXTRA)
    return sorted(((r["doc_id"], r["text"]) for r in got), key=str)


def ordered(rows):
    return sorted(rows, key=str)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1][1:]], ids=lambda f: f.__name__)
def test_stages_take_empty_tables(spark, tables, stage):
    assert kept(stage, spark, tables, []) == []


def test_near_duplicates_are_taken_out_without_broadcasts(spark, tables):
    kept_rows = corpus_pipeline.drop_near_duplicates(spark, documents(spark, [(i, prose(i)) for i in range(9)]), tables)
    assert "Broadcast" not in plan_of(kept_rows)


def test_toxic_documents_go(spark, tables):
    learnt = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    odd = [(1001, None), (1002, ""), (None, prose(3)), (1003, "you nitwit " + prose(4, 5)), (1, prose(5))]
    got = kept(corpus_pipeline.drop_toxic, spark, tables, learnt + odd)
    insults = ("blockhead", "nitwit", "dunderhead")
    assert got == ordered(r for r in learnt + odd if not any(w in (r[1] or "") for w in insults))


def test_contaminated_texts_go_and_others_with_their_id_stay(spark, tables):
    clean = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (None, prose(3)), (3, None), (4, ""), (5, PASSAGE[:30])]
    leaked = [(2, f"{prose(4)} {PASSAGE.upper()}, {prose(5)}"), (None, PASSAGE), (6, PASSAGE)]
    assert kept(corpus_pipeline.drop_contaminated, spark, tables, clean + leaked) == ordered(clean)


def test_one_of_each_group_of_copies_stays(spark, tables):
    rows = [(3, prose(1)), (1, prose(1)), (1, prose(1)), (1, prose(2)), (4, prose(6)), (None, prose(1))]
    got = kept(corpus_pipeline.drop_near_duplicates, spark, tables, rows)
    assert got == ordered([(1, prose(1)), (1, prose(2)), (4, prose(6)), (None, prose(1))])


def test_secrets_are_masked(spark, tables):
    rows = [(1, f"{prose(1)} {SECRET} é"), (1, prose(2)), (None, SECRET), (2, None), (3, "")]
    docs = documents(spark, rows)
    result = corpus_pipeline.mask_secrets(spark, docs, tables)
    got = {(r["doc_id"], r["text"], r["n_chars"]) for r in result.collect()}
    masked = f"{prose(1)} [SECRET] é"
    assert result.columns == docs.columns
    assert got == {(1, masked, len(masked)), (1, prose(2), len(prose(2))), (None, "[SECRET]", 8), (2, None, None), (3, "", None)}


def test_the_whole_run_encodes_what_all_stages_keep(spark, tables):
    got = {r["doc_id"]: r["ids"] for r in corpus_pipeline.run(spark, tables).collect()}
    whole = bpe.load_tokenizer(tokenizer_definition("word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert set(got) <= {i for i in texts if i % 4} and len(got) > 200
    assert all(ids == whole.encode(texts[i], add_special_tokens=False).ids for i, ids in got.items())
