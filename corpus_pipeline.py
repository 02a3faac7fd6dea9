"""Cleaning a document table for training, one operator per stage.

``STAGES`` lists the stages in order. Each takes the session, the documents
its predecessor kept and the folder of the other tables, and returns
documents again; the last returns their tokens. ``run`` applies them to the
``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import bpe, decontamination, secret_scan, simhash, toxicity
from tablecraft.llm.queries import tokenizer_definition
from tablecraft.session import scratch_path
from tablecraft.sources import load_table

TOXIC_FROM = 0.3
# What a column of the documents is called while a stage adds one of the same name.
ASIDE = "the documents' own"


def _key(docs: DataFrame) -> Column:
    """What tells documents apart: the id and the text, as rows may repeat an id."""
    return F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3, learnt from the ``labels`` table.

    A NULL text is scored as an empty one. Repeated rows are judged alike.
    """
    model = toxicity.train(docs, load_table(spark, tables, "labels"))
    scored = toxicity.score(docs.withColumnRenamed("toxicity", ASIDE), model)
    return scored.where(F.col("toxicity") < TOXIC_FROM).drop("toxicity").withColumnRenamed(ASIDE, "toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id are told apart by their text, and of rows that
    repeat both, one is kept. Documents without an id are all kept.
    """
    # Only documents without an id get a number, so each of them has a key of its own.
    number = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(-1)
    key = F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"), number.alias("number"))
    keyed = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    known = docs.where(F.col("doc_id").isNotNull()).select(key.alias("key"), "text")
    groups = simhash.near_duplicate_groups(known, shingle_words=3, max_bits=3, id_col="key")
    losers = groups.where(F.col("key") != F.col("component_id")).select("key")
    return keyed.join(losers.hint("merge"), "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no ten consecutive words of a ``benchmark`` item.

    Of rows that repeat an id, only those with a contaminated text go.
    """
    keyed = docs.select(_key(docs).alias("key"), "text")
    judged = decontamination.contamination(keyed, load_table(spark, tables, "benchmark"), id_col="key")
    hit = judged.where(F.col("n_hit") > 0).select("key")
    rows = docs.select(_key(docs).alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(hit, "key", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, each secret in their texts replaced by a mark; ``n_chars`` follows the text."""
    ledger = scratch_path(spark, "secret-ledger")
    secret_scan.start_ledger(spark, ledger)
    secret_scan.scan(docs, ledger)
    found = secret_scan.findings(secret_scan.read_ledger(spark, ledger))
    marked = secret_scan.with_findings(docs.withColumnRenamed("findings", ASIDE), found)
    marked = marked.withColumn("text", secret_scan.redacted("text"))
    length = F.when(F.size("findings") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return marked.withColumn("n_chars", length).drop("findings").withColumnRenamed(ASIDE, "findings")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``n_tokens`` of every document; a NULL text has no tokens."""
    tokens = bpe.encode(docs.select("doc_id", "text"), tokenizer_definition("word_bpe_49k.json"))
    return tokens.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The tokens of the documents in ``tables`` that pass all stages.

    Each stage's result is written as Parquet in the shared checkpoint folder
    and read again, so a lost executor never repeats an earlier stage.
    """
    docs = load_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
