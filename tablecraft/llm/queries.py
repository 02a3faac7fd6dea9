"""The operators of this package applied to whole tables in one folder.

Each function reads ``<tables>/<table>.parquet``, runs one operator with its
production settings and returns a row per input row, with digests in place of
long texts so that two runs are easily compared.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm import alignment, bpe, chat, decontamination, manifest, repeats, secret_scan, sharding, simhash, token_files, toxicity, warc
from tablecraft.session import scratch_path
from tablecraft.sources import load_table


def near_duplicates_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return simhash.near_duplicate_groups(load_table(spark, tables, "documents"), shingle_words=3, max_bits=3)


def contamination_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document repeat ten consecutive words of a benchmark item, and which items."""
    judged = decontamination.contamination(
        load_table(spark, tables, "documents"), load_table(spark, tables, "benchmark"), window=10, span=15
    )
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def toxicity_scores_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labelled ones.

    ``held_out`` marks the quarter, by a checksum of the id, whose labels were
    not used; ``predicted`` is 1 from a score of 0.3.
    """
    docs = load_table(spark, tables, "documents")
    labels = load_table(spark, tables, "labels")
    model = toxicity.train(docs, labels.where(~_held_out()))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def secrets_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document, as counts and spans."""
    docs = load_table(spark, tables, "documents")
    ledger = scratch_path(spark, "secret-ledger")
    secret_scan.start_ledger(spark, ledger)
    secret_scan.scan(docs, ledger)
    found = secret_scan.findings(secret_scan.read_ledger(spark, ledger))
    spans = F.concat_ws(",", F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return secret_scan.with_findings(docs.select("doc_id", "text"), found).select(
        "doc_id", *[count(r.kind) for r in secret_scan.RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def bpe_round_trip_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    definition = tokenizer_definition("word_bpe_49k.json")
    tokens = bpe.encode(load_table(spark, tables, "documents").select("doc_id", "text"), definition)
    return bpe.decode(tokens, definition, text_col="decoded").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shards_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, with each one's place in its shard.

    A document's size is its text in UTF-8 plus one byte for the record's end.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = load_table(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    # Texts are read once; all later steps use these few bytes per document.
    records_path, map_path = scratch_path(spark, "shard-records"), scratch_path(spark, "slot-map")
    sized.withColumn("slot", sharding.virtual_slot("doc_id", "text_crc32")).write.parquet(records_path)
    records = spark.read.parquet(records_path)
    sharding.new_map(spark, map_path, shards=16)
    sharding.rebalance(records, map_path, shards=16)
    return sharding.assign(records, sharding.read_map(spark, map_path), "doc_id", "text_crc32").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def token_files_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from compact token files."""
    path = scratch_path(spark, "token-files")
    docs = load_table(spark, tables, "documents")
    token_files.write_tokens(docs, tokenizer_definition("byte_bpe_50k.json"), path, end_id=2)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def web_archive_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Payload size, digest and record type of every page after archiving all pages and reading them back."""
    path = scratch_path(spark, "web-archive")
    warc.write_pages(load_table(spark, tables, "pages"), path, date="2024-01-01T00:00:00Z")
    captures = warc.captures(warc.read_records(spark, path), payload=False)

    def noted(name: str) -> Column:
        return F.try_element_at("metadata", F.lit(name)).cast("bigint")

    return captures.select(
        noted("page-id").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        noted("repeats-page").alias("refers_to"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation after formatting all turns, writing them and reading them back.

    ``conversations`` has a text message per row: ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    spark, path = conversations.sparkSession, scratch_path(conversations.sparkSession, "chat-text")
    messages = conversations.select("conv_id", "turn", "role", chat.text_part("text").alias("parts"))
    chat.format_turns(messages).write.parquet(path)
    return chat.conversation_digests(chat.read_turns(spark.read.parquet(path)))


def manifest_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The Merkle proof of every document, and whether it still holds after some were tampered with.

    A seventh of the documents, by a checksum of the id, get ``n_chars`` raised
    by one before their proof is checked.
    """
    docs = load_table(spark, tables, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    length = F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf = manifest.record_digest("doc_id", "source", "lang", "n_chars", "text")
    found = F.when(tampered, manifest.record_digest("doc_id", "source", "lang", length, "text")).otherwise(leaf)
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), found.alias("found"))
    return (
        manifest.prove(leaves, "leaf", "doc_id", "lang")
        .select("record.*", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), manifest.folded("record.found").alias("folded_root"))
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
    )


def repeats_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document repeat 13 words of an earlier one, and a digest of what is left."""
    cleaned = repeats.without_repeats(load_table(spark, tables, "documents"), window=13)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.size("factors").cast("bigint").alias("n_factors")
    )


def alignment_from_tables(spark: SparkSession, tables: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer's tokens of every document lie over each other."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    aligned = alignment.align(load_table(spark, tables, "documents"), tokenizer_definition("byte_bpe_50k.json"), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"), "n_group_links"
    )
