"""The corpus operators applied to the corpus tables, with their production parameters.

Every job takes ``(spark, tables_dir)`` and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occuflow.llm import (
    archive,
    filter_audit,
    language_id,
    lexical_search,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    secret_scan,
    token_counts,
    token_matrices,
    token_trees,
    vector_search,
)
from occuflow.session import run_folder
from occuflow.sources.tables import read_table

CONTEXT_TOKENS = 4096
SEQUENCE_SIZES = (512, 1024, 2048, 4096, 8192)

#: The tree that a training mix follows, and the weights that differ from 1. The
#: corpus names no domains, so the form of a text stands for one.
MIX_LEVELS = {
    "domain": "CASE WHEN length(text) < 1000 THEN 'note' WHEN length(text) < 20000 THEN 'article' ELSE 'book' END",
    "lang": "lang",
    "source": "source",
}
MIX_WEIGHTS = {"domain": {"article": 4.0, "book": 2.0}, "lang": {"en": 3.0}}


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def n_tokens(text: Column) -> Column:
    """Tokens of a text in the vocabulary that budgets and sequence lengths are measured in."""
    return token_counts.n_tokens(text, _tokenizer("piece_bpe_32k.model"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the smallest id of each is kept."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), n_words=3, percent=85)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all web pages, then say from the archive how each page was stored."""
    folder = run_folder(spark, "page_archive")
    archive.write_archive(read_table(spark, tables_dir, "pages"), folder)
    return archive.read_archive(spark, folder).select(
        "page_id", "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type", "refers_to", "verified"
    )


def packed_token_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of 4,096."""
    return token_matrices.token_matrix(
        read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"), CONTEXT_TOKENS
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strings in all documents that could be secrets, and which of them are."""
    words = secret_scan.dictionary(read_table(spark, tables_dir, "benchmark"))
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"), F.col("source"), words)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 4,096."""
    return read_table(spark, tables_dir, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col("text")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training mix uses in which epoch, with as many tokens as the corpus has."""
    documents = read_table(spark, tables_dir, "documents")
    mixed = mixing.mix(documents, MIX_LEVELS, n_tokens(F.col("text")), MIX_WEIGHTS)
    return mixed.select("doc_id", "lang", "source", "epoch")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of five lengths."""
    documents = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(documents.select("doc_id", n_tokens(F.col("text")).alias("n_tokens")), SEQUENCE_SIZES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed limits and by rules learned from the labelled ones."""
    judged = quality_rules.judged_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors most similar to each vector whose id is divisible by 50.

    Components are taken as floor(256 x), and vectors with a null or
    non-finite component take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = (
        read_table(spark, tables_dir, "embeddings")
        .where(F.forall("embedding", finite))
        .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    )
    return vector_search.top_inner_products(vectors, F.col("id") % 50 == 0, k=5)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents, chosen by hash, is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    )
    examples = documents.where("not held_out").select(F.col("doc_id").alias("id"), "text", "lang")
    model = language_id.train_language_model(examples)
    return language_id.with_language(documents, F.col("text"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both stand for the whole texts."""
    encoded = token_trees.tokenized(read_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each source, in all 120 orders.

    A: too short; B: repetitive; C: many capitals; D: symbols; E: a copy.
    """
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit_orders(filter_audit.failure_counts(documents, labels, "source"), "ABCDE")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents whose words match each benchmark item best."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)
