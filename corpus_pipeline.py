"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last return documents with the columns they came with. ``run`` writes the
result of each stage to the shared folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occuflow.llm import mixing, near_duplicates, packing, quality_rules, secret_scan
from occuflow.llm.jobs import MIX_LEVELS, MIX_WEIGHTS, SEQUENCE_SIZES, n_tokens
from occuflow.llm.row_filter import free_name, split_by_keys
from occuflow.session import materialize
from occuflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality limits or a learned quality rule, each row by its own text.

    A null text fails; rows with repeated or null ids are judged one by one; an
    empty table gives an empty result.
    """
    # Each document goes through the statistics as one value, so the verdict needs no join.
    whole = docs.select(F.struct(*docs.columns).alias("document"))
    labels = read_table(spark, tables_dir, "labels")
    judged = quality_rules.judged_documents(whole, labels, "document", "document.text", labelled_by="document.doc_id")
    return judged.where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, null ids last.

    Of rows with equal ids and texts one stays; texts without words are no
    duplicates; an empty table gives an empty result.
    """
    row = free_name(docs, "row")
    # Ids can be repeated or null, so each row gets a key; written once, so that the keys stay.
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates.near_duplicate_groups(rows, id_column=row, n_words=5, percent=80)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    members = materialize(groups.join(rows.select(row, place.alias("place")), row).select("component_id", "place"), "group_members")
    first = members.groupBy("component_id").agg(F.min("place").alias("first"), F.count("*").alias("size")).where("size > 1")
    dropped = materialize(members.join(first, "component_id").where("place.row <> first.row").select(F.col("place.row").alias(row)), "dropped_rows")
    certain, others = split_by_keys(rows, row, dropped)
    return certain.unionByName(others.join(dropped, row, "left_anti")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blank out secrets; the documents stay, null and empty texts as they are, repeated rows each on its own."""
    key = free_name(docs, "content")
    # Rows of equal content have equal secrets, so they can share a key.
    rows = docs.withColumn(key, F.xxhash64("doc_id", "source", "text"))
    words = secret_scan.dictionary(read_table(spark, tables_dir, "benchmark"))
    findings = materialize(secret_scan.scan_secrets(rows, F.col("source"), words, id_column=key).where("is_secret"), "secrets_found")
    certain, others = split_by_keys(rows, key, findings.select(key))
    cleaned = certain.unionByName(secret_scan.redact(others, findings, id_column=key)).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring forms, languages and sources to their target weights; a document used in two epochs comes twice."""
    return mixing.mix(docs, MIX_LEVELS, n_tokens(F.col("text")), MIX_WEIGHTS).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every document's tokens to training sequences."""
    # Written first, so that a machine does not hold the memories of counting and of packing at once.
    lengths = materialize(docs.select("doc_id", n_tokens(F.col("text")).alias("n_tokens")), "document_lengths")
    return packing.pack_documents(lengths, SEQUENCE_SIZES)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; the result is where each document's tokens go."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
