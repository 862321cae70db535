"""Corpus jobs over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.exact_duplicates import exact_duplicates
from walletscope.llm.lexical_search import rank_documents
from walletscope.llm.licenses import scan_licenses
from walletscope.llm.line_chunks import remove_repeated_chunks
from walletscope.llm.near_duplicates import near_duplicates
from walletscope.llm.near_vectors import near_vectors
from walletscope.llm.packing import pack_documents
from walletscope.llm.quality import score_quality, train_quality
from walletscope.llm.secret_scan import RULES, scan_secrets
from walletscope.llm.subwords import encode_subwords
from walletscope.llm.token_counts import count_tokens
from walletscope.llm.warc import read_archives, write_archives
from walletscope.session import read_table, run_dir


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables, "documents"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold when read back."""
    archives = write_archives(read_table(spark, tables, "pages"), run_dir(spark, "warc"))
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets per document, by kind and by place, from a new ledger."""
    found = scan_secrets(read_table(spark, tables, "documents"), run_dir(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str):
        return F.size(F.filter("findings", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *(number(rule.kind) for rule in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, by a classifier that never saw the labels of a held-out fifth."""
    docs = read_table(spark, tables, "documents")

    def held_out(column: str):
        return F.crc32(F.col(column).cast("string")) % 5 == 0

    model = train_quality(docs, read_table(spark, tables, "labels").where(~held_out("doc_id")))
    return score_quality(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = exact_duplicates(read_table(spark, tables, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one stays."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The links and the group of every embedding, and which one stays."""
    found = near_vectors(read_table(spark, tables, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), "kept")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names or quotes, and where."""
    found = scan_licenses(read_table(spark, tables, "documents"))
    licenses = F.array_sort(F.array_distinct("matches.license"))
    return found.select(F.col("id").alias("doc_id"), licenses.alias("licenses"), "matches")


def subword_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in subword ids, and whether these decode to the same text."""
    found = encode_subwords(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_ids"), "ids", "restored")


def texts_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and how many lines it loses."""
    found = remove_repeated_chunks(read_table(spark, tables, "documents"))
    return found.select(F.col("id").alias("doc_id"), "text", "removed_lines")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it has more than 512 tokens."""
    found = count_tokens(read_table(spark, tables, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents closest to each benchmark item by the terms they share."""
    found = rank_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
