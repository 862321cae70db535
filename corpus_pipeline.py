"""From raw documents to training sequences, one stage after the other.

Each stage reads what its predecessor kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscope.llm.exact_duplicates import drop_exact_duplicates
from walletscope.llm.near_duplicates import drop_near_duplicates
from walletscope.llm.packing import pack_documents
from walletscope.llm.quality import drop_low_quality
from walletscope.llm.secret_scan import redact_documents
from walletscope.llm.storage import Workspace
from walletscope.session import read_table, run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in the texts."""
    return redact_documents(docs, run_dir(spark, "secret-ledger"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact duplicates", keep_distinct_documents),
    ("near-duplicates", keep_dissimilar_documents),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored before the next one reads it."""
    ws = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = ws.save(stage(spark, docs, sf_dir))
    return docs
