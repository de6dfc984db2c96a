"""Corpus schemas and readers, tokenizer paths, and the word pattern shared by all operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.sources.tables import read_parquet

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NULL_ID_SENTINEL = 2**63 - 1


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/documents.parquet", DOCUMENTS_SCHEMA)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/labels.parquet", LABELS_SCHEMA)


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/conversations.parquet", CONVERSATIONS_SCHEMA)


def get_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, defaulting to the local directory set in $TOKENIZER_DIR."""
    return f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{file_name}"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def doc_id_or_sentinel() -> Column:
    """Return `doc_id` as a bigint, replacing null with a sentinel that sorts last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
