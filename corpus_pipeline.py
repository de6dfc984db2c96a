"""Pipeline that turns raw documents into a tokenized training mix.

    spark-submit corpus_pipeline.py tables/ tokens/

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All but the last return the `documents` columns. Null and empty texts pass through every filter,
extra columns are dropped, and empty input produces empty output. See the operator docstrings for details.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from staffhouse.llm.byte_bpe import MULTILINGUAL_RANKS, BytePairCodec
from staffhouse.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_documents,
    read_labels,
    get_tokenizer_path,
)
from staffhouse.llm.jaccard import drop_near_duplicates
from staffhouse.llm.mixing import MixConfig, mix_documents, one_two_three
from staffhouse.llm.suffix_dedup import without_repeats
from staffhouse.llm.tasks import ensure_parallelism, shuffles_freed
from staffhouse.llm.toxicity import drop_toxic, fit_toxicity, is_held_out
from staffhouse.session import build_session
from staffhouse.sources.scratch import materialize


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the `labels` table, excluding the 20% holdout set."""
    docs = _select_document_columns(docs)
    return drop_toxic(
        docs, fit_toxicity(docs, read_labels(spark, sf_dir).filter(~is_held_out()))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 50-byte substrings that occur in an earlier document, and drop documents that become empty."""
    return without_repeats(_select_document_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights cycling through 1, 2, 3. Each document appears 0-3 times and keeps its id."""
    return mix_documents(
        _select_document_columns(docs), MixConfig(one_two_three)
    ).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE token ids, packed as little-endian unsigned 32-bit integers."""
    codec = BytePairCodec.load(spark, get_tokenizer_path(MULTILINGUAL_RANKS))
    return codec.encode(_select_document_columns(docs)).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids"
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    with shuffles_freed(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(docs.select(*DOCUMENT_COLUMNS))


if __name__ == "__main__":
    tables, destination = sys.argv[1:]
    run(build_session(), tables).write.parquet(destination)
