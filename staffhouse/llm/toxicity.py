"""A toxicity classifier trained to be invariant to the identity groups a text mentions.

Some identity terms appear mostly in toxic training examples, so a baseline classifier learns to flag the terms
themselves. Counterfactual logit pairing (Garg et al., "Counterfactual fairness in text classification through
robustness", 2019) swaps the identity terms in labelled sentences and adds the squared logit difference to the loss.

The model is a logistic regression on binary word and stem features. Its weights are non-negative, so benign text cannot
mask toxic content, and sparse, so long benign texts do not accumulate a toxic score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.llm.arrays import look_up, lengths_to_offsets, run_offsets
from staffhouse.llm.corpus import read_documents, read_labels
from staffhouse.llm.identity_terms import IDENTITY_TERMS, generate_counterfactual_pairs
from staffhouse.llm.logit_pairing import fit_paired_logistic, sigmoid
from staffhouse.llm.tasks import (
    bounded_slices,
    build_list_array,
    map_text_batches,
    ensure_parallelism,
    prepare_workers,
    shuffles_freed,
)
from staffhouse.llm.words import Words, hash_strings, utf8_bytes
from staffhouse.sources.scratch import materialize, temporary_tables

STEM_CHARS = 5
# In a large vocabulary, some terms reach this log-likelihood ratio by chance. Terms below it are penalized more heavily.
_SIGNIFICANCE_THRESHOLD = 8
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to `max_documents` labelled documents are sampled by id hash and read without truncation.

    The `max_features` most predictive terms are the candidate features. `pairing` weights the mean squared logit
    difference over counterfactual pairs relative to the mean log loss; 0 disables logit pairing.
    """

    max_documents: int = 50_000
    max_features: int = 2_000
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted term hashes (`terms`), their `weights`, and the intercept (`bias`)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, features = _find_terms_in_texts(texts, self.terms)
        return sigmoid(
            self.bias + np.bincount(rows, self.weights[features], len(texts))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on document `text`, joined on `doc_id` to the 0/1 `toxic` column of `labels`.

    Null ids and labels are skipped. An id with conflicting labels counts as toxic, and rows with the same id are
    deduplicated to the lexicographically smallest text. With no labels, the model scores every text 1/3.
    """
    spark = docs.sparkSession
    deduped_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")) > 0)
    )
    sampled_labels = (
        deduped_labels.toDF("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_documents)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with temporary_tables(spark), shuffles_freed(spark):
        sample = materialize(
            labelled_docs.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        terms, llr = _select_predictive_terms(sample, config.max_features)
        examples = _build_training_examples(sample, terms)
        changes = _count_counterfactual_changes(sample, terms, config.identity_terms)
    weights, bias = fit_paired_logistic(
        examples, changes, (_SIGNIFICANCE_THRESHOLD / llr) ** 2, config.pairing
    )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least 0.5), preserving other columns.

    The score depends only on the full `text`. A null or empty text gets the model's minimum score.
    """
    scored = docs.withColumn("score", _build_score_column(docs.sparkSession, model))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < 0.5)


def is_held_out() -> Column:
    """Return a predicate selecting a deterministic 20% of ids as the holdout set for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model without the holdout labels and score every document."""
    docs = ensure_parallelism(read_documents(spark, folder))
    model = fit_toxicity(docs, read_labels(spark, folder).filter(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    prepare_workers(spark)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [model.scores(texts[row_slice]) for row_slice in bounded_slices(texts)]
            )
        )

    return predict_toxicity("text")


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Tokenize texts into alphanumeric words, and hash the lowercase form and stem of each distinct word."""
    data, offsets = utf8_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    normalized = pa.py_buffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE))
    words = Words.of(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )
    lowercase = pc.utf8_lower(words.vocabulary)
    stems = pc.utf8_slice_codeunits(lowercase, 0, STEM_CHARS).dictionary_encode()
    return words, np.stack(
        [
            hash_strings(lowercase),
            ~hash_strings(stems.dictionary)[stems.indices.to_numpy()],
        ]
    )


def _find_terms_in_texts(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term index) matches in ascending order. `terms` must be sorted."""
    return _match_term_hashes(*_words(texts), terms)


def _match_term_hashes(
    words: Words, hashes: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, pairs = words.rows(), []
    for vocab_hashes in hashes:
        features = look_up(
            terms, np.arange(len(terms), dtype=np.int32), vocab_hashes, -1
        )[words.codes]
        match_idx = np.flatnonzero(features >= 0)
        pairs.append(rows[match_idx].astype(np.int64) << 32 | features[match_idx])
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _select_predictive_terms(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted term hashes most associated with toxic documents, and their log-likelihood ratios (LLR)."""

    def count_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, hashes = _words(batch["text"])
        terms = np.unique(hashes)
        rows, features = _match_term_hashes(words, hashes, terms)
        n_toxic = np.bincount(
            features[batch["toxic"].to_numpy(zero_copy_only=False)[rows]],
            minlength=len(terms),
        )
        yield pa.record_batch(
            {
                "term": terms,
                "n": np.bincount(features, minlength=len(terms)),
                "toxic": n_toxic,
            }
        )

    base_rate = sample.agg(F.expr("(count_if(toxic) + 0.5D) / (count(*) + 1)")).first()[
        0
    ]
    counts = map_text_batches(
        sample, count_terms, "term bigint, n bigint, toxic bigint"
    ).groupBy("term")
    totals = counts.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    n_toxic = F.col("toxic")
    n_benign = F.col("n") - F.col("toxic")
    n = F.col("n")
    llr = n_toxic * F.log(n_toxic / (n * base_rate)) + F.coalesce(
        n_benign * F.log(n_benign / (n * (1 - base_rate))), F.lit(0)
    )
    candidates = totals.filter(
        (n_toxic > 1) & (n_toxic > n * base_rate) & (llr > 1)
    ).select("term", llr.alias("evidence"))
    top_terms = (
        candidates.orderBy(F.desc("evidence"), "term")
        .limit(max_features)
        .toArrow()
        .sort_by("term")
    )
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _build_training_examples(sample: DataFrame, terms: np.ndarray) -> pa.Table:
    """Collect each sampled document's label and `features`. The result holds at most documents * terms indices."""

    def extract_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, features = _find_terms_in_texts(batch["text"], terms)
        feature_lists = build_list_array(
            features.astype(np.int32),
            lengths_to_offsets(np.bincount(rows, minlength=len(batch))),
        )
        yield batch.select(["doc_id", "toxic"]).append_column("features", feature_lists)

    return (
        map_text_batches(
            sample,
            extract_features,
            "doc_id bigint, toxic boolean, features array<int>",
        )
        .toArrow()
        .sort_by("doc_id")
    )


def _count_counterfactual_changes(
    sample: DataFrame, terms: np.ndarray, identity_groups: Sequence[Sequence[str]]
) -> pa.Table:
    """Count counterfactual sentence pairs by the features that the identity term swap `removed` and `added`.

    A swap removes and adds at most one word and one stem, so the identity terms bound the number of distinct changes.
    """
    identity_hashes = np.unique(
        hash_strings(
            pa.array([term for group in identity_groups for term in group], "str")
        )
    )

    def extract_pair_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for doc in batch.take(
            np.unique(_find_terms_in_texts(batch["text"], identity_hashes)[0])
        ).to_pylist():
            pairs = list(
                generate_counterfactual_pairs(
                    doc["text"], identity_groups, turn=doc["doc_id"]
                )
            )
            rows, features = _find_terms_in_texts(
                pa.array([sentence for pair in pairs for sentence in pair], "str"),
                terms,
            )
            feature_lists = build_list_array(
                features.astype(np.int32),
                lengths_to_offsets(np.bincount(rows, minlength=2 * len(pairs))),
            )
            yield pa.record_batch(
                {"before": feature_lists[::2], "after": feature_lists[1::2]}
            )

    pair_features = map_text_batches(
        sample, extract_pair_features, "before array<int>, after array<int>"
    )
    changes = pair_features.selectExpr(
        "array_except(before, after) AS removed", "array_except(after, before) AS added"
    )
    return (
        changes.groupBy("removed", "added")
        .count()
        .orderBy("removed", "added")
        .toArrow()
    )
