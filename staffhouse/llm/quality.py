"""Filter out documents that are too short, too repetitive, or perplexity outliers for their language.

The filter uses both orders of a Kneser-Ney model. High bigram perplexity indicates common words in unusual sequences.
High continuation perplexity indicates all-caps text and symbol noise, whose words have few distinct predecessors in the
corpus. Low continuation perplexity indicates menus and tables, where separators and filler words replace prose.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffhouse.llm.arrays import row_sums, offsets_to_row_indices, run_offsets, mix64
from staffhouse.llm.corpus import (
    WORD_PATTERN,
    doc_id_or_sentinel,
    read_documents,
    text_or_empty,
)
from staffhouse.llm.exchange import Exchange
from staffhouse.llm.kneser_ney import (
    BigramModel,
    continuation_perplexity,
    count_bigrams,
    compute_total_surprisal,
)
from staffhouse.llm.tasks import map_text_batches, ensure_parallelism, shuffles_freed
from staffhouse.llm.words import Words, utf8_bytes
from staffhouse.operators.lookup import broadcast_if_small, skew_join
from staffhouse.sources.scratch import materialize, new_scratch_folder, temporary_tables

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PERPLEXITY_COLUMNS = ("perplexity", "continuation_perplexity")
THRESHOLD_COLUMNS = ("lowest", "highest", "lowest_continuation", "highest_continuation")
SYMBOLS = b"#*$%&|<>"
_MAX_BROADCAST_ROWS = 100_000
_MIN_SPREAD = 0.1
_METRIC_FIELDS = {"doc_id": "bigint", "lang": "string"} | dict.fromkeys(
    METRIC_COLUMNS, "bigint"
)
_VERDICT_FIELDS = (
    _METRIC_FIELDS
    | {"base_failed": "boolean"}
    | dict.fromkeys(PERPLEXITY_COLUMNS + THRESHOLD_COLUMNS, "double")
    | {"kept": "boolean"}
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules and the per-language perplexity bands.

    Bands are derived from the quartiles of log perplexity over a language's distinct texts that pass the base rules.
    Unlike fixed percentiles, they reject few documents from a clean corpus. The continuation perplexity band extends
    `fence` interquartile ranges below Q1 and above Q3.

    Low bigram perplexity only indicates that a text has duplicates, which deduplication handles, so no lower threshold
    is learned. The upper threshold is Q3 + `above` * (Q3 - median). It uses only the upper half of the distribution,
    whose spread is not inflated by duplicates.

    `bands` maps a language to explicit (lowest, highest) bigram perplexity bounds, replacing all its learned thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    above: float = 2.0
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)


def compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's words, code points in words, `SYMBOLS`, duplicate lines and words in repeated trigrams."""
    words = Words.of(texts)
    vocab_bytes, offsets = utf8_bytes(words.vocabulary)
    symbol_counts = row_sums(
        np.isin(vocab_bytes, np.frombuffer(SYMBOLS, np.uint8)), offsets
    )
    return {
        "n_words": words.counts(),
        "word_chars": row_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.offsets
        ),
        "n_symbols": row_sums(symbol_counts[words.codes], words.offsets),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_trigrams(words),
    }


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row, with the `kept` flag and the metrics and thresholds that determine it.

    The columns are `doc_id`, `lang`, `METRIC_COLUMNS`, `base_failed`, `PERPLEXITY_COLUMNS` from a model trained on all
    documents (see `kneser_ney`), the language's `THRESHOLD_COLUMNS`, and `kept`.

    Texts are not truncated. Null text is treated as empty and fails the base rules. A null language forms its own group.
    Rows with null or duplicate IDs are each scored on their own text. Other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    output_folder = new_scratch_folder(spark, "quality")
    with temporary_tables(spark), shuffles_freed(spark):
        texts_df = _with_doc_key(docs)
        n_bigrams = docs.agg(
            F.sum(F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) + 1)
        ).first()[0]
        if not n_bigrams:
            return spark.createDataFrame([], _to_ddl_schema(_VERDICT_FIELDS))
        model = count_bigrams(texts_df, n_bigrams, Exchange.sized_for(texts_df))
        base_failed_expr = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
        scored_df = materialize(
            _score_texts(texts_df, model).withColumn(
                "base_failed", F.expr(base_failed_expr)
            )
        )
        bands_df = broadcast_if_small(
            materialize(
                _compute_perplexity_bands(scored_df.filter("NOT base_failed"), rules)
            ),
            _MAX_BROADCAST_ROWS,
        )
        passes_filters = F.expr(
            "NOT base_failed AND perplexity BETWEEN lowest AND highest"
            " AND continuation_perplexity BETWEEN lowest_continuation AND highest_continuation"
        )
        evaluated_df = skew_join(scored_df, bands_df, ["lang"], "left").withColumn(
            "kept", passes_filters
        )
        return materialize(evaluated_df.select(*_VERDICT_FIELDS), folder=output_folder)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics and whether it passes the base rules and its language's perplexity bands."""
    evaluated_df = evaluate_quality(ensure_parallelism(read_documents(spark, folder)))
    return evaluated_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", *PERPLEXITY_COLUMNS
    )


def _with_doc_key(docs: DataFrame) -> DataFrame:
    """Add a `doc_key` shared only by identical rows: the ID, which encodes compactly, or a hash for duplicate IDs."""
    texts_df = docs.select(
        doc_id_or_sentinel().alias("doc_key"),
        F.col("doc_id").cast("bigint"),
        "lang",
        "text",
    )
    duplicate_ids_df = materialize(
        texts_df.groupBy("doc_key").count().filter("count > 1")
    )
    joined_df = skew_join(
        texts_df,
        broadcast_if_small(duplicate_ids_df, _MAX_BROADCAST_ROWS),
        ["doc_key"],
        "left",
    )
    row_hash = F.xxhash64("doc_key", F.isnull("lang"), "lang", "text")
    return joined_df.withColumn(
        "doc_key", F.when(F.isnull("count"), F.col("doc_key")).otherwise(row_hash)
    ).drop("count")


def _score_texts(texts_df: DataFrame, model: BigramModel) -> DataFrame:
    """Replace each row's text with its `METRIC_COLUMNS` and `PERPLEXITY_COLUMNS`."""
    model_broadcast = model.shared

    def compute_batch_metrics(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        metrics = compute_text_metrics(batch["text"])
        metrics["continuation_perplexity"] = continuation_perplexity(
            batch, model_broadcast.value
        )
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_key", "doc_id", "lang")} | metrics
        )

    schema = _to_ddl_schema(
        {"doc_key": "bigint"} | _METRIC_FIELDS | {"continuation_perplexity": "double"}
    )
    metrics_df = materialize(map_text_batches(texts_df, compute_batch_metrics, schema))
    prediction_counts_df = metrics_df.groupBy("doc_key").agg(
        F.sum(F.col("n_words") + 1).alias("predictions")
    )
    surprisal_df = prediction_counts_df.join(
        compute_total_surprisal(texts_df, model), "doc_key"
    )
    return skew_join(
        metrics_df,
        surprisal_df.selectExpr("doc_key", "exp(nats / predictions) AS perplexity"),
        ["doc_key"],
    )


def _compute_perplexity_bands(scored_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-language perplexity thresholds from the quartiles of log perplexity.

    Quartiles come from histograms of all documents with 1% bins, at most a few thousand rows per language. Duplicates
    have identical metrics and are counted once, so a heavily duplicated text cannot skew a band.
    """
    distinct_df = scored_df.select(
        "lang", *METRIC_COLUMNS, *PERPLEXITY_COLUMNS
    ).distinct()
    unpivoted_df = distinct_df.selectExpr(
        "lang", "stack(2, 2, perplexity, 1, continuation_perplexity) AS (order, value)"
    )
    histogram_df = unpivoted_df.groupBy(
        "lang", "order", F.round(F.log("value"), 2).alias("level")
    ).count()
    window = Window.partitionBy("lang", "order")
    cumulative_share = F.sum("count").over(window.orderBy("level")) / F.sum(
        "count"
    ).over(window)

    def quartile(ngram_order: int, q: int) -> Column:
        return F.min(
            F.when(
                (F.col("order") == ngram_order) & (F.col("share") >= q / 4),
                F.col("level"),
            )
        )

    def compute_threshold(
        log_perplexity: Column, multiplier: float, spread: Column
    ) -> Column:
        return F.exp(
            log_perplexity + multiplier * F.greatest(spread, F.lit(_MIN_SPREAD))
        )

    thresholds = [
        F.lit(0.0),
        compute_threshold(quartile(2, 3), rules.above, quartile(2, 3) - quartile(2, 2)),
        compute_threshold(
            quartile(1, 1), -rules.fence, quartile(1, 3) - quartile(1, 1)
        ),
        compute_threshold(quartile(1, 3), rules.fence, quartile(1, 3) - quartile(1, 1)),
    ]
    for lang, band in rules.bands.items():
        overrides = (
            F.when(F.col("lang") == lang, float(threshold))
            for threshold in (*band, 0, inf)
        )
        thresholds = list(map(F.coalesce, overrides, thresholds))
    agg_exprs = [
        threshold.alias(name) for name, threshold in zip(THRESHOLD_COLUMNS, thresholds)
    ]
    return (
        histogram_df.withColumn("share", cumulative_share)
        .groupBy("lang")
        .agg(*agg_exprs)
    )


def _to_ddl_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_nonblank = pc.not_equal(pc.ascii_ltrim_whitespace(lines.values), "").to_numpy(
        zero_copy_only=False
    )
    codes = lines.values.dictionary_encode().indices.to_numpy()
    line_keys = np.sort(
        (
            offsets_to_row_indices(lines.offsets.to_numpy()).astype(np.int64) << 32
            | codes
        )[is_nonblank]
    )
    return np.bincount(
        line_keys[1:][line_keys[1:] == line_keys[:-1]] >> 32, minlength=len(texts)
    )


def _count_words_in_repeated_trigrams(words: Words) -> np.ndarray:
    rows = words.rows().astype(np.int64)
    codes = words.codes.astype(np.int64)
    starts = np.flatnonzero(rows[:-2] == rows[2:])
    trigram_hashes = mix64(
        mix64(rows[starts] << 32 | codes[starts])
        + (codes[starts + 1] << 32 | codes[starts + 2])
    )
    order = np.argsort(trigram_hashes)
    counts = np.diff(run_offsets(trigram_hashes[order]))
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[
        starts[order[np.repeat(counts > 1, counts)], None] + np.arange(3)
    ] = True
    return row_sums(in_repeated_trigram, words.offsets)
