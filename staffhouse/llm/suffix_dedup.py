"""Exact substring deduplication across documents, using a distributed suffix sort.

1. Anchors select the suffixes to sort (`anchors`). Suffixes whose seed (leading bytes) is unique are filtered out.
2. Each task sorts its suffixes and sends a front-coded run to each bucket (`suffix_runs`). Duplicates within a batch
   are resolved map-side, so even a passage found in a third of the corpus is shuffled only once per batch.
3. Each bucket merges its runs with a loser tree (`loser_tree`), producing its partition of the suffix array and the
   longest common prefix (LCP) array, and uses them to find the duplicate windows.
4. The windows are shuffled back to their documents, merged into spans and removed.

Suffixes are bucketed by seed. For hot seeds that would skew a bucket, each window is sorted as a separate suffix and
bucketed by all of its bytes. Hashes are only used to partition and filter; matches are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.llm.anchors import Anchors, find_anchors, hash_bytes, seed_length
from staffhouse.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from staffhouse.llm.corpus import doc_id_or_sentinel, read_documents, text_or_empty
from staffhouse.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    build_packet_batch,
    unpack_all,
)
from staffhouse.llm.repeats import find_repeats
from staffhouse.llm.suffix_runs import Suffixes, merge_to_spans
from staffhouse.llm.tasks import (
    build_list_array,
    map_text_batches,
    ensure_parallelism,
    shuffles_freed,
)
from staffhouse.llm.words import utf8_bytes
from staffhouse.sources.scratch import materialize, new_scratch_folder, temporary_tables

_SUFFIXES_PER_SORT = 100_000


def repeated_spans(
    docs: DataFrame, min_bytes: int = 50, exchange: Exchange | None = None
) -> DataFrame:
    """Find the byte spans covered by substrings of `min_bytes` that also occur in a document with a smaller id.

    Returns one row per affected text: `doc_id`, `text_hash`, and `cuts`, the alternating start and end byte offsets of
    its maximal spans. A null id is returned, and ordered, as the maximum 64-bit integer.
    """
    if not 2 <= min_bytes <= 500:
        raise ValueError("min_bytes must be from 2 to 500")
    spark = docs.sparkSession
    texts = docs.select(doc_id_or_sentinel().alias("doc_id"), "text")
    exchange = exchange or Exchange.sized_for(texts)

    def merge_bucket(runs: list[bytes]) -> pa.RecordBatch:
        return exchange.scatter(_merge_spans(merge_to_spans(runs, min_bytes)))

    def repartition_runs(runs: list[bytes], stride: int) -> pa.RecordBatch:
        return build_packet_batch(
            *zip(*Suffixes.read(runs, min_bytes)[0].sorted().runs(stride))
        )

    output_folder = new_scratch_folder(spark, "repeated-spans")
    with temporary_tables(spark), shuffles_freed(spark):
        repeats = find_repeats(
            texts, partial(_extract_seeds, window=min_bytes), exchange
        )
        hot_seeds = repeats.crowded.toArrow()["key"].to_numpy()
        candidates = texts.join(repeats.places, "doc_id").withColumn(
            "text_hash", F.xxhash64("text")
        )
        build_runs = partial(
            _build_sorted_runs, window=min_bytes, crowded=hot_seeds, exchange=exchange
        )
        packets = materialize(
            map_text_batches(
                candidates, build_runs, f"{PACKET_SCHEMA}, settled boolean"
            )
        )
        merged = exchange.gather(
            [packets.filter("NOT settled")],
            merge_bucket,
            PACKET_SCHEMA,
            repartition_runs,
        )
        spans = merged.union(packets.filter("settled").drop("settled"))
        cuts = exchange.gather(
            [spans],
            _group_cuts_by_text,
            "doc_id bigint, text_hash bigint, cuts array<int>",
        )
        return materialize(cuts, folder=output_folder)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, exchange: Exchange | None = None
) -> DataFrame:
    """Remove the spans found by `repeated_spans`, returning `doc_id`, `n_bytes`, `cuts` and `kept` bytes per input row.

    Texts are compared in full as UTF-8, without normalization. A null text is treated as empty, and texts shorter than
    `min_bytes` are unchanged. Duplicates within a document or between rows with the same id are retained; null ids sort
    last. Other columns are ignored, and empty input gives empty output.
    """
    joined, cuts = _with_cuts(docs.select("doc_id", "text"), min_bytes, exchange)
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    retained_bytes = F.arrow_udf(_concat_retained_bytes, "binary")("text", cuts)
    return joined.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        cuts.alias("cuts"),
        retained_bytes.alias("kept"),
    )


def without_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Deduplicate `text` as in `remove_repeats`, preserving all columns and recomputing `n_chars` if present.

    A multi-byte character split by a span boundary is removed entirely. Documents with all their bytes removed are
    dropped; those that were already null or empty are retained unchanged.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row")).withColumn(
        "row", F.col("row").dropFields("text")
    )
    joined, cuts = _with_cuts(rows, min_bytes, None)
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.arrow_udf(_concat_retained_text, "string")("text", cuts)
    retained = joined.filter(cuts != F.array(F.lit(0), F.octet_length("text")))
    deduped = retained.select(*(column.alias(name) for name, column in columns.items()))
    return (
        deduped.withColumn("n_chars", F.length(text_or_empty()).cast("bigint"))
        if "n_chars" in docs.columns
        else deduped
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's removal counts and retained-bytes SHA-256 after deduplicating 50-byte substrings."""
    return remove_repeats(ensure_parallelism(read_documents(spark, folder))).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "array_size(cuts) div 2 AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _with_cuts(
    docs: DataFrame, min_bytes: int, exchange: Exchange | None
) -> tuple[DataFrame, Column]:
    spans = repeated_spans(docs, min_bytes, exchange).withColumnRenamed(
        "doc_id", "cut_id"
    )
    join_condition = (doc_id_or_sentinel() == F.col("cut_id")) & (
        F.xxhash64("text") == F.col("text_hash")
    )
    return docs.join(spans, join_condition, "left"), F.coalesce(
        "cuts", F.array().cast("array<int>")
    )


def _find_text_anchors(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, Anchors]:
    data, offsets = utf8_bytes(texts)
    data = np.concatenate([data, np.zeros(window + 8, np.uint8)])
    return data, offsets, find_anchors(data, offsets, window)


def _extract_seeds(
    texts: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets, anchors = _find_text_anchors(texts, window)
    return (
        hash_bytes(data, anchors.place, seed_length(window)),
        anchors.row,
        anchors.place - offsets[anchors.row],
    )


def _build_sorted_runs(
    batch: pa.RecordBatch, window: int, crowded: np.ndarray, exchange: Exchange
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs of the suffixes at `places`, and packets of spans resolved map-side (flagged `settled`)."""
    data, offsets, anchors = _find_text_anchors(batch["text"], window)
    positions = (
        offsets[:-1].repeat(batch["places"].value_lengths())
        + batch["places"].flatten().to_numpy()
    )
    is_candidate = np.zeros(len(data), bool)
    # Rows with the same id share one position list, so some may be out of bounds here. Extra suffixes are harmless.
    is_candidate[positions[positions < len(data)]] = True
    doc_ids = batch["doc_id"].to_numpy()
    text_hashes = batch["text_hash"].to_numpy()
    for chunk, keys in _partition_anchors(
        data, anchors[is_candidate[anchors.place]], window, crowded
    ):
        metadata = [
            doc_ids[chunk.row],
            text_hashes[chunk.row],
            chunk.place - offsets[chunk.row],
            exchange.bucket_of(keys),
        ]
        suffixes, spans = Suffixes.at(data, chunk, window, metadata).sorted().settled()
        runs = build_packet_batch(*zip(*suffixes.runs(exchange.first_stride)))
        for is_resolved, packets in (
            (False, runs),
            (True, exchange.scatter(_merge_spans(spans))),
        ):
            yield packets.append_column("settled", pa.repeat(is_resolved, len(packets)))


def _partition_anchors(
    data: np.ndarray, anchors: Anchors, window: int, crowded: np.ndarray
) -> Iterator[tuple[Anchors, np.ndarray]]:
    """Split the anchors into chunks small enough to sort, and yield each chunk with its bucketing keys."""
    seeds = hash_bytes(data, anchors.place, seed_length(window))
    is_hot = np.isin(seeds, crowded)
    regular_anchors = anchors[~is_hot]
    seeds = seeds[~is_hot]
    for start in range(0, len(seeds), _SUFFIXES_PER_SORT):
        yield regular_anchors[start : start + _SUFFIXES_PER_SORT], seeds[
            start : start + _SUFFIXES_PER_SORT
        ]
    hot_anchors = anchors[is_hot]
    for start, end in pairwise(
        run_offsets(
            lengths_to_offsets(hot_anchors.last - hot_anchors.first + 1)[:-1]
            // _SUFFIXES_PER_SORT
        )
    ):
        windows = hot_anchors[start:end].one_per_window()
        yield windows, hash_bytes(data, windows.place, window)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort (doc_id, text_hash, start, end) spans and merge adjacent or overlapping spans within each text."""
    doc_ids, text_hashes, starts, ends = spans[:, np.lexsort(spans[2::-1])]
    group_shifts = (
        offsets_to_row_indices(run_offsets(doc_ids, text_hashes)).astype(np.int64) << 32
    )
    running_max_end = np.maximum.accumulate(ends + group_shifts)
    first_idx = np.flatnonzero(
        starts + group_shifts > np.append(-1, running_max_end)[:-1]
    )
    return np.stack(
        [
            doc_ids[first_idx],
            text_hashes[first_idx],
            starts[first_idx],
            np.maximum.reduceat(ends, first_idx),
        ]
    )


def _group_cuts_by_text(packets: list[bytes]) -> pa.RecordBatch:
    spans = _merge_spans(unpack_all(packets))
    offsets = run_offsets(spans[0], spans[1])
    cuts = build_list_array(spans[2:].T.astype(np.int32).ravel(), 2 * offsets)
    return pa.record_batch(
        {
            "doc_id": spans[0, offsets[:-1]],
            "text_hash": spans[1, offsets[:-1]],
            "cuts": cuts,
        }
    )


def _iter_retained_segments(
    texts: pa.Array, cuts: pa.Array
) -> Iterator[list[bytes] | None]:
    for text, offsets in zip(texts.cast(pa.large_binary()), cuts):
        data, bounds = text.as_py(), [0, *offsets.values.to_numpy().tolist(), None]
        yield (
            None
            if data is None
            else [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        )


def _concat_retained_bytes(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    return pa.array(
        (b"".join(segments or []) for segments in _iter_retained_segments(texts, cuts)),
        pa.binary(),
    )


def _concat_retained_text(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    retained = (
        segments and "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _iter_retained_segments(texts, cuts)
    )
    return pa.array(retained, pa.string())
