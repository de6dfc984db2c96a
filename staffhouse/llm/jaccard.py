"""Exact near-duplicate detection: a self-join of documents on the Jaccard similarity of their word shingles.

With A the incidence matrix of documents by shingles, the overlap of every pair is an entry of A·Aᵀ. The product is
computed block by block, skipping blocks where set-size bounds rule out a link (a pair that meets the threshold):

* Identical sets are deduplicated into one row. A row is pruned unless enough of its shingles occur elsewhere.
* `jaccard_blocks` partitions the remaining rows into blocks and selects the block pairs to multiply.
* Each product (`sparse_product`) emits link counts and a spanning forest, never the pairs themselves.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    mix64,
)
from staffhouse.llm.corpus import doc_id_or_sentinel, read_documents
from staffhouse.llm.exchange import Exchange
from staffhouse.llm.jaccard_blocks import link_similar_sets
from staffhouse.llm.repeats import find_repeats
from staffhouse.llm.sparse_product import IncidenceMatrix
from staffhouse.llm.tasks import (
    build_list_array,
    map_text_batches,
    ensure_parallelism,
    shuffles_freed,
)
from staffhouse.llm.words import Words
from staffhouse.operators.graph import connected_components
from staffhouse.operators.lookup import HotKeys, broadcast_if_small, skew_join
from staffhouse.sources.scratch import materialize, new_scratch_folder, temporary_tables

SHINGLES_PER_BLOCK = 200_000
_MAX_BROADCAST_IDS = 500_000


def build_shingle_sets(texts: pa.Array, words_per_shingle: int = 5) -> IncidenceMatrix:
    """Return each text's distinct shingles as sorted 64-bit hashes, lower-casing A-Z. A short text is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    counts = words.counts()
    padded_offsets = lengths_to_offsets(counts + words_per_shingle)
    padded = np.zeros(padded_offsets[-1] + words_per_shingle, np.int64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = words.hashes()
    hashes = np.zeros(padded_offsets[-1], np.int64)
    for shift in range(words_per_shingle):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])

    shingle_counts = np.where(
        counts > 0, np.maximum(counts - words_per_shingle + 1, 1), 0
    )
    hashes = hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_indices = run_offsets(hashes, offsets_to_row_indices(offsets))[:-1]
    return IncidenceMatrix(
        hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)
    )


def cluster_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 5,
    percent: int = 80,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`, and find connected components.

    Returns one row per input row: `doc_id`; `n_shingles`; `component_id`, the minimum id in its cluster, including its
    own; `n_links`, the number of other rows it is linked to; and, to disambiguate rows with the same id, `text_hash`
    and a `class_key` shared by the linked rows of a cluster. Shingles are compared by 64-bit hashes.

    A null text or one without words has no shingles and no links. Repeated rows count as ordinary duplicates, and null
    ids sort last. Texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    spark = docs.sparkSession
    texts = docs.select(
        doc_id_or_sentinel().alias("doc_id"),
        F.col("doc_id").cast("bigint").alias("given_id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    output_folder = new_scratch_folder(spark, "similarity-classes")
    with temporary_tables(spark), shuffles_freed(spark):
        doc_digests = materialize(
            _with_shingle_sets(texts, words_per_shingle, shingles=False)
        )
        candidates = materialize(
            _find_candidate_sets(texts, doc_digests, words_per_shingle, percent)
        )
        links = materialize(link_similar_sets(candidates, percent, block_shingles))
        return materialize(
            _assign_components(doc_digests, candidates, links), folder=output_folder
        )


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the lowest id in each cluster from `cluster_near_duplicates`, preserving all columns.

    Texts without words never count as duplicates and are all kept. If rows tie for the lowest id, only one is kept.
    """
    clusters = cluster_near_duplicates(docs, words_per_shingle, percent).filter(
        "n_links > 0"
    )
    linked = clusters.groupBy("class_key", "doc_id", "text_hash").agg(
        F.count("*").alias("rows")
    )
    canonical = linked.groupBy("class_key").agg(
        F.min(F.struct(doc_id_or_sentinel(), "text_hash")).alias("first")
    )
    is_canonical = F.struct(doc_id_or_sentinel(), "text_hash") == F.col("first")
    flagged = skew_join(linked, canonical, ["class_key"]).select(
        "doc_id", "text_hash", "rows", is_canonical.alias("stays")
    )
    flagged = materialize(flagged.filter("NOT stays OR rows > 1"))

    def join_docs(keys_df: DataFrame, how: str) -> DataFrame:
        keys_df = broadcast_if_small(keys_df, _MAX_BROADCAST_IDS)
        condition = docs["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
            F.xxhash64(docs["text"]) == keys_df["text_hash"]
        )
        return docs.join(keys_df, condition, how)

    unique_docs = join_docs(flagged, "left_anti")
    repeated_canonical = flagged.filter("stays")
    if repeated_canonical.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_docs(repeated_canonical, "left_semi").dropDuplicates(["doc_id", "text"])
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles and an 80% threshold."""
    clusters = cluster_near_duplicates(
        ensure_parallelism(read_documents(spark, folder))
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def _with_shingle_sets(
    texts: DataFrame, words_per_shingle: int, shingles: bool
) -> DataFrame:
    """Replace `text` with its shingle set's size `n`, its 128-bit digest `row` and, optionally, its `shingles`."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sets = build_shingle_sets(batch["text"], words_per_shingle)
        digests = pa.array(
            map(xxhash.xxh3_128_digest, np.split(sets.columns, sets.offsets[1:-1])),
            pa.binary(),
        )
        result = (
            batch.drop_columns("text")
            .append_column("row", digests)
            .append_column("n", pa.array(sets.sizes()))
        )
        yield (
            result.append_column(
                "shingles", build_list_array(sets.columns, sets.offsets)
            )
            if shingles
            else result
        )

    schema = "doc_id bigint, given_id bigint, text_hash bigint, row binary, n bigint"
    return map_text_batches(
        texts,
        shingle_batch,
        f"{schema}, shingles array<bigint>" if shingles else schema,
    )


def _find_candidate_sets(
    texts: DataFrame, doc_digests: DataFrame, words_per_shingle: int, percent: int
) -> DataFrame:
    """Return the distinct sets with at least `percent` shared shingles, with their `copies` and minimum `doc_id`."""

    def extract_keys(batch: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sets = build_shingle_sets(batch, words_per_shingle)
        return (
            sets.columns,
            offsets_to_row_indices(sets.offsets),
            concat_ranges(np.zeros(len(batch), np.int64), sets.sizes()),
        )

    repeats = find_repeats(texts, extract_keys, Exchange.sized_for(texts))
    shared_counts = repeats.places.select(
        "doc_id", F.array_size("places").alias("shared")
    )
    candidates = doc_digests.join(shared_counts, "doc_id").filter(
        100 * F.col("shared").cast("bigint") >= percent * F.col("n")
    )
    sets = candidates.groupBy("row").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"),
        F.count("*").alias("copies"),
    )
    sets = materialize(sets.select("row", "first.*", "copies"))
    canonical_keys = broadcast_if_small(
        sets.select("doc_id", "text_hash"), _MAX_BROADCAST_IDS
    )
    canonical_texts = texts.join(
        canonical_keys, ["doc_id", "text_hash"], "left_semi"
    ).select(*texts.columns)
    shingled = _with_shingle_sets(
        canonical_texts, words_per_shingle, shingles=True
    ).select("row", "n", "shingles")
    return shingled.dropDuplicates(["row"]).join(sets.drop("text_hash"), "row")


def _assign_components(
    doc_digests: DataFrame, candidates: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("row", "root")).selectExpr(
        "node AS row", "component"
    )
    link_counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    sets = materialize(
        candidates.join(components, "row", "left")
        .join(link_counts, "row", "left")
        .selectExpr(
            "row",
            "doc_id",
            "copies",
            "coalesce(component, row) AS class_key",
            "copies - 1 + nvl(links, 0) AS n_links",
        )
    )
    clusters = materialize(
        sets.groupBy("class_key").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("count")
        )
    )
    clustered_sets = skew_join(
        sets.drop("doc_id"),
        clusters,
        ["class_key"],
        hot=HotKeys.from_counts(clusters, ["class_key"]),
    )
    joined = skew_join(
        doc_digests,
        clustered_sets,
        ["row"],
        "left",
        hot=HotKeys.from_counts(sets, ["row"], "copies"),
    )
    return joined.selectExpr(
        "given_id AS doc_id",
        "n AS n_shingles",
        "if(least_id < doc_id, least_id, given_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
        "text_hash",
        "class_key",
    )
