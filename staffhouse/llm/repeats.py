"""Find the document positions whose key occurs more than once in the corpus.

Most text is unique. Both deduplication operators use this as a prefilter, at a cost of a few bytes per key, and run
their expensive steps only on the remaining candidates.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staffhouse.llm.arrays import row_sums, run_offsets, mix64
from staffhouse.llm.exchange import PACKET_SCHEMA, Columns, Exchange, unpack_all
from staffhouse.llm.tasks import build_list_array
from staffhouse.sources.scratch import materialize

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Repeats:
    """Sorted duplicate key positions per `doc_id` (`places`), and hot keys that would overload a bucket (`crowded`)."""

    places: DataFrame
    crowded: DataFrame


def find_repeats(
    docs: DataFrame, extract_keys: KeyExtractor, exchange: Exchange
) -> Repeats:
    """Find the positions of duplicate keys in `docs`, which must have a non-null `doc_id` and a `text` column.

    `extract_keys` maps an array of texts to (key, row index, position) arrays. Positions are merged across rows that
    share an ID. A key is hot if it occurs more than 64 times and makes up more than an eighth of its bucket, so each
    bucket has fewer than eight hot keys.
    """

    def build_key_records(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys, row_indices, positions = extract_keys(batch["text"])
        yield _deduplicate_batch_keys(
            keys, batch["doc_id"].to_numpy()[row_indices], positions
        )

    def find_bucket_duplicates(packets: list[bytes]) -> pa.RecordBatch:
        keys, counts, doc_ids, positions = unpack_all(packets)
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        totals = row_sums(counts[order], runs)
        duplicate_indices = order[
            np.repeat(totals > 1, np.diff(runs)) | (counts[order] == 0)
        ]
        duplicate_indices = duplicate_indices[
            np.lexsort([positions[duplicate_indices], doc_ids[duplicate_indices]])
        ]
        output_batch = exchange.scatter(
            [doc_ids[duplicate_indices], positions[duplicate_indices]]
        )
        hot_keys = keys[order[runs[:-1][totals > max(64, totals.sum() // 8)]]]
        hot_key_offsets = np.minimum(np.arange(len(output_batch) + 1), 1) * len(
            hot_keys
        )  # All in the first row.
        return output_batch.append_column(
            "crowded", build_list_array(hot_keys, hot_key_offsets)
        )

    packets_df = exchange.send(docs.select("doc_id", "text"), build_key_records)
    duplicates_df = materialize(
        exchange.gather(
            [packets_df],
            find_bucket_duplicates,
            f"{PACKET_SCHEMA}, crowded array<bigint>",
        )
    )
    positions_df = exchange.gather(
        [duplicates_df],
        _group_positions_by_document,
        "doc_id bigint, places array<int>",
    )
    return Repeats(positions_df, duplicates_df.selectExpr("explode(crowded) AS key"))


def _deduplicate_batch_keys(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> list[np.ndarray]:
    """Pre-aggregate a batch so that one record per key carries the key's count.

    The remaining records are known duplicates and can go to any bucket, so they get count 0 and are rekeyed by document.
    """
    order = np.argsort(keys)
    keys, doc_ids, positions = keys[order], doc_ids[order], positions[order]
    runs = run_offsets(keys)
    counts = np.zeros(len(keys), np.int64)
    counts[runs[:-1]] = np.diff(runs)
    duplicate_indices = np.flatnonzero(counts == 0)
    keys[duplicate_indices] = mix64(doc_ids[duplicate_indices]) >> 40
    order = np.concatenate(
        [runs[:-1], duplicate_indices[np.argsort(keys[duplicate_indices])]]
    )
    return [column[order] for column in (keys, counts, doc_ids, positions)]


def _group_positions_by_document(packets: list[bytes]) -> pa.RecordBatch:
    records = unpack_all(packets)
    records = records[:, np.lexsort(records[::-1])]
    doc_ids, positions = records[:, run_offsets(*records)[:-1]]
    runs = run_offsets(doc_ids)
    return pa.record_batch(
        {
            "doc_id": doc_ids[runs[:-1]],
            "places": build_list_array(positions.astype(np.int32), runs),
        }
    )
