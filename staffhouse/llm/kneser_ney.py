"""A sharded bigram language model with interpolated modified Kneser-Ney smoothing.

The estimates follow Chen and Goodman, "An empirical study of smoothing techniques for language modeling", 1998:

    P(w | v) = (c(vw) - D(c(vw)) + reserve(v) * lower(w)) / c(v)

D is one of three discounts, `reserve(v)` is the total mass discounted from bigrams with context v, and `lower(w)` is
the similarly discounted fraction of distinct bigrams that end in w, interpolated with a uniform distribution.

Each word is hashed with its language to `WORD_BITS` bits, and a bigram is two such hashes. The per-word statistics are
therefore bounded in size and are broadcast, along with the most frequent bigrams (at most `1 / COMMON_SHARE`).
All other bigrams stay in their shard as sorted arrays, and lookup requests are shuffled to them.

The model scores the corpus it was trained on. A bigram that is not found must therefore have occurred exactly once, so
shards need not store singletons. It also follows that duplicate texts lower each other's perplexity. They add no
distinct bigrams, though, so they do not affect the *continuation perplexity*, the perplexity under `lower` alone.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from staffhouse.llm.arrays import (
    look_up,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
    mix64,
    sum_by_key,
)
from staffhouse.llm.exchange import (
    PACKET_SCHEMA,
    Columns,
    Exchange,
    pack,
    build_packet_batch,
    unpack,
    unpack_all,
)
from staffhouse.llm.words import Words, hash_strings
from staffhouse.sources.scratch import materialize, new_scratch_folder, temporary_tables

WORD_BITS = 22
COMMON_SHARE = 1e-6
# Log probabilities are summed as fixed-point integers so that results do not depend on partitioning.
UNITS_PER_NAT = 1024

_WORD_SLOTS = 1 << WORD_BITS
_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])


def extract_bigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram keys and offsets for each `text` and `lang`, with a boundary token at both ends of a text."""
    words = Words.of(batch["text"])
    offsets = lengths_to_offsets(words.counts() + 1)
    lang_hashes = hash_strings(batch["lang"].fill_null(""))[
        offsets_to_row_indices(offsets)
    ]
    targets = mix64(np.insert(words.hashes(), words.offsets[1:], 0) + lang_hashes) & (
        _WORD_SLOTS - 1
    )
    contexts = np.roll(targets, 1)
    contexts[offsets[:-1]] = targets[offsets[1:] - 1]
    return contexts << WORD_BITS | targets, offsets


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the frequencies of counts 1, 2, 3 and 4.

    Falls back to fixed discounts if the corpus is too small or atypical to give positive estimates.
    """
    n = np.asarray(count_of_counts, float)
    if not n.all():
        return _FALLBACK_DISCOUNTS
    estimates = (
        np.arange(1, 4) - np.arange(2, 5) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    )
    return np.append(0, estimates) if (estimates > 0).all() else _FALLBACK_DISCOUNTS


class WordTable:
    """Context count, backoff mass and lower-order probability for each word, sorted by word hash."""

    def __init__(self, packets: Sequence[bytes], bigram_discounts: np.ndarray):
        """Build the table from packets of `_compute_word_statistics` output and the bigram discounts."""
        columns = [], [], [], []
        for words, totals, n1, n2, n3_plus, predecessors in map(unpack, packets):
            backoff_mass = (
                bigram_discounts[1] * n1
                + bigram_discounts[2] * n2
                + bigram_discounts[3] * n3_plus
            )
            for column, values in zip(
                columns, (words, totals, backoff_mass, predecessors)
            ):
                column.append(values.astype(np.float32))
        order = np.argsort(np.concatenate(columns[0]))
        words, self.totals, self.reserves, predecessors = (
            np.concatenate(column)[order] for column in columns
        )
        predecessors = predecessors.astype(np.int64)
        word_discounts = discounts(_count_of_counts(predecessors))[
            np.minimum(predecessors, 3)
        ]
        self.lower = (
            (predecessors - word_discounts + word_discounts.mean()) / predecessors.sum()
        ).astype(np.float32)
        self.words = words.astype(np.int32)
        self.discounts = bigram_discounts

    def surprise(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the fixed-point surprisal, -log P, of bigrams with the given `counts`."""
        word_index = self._places()
        contexts = word_index[keys >> WORD_BITS]
        targets = word_index[keys & (_WORD_SLOTS - 1)]
        discounted_counts = counts - self.discounts[np.minimum(counts, 3)]
        probabilities = (
            discounted_counts + self.reserves[contexts] * self.lower[targets]
        ) / self.totals[contexts]
        return _quantize_surprisal(probabilities)

    def continuation_surprise(self, keys: np.ndarray) -> np.ndarray:
        """Return the fixed-point -log lower(w) for the second word of each bigram."""
        return _quantize_surprisal(self.lower[self._places()[keys & (_WORD_SLOTS - 1)]])

    def _places(self) -> np.ndarray:
        word_index = np.zeros(_WORD_SLOTS, np.int32)
        word_index[self.words] = np.arange(len(self.words), dtype=np.int32)
        return word_index


@dataclass(frozen=True)
class BroadcastCounts:
    """Broadcast model state: packets of `words` and of `common` bigrams, which each worker unpacks once."""

    words: Sequence[bytes]
    common: Sequence[bytes]
    discounts: np.ndarray

    @cached_property
    def word_table(self) -> WordTable:
        return WordTable(self.words, self.discounts)

    @cached_property
    def common_surprise(self) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = _merge_packet_counts(self.common)
        return keys, self.word_table.surprise(keys, counts)


@dataclass(frozen=True)
class BigramModel:
    """A trained model. `shards` holds packets of the sorted (bigram, count) pairs not broadcast in `shared`."""

    shared: Broadcast[BroadcastCounts]
    shards: DataFrame
    exchange: Exchange


def count_bigrams(docs: DataFrame, n_bigrams: int, exchange: Exchange) -> BigramModel:
    """Count all `n_bigrams` in non-empty `docs` (`text`, `lang`), pre-aggregating each batch before the shuffle."""
    common_threshold = max(COMMON_SHARE * n_bigrams, 2)

    def count_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        keys = np.sort(extract_bigrams(batch)[0])
        runs = run_offsets(keys)
        yield keys[runs[:-1]], np.diff(runs)

    def aggregate_bucket(packets: list[bytes]) -> pa.RecordBatch:
        keys, counts = sum_by_key(*unpack_all(packets))
        is_common = counts >= common_threshold
        is_sharded = (counts > 1) & (counts < common_threshold)
        outputs = {
            "shard": exchange.scatter([keys[is_sharded], counts[is_sharded]]),
            "words": exchange.scatter(_compute_word_statistics(keys, counts)),
            "common": _build_single_packet_batch([keys[is_common], counts[is_common]]),
            "counts": _build_single_packet_batch(
                [np.arange(1, 5), _count_of_counts(counts)]
            ),
        }
        return pa.concat_batches(
            [
                rows.append_column("kind", pa.repeat(k, len(rows)))
                for k, rows in outputs.items()
            ]
        )

    def merge_word_stats(packets: list[bytes]) -> pa.RecordBatch:
        return _build_single_packet_batch(sum_by_key(*unpack_all(packets)))

    partial_counts = exchange.send(docs.select("lang", "text"), count_batch)
    model_folder = new_scratch_folder(docs.sparkSession, "bigrams")
    with temporary_tables(docs.sparkSession):
        aggregated = materialize(
            exchange.gather(
                [partial_counts], aggregate_bucket, f"{PACKET_SCHEMA}, kind string"
            )
        )
        shards, words, common, counts = (
            aggregated.filter(f"kind = '{k}'")
            for k in ("shard", "words", "common", "counts")
        )
        bigram_discounts = discounts(_merge_packet_counts(_collect_packets(counts))[1])
        broadcast_counts = BroadcastCounts(
            _collect_packets(exchange.gather([words], merge_word_stats, PACKET_SCHEMA)),
            _collect_packets(common),
            bigram_discounts,
        )
        shards = materialize(shards, folder=model_folder)
    return BigramModel(
        docs.sparkSession.sparkContext.broadcast(broadcast_counts), shards, exchange
    )


def compute_total_surprisal(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Sum -log P over the `text` of each `doc_key`, in `nats`. The model must have been trained on these rows."""
    exchange = model.exchange
    broadcast_counts = model.shared

    def build_requests(batch: pa.RecordBatch) -> Iterator[Columns]:
        """Score common bigrams locally and emit lookups for the rest. Local sums are sent encoded as negative keys."""
        keys, offsets = extract_bigrams(batch)
        order = np.argsort(keys)
        keys = keys[order]
        doc_keys = batch["doc_key"].to_numpy()[offsets_to_row_indices(offsets)[order]]
        surprisal = look_up(*broadcast_counts.value.common_surprise, keys, -1)
        scored_doc_keys, partial_sums = sum_by_key(
            doc_keys[surprisal >= 0], surprisal[surprisal >= 0]
        )
        yield keys[surprisal < 0], doc_keys[surprisal < 0]
        yield ~(partial_sums << 16 | mix64(scored_doc_keys) & 0xFFFF), scored_doc_keys

    def score_requests(requests: list[bytes], shard: list[bytes]) -> pa.RecordBatch:
        shard_counts = _merge_packet_counts(shard)
        partial_sums = []
        for start in range(0, len(requests), chunk_size := len(requests) // 4 + 1):
            keys, doc_keys = unpack_all(requests[start : start + chunk_size])
            surprisal, is_lookup = ~keys >> 16, keys >= 0
            surprisal[is_lookup] = broadcast_counts.value.word_table.surprise(
                keys[is_lookup], look_up(*shard_counts, keys[is_lookup], 1)
            )
            partial_sums.append(sum_by_key(doc_keys, surprisal))
        return exchange.scatter(sum_by_key(*np.hstack(partial_sums)))

    def sum_scores(packets: list[bytes]) -> pa.RecordBatch:
        doc_keys, surprisal = sum_by_key(*unpack_all(packets))
        return pa.record_batch({"doc_key": doc_keys, "nats": surprisal / UNITS_PER_NAT})

    requests = exchange.send(docs.select("doc_key", "lang", "text"), build_requests)
    partial_scores = exchange.gather(
        [requests, model.shards], score_requests, PACKET_SCHEMA
    )
    return exchange.gather([partial_scores], sum_scores, "doc_key bigint, nats double")


def continuation_perplexity(
    batch: pa.RecordBatch, broadcast_counts: BroadcastCounts
) -> np.ndarray:
    """Compute the lower-order perplexity of each `text` in its `lang`. No shard lookups are needed."""
    keys, offsets = extract_bigrams(batch)
    return np.exp(
        row_sums(broadcast_counts.word_table.continuation_surprise(keys), offsets)
        / np.diff(offsets)
        / UNITS_PER_NAT
    )


def _quantize_surprisal(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-UNITS_PER_NAT * np.log(probabilities)).astype(np.int64)


def _compute_word_statistics(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Count each word's occurrences as a context, its successors seen 1, 2 and 3+ times, and its predecessors."""
    contexts, *context_stats = sum_by_key(
        keys >> WORD_BITS, counts, counts == 1, counts == 2, counts > 2
    )
    targets, predecessors = sum_by_key(
        keys & (_WORD_SLOTS - 1), np.ones(len(keys), bool)
    )
    columns = [np.pad(column, (0, len(targets))) for column in context_stats] + [
        np.pad(predecessors, (len(contexts), 0))
    ]
    return sum_by_key(np.append(contexts, targets), *columns)


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _build_single_packet_batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    return (
        build_packet_batch([0], [pack(columns)])
        if len(columns[0])
        else build_packet_batch([], [])
    )


def _merge_packet_counts(packets: Sequence[bytes]) -> Columns:
    return sum_by_key(*unpack_all(packets)) if packets else np.zeros((2, 0), np.int64)


def _collect_packets(packets: DataFrame) -> list[bytes]:
    return [row.packet for row in packets.select("packet").collect()]
