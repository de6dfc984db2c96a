"""Build sorted, front-coded runs of suffixes and merge them to find duplicate windows.

Each suffix is stored as a fixed-width *context*: `window` bytes starting at the anchor, then the bytes before the
anchor in reverse order, then the minimum and maximum *lookback* (how many bytes before the anchor one of its windows
starts). Bytes outside all of its windows are zeroed. LCP stands for longest common prefix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from staffhouse.llm.anchors import Anchors, seed_length
from staffhouse.llm.arrays import concat_ranges, offsets_to_row_indices, run_offsets
from staffhouse.llm.exchange import pack, unpack
from staffhouse.llm.loser_tree import merge_runs

CONTEXT, DOC_ID, TEXT_HASH, PLACE, BUCKET = range(5)
_LEAST, _MOST = -2, -1


@dataclass(frozen=True)
class Suffixes:
    """Suffix `contexts` and their occurrences. The five rows of `owners` give each occurrence's context and location."""

    window: int
    contexts: np.ndarray
    owners: np.ndarray

    @classmethod
    def at(
        cls,
        data: np.ndarray,
        anchors: Anchors,
        window: int,
        metadata: Sequence[np.ndarray],
    ) -> "Suffixes":
        """Build the suffixes at the given anchors. `metadata` supplies rows `DOC_ID` through `BUCKET` of `owners`."""
        lookback_limit = window - seed_length(window)
        min_lookback = anchors.place - anchors.last
        max_lookback = anchors.place - anchors.first
        after = sliding_window_view(data, window)[anchors.place] * (
            np.arange(window) < window - min_lookback[:, None]
        )
        before = data[anchors.place[:, None] - np.arange(1, lookback_limit + 1)] * (
            np.arange(lookback_limit) < max_lookback[:, None]
        )
        contexts = np.column_stack(
            [
                after,
                before,
                min_lookback.astype(np.uint8),
                max_lookback.astype(np.uint8),
            ]
        )
        return cls(window, contexts, np.stack([np.arange(len(contexts)), *metadata]))

    @classmethod
    def read(
        cls, runs: Sequence[bytes], window: int
    ) -> tuple["Suffixes", np.ndarray, np.ndarray]:
        """Decode and concatenate runs. Return the suffixes, the LCP lengths of adjacent contexts, and the run offsets."""
        tails, occurrences, lcp, offsets = [], [], [], [0]
        for run in runs:
            records_end = 4 + int.from_bytes(run[:4])
            records = unpack(run[4:records_end])
            lcp.append(records[-1, run_offsets(records[CONTEXT])[:-1]].astype(np.int16))
            records[CONTEXT] += offsets[-1]
            occurrences.append(records[:-1])
            offsets.append(offsets[-1] + len(lcp[-1]))
            tails.append(zstandard.decompress(run[records_end:]))
        lcp = np.concatenate(lcp)
        contexts = np.zeros((len(lcp), 2 * window - seed_length(window) + 2), np.uint8)
        contexts[np.arange(contexts.shape[1], dtype=np.int16) >= lcp[:, None]] = (
            np.frombuffer(b"".join(tails), "u1")
        )
        rows_to_fill = np.arange(len(lcp))
        for column in range(lcp.max()):
            rows_to_fill = rows_to_fill[lcp[rows_to_fill] > column]
            block_offsets = run_offsets(rows_to_fill - np.arange(len(rows_to_fill)))
            source_rows = rows_to_fill[block_offsets[:-1]] - 1
            contexts[rows_to_fill, column] = np.repeat(
                contexts[source_rows, column], np.diff(block_offsets)
            )
        return (
            cls(window, contexts, np.concatenate(occurrences, axis=1)),
            lcp,
            np.array(offsets),
        )

    def sorted(self) -> "Suffixes":
        """Return a copy with the contexts deduplicated and sorted ascending, and the occurrences ordered by context."""
        strings = self.contexts.view(f"S{self.contexts.shape[1]}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            strings, return_index=True, return_inverse=True
        )
        occurrences = np.vstack([inverse_idx[self.owners[CONTEXT]], self.owners[1:]])
        return Suffixes(
            self.window,
            self.contexts[unique_idx],
            occurrences[:, np.argsort(occurrences[CONTEXT], kind="stable")],
        )

    def settled(self) -> tuple["Suffixes", np.ndarray]:
        """Keep each sorted context's occurrences in its earliest document, and return the rest as duplicate spans."""
        offsets = run_offsets(self.owners[CONTEXT])
        is_duplicate = self.owners[DOC_ID] > np.repeat(
            np.minimum.reduceat(self.owners[DOC_ID], offsets[:-1]), np.diff(offsets)
        )
        min_lookback, max_lookback = self.contexts[
            self.owners[CONTEXT, is_duplicate], _LEAST:
        ].T
        spans = self._spans(self.owners[:, is_duplicate], min_lookback, max_lookback)
        return (
            Suffixes(self.window, self.contexts, self.owners[:, ~is_duplicate]),
            spans,
        )

    def runs(self, stride: int) -> Iterator[tuple[int, bytes]]:
        """Encode sorted suffixes as one run per `stride` buckets. Each context omits its LCP with the previous one."""
        targets = self.owners[BUCKET] // stride
        order = np.argsort(targets, kind="stable")
        for indices in np.split(order, run_offsets(targets[order])[1:-1]):
            occurrences = self.owners[:, indices]
            offsets = run_offsets(occurrences[CONTEXT])
            contexts = self.contexts[occurrences[CONTEXT, offsets[:-1]]]
            context_idx = offsets_to_row_indices(offsets)
            lcp = _common_prefix_lengths(contexts)
            tails = contexts[np.arange(contexts.shape[1]) >= lcp[:, None]]
            records = pack([context_idx, *occurrences[1:], lcp[context_idx]])
            yield targets[indices[0]], len(records).to_bytes(
                4
            ) + records + zstandard.compress(tails, 1)

    def _spans(
        self,
        occurrences: np.ndarray,
        min_lookback: np.ndarray,
        max_lookback: np.ndarray,
    ) -> np.ndarray:
        """Return (doc_id, text_hash, start, end) spans covering each occurrence's windows in the lookback range."""
        return np.stack(
            [
                occurrences[DOC_ID],
                occurrences[TEXT_HASH],
                occurrences[PLACE] - max_lookback,
                occurrences[PLACE] + self.window - min_lookback,
            ]
        )

    def repeated_spans(self, order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return the spans of windows that also occur in an earlier document, given the suffix and LCP arrays."""
        offsets = run_offsets(self.owners[CONTEXT])
        min_doc_ids = np.minimum.reduceat(self.owners[DOC_ID], offsets[:-1])
        is_duplicate = np.zeros(
            (len(order), self.window - seed_length(self.window) + 3), np.int8
        )
        for lookback, context_idx in _find_repeated_windows(
            self.contexts[order], lcp, min_doc_ids[order], self.window
        ):
            is_duplicate[order[context_idx], lookback + 1] = 1
        edges = np.diff(is_duplicate, axis=1)
        (context_idx, min_lookback), max_lookback = (
            np.nonzero(edges == 1),
            np.nonzero(edges == -1)[1] - 1,
        )
        counts = np.diff(offsets)[context_idx]
        occurrences = self.owners[:, concat_ranges(offsets[context_idx], counts)]
        return np.hstack(
            [
                self.settled()[1],
                self._spans(
                    occurrences,
                    np.repeat(min_lookback, counts),
                    np.repeat(max_lookback, counts),
                ),
            ]
        )


def merge_to_spans(runs: Sequence[bytes], window: int) -> np.ndarray:
    """Merge the runs of one bucket and return its duplicate spans as (doc_id, text_hash, start, end)."""
    suffixes, lcp, offsets = Suffixes.read(runs, window)
    merged = merge_runs(
        suffixes.contexts.tobytes(),
        suffixes.contexts.shape[1],
        lcp.tolist(),
        offsets.tolist(),
    )
    return suffixes.repeated_spans(*map(np.array, merged))


def _find_repeated_windows(
    contexts: np.ndarray, lcp: np.ndarray, doc_ids: np.ndarray, window: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each lookback with the indices of the sorted contexts whose window there occurs in an earlier document.

    Two windows at the same lookback are equal if the minimum LCP between their suffixes covers the bytes from the
    anchor onward, and the same holds for the reversed bytes before their anchors, sorted separately.
    """
    lookback_limit = window - seed_length(window)
    reverse_bytes = np.ascontiguousarray(contexts[:, window : window + lookback_limit])
    reverse_order = np.argsort(reverse_bytes.view(f"S{lookback_limit}").ravel())
    reverse_lcp = _common_prefix_lengths(reverse_bytes[reverse_order])
    reverse_rank = np.argsort(reverse_order)
    min_lookback = contexts[:, _LEAST].copy()
    max_lookback = contexts[:, _MOST].copy()
    for lookback in range(lookback_limit + 1):
        candidates = np.flatnonzero(
            (min_lookback <= lookback) & (lookback <= max_lookback)
        )
        forward_groups = np.cumsum(lcp < window - lookback)[candidates]
        group_keys = (
            forward_groups * (len(contexts) + 1)
            + np.cumsum(reverse_lcp < lookback)[reverse_rank[candidates]]
        )
        order = np.argsort(group_keys, kind="stable")
        candidates = candidates[order]
        offsets = run_offsets(group_keys[order])
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids[candidates], offsets[:-1]), np.diff(offsets)
        )
        yield lookback, candidates[doc_ids[candidates] > min_doc_ids]


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)
