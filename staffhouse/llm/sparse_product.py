"""Multiply two blocks of a sparse incidence matrix, filtering on the fly to pairs that meet a similarity threshold."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from staffhouse.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)

_STRIP_CELLS = 2_000_000
_DENSE_SHARE = 1 / 256


@dataclass(frozen=True)
class IncidenceMatrix:
    """A binary matrix in CSR format: row `i` has ones in `columns[offsets[i]:offsets[i + 1]]`."""

    columns: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def iter_overlap_strips(
    left: IncidenceMatrix, right: IncidenceMatrix
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `left @ right.T` in memory-bounded row strips, as (first row index, strip) pairs.

    Rare columns are accumulated entry by entry. Columns that are frequent in both blocks, as with near-duplicates,
    use dense matrix multiplication instead.
    """
    order = np.argsort(right.columns)
    postings = right.columns[order]
    right_rows = offsets_to_row_indices(right.offsets)[order]
    columns, column_indices, left_counts = np.unique(
        left.columns, return_inverse=True, return_counts=True
    )
    starts = np.searchsorted(postings, columns)
    right_counts = np.searchsorted(postings, columns, side="right") - starts

    pair_counts = left_counts * right_counts
    dense_columns = np.flatnonzero(pair_counts > _DENSE_SHARE * len(left) * len(right))
    dense_columns = dense_columns[
        np.argsort(-pair_counts[dense_columns])[
            : 8 * _STRIP_CELLS // max(len(left), len(right))
        ]
    ]
    dense_right = np.zeros((len(dense_columns), len(right)), np.float32)
    dense_right[
        offsets_to_row_indices(lengths_to_offsets(right_counts[dense_columns])),
        right_rows[concat_ranges(starts[dense_columns], right_counts[dense_columns])],
    ] = 1
    dense_indices = np.full(len(columns), len(dense_columns))
    dense_indices[dense_columns] = np.arange(len(dense_columns))
    right_counts[dense_columns] = 0

    left_rows = offsets_to_row_indices(left.offsets)
    cumulative_cost = lengths_to_offsets(
        row_sums(right_counts[column_indices], left.offsets) + len(right)
    )
    for start_row, end_row in pairwise(
        run_offsets(cumulative_cost[:-1] // _STRIP_CELLS)
    ):
        entries = slice(left.offsets[start_row], left.offsets[end_row])
        rows = left_rows[entries] - start_row
        strip_columns = column_indices[entries]
        match_counts = right_counts[strip_columns]
        pairs = (
            np.repeat(rows * len(right), match_counts)
            + right_rows[concat_ranges(starts[strip_columns], match_counts)]
        )
        overlaps = np.bincount(
            pairs, minlength=(end_row - start_row) * len(right)
        ).reshape(-1, len(right))
        dense_left = np.zeros((end_row - start_row, len(dense_columns) + 1), np.float32)
        dense_left[rows, dense_indices[strip_columns]] = 1
        yield start_row, overlaps + (dense_left[:, :-1] @ dense_right).astype(np.int64)


def summarize_links(
    left: IncidenceMatrix,
    right: IncidenceMatrix | None,
    doc_counts: np.ndarray,
    clique_ids: np.ndarray,
    threshold_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Link rows of `left` to rows of `right` whose Jaccard similarity is at least `threshold_percent`.

    If `right` is None, `left` is self-joined. Rows are indexed consecutively across both blocks, and row `i` represents
    `doc_counts[i]` documents. Returns each row's linked document count and the smallest row index in its connected
    component. Pairs that share a clique ID other than -1 are already accounted for and are skipped.
    """
    other, right_offset = (left, 0) if right is None else (right, len(left))
    left_sizes = left.sizes()
    right_sizes = other.sizes()
    link_counts = np.zeros(len(doc_counts), np.int64)
    roots = np.arange(len(doc_counts))
    for start_row, overlaps in iter_overlap_strips(left, other):
        size_sums = (
            left_sizes[start_row : start_row + len(overlaps), None] + right_sizes
        )
        src, dst = np.nonzero(
            (100 + threshold_percent) * overlaps >= threshold_percent * size_sums
        )
        src, dst = src + start_row, dst + right_offset
        is_new_link = (src < dst) & (
            (clique_ids[src] != clique_ids[dst]) | (clique_ids[src] < 0)
        )
        src, dst = src[is_new_link], dst[is_new_link]
        np.add.at(link_counts, src, doc_counts[dst])
        np.add.at(link_counts, dst, doc_counts[src])
        roots = _union_components(roots, src, dst)
    return link_counts, roots


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components of each (`src`, `dst`) edge under their smallest root, with full path compression."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
