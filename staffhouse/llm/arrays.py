"""NumPy helpers for ragged arrays, stored as a flat array of values plus row offsets."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each row, or 0 for an empty row."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs over which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order, followed by each column's sum per key."""
    order = np.argsort(keys)
    keys = keys[order]
    group_offsets = run_offsets(keys)
    return [
        keys[group_offsets[:-1]],
        *(row_sums(column[order], group_offsets) for column in columns),
    ]


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Return the value for each query key, or `default` if missing. Uses binary search, so `keys` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers, using the SplitMix64 finalizer constants."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)
