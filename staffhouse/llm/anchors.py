"""Select the subset of a text's suffixes that must be sorted to find every repeated window.

Each window selects an *anchor*: the position with the minimum hash of the next eight bytes (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). The choice depends only on the window's bytes, so identical windows select the same relative
position and no repeat is missed. Adjacent windows usually share an anchor, which leaves about one suffix in thirteen
for 50-byte windows.
"""

from dataclasses import dataclass

import numpy as np

from staffhouse.llm.arrays import concat_ranges, run_offsets, mix64

_CHUNK_SIZE = 60_000


@dataclass(frozen=True)
class Anchors:
    """Anchor positions and the ranges of windows that selected them.

    The windows of text `row` starting at `first` through `last` are anchored at `place`. Positions are byte offsets
    into the concatenation of all texts.
    """

    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "Anchors":
        return Anchors(
            self.place[index], self.first[index], self.last[index], self.row[index]
        )

    def one_per_window(self) -> "Anchors":
        """Return the same windows, each anchored at its own start position."""
        window_counts = self.last - self.first + 1
        starts = concat_ranges(self.first, window_counts)
        return Anchors(starts, starts, starts, np.repeat(self.row, window_counts))


def seed_length(window: int) -> int:
    """Return the number of bytes, starting at an anchor, guaranteed to lie within every window that selected it."""
    return (window + 1) // 2


def find_anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> Anchors:
    """Find the anchors of all windows within a single text. `data` needs `window` + 8 bytes of trailing padding."""
    n_candidates = window - seed_length(window) + 1
    uint64_view = _sliding_uint64_view(data)
    mask = _low_bytes_mask(seed_length(window))
    position_chunks = [np.zeros(0, np.int64)]
    first_start_chunks = [np.zeros(0, np.int64)]
    for start in range(0, offsets[-1], _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, offsets[-1])
        hashes = (
            (uint64_view[start : end + n_candidates - 1] & mask)
            * np.uint64(0x9E3779B97F4A7C15)
        ) >> np.uint64(48)
        minima = _sliding_minimum(
            hashes.astype(np.uint32) << 16 | np.arange(len(hashes), dtype=np.uint32),
            n_candidates,
        )
        run_starts = run_offsets(minima)[:-1]
        position_chunks.append((minima[run_starts] & 0xFFFF).astype(np.int64) + start)
        first_start_chunks.append(run_starts + start)
    positions = np.concatenate(position_chunks)
    first_starts = np.concatenate(first_start_chunks)
    distinct_indices = run_offsets(positions)[:-1]
    positions = positions[distinct_indices]
    first_starts = first_starts[distinct_indices]
    row_indices = np.searchsorted(offsets[:-1], positions, side="right") - 1
    last_starts = np.minimum(
        np.append(first_starts, offsets[-1])[1:] - 1, offsets[row_indices + 1] - window
    )
    first_starts = np.maximum(first_starts, offsets[row_indices])
    return Anchors(positions, first_starts, last_starts, row_indices)[
        first_starts <= last_starts
    ]


def hash_bytes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes at each start offset."""
    uint64_view = _sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.int64)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes
            + (uint64_view[starts + offset] & _low_bytes_mask(length - offset)).view(
                np.int64
            )
        )
    return hashes


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each position as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _low_bytes_mask(n_bytes: int) -> np.uint64:
    return np.uint64(256 ** min(n_bytes, 8) - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
