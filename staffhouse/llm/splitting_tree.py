"""Distribute exact per-source block quotas across shards, equivalent to a global shuffle of all blocks.

The shards are the leaves of a binary tree. At each node, the number of blocks per source that go to the left subtree is
sampled from the multivariate hypergeometric distribution with a node-specific seed. Any task can therefore compute a
shard's allocation from its root-to-leaf path alone, and the results are consistent across tasks.
"""

import numpy as np

from staffhouse.llm.arrays import mix64

_NUMPY_POPULATION_LIMIT = 10**9


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement from category `counts` of any size; return counts per category.

    Above NumPy's population limit, each item is first selected independently at the target rate. The small surplus or
    shortfall is then corrected by repeated sampling, which keeps every subset of `sample_size` items equally likely.
    """
    total = int(counts.sum())
    if total < _NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(counts, sample_size)
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def get_shard_draw_ranges(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of the shard's draws per source. Shard sizes differ by at most one block."""
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    counts = quotas
    low, high = 0, num_shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total * middle // num_shards - total * low // num_shards
        left_counts = draw_without_replacement(
            np.random.default_rng([seed, low, high]), counts, left_size
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            starts = starts + left_counts
            counts = counts - left_counts
    return starts, counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed permutation of range(size), without materializing the permutation.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in range.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    permuted = indices.copy()
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (mix64(key + 4 * right + round_index) & mask)
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted
