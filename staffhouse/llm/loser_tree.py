"""K-way merge of sorted string runs, using a loser tree that tracks longest common prefixes (LCPs) to skip them.

The method follows Bingmann, Eberle and Sanders, "Engineering parallel string sorting", 2017.
"""

from collections.abc import Sequence
from itertools import pairwise

_EXHAUSTED = -1


def merge_runs(
    strings: bytes, width: int, lcps: Sequence[int], run_offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge sorted runs of `width`-byte strings stored contiguously in `strings`.

    `lcps[i]` is the LCP length of string `i` and its predecessor in the same run, or 0 for the first string of a run.
    Returns the string indices in sorted order and the LCP array for that order.

    Each node stores the loser of its last comparison and its LCP with the winner. Along the path of the most recently
    emitted string, all LCPs are relative to that string, as is the LCP of its successor. The string with the longer
    LCP wins without a byte comparison; on a tie, the comparison resumes after the common prefix.
    """
    n_leaves = 1 << max(len(run_offsets) - 2, 0).bit_length()
    heads, ends = [0] * n_leaves, [0] * n_leaves
    for run, (start, end) in enumerate(pairwise(run_offsets)):
        heads[run], ends[run] = start, end
    losers = [None] * n_leaves
    loser_lcps = [0] * n_leaves

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        """Propagate a run's head towards the root. During initialisation, it stops at the first empty node."""
        node = (n_leaves + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _EXHAUSTED:
                offset = heads[run] * width
                other_offset = heads[other_run] * width
                suffix = int.from_bytes(strings[offset + lcp : offset + width])
                other_suffix = int.from_bytes(
                    strings[other_offset + lcp : other_offset + width]
                )
                loser_lcps[node] = width - (
                    (suffix ^ other_suffix).bit_length() + 7 >> 3
                )
                if other_suffix < suffix:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    for run in range(n_leaves):
        winner, lcp = sift_up(run, 0 if heads[run] < ends[run] else _EXHAUSTED)
    order, merged_lcps = [], []
    while lcp != _EXHAUSTED:
        order.append(heads[winner])
        merged_lcps.append(lcp)
        heads[winner] = head = heads[winner] + 1
        winner, lcp = sift_up(winner, lcps[head] if head < ends[winner] else _EXHAUSTED)
    return order, merged_lcps
