"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), for many buckets at once.

Multikey quicksort orders suffixes by their leading bytes. The remaining ties tend to share a long
prefix, which quicksort would scan repeatedly. A blind trie sorts them instead: it stores only the
positions where suffixes diverge, so each suffix is compared in full with just one other. A trie's
depth can reach the size of its group, so quicksort keeps partitioning a group until it is small.

Both phases are vectorised across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
)

SHALLOW_BYTES = 16
MAX_TRIE_SIZE = 48

_KEY_BYTES = 8
_COMPARISON_BATCH_SIZE = 1 << 18
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    text: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Rank suffixes by bucket, then by their first ``depth`` bytes.

    Each suffix must be at least ``depth`` bytes long. Ties share the minimum rank, so sorting by
    rank gives the suffix array.
    """
    order = np.argsort(buckets, kind="stable")
    bounds = _multikey_quicksort(text, starts, order, run_bounds(buckets[order]), depth)
    sizes = np.diff(bounds)
    ranks = np.empty(len(starts), np.int64)
    ranks[order] = np.repeat(bounds[:-1], sizes)
    tied = order[np.repeat(sizes > 1, sizes)]
    if len(tied):
        ranks[tied] += _BlindTries(text, starts[tied], sizes[sizes > 1], depth).ranks()
    return ranks


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    bounds: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Sort each group of ``order`` in place by prefix and return the bounds of the tied runs."""
    keys_at = np.ndarray(max(len(text) - _KEY_BYTES + 1, 0), ">u8", text, strides=1)
    is_bound = np.zeros(len(order) + 1, bool)
    is_bound[bounds] = True
    group_starts = bounds[:-1]
    sizes = np.diff(bounds)
    depths = np.zeros(len(bounds) - 1, np.int64)
    while True:
        use_trie = (depths >= SHALLOW_BYTES) & (sizes <= MAX_TRIE_SIZE)
        unsorted = (sizes > 1) & (depths + _KEY_BYTES <= depth) & ~use_trie
        if not unsorted.any():
            return np.flatnonzero(is_bound)
        group_starts = group_starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(group_starts, sizes)
        group_ids = parent_indices(sizes)
        suffixes = order[positions]
        keys = keys_at[starts[suffixes] + depths[group_ids]].astype(np.uint64)
        pivots = keys[lengths_to_offsets(sizes)[:-1] + sizes // 2][group_ids]
        partitions = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partitions, kind="stable")
        order[positions], partitions = suffixes[permutation], partitions[permutation]
        splits = run_bounds(partitions)
        partitions = partitions[splits[:-1]]
        group_starts = positions[splits[:-1]]
        sizes = np.diff(splits)
        # Only the partition equal to the pivot advances to the next key.
        depths = depths[partitions // 3] + _KEY_BYTES * (partitions % 3 == 1)
        is_bound[group_starts] = True


class _BlindTries:
    """A binary blind trie for each group of suffixes.

    Suffix ``s`` is leaf ``~s``, and inserting it adds internal node ``s``. That node tests bit
    ``_bits[s]`` and has the children ``_links[2 * s]`` and ``_links[2 * s + 1]``. The roots are
    stored at the end of ``_links``.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self._text = text
        self._starts = starts
        self._depth = depth
        group_starts = lengths_to_offsets(sizes)[:-1]
        self._roots = 2 * len(starts) + np.arange(len(sizes))
        self._links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~group_starts]
        )
        self._bits = np.zeros(len(starts), np.int64)
        self._leaves = np.arange(len(starts))
        groups = np.arange(len(sizes))
        for offset in range(1, sizes.max()):
            groups = groups[sizes[groups] > offset]
            self._insert(group_starts[groups] + offset, self._roots[groups])

    def ranks(self) -> np.ndarray:
        """Return each suffix's zero-based rank within its group."""
        count = len(self._starts)
        levels, nodes = [], self._links[self._roots]
        while len(parents := nodes[nodes >= 0]):
            levels.append(
                (parents, self._links[2 * parents], self._links[2 * parents + 1])
            )
            nodes = np.concatenate(levels[-1][1:])
        # Internal nodes index these arrays from the start; negative leaf ids index from the end.
        subtree_sizes = np.bincount(2 * count + ~self._leaves, minlength=2 * count)
        ranks = np.zeros(2 * count, np.int64)
        for parents, left, right in reversed(levels):
            subtree_sizes[parents] = subtree_sizes[left] + subtree_sizes[right]
        for parents, left, right in levels:
            ranks[left], ranks[right] = (
                ranks[parents],
                ranks[parents] + subtree_sizes[left],
            )
        return ranks[~self._leaves]

    def _insert(self, suffixes: np.ndarray, roots: np.ndarray) -> None:
        max_bits = np.full(len(suffixes), 8 * self._depth)
        nearest = ~self._links[self._descend(suffixes, roots, max_bits)]
        bits = self._first_difference(suffixes, nearest)
        is_duplicate = bits < 0
        self._leaves[suffixes[is_duplicate]] = nearest[is_duplicate]
        suffixes = suffixes[~is_duplicate]
        bits = bits[~is_duplicate]
        links = self._descend(suffixes, roots[~is_duplicate], bits)
        sides = self._bit(suffixes, bits)
        self._bits[suffixes] = bits
        self._links[2 * suffixes + sides] = ~suffixes
        self._links[2 * suffixes + 1 - sides] = self._links[links]
        self._links[links] = suffixes

    def _descend(
        self, suffixes: np.ndarray, roots: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the link each suffix reaches by traversing nodes that test a bit below its limit."""
        links = roots.copy()
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._links[links[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bit(suffixes[active], self._bits[nodes])
        return links

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._text[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7))
        ) & 1

    def _first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first differing bit for each pair of suffixes, or -1 if equal."""
        prefixes = sliding_window_view(self._text, self._depth)
        bits = np.empty(len(left), np.int64)
        step = max(1, _COMPARISON_BATCH_SIZE // self._depth)
        for start in range(0, len(left), step):
            batch = slice(start, start + step)
            diffs = (
                prefixes[self._starts[left[batch]]]
                ^ prefixes[self._starts[right[batch]]]
            )
            byte_index = (diffs != 0).argmax(axis=1)
            first_diff = diffs[np.arange(len(byte_index)), byte_index]
            bits[batch] = np.where(
                first_diff, 8 * byte_index + _LEADING_ZEROS[first_diff], -1
            )
        return bits
