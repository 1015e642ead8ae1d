"""Hamming-distance self-join using binary tries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallyweir.llm.linkage import Pairs

# Node pairs are traversed depth-first in batches of this size to bound the join's memory usage.
_FRONTIER_SIZE = 1 << 16


class TrieForest:
    """One path-compressed binary trie per row of distinct, ascending, unsigned 64-bit keys.

    Each node covers a range of keys and stores their common bit prefix. An internal node has two
    children with consecutive ids, one for each value of the next bit.
    """

    def __init__(self, keys: np.ndarray, offsets: np.ndarray):
        self._roots = np.arange(len(offsets) - 1)
        first, last = offsets[:-1], offsets[1:] - 1
        levels, n_nodes = [], len(first)
        while len(first):
            suffix_mask = _smear_bits_right(keys[first] ^ keys[last])
            is_internal = suffix_mask > 0
            levels.append(
                (first, ~suffix_mask, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            first = first[is_internal]
            last = last[is_internal]
            suffix_mask = suffix_mask[is_internal]
            split = _bisect_by_bit(keys, first, last, suffix_mask ^ (suffix_mask >> 1))
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
            n_nodes += len(first)
        self._first, self._known, self._child = map(np.concatenate, zip(*levels))
        self._prefix = keys[self._first]

    def close_pairs(self, radius: int) -> Iterator[Pairs]:
        """Yield index pairs of all keys in the same trie within Hamming distance ``radius``."""
        stack = [(self._roots, self._roots)]
        while stack:
            left, right = stack.pop()
            prefix_mask = self._known[left] & self._known[right]
            distances = np.bitwise_count(
                (self._prefix[left] ^ self._prefix[right]) & prefix_mask
            )
            in_radius = distances <= radius
            both_leaves = ~prefix_mask == 0
            is_match = in_radius & both_leaves & (left != right)
            if is_match.any():
                yield self._first[left[is_match]], self._first[right[is_match]]
            left, right = self._descend(
                left[in_radius & ~both_leaves], right[in_radius & ~both_leaves]
            )
            for start in range(0, len(left), _FRONTIER_SIZE):
                stack.append(
                    (
                        left[start : start + _FRONTIER_SIZE],
                        right[start : start + _FRONTIER_SIZE],
                    )
                )

    def _descend(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Expand the shallower node of each pair. A self-pair expands into three child pairs."""
        is_self_pair = left == right
        self_child = self._child[left[is_self_pair]]
        left = left[~is_self_pair]
        right = right[~is_self_pair]
        expand_left = self._known[left] <= self._known[right]
        child = self._child[np.where(expand_left, left, right)]
        deeper = np.where(expand_left, right, left)
        return (
            np.concatenate([self_child, self_child, self_child + 1, child, child + 1]),
            np.concatenate(
                [self_child, self_child + 1, self_child + 1, deeper, deeper]
            ),
        )


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    """Set all bits below the most significant set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> shift)
    return values


def _bisect_by_bit(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray
) -> np.ndarray:
    """Binary search each range for the first key with ``bit`` set.

    The bit must be unset in ``keys[low]`` and set in ``keys[high]``.
    """
    while (high - low > 1).any():
        mid = (low + high) // 2
        is_set = keys[mid] & bit > 0
        low = np.where(is_set, low, mid)
        high = np.where(is_set, mid, high)
    return high
