"""A binary trie of 64-bit fingerprints, self-joined to find pairs within a Hamming distance."""

from collections.abc import Iterator

import numpy as np

# Node pairs are processed depth-first in batches of at most this size to bound join memory.
_PAIRS_PER_STEP = 2**15


class HammingTrie:
    """Path-compressed tries, one for each run of ``keys``, stored in flat arrays.

    The keys of a run are sorted and distinct, and ``starts`` holds the offset of each run. A node
    represents the keys that share all but their ``open_bits`` lowest bits. ``first`` is the index
    of its first key, and its two children are at ``child`` and ``child + 1``.
    """

    def __init__(self, keys: np.ndarray, starts: np.ndarray):
        self.keys = keys.view(np.uint64)
        low = starts
        high = np.append(starts[1:], len(keys))
        levels, node_count = [], 0
        while len(low):
            open_bits = _bit_length(self.keys[low] ^ self.keys[high - 1])
            is_internal = open_bits > 0
            node_count += len(low)
            levels.append(
                (low, open_bits, node_count + 2 * (np.cumsum(is_internal) - 1))
            )
            low, high = low[is_internal], high[is_internal]
            splits = self._branch_points(low, high, open_bits[is_internal] - 1)
            low = np.stack([low, splits], 1).ravel()
            high = np.stack([splits, high], 1).ravel()
        self.first, self.open_bits, self.child = map(np.concatenate, zip(*levels))

    def self_join(self, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for keys in the same run within Hamming distance ``budget``.

        Any two keys diverge at exactly one node, so traversal starts from each pair of siblings and
        descends both subtrees together. A pair is pruned as soon as the prefix bits fixed by both
        nodes differ in more than ``budget`` positions.
        """
        node_keys = self.keys[self.first]
        left_children = self.child[self.open_bits > 0]
        stack = [(left_children, left_children + 1)]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_STEP:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            left_open_bits = self.open_bits[left]
            right_open_bits = self.open_bits[right]
            suffix_bits = np.maximum(left_open_bits, right_open_bits)
            within_budget = (
                np.bitwise_count((node_keys[left] ^ node_keys[right]) >> suffix_bits)
                <= budget
            )
            is_leaf_match = within_budget & (suffix_bits == 0)
            if is_leaf_match.any():
                yield self.first[left[is_leaf_match]], self.first[right[is_leaf_match]]
            to_expand = np.flatnonzero(within_budget & ~is_leaf_match)
            if len(to_expand):
                left_is_higher = left_open_bits >= right_open_bits
                children = self.child[np.where(left_is_higher, left, right)[to_expand]]
                lower_nodes = np.where(left_is_higher, right, left)[to_expand]
                stack.append(
                    (np.concatenate([children, children + 1]), np.tile(lower_nodes, 2))
                )

    def _branch_points(
        self, low: np.ndarray, high: np.ndarray, bit: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the index of the first key at which ``bit`` changes."""
        left, right = low, high - 1
        while (right - left > 1).any():
            middle = (left + right) // 2
            differs = (self.keys[middle] ^ self.keys[low]) >> bit > 0
            left = np.where(differs, left, middle)
            right = np.where(differs, middle, right)
        return right


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)
