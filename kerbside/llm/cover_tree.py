"""Cover trees over unit vectors, with dual-tree search for pairs above a cosine threshold.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor", 2006. The metric is
Euclidean distance, which for unit vectors is ``sqrt(2 - 2 cos)``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from kerbside.llm.arrays import expand_ranges

# Safety margin on distance bounds, so rounding error never causes a pair to be pruned or accepted.
TOLERANCE = 1e-6
_DIAMETER = 2.0
_LEAVES_PER_NODE = 16
_BLOCK_SIZE = 128


class CoverTree(NamedTuple):
    """A cover tree stored as flat arrays; node 0 is the root.

    ``order`` permutes the vectors so that each node covers ``order[start:stop]``. The first is the
    node's centre, and the rest lie within ``radius``. ``children`` is the child count and ``child``
    indexes the first child, which shares the centre. A leaf holds one vector and is its own child.
    """

    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero rows in float64, prescaling to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_tree(points: np.ndarray) -> CoverTree:
    """Build a cover tree over unit vectors breadth-first, halving the covering radius per level."""
    order = np.arange(len(points))
    queue, nodes = [(0, len(points), _DIAMETER)], []
    for node, (start, stop, scale) in enumerate(queue):
        if stop - start == 1:
            nodes.append((start, stop, 0.0, node, 1))
            continue
        members = points[order[start:stop]]
        radius = distance((members @ members[0]).min())
        if stop - start <= _LEAVES_PER_NODE or radius < TOLERANCE:
            sizes = np.ones(stop - start, np.int64)
        else:
            while scale >= radius:
                scale /= 2
            centres = _assign_centres(members, scale)
            order[start:stop] = order[start:stop][np.argsort(centres, kind="stable")]
            sizes = np.unique_counts(centres).counts
        nodes.append((start, stop, radius, len(queue), len(sizes)))
        ends = start + np.cumsum(sizes)
        queue += [
            (end - size, end, scale) for end, size in zip(ends.tolist(), sizes.tolist())
        ]
    return CoverTree(order, *map(np.array, zip(*nodes)))


def find_similar_node_pairs(
    left: CoverTree,
    left_points: np.ndarray,
    right: CoverTree,
    right_points: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose vector pairs all have cosine similarity >= ``threshold``.

    Each matching vector pair is covered by exactly one node pair. In a self-join (``left is
    right``), this includes self-pairs, and each unordered pair appears only once.

    Both trees are traversed together. A node pair is pruned if it is entirely beyond the distance
    threshold, emitted if it is entirely within it, and otherwise expanded into its children.
    """
    max_distance = distance(threshold)
    root = np.zeros(1, np.int64)
    stack = [iter([(root, root, np.ones((1, 1), bool))])]
    while stack:
        block = next(stack[-1], None)
        if block is None:
            stack.pop()
            continue
        rows, columns, candidate_mask = block
        if left is right:
            candidate_mask &= left.start[rows, None] <= right.start[columns]
        centres = left_points[left.order[left.start[rows]]]
        cosines = centres @ right_points[right.order[right.start[columns]]].T
        prune_distance = (
            max_distance + TOLERANCE + left.radius[rows, None] + right.radius[columns]
        )
        row, column = np.nonzero(
            candidate_mask & (2 - 2 * cosines <= prune_distance**2)
        )

        left_nodes = rows[row]
        right_nodes = columns[column]
        cosine = cosines[row, column]
        both_leaves = (left.child[left_nodes] == left_nodes) & (
            right.child[right_nodes] == right_nodes
        )
        all_within = (
            distance(cosine) + left.radius[left_nodes] + right.radius[right_nodes]
            <= max_distance - TOLERANCE
        )
        is_match = np.where(both_leaves, cosine >= threshold, all_within)
        if is_match.any():
            yield left_nodes[is_match], right_nodes[is_match]
        should_expand = ~is_match & ~both_leaves
        if should_expand.any():
            stack.append(
                _iter_child_blocks(
                    left, left_nodes[should_expand], right, right_nodes[should_expand]
                )
            )


def _iter_child_blocks(
    left: CoverTree, left_nodes: np.ndarray, right: CoverTree, right_nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the children of node pairs as (rows, columns, mask) blocks, one per matrix product."""
    (left_parents, row), (right_parents, column) = np.unique_inverse(
        left_nodes
    ), np.unique_inverse(right_nodes)
    pair_mask = np.zeros((len(left_parents), len(right_parents)), bool)
    pair_mask[row, column] = True
    parent_rows, rows = expand_ranges(
        left.child[left_parents], left.children[left_parents]
    )
    parent_columns, columns = expand_ranges(
        right.child[right_parents], right.children[right_parents]
    )
    for block_start in range(0, len(rows), _BLOCK_SIZE):
        block = slice(block_start, block_start + _BLOCK_SIZE)
        candidate_mask = pair_mask[parent_rows[block]]
        column_mask = candidate_mask.any(axis=0)[parent_columns]
        yield rows[block], columns[column_mask], candidate_mask.take(
            parent_columns[column_mask], axis=1
        )


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a centre within ``radius``, either itself or an earlier point.

    Centres are chosen greedily, so they are more than ``radius`` apart.
    """
    min_cosine = 1 - radius**2 / 2
    centres = np.arange(len(points))
    unassigned = np.arange(len(points))
    while len(unassigned):
        candidates = unassigned[:_BLOCK_SIZE]
        unassigned = unassigned[_BLOCK_SIZE:]
        covers = np.triu(points[candidates] @ points[candidates].T >= min_cosine, 1)
        is_centre = np.ones(len(candidates), bool)
        for index in np.flatnonzero(covers.any(axis=1)):
            if is_centre[index]:
                centres[candidates[is_centre & covers[index]]] = candidates[index]
                is_centre &= ~covers[index]
        cosines = points[unassigned] @ points[candidates[is_centre]].T
        covered = cosines.max(axis=1) >= min_cosine
        centres[unassigned[covered]] = candidates[is_centre][
            cosines[covered].argmax(axis=1)
        ]
        unassigned = unassigned[~covered]
    return centres
