"""NumPy and Arrow helpers for executor-side processing and model fitting."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 2**20
_WHITESPACE_PATTERN = re.compile(rb"\s")
_MAX_CHILDREN = 32


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap the slices of ``data`` between ``offsets`` as a zero-copy Arrow binary array."""
    byte_offsets = offsets.astype(np.int64, copy=False) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_batch_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` each, to bound per-batch memory use."""
    starts = get_bytes_and_offsets(texts)[1][:-1]
    split_indices = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (slice(*span) for span in pairwise([0, *split_indices.tolist(), len(texts)]))


def iter_text_blocks(
    text: bytes, delimiter: re.Pattern[bytes] = _WHITESPACE_PATTERN
) -> Iterator[bytes]:
    """Split text at ``delimiter`` into blocks of about 1 MiB to bound memory use when tokenising."""
    start = 0
    while match := delimiter.search(text, start + _BLOCK_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )


def spanning_forest(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the parent array of a forest with one tree per connected component.

    Edges are merged incrementally, so memory scales with nodes rather than edges. A root is its
    own parent. Fan-out is capped so that no node becomes a hot key when the trees are joined.
    """
    roots = np.arange(num_nodes)
    pending = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for left, right in edge_batches:
        if num_pending >= num_nodes:
            roots = _merge(roots, np.hstack(pending))
            pending = []
            num_pending = 0
        pending.append(np.stack([left, right]))
        num_pending += len(left)
    roots = _merge(roots, np.hstack(pending))

    order = roots.argsort(stable=True)
    parents = np.empty_like(roots)
    tree_starts = np.searchsorted(roots[order], roots[order])
    parents[order] = order[
        tree_starts + (np.arange(num_nodes) - tree_starts) // _MAX_CHILDREN
    ]
    return parents


def _merge(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def sigmoid(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.multiply(values, 0.5, out=out)
    np.tanh(result, out=result)
    result += 1
    result *= 0.5
    return result


def optimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
    project: Callable[[], object] | None = None,
) -> None:
    """Optimise ``parameters`` in place with Adam, decaying the learning rate linearly to zero.

    ``project`` is called after each step to enforce the parameter bounds.
    """
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / steps)
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
        if project:
            project()
