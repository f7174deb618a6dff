"""Tree split selection from histograms by node, feature and bin, which are additive across blocks of rows.

Each histogram entry is a complex number, so one addition updates both the total row weight (the real part) and the
weighted target sum (the imaginary part).
"""

import gc
import sys
from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
NO_SPLIT = BINS - 1

# Residuals are quantized to multiples of this step, which sum exactly, so row order does not affect the model.
RESIDUAL_STEP = 2.0**-20

# Within a task, each entry is packed into one integer for faster addition: the row count in the low COUNT_BITS bits and
# the quantized residual above them. A residual is at most 2**22 steps, so its sum fits as long as the count does.
COUNT_BITS = 20

# A worker exceeds this number of long-lived objects only after importing a large module.
MAX_COLLECTED_OBJECTS = 10_000

# After freeing a buffer of this size, the C allocator reuses smaller buffers instead of requesting new pages each time.
REUSED_BYTES = 30_000_000

# A block of rows: bin indices with shape (features, rows), labels, and the row hashes used for deterministic sampling.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# For each tree level, every node's split feature and split bin (the last bin that goes left). The children of node n
# are nodes 2n and 2n + 1 of the next level; a leaf is marked NO_SPLIT and routes all of its rows to the left.
Levels = tuple[tuple[np.ndarray, np.ndarray], ...]

# Maps a feature and a split bin to a bitmask over a block's rows, with bits set for the rows that go right.
SplitMaskFn = Callable[[int, int], np.ndarray]


class Tree(NamedTuple):
    """A decision tree: the levels split so far, and the weight and target sums of the nodes below the last level."""

    levels: Levels = ()
    sums: np.ndarray | None = None


def means(sums: np.ndarray) -> np.ndarray:
    """Return the mean target of each entry, or 0.0 for entries with no rows."""
    return sums.imag / np.maximum(sums.real, 1)


def hash_to_uniform(hashes: np.ndarray, salt: int) -> np.ndarray:
    """Map each row hash to a uniform 16-bit value that depends only on the hash and salt, not on partitioning."""
    return (hashes * np.uint32(salt | 1)) >> 16


def configure_worker() -> None:
    """Prepare a Python worker for thousands of short tasks.

    Workers run garbage collection after every task. Unless imported modules are frozen, that takes as long as the
    aggregation itself.
    """
    if len(gc.get_objects(generation=2)) > MAX_COLLECTED_OBJECTS:
        gc.freeze()
        np.empty(REUSED_BYTES, np.uint8)


def make_split_mask_fn(bins: np.ndarray) -> SplitMaskFn:
    """Return a memoized split mask function for a block, so each mask is computed once across all nodes and trees."""
    return cache(lambda feature, split_bin: np.packbits(bins[feature] > split_bin))


def assign_nodes(
    levels: Levels, bins: np.ndarray, split_mask_fn: SplitMaskFn | None = None
) -> np.ndarray:
    """Return the node that each row reaches below the last level. Node membership is tracked with bitmasks."""
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(levels) - 1))
    node_masks = np.packbits(nodes == 0)[None]
    split_mask_fn = split_mask_fn or make_split_mask_fn(bins)
    for features, split_bins in levels:
        right_masks = np.array(
            list(map(split_mask_fn, features.tolist(), split_bins.tolist()))
        )
        right_masks &= node_masks
        nodes += nodes + np.unpackbits(
            np.bitwise_or.reduce(right_masks), count=len(nodes)
        )
        node_masks = np.hstack([node_masks ^ right_masks, right_masks]).reshape(
            2 * len(right_masks), -1
        )
    return nodes


def compute_label_weights(
    block: Block, nodes: np.ndarray, feature_subsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build a histogram by candidate feature, node, label and bin, weighting each row by its entry in ``counts``."""
    bins, labels, _ = block
    row_indices = np.flatnonzero(counts > 0)
    nodes = nodes.take(row_indices).astype(np.intp)
    row_weights = counts.take(row_indices).astype(np.int64)
    offsets = (2 * nodes + labels.take(row_indices)) * BINS
    weights = np.zeros((*feature_subsets.T.shape, 2, BINS), np.int64)
    for histogram, feature_offsets in zip(
        weights, feature_subsets.T * len(labels), strict=True
    ):
        flat_indices = feature_offsets.take(nodes)
        flat_indices += row_indices
        np.add.at(
            histogram.ravel(),
            np.add(offsets, bins.take(flat_indices), out=flat_indices),
            row_weights,
        )
    return weights


def weights_to_sums(weights: np.ndarray) -> np.ndarray:
    """Convert the output of :func:`compute_label_weights` to complex sums by node, candidate feature and bin."""
    return (weights.sum(axis=2) + 1j * weights[:, :, 1]).swapaxes(0, 1)


def residual_sums(
    blocks: Iterable[tuple[Block, np.ndarray, np.ndarray]],
    width: int,
    levels: Levels,
    wanted: np.ndarray,
    scale: float,
) -> np.ndarray:
    """Sum scaled log loss residuals by node, feature and bin, for the node that ``wanted`` selects per sibling pair.

    Each block has ``width`` features and comes with its margins and row sampling mask. Features are aggregated in
    pairs using joint 2D histograms, which halves the work per row. A block must have fewer than
    ``2**COUNT_BITS`` rows.
    """
    n_pairs = (width + 1) // 2
    n_nodes = int(wanted.sum())
    pair_histograms = np.zeros((n_pairs, n_nodes, BINS, BINS), np.int64)
    pending_rows = 0
    sums = np.zeros((width, n_nodes, BINS), complex)
    index_dtype = np.min_scalar_type(n_nodes * BINS**2 - 1)

    def unpack_histograms() -> np.ndarray:
        packed = np.concatenate(
            [
                pair_histograms[: width - n_pairs].sum(axis=3),
                pair_histograms.sum(axis=2),
            ]
        )
        return packed % 2**COUNT_BITS + 1j * RESIDUAL_STEP * (packed >> COUNT_BITS)

    for (bins, labels, _), margins, sample_mask in blocks:
        nodes = assign_nodes(levels, bins)
        row_indices = np.flatnonzero(
            wanted.take(nodes) & sample_mask if levels else sample_mask
        )
        if pending_rows + len(row_indices) >= 2**COUNT_BITS:
            sums += unpack_histograms()
            pair_histograms[:], pending_rows = 0, 0
        pending_rows += len(row_indices)

        signs = 2.0 * labels.take(row_indices) - 1
        residuals = scale * signs / (1 + np.exp(2 * signs * margins.take(row_indices)))
        packed_values = (
            np.rint(residuals / RESIDUAL_STEP).astype(np.int64) << COUNT_BITS
        ) + 1
        offsets = (nodes >> 1).astype(index_dtype) * BINS**2
        for histogram, first_bins, second_bins in zip(
            pair_histograms, bins[:n_pairs], bins[-n_pairs:], strict=True
        ):
            flat_indices = first_bins.astype(index_dtype)
            flat_indices *= BINS
            flat_indices += second_bins
            flat_indices += offsets
            np.add.at(
                histogram.ravel(),
                flat_indices.take(row_indices).astype(np.intp),
                packed_values,
            )
    return (sums + unpack_histograms()).swapaxes(0, 1)


def grow_level(
    tree: Tree, histograms: np.ndarray, feature_subsets: np.ndarray, min_rows: int
) -> Tree:
    """Return the tree with one more level, choosing the split with the largest variance reduction at each node.

    For binary labels, this is also the split with the largest reduction in Gini impurity.
    """
    left = histograms.cumsum(axis=2)
    right = left[:, :, -1:] - left
    is_valid = np.minimum(left.real, right.real) >= min_rows
    if tree.levels:
        is_valid[np.repeat(tree.levels[-1][1] == NO_SPLIT, 2)] = False
    gains = (
        is_valid * left.real * right.real * (means(left) - means(right)) ** 2
    ).reshape(len(histograms), -1)
    subset_indices, split_bins = np.divmod(gains.argmax(axis=1), BINS)
    nodes = np.arange(len(histograms))
    split_bins = np.where(gains.max(axis=1) > 0, split_bins, NO_SPLIT).astype(np.uint8)
    child_sums = np.column_stack(
        [
            left[nodes, subset_indices, split_bins],
            right[nodes, subset_indices, split_bins],
        ]
    ).ravel()
    return Tree(
        (*tree.levels, (feature_subsets[nodes, subset_indices], split_bins)), child_sums
    )
