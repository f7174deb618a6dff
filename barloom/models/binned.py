"""Histogram-based training of tree ensembles on large datasets, with MLlib's semantics but far cheaper passes.

Rows are cached as blocks with one byte per feature. For each tree level, Spark aggregates histograms by node, feature
and bin across all blocks, and the splits are selected from the aggregated histograms.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

from barloom.functions.frames import project
from barloom.functions.sql import quoted
from barloom.models import splitting
from barloom.models.mllib_files import Ensemble, to_mllib_model
from barloom.models.splitting import BINS, Block, Tree
from barloom.operators.splits import SplitTable
from barloom.sources.storage import checkpoint_dataframe, remove_checkpoint_at_exit

# A block fits in the CPU cache during aggregation. With 23 features, a full task reads up to 260 MB per pass.
ROWS_PER_BLOCK = 50_000
MAX_ROWS_PER_TASK = 4_000_000

# Only the bin edges are computed from a sample. MLlib does the same, with 10,000 rows.
EDGE_SAMPLE_ROWS = 50_000

TREES_PER_PASS = 50
MAX_SUMS_PER_MERGE = 64

# Lookup table from a uniform 16-bit value to a row's bootstrap count: the quantiles of a Poisson(1) distribution.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def fit_binned(
    estimator: GBTClassifier | RandomForestClassifier, table: SplitTable
) -> Ensemble:
    """Fit the estimator on all training rows and return an MLlib model. The result is independent of partitioning."""
    # MLlib validates parameters on transfer to the JVM, which would otherwise happen only after training.
    estimator._transfer_params_to_java()

    seed = estimator.getSeed()
    with table.prepared.setdefault(("blocks", seed), _SharedBlockCache()).held(
        table, seed
    ) as (blocks, edges):
        fit_trees = (
            _boosted_trees
            if isinstance(estimator, GBTClassifier)
            else _fit_forest_trees
        )
        trees = list(
            fit_trees(
                blocks, len(edges), estimator, np.random.default_rng(seed % 2**64)
            )
        )
    return to_mllib_model(table.rows.sparkSession, estimator, trees, edges)


class _SharedBlockCache:
    """Reference-counted block cache for one table and seed. Rows are binned once and cached while any fit is running.

    A block is cached on the executor that first reads it, so all blocks are materialized before any fit occupies a
    core. Otherwise they would be skewed towards executors with idle cores, which would be stragglers in every pass.
    """

    def __init__(self):
        self._lock, self._fits = Lock(), 0
        self._stored = None
        self._cached = None
        self._edges = None

    @contextmanager
    def held(
        self, table: SplitTable, seed: int
    ) -> Iterator[tuple[RDD, list[np.ndarray]]]:
        """Yield the cached blocks and their bin edges for the duration of one fit."""
        try:
            with self._lock:
                self._fits += 1
                if self._stored is None:
                    self._stored, self._edges = _build_binned_blocks(table, seed)
                if self._cached is None:
                    self._cached = _cached(self._stored)
                    self._cached.count()
            yield self._cached, self._edges
        finally:
            with self._lock:
                self._fits -= 1
                if not self._fits and self._cached is not None:
                    self._cached.unpersist()
                    self._cached = None


def _build_binned_blocks(table: SplitTable, seed: int) -> tuple[RDD, list[np.ndarray]]:
    """Return all training rows as binned blocks, along with each feature's bin edges."""
    train_df = table.part("train")
    columns = [*table.features, "signal"]
    keys = [name for name in ("symbol", "bar_no", "date") if name in train_df.columns]
    rows = project(
        train_df,
        columns,
        {"_hash": f"xxhash64({seed}, {', '.join(map(quoted, keys + columns))})"},
    )
    sample_df = rows.filter(
        f"pmod(shiftright(_hash, 32), {math.ceil(table.train_size / EDGE_SAMPLE_ROWS)}) = 0"
    )
    edges = [
        _edges(np.asarray(values, dtype=float))
        for values in project(sample_df, table.features, {}).toArrow()
    ]
    return _blocks(rows, edges, table.train_size), edges


def _edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges: the midpoints of adjacent distinct values, or those nearest the quantiles if there are many."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(midpoints) < BINS:
        return midpoints
    cdf = counts.cumsum()[:-1] / len(values)
    return midpoints[
        np.unique([np.abs(cdf - i / BINS).argmin() for i in range(1, BINS)])
    ]


def _blocks(rows: DataFrame, edges: Sequence[np.ndarray], n_rows: int) -> RDD:
    """Pack rows of features, label and hash into blocks, evenly partitioned over a multiple of the core count."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_features = len(edges)
    row_dtype = np.dtype(
        [("bins", np.uint8, (n_features,)), ("label", np.uint8), ("hash", "<u4")]
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *features, labels, hashes = map(np.asarray, batch.columns)
            records = np.empty(batch.num_rows, row_dtype)
            records["bins"] = np.column_stack(
                [np.searchsorted(*pair) for pair in zip(edges, features, strict=True)]
            )
            records["label"], records["hash"] = labels, hashes
            yield pa.record_batch({"piece": [records.tobytes()]})

    def assemble_blocks(chunks: Iterable[tuple[bytes]]) -> Iterator[Block]:
        buffer = bytearray()
        block_bytes = ROWS_PER_BLOCK * row_dtype.itemsize
        for (chunk,) in chunks:
            buffer += chunk
            while len(buffer) >= block_bytes:
                yield decode_block(buffer[:block_bytes])
                del buffer[:block_bytes]
        if buffer:
            yield decode_block(buffer)

    def decode_block(buffer: bytearray) -> Block:
        return tuple(
            np.frombuffer(buffer, row_dtype)[name].T.copy() for name in row_dtype.names
        )

    n_partitions = n_cores * math.ceil(n_rows / n_cores / MAX_ROWS_PER_TASK)
    return checkpoint_dataframe(
        rows.mapInArrow(encode_batches, "piece binary").repartition(n_partitions)
    ).rdd.mapPartitions(assemble_blocks)


def _cached(rdd: RDD) -> RDD:
    """Persist with a batch size of one; ``zip`` would otherwise rebatch both RDDs through Python on every pass."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _sample_feature_subsets(
    random: np.random.Generator, depth: int, n_features: int, count: int
) -> np.ndarray:
    """Sample ``count`` candidate split features for each node at the given depth."""
    return np.sort(
        random.random((2**depth, n_features)).argsort(axis=1)[:, :count], axis=1
    )


def _fit_forest_trees(
    blocks: RDD,
    n_features: int,
    forest: RandomForestClassifier,
    random: np.random.Generator,
) -> Iterator[tuple[Tree, float]]:
    """Yield random forest trees with their weights. The trees are independent, so a batch of them shares each pass."""
    for batch_start in range(0, forest.getNumTrees(), TREES_PER_PASS):
        trees = [Tree()] * min(forest.getNumTrees() - batch_start, TREES_PER_PASS)
        salts = random.integers(2**32, size=len(trees)).tolist()
        for depth in range(forest.getMaxDepth()):
            feature_subsets = [
                _sample_feature_subsets(
                    random, depth, n_features, math.ceil(math.sqrt(n_features))
                )
                for _ in trees
            ]
            trees = _grow_tree_batch(
                blocks, trees, salts, feature_subsets, forest.getMinInstancesPerNode()
            )
        yield from ((tree, 1.0) for tree in trees)


def _grow_tree_batch(
    blocks: RDD,
    trees: Sequence[Tree],
    salts: Sequence[int],
    feature_subsets: Sequence[np.ndarray],
    min_rows: int,
) -> list[Tree]:
    def aggregate_partition(
        partition: Iterable[Block],
    ) -> Iterable[tuple[int, np.ndarray]]:
        splitting.configure_worker()
        histograms = {}
        for block in partition:
            split_mask_fn = splitting.make_split_mask_fn(block[0])
            for tree_id, tree in enumerate(trees):
                nodes = splitting.assign_nodes(tree.levels, block[0], split_mask_fn)
                counts = BOOTSTRAP_COUNTS.take(
                    splitting.hash_to_uniform(block[2], salts[tree_id])
                )
                histograms[tree_id] = histograms.get(
                    tree_id, 0
                ) + splitting.compute_label_weights(
                    block, nodes, feature_subsets[tree_id], counts
                )
        return histograms.items()

    def grow_tree(item: tuple[int, np.ndarray]) -> tuple[int, tuple]:
        tree_id, weights = item
        return tree_id, tuple(
            splitting.grow_level(
                trees[tree_id],
                splitting.weights_to_sums(weights),
                feature_subsets[tree_id],
                min_rows,
            )
        )

    grown_trees = (
        blocks.mapPartitions(aggregate_partition)
        .reduceByKey(np.add)
        .map(grow_tree)
        .collectAsMap()
    )
    return [Tree(*grown_trees[tree_id]) for tree_id in range(len(trees))]


def _boosted_trees(
    blocks: RDD, n_features: int, boosting: GBTClassifier, random: np.random.Generator
) -> Iterator[tuple[Tree, float]]:
    """Yield gradient-boosted trees with their weights. Only the per-row margins change between iterations."""
    cached_margins = [_cached(blocks.map(lambda block: np.zeros(len(block[1]))))]
    try:
        for iteration in range(boosting.getMaxIter()):
            if (iteration + 1) % boosting.getCheckpointInterval() == 0:
                cached_margins[-1].checkpoint()
            rows = blocks.zip(cached_margins[-1])

            # As in MLlib, the first tree fits labels of -1 and 1 (half the gradient at a margin of 0) with weight 1.
            scale, weight = (4.0, boosting.getStepSize()) if iteration else (2.0, 1.0)
            tree = _residual_tree(rows, n_features, boosting, random, scale)
            yield tree, weight

            remove_checkpoint_at_exit(cached_margins[-1])
            if iteration:
                cached_margins.pop(0).unpersist()
            cached_margins.append(_cached(_update_margins(rows, tree, weight)))
    finally:
        for margins in cached_margins:
            margins.unpersist()


def _residual_tree(
    rows: RDD,
    n_features: int,
    boosting: GBTClassifier,
    random: np.random.Generator,
    scale: float,
) -> Tree:
    """Fit one tree to the residuals. Only the smaller sibling is aggregated; the other uses histogram subtraction."""
    salt = int(random.integers(2**32))
    sample_threshold = math.ceil(boosting.getSubsamplingRate() * 2**16)
    subset_strategy = boosting.getFeatureSubsetStrategy()
    subset_size = (
        n_features
        if subset_strategy == "all"
        else math.ceil(float(subset_strategy) * n_features)
    )
    reduce_depth = math.ceil(math.log(rows.getNumPartitions(), MAX_SUMS_PER_MERGE))

    def compute_histograms(
        levels: splitting.Levels, node_mask: np.ndarray
    ) -> np.ndarray:
        def aggregate_partition(
            partition: Iterable[tuple[Block, np.ndarray]],
        ) -> list[np.ndarray]:
            splitting.configure_worker()
            masked_blocks = (
                (
                    block,
                    margins,
                    splitting.hash_to_uniform(block[2], salt) < sample_threshold,
                )
                for block, margins in partition
            )
            return [
                splitting.residual_sums(
                    masked_blocks, n_features, levels, node_mask, scale
                )
            ]

        partial_sums = rows.mapPartitions(aggregate_partition)
        return (
            partial_sums.treeReduce(np.add, reduce_depth)
            if reduce_depth > 1
            else sum(partial_sums.collect())
        )

    tree = Tree()
    histograms = compute_histograms((), np.array([True]))
    for depth in range(boosting.getMaxDepth()):
        if depth:
            left_is_smaller = tree.sums.real[::2] < tree.sums.real[1::2]
            node_mask = np.column_stack([left_is_smaller, ~left_is_smaller]).ravel()
            smaller_histograms = compute_histograms(tree.levels, node_mask)
            histograms = np.repeat(histograms, 2, axis=0)
            histograms[node_mask] = smaller_histograms
            histograms[~node_mask] -= smaller_histograms
        feature_subsets = _sample_feature_subsets(
            random, depth, n_features, subset_size
        )
        subset_histograms = np.take_along_axis(
            histograms, feature_subsets[:, :, None], axis=1
        )
        tree = splitting.grow_level(
            tree, subset_histograms, feature_subsets, boosting.getMinInstancesPerNode()
        )
    return tree


def _update_margins(rows: RDD, tree: Tree, weight: float) -> RDD:
    levels = tree.levels
    leaf_values = weight * splitting.means(tree.sums)

    def update_partition(
        partition: Iterable[tuple[Block, np.ndarray]],
    ) -> Iterator[np.ndarray]:
        splitting.configure_worker()
        return (
            margins + leaf_values.take(splitting.assign_nodes(levels, block[0]))
            for block, margins in partition
        )

    return rows.mapPartitions(update_partition)
