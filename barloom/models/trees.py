"""Tree ensembles as MLlib models, fitted by MLlib on small tables and by :mod:`barloom.models.binned` on large ones.

MLlib has no L1 or L2 penalty on leaf values, so the regularised model relies on subsampling and a minimum leaf size.
Features are sampled per split rather than per tree, and splits are chosen among 32 quantiles of each feature.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from barloom.functions.frames import extend, project
from barloom.functions.sql import array_of, quoted
from barloom.models.binned import fit_binned
from barloom.models.mllib_files import Ensemble
from barloom.operators.splits import SplitTable
from barloom.settings import BoostingSettings, ForestSettings
from barloom.sources.storage import checkpoint_dataframe

# A pass over binned blocks has a higher startup cost than an MLlib pass but a much lower cost per row. It aggregates a
# whole tree level at once, which would be too large for deeper trees.
MIN_BINNED_ROWS = 200_000
MAX_BINNED_DEPTH = 10

# Each row adds p * (1 - p) to a leaf's weight, and predicted probabilities of price moves stay close to 0.5.
WEIGHT_PER_ROW = 0.25

# A partition must fit in memory but be large enough to justify the task overhead. A random forest pass processes each
# row for all trees at once, whereas boosting makes one pass per level of every tree.
MAX_ROWS_PER_TASK = 500_000
MIN_FOREST_ROWS_PER_TASK = 500
MIN_BOOSTING_ROWS_PER_TASK = 10_000

# MLlib samples per partition, so the partition count is derived from the row count rather than the cluster size. The
# same seed then produces the same model on any cluster.
MAX_SMALL_TASKS = 8

# MLlib keeps a four-byte bootstrap count per row and tree in memory, and is many times slower once these spill.
# Below the minimum number of trees per batch, the rows themselves would dominate memory use and run time.
MAX_BOOTSTRAP_COUNTS = 2**27
MIN_TREES_PER_LOT = 20

# Caching node IDs for each row and tree doubles a task's input, and MLlib retains three generations of that cache.
MAX_CACHED_NODE_IDS = 2**24

# Early stopping patience: stop once this many additional trees have not lowered the validation loss.
PATIENCE_TREES = 20
MAX_SHORT_FIT_ROWS = 100_000


@dataclass(frozen=True)
class TreeModel:
    """A pipeline of a ``VectorAssembler`` and a tree ensemble, which can be loaded and applied with plain MLlib."""

    stages: PipelineModel
    kind: ClassVar[str] = "trees"

    @property
    def features(self) -> list[str]:
        return self.stages.stages[0].getInputCols()

    @property
    def n_trees(self) -> int:
        """The number of trees in the ensemble."""
        return len(self.stages.stages[-1].treeWeights)

    @property
    def importances(self) -> list[float]:
        """Each feature's share of the impurity reduction."""
        return self.stages.stages[-1].featureImportances.toArray().tolist()

    def score(self, rows: DataFrame, inputs: list[str]) -> DataFrame:
        scored_df = self.stages.stages[-1].transform(_with_feature_vector(rows, inputs))
        scored_df = scored_df.withColumn(
            "_probabilities", vector_to_array("_probabilities")
        )
        scored_df = project(
            scored_df, rows.columns, {"probability": "_probabilities[1]"}
        )
        return extend(
            scored_df,
            {"prediction": "int(probability > 0.5D)", "margin": "probability - 0.5D"},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.stages.write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        return cls(PipelineModel.load(path))


def fit_forest(table: SplitTable, settings: ForestSettings, seed: int) -> TreeModel:
    """Fit a random forest on bootstrap samples of the train split.

    The trees are independent, so when MLlib cannot fit them all in memory they are trained in batches and then merged.
    Each batch uses all rows and its own seed.
    """
    estimator = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=table.train_size * settings.trees <= MAX_CACHED_NODE_IDS,
        seed=seed,
    )
    _configure_estimator_columns(estimator)
    if _should_use_binning(table, settings.max_depth):
        return _build_tree_model(fit_binned(estimator, table), table.features)

    train_df = _prepare_train_df(table, MIN_FOREST_ROWS_PER_TASK)
    n_batches = math.ceil(
        settings.trees
        / max(MAX_BOOTSTRAP_COUNTS // table.train_size, MIN_TREES_PER_LOT)
    )
    seeds = [seed, *random.Random(seed).sample(range(2**31), n_batches - 1)]
    batch_sizes = [len(range(i, settings.trees, n_batches)) for i in range(n_batches)]
    forests = [
        estimator.copy().setNumTrees(size).setSeed(batch_seed).fit(train_df)
        for size, batch_seed in zip(batch_sizes, seeds, strict=True)
    ]
    ensemble = (
        forests[0]
        if n_batches == 1
        else _copy_with_trees(
            forests[0],
            [tree for forest in forests for tree in forest.trees],
            "numTrees",
        )
    )
    return _build_tree_model(ensemble, table.features)


def fit_gbt(table: SplitTable, settings: BoostingSettings, seed: int) -> TreeModel:
    """Fit gradient-boosted trees with log loss on the train split."""
    estimator = GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=(
            "all" if settings.feature_share >= 1 else str(settings.feature_share)
        ),
        minInstancesPerNode=max(
            math.ceil(settings.min_child_weight / WEIGHT_PER_ROW), 1
        ),
        seed=seed,
    )
    _configure_estimator_columns(estimator)
    if _should_use_binning(table, settings.max_depth):
        return _build_tree_model(fit_binned(estimator, table), table.features)
    return _build_tree_model(
        estimator.fit(_prepare_train_df(table, MIN_BOOSTING_ROWS_PER_TASK)),
        table.features,
    )


def fit_gbt_with_best_iteration(
    table: SplitTable, settings: BoostingSettings, seed: int
) -> TreeModel:
    """Fit up to ``settings.trees`` boosted trees and truncate to the iteration with the lowest validation loss.

    MLlib's built-in early stopping ends at the first tree that does not improve the loss. Here the number of
    iterations considered doubles until the last ``PATIENCE_TREES`` show no improvement. A seeded fit is a prefix of any
    longer one, so the per-iteration losses of one full fit are reused at every step. Small datasets overfit quickly,
    so a short fit is tried first for them.
    """
    if not table.val_size:
        return fit_gbt(table, settings, seed)
    val_df = _with_feature_vector(
        table.part("val"), [quoted(name) for name in table.features]
    )
    n_iterations, losses = PATIENCE_TREES, []
    while True:
        n_iterations = min(2 * n_iterations, settings.trees)
        if len(losses) < n_iterations:
            n_trees = (
                settings.trees
                if losses or table.train_size > MAX_SHORT_FIT_ROWS
                else n_iterations
            )
            ensemble = fit_gbt(
                table, replace(settings, trees=n_trees), seed
            ).stages.stages[-1]
            losses = list(ensemble.evaluateEachIteration(val_df))
        best_iteration = losses.index(min(losses[:n_iterations])) + 1
        if (
            n_iterations == settings.trees
            or best_iteration + PATIENCE_TREES <= n_iterations
        ):
            return _build_tree_model(
                _truncate_ensemble(ensemble, best_iteration), table.features
            )


def _truncate_ensemble(
    model: GBTClassificationModel, count: int
) -> GBTClassificationModel:
    weights = model._new_java_array(
        model.treeWeights[:count], SparkSession.active()._jvm.double
    )
    return _copy_with_trees(model, model.trees[:count], "maxIter", weights)


def _copy_with_trees(
    template: Ensemble, trees: Sequence[JavaModel], count_param: str, *weights: object
) -> Ensemble:
    """Copy an MLlib ensemble, replacing its trees. The required constructor is only available on the JVM."""
    jvm = SparkSession.active()._jvm
    java_trees = [tree._java_obj for tree in trees]
    ensemble_class, tree_class = (
        getattr(jvm, model.getClass().getName())
        for model in (template._java_obj, java_trees[0])
    )
    java_model = ensemble_class(
        template.uid,
        template._new_java_array(java_trees, tree_class),
        *weights,
        template.numFeatures,
        template.numClasses,
    )
    ensemble = template._copyValues(
        type(template)(java_model), {template.getParam(count_param): len(trees)}
    )
    ensemble._transfer_params_to_java()
    return ensemble


def _prepare_train_df(table: SplitTable, min_rows_per_task: int) -> DataFrame:
    """Return the training labels and feature vectors, checkpointed so tasks do not carry or recompute their lineage."""
    train_df = table.part("train")
    features = table.features
    preferred_partitions = min(table.train_size // min_rows_per_task, MAX_SMALL_TASKS)
    n_partitions = max(
        preferred_partitions, math.ceil(table.train_size / MAX_ROWS_PER_TASK), 2
    )

    # MLlib samples rows and pairs them with their residuals by position. A partition recomputed after an executor is
    # lost must therefore contain the same rows in the same order, which also makes a seeded fit reproducible.
    keys = [name for name in ("symbol", "bar_no", "date") if name in train_df.columns]
    input_df = project(train_df, [*keys, "signal", *features], {})
    input_df = input_df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
    return checkpoint_dataframe(
        _with_feature_vector(input_df, [quoted(name) for name in features]).select(
            "signal", "_inputs"
        )
    )


def _should_use_binning(table: SplitTable, max_depth: int) -> bool:
    return table.train_size >= MIN_BINNED_ROWS and 1 <= max_depth <= MAX_BINNED_DEPTH


def _configure_estimator_columns(
    estimator: GBTClassifier | RandomForestClassifier,
) -> None:
    estimator.setLabelCol("signal").setFeaturesCol("_inputs").setProbabilityCol(
        "_probabilities"
    )
    estimator.setPredictionCol("").setRawPredictionCol("")


def _build_tree_model(ensemble: Ensemble, features: Sequence[str]) -> TreeModel:
    return TreeModel(
        PipelineModel(
            [VectorAssembler(inputCols=list(features), outputCol="_inputs"), ensemble]
        )
    )


def _with_feature_vector(rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "_inputs", array_to_vector(expr(f"cast({array_of(inputs)} AS array<double>)"))
    )
