"""Turning trees that were grown on binned rows into an MLlib model, by way of the files that MLlib loads."""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from barloom.functions.frames import create_literal_df
from barloom.models.splitting import NO_SPLIT, Tree
from barloom.sources.storage import Location, create_scratch_dir

Ensemble = GBTClassificationModel | RandomForestClassificationModel

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def to_mllib_model(
    spark: SparkSession,
    estimator: GBTClassifier | RandomForestClassifier,
    trees: Sequence[tuple[Tree, float]],
    edges: Sequence[np.ndarray],
) -> Ensemble:
    """A model with the estimator's parameters and the given weighted trees; ``edges`` part each feature's bins."""
    is_forest = isinstance(estimator, RandomForestClassifier)
    path = create_scratch_dir(spark, "ensemble")
    kind = RandomForestClassificationModel if is_forest else GBTClassificationModel
    member = (
        "classification.DecisionTreeClassificationModel"
        if is_forest
        else "regression.DecisionTreeRegressionModel"
    )

    def metadata(name: str, parameters: dict, **sizes: int) -> str:
        origin = {
            "class": f"org.apache.spark.ml.{name}",
            "uid": estimator.uid,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **origin,
                "timestamp": 0,
                "paramMap": parameters,
                "defaultParamMap": {},
                **sizes,
            }
        )

    parameters = {
        parameter.name: value
        for parameter, value in estimator.extractParamMap().items()
    }
    sizes = {"numFeatures": len(edges), "numClasses": 2, "numTrees": len(trees)}
    whole = metadata(f"classification.{kind.__name__}", parameters, **sizes)
    Location(spark, f"{path}/metadata/part-00000").write_text(whole)

    each = metadata(
        member,
        {
            name: parameters[name]
            for name in ("maxDepth", "minInstancesPerNode", "impurity")
        },
    )
    weights = [(number, each, weight) for number, (_, weight) in enumerate(trees)]
    nodes = [
        (number, node)
        for number, (tree, _) in enumerate(trees)
        for node in _build_node_rows(tree, edges, is_forest)
    ]
    create_literal_df(spark, weights, _TREE_SCHEMA).write.parquet(
        f"{path}/treesMetadata"
    )
    create_literal_df(spark, nodes, _NODE_SCHEMA).write.parquet(f"{path}/data")
    return kind.load(path)


def _build_node_rows(
    tree: Tree, edges: Sequence[np.ndarray], is_forest: bool
) -> list[tuple]:
    """The nodes in preorder. As in MLlib, sibling leaves that predict the same become one.

    Squares of residuals are never summed, so a boosted node's impurity is only the variance between its leaves. The
    gains, and with them the importances, are the same as with the whole variance.
    """
    nodes, bottom = [], tree.sums.tolist()

    def visit(depth: int, place: int) -> tuple[complex, float]:
        if depth < len(tree.levels) and tree.levels[depth][1][place] == NO_SPLIT:
            return visit(depth + 1, 2 * place)
        number = len(nodes)
        split = (-1.0, -1, -1, (-1, [], -1))
        nodes.append(None)
        if depth == len(tree.levels):
            total = bottom[place]
            squares = total.imag**2 / max(total.real, 1)
        else:
            left, left_squares = visit(depth + 1, 2 * place)
            right_number = len(nodes)
            right, right_squares = visit(depth + 1, 2 * place + 1)
            total = left + right
            squares = left_squares + right_squares
            if len(nodes) == number + 3 and nodes[-2][1] == nodes[-1][1]:
                del nodes[-2:]
            else:
                feature, cut = (int(part[place]) for part in tree.levels[depth])
                gain = (
                    left.real
                    * right.real
                    * ((left.imag / left.real - right.imag / right.real) / total.real)
                    ** 2
                )
                rule = (feature, [float(edges[feature][cut])], -1)
                split = (
                    2 * gain if is_forest else gain,
                    number + 1,
                    right_number,
                    rule,
                )

        mean = total.imag / max(total.real, 1)
        if is_forest:
            summary = (
                float(mean > 0.5),
                2 * mean * (1 - mean),
                [total.real - total.imag, total.imag],
            )
        else:
            summary = (
                mean,
                max(squares / max(total.real, 1) - mean**2, 0.0),
                [total.real, total.imag, squares],
            )
        nodes[number] = (number, *summary, int(total.real), *split)
        return total, squares

    visit(0, 0)
    return nodes
