"""Extract the main text of web pages with a decision tree over shallow block features (Kohlschuetter et al., 2010)."""

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from barloom.llm.batches import prepare_workers
from barloom.llm.frames import materialize
from barloom.llm.html_blocks import compute_block_features, extract_text_blocks
from barloom.llm.html_examples import generate_labelled_pages

BLOCK_SEPARATOR = "\n\n"


class Split(NamedTuple):
    """An internal decision tree node. Leaves are bools indicating whether the block is main text."""

    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def train_block_tree(
    labelled_df: DataFrame, max_blocks: int = 10_000, max_depth: int = 10
) -> Split | bool:
    """Train the block classifier on pages with ``html`` and ``main_text`` columns.

    A block is labelled positive if it appears as a paragraph of ``main_text``. At most ``max_blocks`` blocks are
    sampled by hash, so the tree does not depend on the partitioning.
    """
    prepare_workers(labelled_df.sparkSession)
    row_type = pa.struct(
        {"page": pa.int64(), "features": pa.list_(pa.float64()), "label": pa.float64()}
    )

    def label_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (row for batch in batches for row in batch.to_pylist()):
            blocks, main_paragraphs = extract_text_blocks(page["html"] or ""), set(
                (page["main_text"] or "").split(BLOCK_SEPARATOR)
            )
            rows = [
                (
                    page["page"],
                    list(map(float, features)),
                    float(block.text in main_paragraphs),
                )
                for block, features in zip(blocks, compute_block_features(blocks))
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    pages_df = labelled_df.selectExpr("xxhash64(html) AS page", "html", "main_text")
    blocks_df = pages_df.mapInArrow(
        label_blocks, "page bigint, features array<double>, label double"
    )
    training_df = materialize(
        blocks_df.orderBy(xxhash64("page", "features", "label")).limit(max_blocks),
        "labelled-blocks",
    )
    if training_df.isEmpty():
        raise ValueError("The labelled pages hold no text to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=3,
        impurity="entropy",
        seed=0,
    )
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    return _parse_tree(iter(model.toDebugString.splitlines()[1:]))


def extract_main_text(pages: DataFrame, tree: Split | bool | None = None) -> DataFrame:
    """Add or replace ``text`` with the ``html`` blocks classified as main text, separated by blank lines.

    If ``tree`` is None, one is trained on the built-in labelled pages. Null, empty and textless pages produce an empty
    string. Malformed or truncated markup produces whatever text can be parsed. Each page is processed in full,
    whatever its length, row by row and without a shuffle, so ids, duplicates and other columns have no effect.
    """
    prepare_workers(pages.sparkSession)
    fitted_tree = (
        train_block_tree(generate_labelled_pages(pages.sparkSession))
        if tree is None
        else tree
    )

    @arrow_udf("string")
    def main_text_udf(html_array: pa.Array) -> pa.Array:
        raw_pages = html_array.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [
                main_text(html.decode("utf-8-sig", "replace"), fitted_tree)
                for html in raw_pages
            ],
            pa.string(),
        )

    return pages.withColumn("text", main_text_udf("html"))


def main_text(html: str, tree: Split | bool) -> str:
    """Return the main text of a single page."""
    blocks = extract_text_blocks(html)
    main_paragraphs = (
        block.text
        for block, features in zip(blocks, compute_block_features(blocks))
        if _is_main_text(tree, features)
    )
    return BLOCK_SEPARATOR.join(main_paragraphs)


def _is_main_text(node: Split | bool, features: Sequence[float]) -> bool:
    while isinstance(node, Split):
        node = node.at_most if features[node.feature] <= node.threshold else node.above
    return node


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse ``toDebugString`` lines, since MLlib exposes a fitted tree to Python only as text.

    Each split consists of an 'If' line, the left subtree, an 'Else' line and the right subtree.
    """
    line = next(lines)
    if split_match := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        left_subtree = _parse_tree(lines)
        next(lines)
        return Split(
            int(split_match[1]), float(split_match[2]), left_subtree, _parse_tree(lines)
        )
    return line.endswith("1.0")
