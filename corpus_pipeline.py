"""Five-stage ``barloom.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
their input columns, including any extra ones. Nulls, duplicates and ties are handled as documented by each operator,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from barloom.functions.frames import project
from barloom.functions.sql import quoted
from barloom.llm.frames import materialize
from barloom.llm.line_dedup import drop_repeated_lines
from barloom.llm.near_dedup import drop_near_duplicates
from barloom.llm.passage_dedup import drop_repeated_passages
from barloom.llm.quality import drop_low_quality
from barloom.llm.queries import build_packing_plan, read_corpus


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source. Nulls count as short."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in the first document containing it. No rows are dropped; null text becomes empty."""
    return _replace_text(docs, drop_repeated_lines(_wrap_in_struct(docs)), "text")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document, on character boundaries. No rows are dropped."""
    return _replace_text(
        docs,
        drop_repeated_passages(_wrap_in_struct(docs), whole_characters=True),
        "string(kept)",
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with token IDs and positions in 2,048-token sequences. Empty text yields just the EOS ID."""
    return build_packing_plan(docs, with_ids=True)


PIPELINE_STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("suffix_array_dedup", dedup_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for stage_name, stage_fn in PIPELINE_STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that columns added by an operator cannot overwrite the input columns."""
    return docs.select("doc_id", "text", struct("*").alias("given"))


def _replace_text(docs: DataFrame, edited_df: DataFrame, text_expr: str) -> DataFrame:
    overrides = {"text": text_expr, "n_chars": f"bigint(char_length({text_expr}))"}
    return project(
        edited_df,
        [],
        {name: overrides.get(name, f"given.{quoted(name)}") for name in docs.columns},
    )
