"""Read stored tables as streams, to backfill a streaming job or process a growing table incrementally."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.journal import AppendTable, CommitLog
from barloom.sources.storage import Location, count_input_files
from barloom.sources.tables import read_table, get_table_fingerprint, get_table_path

BACKFILL_BATCHES = 3
MAX_FILES_PER_BATCH = 5000


class InputRewritten(RuntimeError):
    """Raised when input that a stream has already ingested changes, since the stream cannot roll it back."""


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    batch_filters: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read an input table as a stream of a few micro-batches, or more if it has a very large number of files.

    A directory is read in place, and files added later arrive as new batches. A single-file table is split into
    several files under the job's ``folder``; ``batch_filters`` are SQL predicates that divide its rows into ordered
    batches. Rows added to that file are picked up on the next start. Removed rows raise :class:`InputRewritten`.
    """
    source_df = read_table(spark, data_dir, table_name, extra_columns)
    path = get_table_path(data_dir, table_name)
    if Location(spark, path).is_folder():
        return _read_parquet_stream(source_df, path)

    commit_log = CommitLog(spark, f"{folder}/arrivals/{table_name}")
    source_fingerprint = get_table_fingerprint(spark, data_dir, table_name)
    fingerprint_file = Location(spark, f"{commit_log.path}/_edition")
    if not fingerprint_file.holds(source_fingerprint):
        new_rows_df = source_df
        if commits := commit_log.steps():
            ingested_df = commit_log.read(commits, source_df.schema)
            if not ingested_df.exceptAll(source_df).isEmpty():
                raise InputRewritten(
                    f"{path} lacks rows that were already streamed; start in a new output folder"
                )
            new_rows_df = source_df.exceptAll(ingested_df)
        n_files = max(source_df.rdd.getNumPartitions(), 1) * (
            1 if batch_filters else BACKFILL_BATCHES
        )
        for predicate in batch_filters or ["TRUE"]:
            commit_log.add(
                "batch",
                new_rows_df.filter(predicate)
                .repartition(n_files)
                .write.mode("overwrite")
                .parquet,
            )
        fingerprint_file.write_text(source_fingerprint)
    return _read_parquet_stream(source_df, f"{commit_log.path}/batch-*")


def stream_appends(table: AppendTable, path: str) -> DataFrame:
    """Stream the appends committed to a table so far, copying each one to ``path`` exactly once."""
    commit_log = CommitLog(table.spark, path)
    copied_ids = {commit.number for commit in commit_log.steps()}
    for commit in table.journal.steps():
        if commit.number not in copied_ids:
            commit_log.add(
                "batch",
                table.read_step(commit.number).write.mode("overwrite").parquet,
                commit.number,
            )
    return _read_parquet_stream(table.read(), f"{path}/batch-*")


def _read_parquet_stream(source_df: DataFrame, path: str) -> DataFrame:
    spark = source_df.sparkSession
    n_files = count_input_files(spark.read.schema(source_df.schema).parquet(path))
    files_per_batch = min(
        max(math.ceil(n_files / BACKFILL_BATCHES), 1), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(source_df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
