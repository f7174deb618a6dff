"""Streaming jobs that write to tables with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.session import STATE_STORE_OPTIONS
from barloom.sources.journal import (
    AppendTable,
    CommitLog,
    KeyedTable,
    month_partition_expr,
)

BatchHandler = Callable[[DataFrame, int], object]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and a reader for the output written so far.

    After a restart, Spark replays the unfinished batch with the same batch ID. ``handle`` passes that ID to the tables
    it writes, which skip batches they have already committed.
    """

    stream: DataFrame
    handle: BatchHandler
    checkpoint: str
    result: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query in the background with an optional trigger, e.g. ``processingTime="1 minute"``."""
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.handle
        )
        if trigger:
            writer = writer.trigger(**trigger)

        # A query copies the session config at startup, so these options can be unset right afterwards.
        conf = self.stream.sparkSession.conf
        defaults = {
            **STATE_STORE_OPTIONS,
            _SHUFFLE_PARTITIONS_KEY: str(
                get_state_partition_count(self.stream.sparkSession)
            ),
        }
        temporary_options = {
            key: value for key, value in defaults.items() if conf.get(key, None) is None
        }
        try:
            for key, value in temporary_options.items():
                conf.set(key, value)
            return writer.start(checkpointLocation=self.checkpoint)
        finally:
            for key in temporary_options:
                conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler so each batch is fully materialized once, whether it is read several times or not at all."""

    def cache_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist().count()
        try:
            handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return cache_and_handle


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate by key without a watermark, so duplicates are dropped however late they arrive."""
    return stream_df.dropDuplicates(keys)


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new stream.

    State partitions are never coalesced, so local mode defaults to one per core instead of opening Spark's usual 200.
    """
    if spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY, None
    ) is None and spark.sparkContext.master.startswith("local"):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def upsert_aggregate(
    aggregated_df: DataFrame, keys: list[str], folder: str, table_name: str, date: str
) -> StreamJob:
    """Upsert a streaming aggregate into ``table_name``, partitioned by the month of the key column ``date``."""
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{folder}/{table_name}",
        aggregated_df.schema,
        keys,
        partition=month_partition_expr(date),
    )
    return StreamJob(
        aggregated_df,
        _make_idempotent(table.upsert, table.journal),
        get_checkpoint_path(folder, table_name),
        table.read,
        "update",
    )


def append_to_table(stream_df: DataFrame, folder: str, table_name: str) -> StreamJob:
    """Append a stream to ``table_name``."""
    table = AppendTable(
        stream_df.sparkSession, f"{folder}/{table_name}", stream_df.schema
    )
    return StreamJob(
        stream_df,
        _make_idempotent(table.append, table.journal),
        get_checkpoint_path(folder, table_name),
        table.read,
    )


def get_checkpoint_path(folder: str, name: str) -> str:
    """Return a stream's checkpoint path. It sits next to the output, since neither is usable without the other."""
    return f"{folder}/checkpoints/{name}"


def _make_idempotent(write_batch: BatchHandler, commit_log: CommitLog) -> BatchHandler:
    commit_log.hold()

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= commit_log.next_number():
            write_batch(batch_df, batch_id)
        else:
            # The rows are already written, but Spark only commits a batch's state if the batch is fully consumed.
            batch_df.write.save(format="noop", mode="overwrite")

    return handle_batch
