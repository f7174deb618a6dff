"""Deterministic shuffling and sharding via a Feistel permutation of global row numbers, using only SQL functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from barloom.functions.frames import create_literal_df
from barloom.functions.sql import quoted
from barloom.llm.frames import let, row_hash, materialize, unique_column_name

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id in the upper bits.
ROW_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed permutation of ``range(size)``, as SQL expressions.

    The network permutes a domain whose size is the smallest perfect square of at least ``size``. Out-of-range outputs
    are handled by cycle walking: the network is reapplied until the value is in range. The domain has at most
    ``2 * sqrt(size)`` out-of-range values, which bounds both the number of walks and their length, so no walk is ever
    truncated.
    """

    size: int
    seed: int = 0
    rounds: int = 8

    def forward(self, index_expr: str) -> str:
        """Return a SQL expression mapping an index to its permuted position."""
        radix = self._side
        round_expr = f"(pair % {radix}) * {radix} + (pair DIV {radix} + {self._scrambled(f'pair % {radix}')}) % {radix}"
        return self._walk(index_expr, f"sequence(1, {self.rounds})", round_expr)

    def backward(self, position_expr: str) -> str:
        """Return a SQL expression mapping a permuted position back to its original index."""
        radix = self._side
        round_expr = f"pmod(pair % {radix} - {self._scrambled(f'pair DIV {radix}')}, {radix}) * {radix} + pair DIV {radix}"
        return self._walk(position_expr, f"sequence({self.rounds}, 1)", round_expr)

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def _scrambled(self, half_expr: str) -> str:
        return f"pmod(xxhash64({self.seed}L, round_no, {half_expr}), {self._side})"

    def _walk(self, input_expr: str, round_sequence: str, round_expr: str) -> str:
        def apply_network(value: str) -> str:
            return f"aggregate({round_sequence}, cast({value} AS bigint), (pair, round_no) -> {round_expr})"

        max_walk_steps = self._side**2 - self.size
        walk_step = f"(at, unused) -> IF(at < {self.size}, at, {apply_network('at')})"
        cycle_walk = (
            f"aggregate(array_repeat(0, {max_walk_steps}), landed, {walk_step})"
        )
        return let(
            "landed",
            apply_network(input_expr),
            f"IF(landed < {self.size}, landed, {cycle_walk})",
        )


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers in the given order, nulls last, and return the result and its row count.

    Ties are broken by a hash of the whole row, which also spreads a skewed key over many tasks. The sorted rows are
    materialized, so a task retry cannot renumber them. Only one count per partition is collected to the driver.
    """
    id_col, partition_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("place", "part", "first")
    )
    sort_keys = [
        *(col(quoted(column)).asc_nulls_last() for column in order),
        expr(row_hash(df)),
    ]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed_df = materialize(
        sorted_df.withColumn(id_col, monotonically_increasing_id()), "numbered"
    )
    indexed_df = indexed_df.withColumn(partition_col, shiftright(id_col, ROW_BITS))

    partition_offsets, total_rows = [], 0
    for partition, count in sorted(indexed_df.groupBy(partition_col).count().collect()):
        partition_offsets.append((partition, total_rows))
        total_rows += count
    joined_df = indexed_df.join(
        broadcast(
            create_literal_df(
                df.sparkSession,
                partition_offsets,
                f"{partition_col} bigint, {offset_col} bigint",
            )
        ),
        partition_col,
    )
    return (
        joined_df.withColumn(
            output_col, col(offset_col) + col(id_col) % (1 << ROW_BITS)
        ).drop(id_col, partition_col, offset_col),
        total_rows,
    )


def assign_shards(
    df: DataFrame, shards: int = 16, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Shuffle the rows and assign them to shards round-robin, adding ``row_number``, ``shard`` and ``slot``.

    Shard sizes differ by at most one row and slots are consecutive from 0. The result depends only on the rows and the
    seed, not on their partitioning. ``FeistelPermutation.backward`` of ``slot * shards + shard`` is the row number.
    Every row is assigned regardless of its text, null ids are numbered last, and duplicate rows get separate slots.
    Existing columns with these three names are replaced, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered_df, num_rows = add_row_numbers(df, order, "row_number")
    position_col = unique_column_name(numbered_df, "position")
    shuffled_df = numbered_df.withColumn(
        position_col, expr(FeistelPermutation(num_rows, seed).forward("`row_number`"))
    )
    shard_columns = {
        "shard": expr(f"cast({position_col} % {shards} AS int)"),
        "slot": expr(f"{position_col} DIV {shards}"),
    }
    return shuffled_df.withColumns(shard_columns).drop(position_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
