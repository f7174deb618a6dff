"""Pack tokenized documents into fixed-length sequences using shortest-pack-first histogram packing.

The packing plan is computed from the length histogram alone (Krell et al., 2021), so its size depends on the sequence
length rather than the corpus size. Each piece is then joined to the plan by its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from barloom.functions.frames import aggregate, project, create_literal_df
from barloom.llm.frames import let, row_hash, materialize, unique_column_name
from barloom.llm.tokens import ID_BYTES, pack_ids

# Number of window partitions per length when ranking, so that no single task has to hold all pieces of one length.
RANK_PARTITIONS = 4096

# The (piece length, repeat count) pairs that make up a sequence, longest first.
PackingPattern = tuple[tuple[int, int], ...]


def split_into_pieces(
    encoded_df: DataFrame, max_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Append ``end_id`` to each document's ``ids`` and split them into pieces of ``max_length`` plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens`` per piece. Null or empty ``ids`` produce one
    piece containing only ``end_id``. Rows with null or duplicate ``doc_id`` are split too. Other columns are dropped.
    """
    token_count_expr = f"cast(length(whole) DIV {ID_BYTES} AS bigint)"
    piece_expr = (
        f"struct(at AS start, least({max_length}, {token_count_expr} - at) AS length, "
        f"substring(whole, at * {ID_BYTES} + 1, {max_length * ID_BYTES}) AS ids, {token_count_expr} AS doc_tokens)"
    )
    terminated_ids_expr = f"concat(coalesce(ids, X''), X'{pack_ids([end_id]).hex()}')"
    pieces_expr = let(
        "whole",
        terminated_ids_expr,
        f"transform(sequence(0L, {token_count_expr} - 1, {max_length}), at -> {piece_expr})",
    )
    return encoded_df.selectExpr("doc_id", f"inline({pieces_expr})")


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[tuple[PackingPattern, int]]:
    """Return ``(pattern, sequence count)`` pairs for a length histogram, with at most two patterns per length.

    Pieces are placed longest first, always into the sequences with the most free space. Pieces that fit in no existing
    sequence start new ones, each filled with as many of those pieces as possible.
    """
    pack_heap: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and pack_heap and pack_heap[0][0] + length <= max_length:
            used_length, pattern, count = heapq.heappop(pack_heap)
            num_placed = min(count, remaining)
            last_length, repeats = pattern[-1]
            new_pattern = (
                (*pattern[:-1], (length, repeats + 1))
                if last_length == length
                else (*pattern, (length, 1))
            )
            heapq.heappush(pack_heap, (used_length + length, new_pattern, num_placed))
            if count > num_placed:
                heapq.heappush(pack_heap, (used_length, pattern, count - num_placed))
            remaining -= num_placed
        max_repeats = max_length // length
        for repeats, count in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and count:
                heapq.heappush(
                    pack_heap, (length * repeats, ((length, repeats),), count)
                )
    return [(pattern, count) for _, pattern, count in sorted(pack_heap, reverse=True)]


def pack_pieces(pieces_df: DataFrame, max_length: int = 2048) -> DataFrame:
    """Pack rows by ``length``, adding or replacing ``sequence_id`` and ``offset``. Both are contiguous from 0.

    All other columns are preserved and shuffled once. The result does not depend on the input partitioning, and
    duplicate rows each get their own position. Raises ``ValueError`` if a length is null or outside 1 to ``max_length``.
    """
    tiebreak_col, salt_col, rank_col, range_col = (
        unique_column_name(pieces_df, name) for name in ("tie", "part", "rank", "run")
    )
    hashed_df = materialize(
        pieces_df.withColumn(tiebreak_col, expr(row_hash(pieces_df))), "pieces"
    )
    hashed_df = hashed_df.withColumn(salt_col, pmod(tiebreak_col, lit(RANK_PARTITIONS)))

    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - col("count")
    rank_offsets_df = (
        hashed_df.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, rank_offset.alias(rank_col))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", salt_col).orderBy(tiebreak_col))
        - 1
    )
    ranked_df = hashed_df.join(rank_offsets_df, ["length", salt_col]).withColumn(
        rank_col, col(rank_col) + local_rank
    )

    # Small enough to broadcast: at most 2 * max_length patterns with at most sqrt(2 * max_length) distinct lengths each.
    schema = "length bigint, first_rank bigint, end_rank bigint, repeats bigint, first_sequence bigint, start bigint"
    rank_ranges_df = create_literal_df(
        pieces_df.sparkSession,
        _assign_rank_ranges(shortest_pack_first(histogram, max_length)),
        schema,
    )
    join_condition = expr(
        f"length = {range_col}.length AND {rank_col} >= {range_col}.first_rank AND {rank_col} < {range_col}.end_rank"
    )
    position_cols = {
        "sequence_id": expr(
            f"{range_col}.first_sequence + ({rank_col} - {range_col}.first_rank) DIV {range_col}.repeats"
        ),
        "offset": expr(
            f"{range_col}.start + ({rank_col} - {range_col}.first_rank) % {range_col}.repeats * length"
        ),
    }
    joined_df = ranked_df.join(
        broadcast(rank_ranges_df.select(struct("*").alias(range_col))), join_condition
    )
    return joined_df.withColumns(position_cols).drop(
        tiebreak_col, salt_col, rank_col, range_col
    )


def assemble_sequences(
    packed_df: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return padded ``ids``, ``n_tokens`` (before padding) and ``pieces`` (for attention masks) per ``sequence_id``."""
    aggs = {
        "parts": "sort_array(collect_list(struct(offset, length, doc_id, ids)))",
        "n_tokens": "sum(length)",
    }
    concat_ids_expr = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    output_exprs = {
        "ids": f"rpad({concat_ids_expr}, {max_length * ID_BYTES}, X'{pack_ids([pad_id]).hex()}')",
        "pieces": "transform(parts, part -> struct(part.offset, part.length, part.doc_id))",
    }
    return project(
        aggregate(packed_df, ["sequence_id"], aggs),
        ["sequence_id", "n_tokens"],
        output_exprs,
    )


def _assign_rank_ranges(
    patterns: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Assign each pattern a contiguous range of ranks for every piece length it uses."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, count in patterns:
        start = 0
        for length, repeats in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, repeats, first_sequence, start
            next_rank[length] += count * repeats
            start += length * repeats
        first_sequence += count
