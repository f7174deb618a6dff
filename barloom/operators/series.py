"""Skew-aware window operations over ordered groups of any size.

A SQL window processes each group in a single task. These operators use a plain window for normal-sized groups and split
large groups into blocks that are processed in parallel. Both paths produce the same results.

Tables already aggregated to one row per date do not need these operators, because the number of calendar days bounds
their group size.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    ROWS_THROUGH_CURRENT,
    quoted,
    window_spec,
)
from barloom.operators.groups import Groups, null_safe_join, skew_aware_join
from barloom.sources.storage import stage

# Use several small blocks per task so that hash partitioning balances the load.
BLOCKS_PER_TASK = 4
MAX_BLOCKS = 100_000
NULL_DATE_YEAR = 2**31 - 1

WindowTransform = Callable[[DataFrame, str], DataFrame]
DataFrameTransform = Callable[[DataFrame], DataFrame]


def with_running_sums(
    df: DataFrame, groups: Groups, order_by: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Add the running sum of each expression within its group. ``order_by`` must be unique within a group."""
    return _transform_by_group_size(
        df,
        groups,
        ordinary=lambda subset_df: extend(
            subset_df,
            _prefix_scan_exprs(
                f"{window_spec(groups.keys, order_by)} {ROWS_THROUGH_CURRENT}", sums, {}
            ),
        ),
        large=lambda subset_df: _prefix_scan_in_blocks(
            subset_df, groups, order_by, sums, {}
        ),
    )


def with_running_sums_by_date(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Like :func:`with_running_sums`, but avoid range partitioning large groups when ``order_by`` starts with a date.

    Running sums are computed within each date, then offset by the total of all earlier dates. The number of calendar
    days bounds the offsets per group.
    """
    groups = Groups.measure(df, keys)
    if not groups.largest:
        return with_running_sums(df, groups, order_by, sums)
    daily_keys = [*keys, order_by[0]]
    daily_totals = aggregate(
        df, daily_keys, {name: f"sum({expr})" for name, expr in sums.items()}
    )
    offset_exprs = _prefix_scan_exprs(
        f"{window_spec(keys, order_by[:1])} {ROWS_BEFORE_CURRENT}",
        {f"_earlier_{name}": name for name in sums},
        {},
    )
    intraday_sums = with_running_sums(
        df, Groups.measure(df, daily_keys), order_by[1:], sums
    )
    joined_df = null_safe_join(
        intraday_sums,
        stage(project(daily_totals, daily_keys, offset_exprs), "offsets"),
        daily_keys,
    )
    return project(
        joined_df, df.columns, {name: f"_earlier_{name} + {name}" for name in sums}
    )


def apply_rolling_window(
    df: DataFrame,
    groups: Groups,
    order_by: Sequence[str],
    row_number_column: str,
    transform: WindowTransform = lambda df, window: df,
    *,
    before: int = 0,
    after: int = 0,
    carried: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``row_number_column``, then apply window functions with bounded frames.

    ``transform`` receives the numbered rows and the body of an OVER clause, and may read up to ``before`` preceding and
    ``after`` following rows. ``carried`` adds forward-filled columns holding the latest non-null value of an
    expression, with unbounded lookback. Only exact duplicate rows may tie in ``order_by``.
    """
    carried = carried or {}

    def transform_ordinary_groups(subset_df: DataFrame) -> DataFrame:
        window = window_spec(groups.keys, order_by)
        columns = {
            **_prefix_scan_exprs(f"{window} {ROWS_THROUGH_CURRENT}", {}, carried),
            row_number_column: f"bigint(row_number() OVER ({window}))",
        }
        return transform(extend(subset_df, columns), window)

    def transform_large_groups(subset_df: DataFrame) -> DataFrame:
        # Range partitioning cannot split duplicates, so collapse them to one row with a count and expand them per chunk.
        # Each chunk also gets the overlapping rows that its window frames need, which are dropped afterwards.
        chunk_size = max(_get_rows_per_block(groups), before + after)
        row_counts = aggregate(subset_df, subset_df.columns, {"_copies": "count(*)"})
        cumulative_counts = _prefix_scan_in_blocks(
            row_counts, groups, order_by, {"_to": "_copies"}, carried
        )
        chunk_ids = f"sequence(greatest(_to - _copies - {after}, 0) DIV {chunk_size}, (_to - 1 + {before}) DIV {chunk_size})"
        chunks = extend(cumulative_counts, {"_chunk": f"explode({chunk_ids})"})
        chunks = chunks.repartition(
            _get_num_partitions(subset_df, groups), *groups.keys, "_chunk"
        )
        first_row_number = (
            f"greatest(_to - _copies, _chunk * {chunk_size} - {before}) + 1"
        )
        last_row_number = f"least(_to, (_chunk + 1) * {chunk_size} + {after})"
        expanded_df = extend(
            chunks,
            {
                row_number_column: f"explode(sequence({first_row_number}, {last_row_number}))"
            },
        ).drop("_copies", "_to")
        expanded_df = extend(
            expanded_df,
            {"_own": f"({row_number_column} - 1) DIV {chunk_size} = _chunk"},
        )
        return (
            transform(
                expanded_df, window_spec([*groups.keys, "_chunk"], [row_number_column])
            )
            .filter("_own")
            .drop("_chunk", "_own")
        )

    return _transform_by_group_size(
        df, groups, transform_ordinary_groups, transform_large_groups
    )


def with_average_rank(
    df: DataFrame, groups: Groups, column: str, rank_column: str
) -> DataFrame:
    """Add the rank of a non-null column within its group, assigning tied values their average rank."""
    keys = [*groups.keys, column]

    def rank_ordinary_groups(subset_df: DataFrame) -> DataFrame:
        window = window_spec(groups.keys, [column])
        return extend(
            subset_df,
            {rank_column: f"(rank() OVER ({window}) + count(*) OVER ({window})) / 2"},
        )

    def rank_large_groups(subset_df: DataFrame) -> DataFrame:
        value_counts = aggregate(subset_df, keys, {"_ties": "count(*)"})
        cumulative_counts = _prefix_scan_in_blocks(
            value_counts, groups, [column], {"_to": "_ties"}, {}
        )
        return skew_aware_join(
            subset_df,
            project(cumulative_counts, keys, {rank_column: "_to - (_ties - 1) / 2"}),
            keys,
        )

    return _transform_by_group_size(df, groups, rank_ordinary_groups, rank_large_groups)


def with_row_number_by_date(
    df: DataFrame, tie_breakers: Sequence[str], row_number_column: str
) -> DataFrame:
    """Add a global 1-based row number ordered by ``date``, nulls last.

    Rows are numbered within each year, then offset by the row count of all earlier years.
    """
    df_with_year = extend(df, {"_year": f"coalesce(year(date), {NULL_DATE_YEAR})"})
    yearly_counts = sorted(
        aggregate(df_with_year, ["_year"], {"_rows": "count(*)"}).collect()
    ) or [(NULL_DATE_YEAR, 0)]
    offsets = accumulate((count for _, count in yearly_counts), initial=0)
    offset_entries = ", ".join(
        f"{year}, {offset}L" for (year, _), offset in zip(yearly_counts, offsets)
    )
    groups = Groups.from_sizes(df.sparkSession, ["_year"], yearly_counts)
    numbered_df = apply_rolling_window(
        df_with_year, groups, ["date", *tie_breakers], "_in_year"
    )
    return project(
        numbered_df,
        df.columns,
        {row_number_column: f"map({offset_entries})[_year] + _in_year"},
    )


def _transform_by_group_size(
    df: DataFrame,
    groups: Groups,
    ordinary: DataFrameTransform,
    large: DataFrameTransform,
) -> DataFrame:
    if not groups.largest:
        return ordinary(df)
    if not groups.all_listed:
        return large(df)
    return ordinary(groups.unlisted(df)).unionByName(large(groups.listed(df)))


def _get_rows_per_block(groups: Groups) -> int:
    return math.ceil(groups.limit / BLOCKS_PER_TASK)


def _get_num_partitions(
    df: DataFrame, groups: Groups, partitions_per_task: int = 1
) -> int:
    """Return a partition count based on cluster parallelism, capped at the number of blocks the large groups need."""
    spark = df.sparkSession
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(
        math.ceil(groups.large_rows / _get_rows_per_block(groups)),
        parallelism * partitions_per_task,
        MAX_BLOCKS,
    )


def _prefix_scan_exprs(
    window: str, sums: Mapping[str, str], carried: Mapping[str, str]
) -> dict[str, str]:
    return {
        **{
            name: f"coalesce(sum({expr}) OVER ({window}), 0)"
            for name, expr in sums.items()
        },
        **{
            name: f"last({expr}, TRUE) OVER ({window})"
            for name, expr in carried.items()
        },
    }


def _prefix_scan_in_blocks(
    df: DataFrame,
    groups: Groups,
    order_by: Sequence[str],
    sums: Mapping[str, str],
    carried: Mapping[str, str],
) -> DataFrame:
    """Run a prefix scan on range-partitioned blocks in parallel, then apply the carry-over from preceding blocks."""
    block_keys = [*groups.keys, "_block"]
    block_window = window_spec(block_keys, order_by)
    sort_columns = [asc_nulls_last(quoted(name)) for name in (*groups.keys, *order_by)]
    blocks = df.repartitionByRange(
        _get_num_partitions(df, groups, BLOCKS_PER_TASK), *sort_columns
    )
    blocks = extend(blocks, {"_block": "spark_partition_id()"})
    columns = {
        **_prefix_scan_exprs(f"{block_window} {ROWS_THROUGH_CURRENT}", sums, carried),
        "_is_last": f"lead(1) OVER ({block_window}) IS NULL",
    }

    # Spark picks range boundaries by sampling. Materialize the result so both reads below see the same blocks.
    scanned_df = stage(extend(blocks, columns), "blocks")
    carry_over_exprs = _prefix_scan_exprs(
        f"{window_spec(groups.keys, ['_block'])} {ROWS_BEFORE_CURRENT}",
        {"_earlier_blocks": "1", **{f"_earlier_{name}": name for name in sums}},
        {f"_earlier_{name}": name for name in carried},
    )

    # At most one group spans each block boundary, so there are fewer than MAX_BLOCKS carry-over rows to broadcast.
    carry_overs = project(
        scanned_df.filter("_is_last"), block_keys, carry_over_exprs
    ).filter("_earlier_blocks > 0")
    joined_df = null_safe_join(scanned_df, broadcast(carry_overs), block_keys, "left")
    running_sums = {name: f"coalesce(_earlier_{name}, 0) + {name}" for name in sums}
    forward_fills = {name: f"coalesce({name}, _earlier_{name})" for name in carried}
    return project(joined_df, df.columns, {**running_sums, **forward_fills})
