"""Chronological train, validation and test splits, computed without sorting or shuffling the full table."""

import datetime
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, extend
from barloom.functions.sql import literal
from barloom.operators.features import get_feature_columns
from barloom.operators.groups import Groups
from barloom.operators.series import apply_rolling_window
from barloom.settings import TrainingSettings


@dataclass(frozen=True)
class SplitTable:
    """A feature table whose ``rows`` have a ``split`` column of 'train', 'val' or 'test'.

    ``prepared`` caches data derived from the rows so that model fits on the same table can reuse it.
    """

    rows: DataFrame
    train_size: int
    val_size: int
    test_size: int
    val_start: datetime.date | None
    test_start: datetime.date | None
    prepared: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @cached_property
    def features(self) -> list[str]:
        """The feature column names, in model input order."""
        return get_feature_columns(self.rows)

    @cached_property
    def can_train(self) -> bool:
        """Whether the training split contains both classes."""
        return bool(
            self.part("train").selectExpr("min(signal) < max(signal)").first()[0]
        )

    def part(self, *splits: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(f"split IN ({', '.join(map(literal, splits))})")


def split_by_time(df: DataFrame, settings: TrainingSettings) -> SplitTable:
    """Split a feature table by row position, ordered by date, symbol and ``bar_no`` if present.

    Row counts per date, at most one record per calendar day, identify the two dates containing the split boundaries.
    Only those dates are ranked, and each row is then assigned a split by comparing its sort key with the two boundary
    keys. The input is scanned three times, so it should be materialized. It must not contain null dates.
    """
    order_by = ["date", "symbol", *(["bar_no"] if "bar_no" in df.columns else [])]
    daily_counts = sorted(aggregate(df, ["date"], {"rows": "count(*)"}).collect())
    total_rows = sum(count for _, count in daily_counts)
    val_offset = int(total_rows * (1 - settings.test_share - settings.val_share))
    test_offset = int(total_rows * (1 - settings.test_share))

    first_val_key, first_test_key = _get_keys_at_positions(
        df, order_by, daily_counts, [val_offset, test_offset]
    )
    split_expr = f"IF({_sorts_before_expr(order_by, first_val_key)}, 'train', IF({_sorts_before_expr(order_by, first_test_key)}, 'val', 'test'))"
    return SplitTable(
        rows=extend(df, {"split": split_expr}),
        train_size=val_offset,
        val_size=test_offset - val_offset,
        test_size=total_rows - test_offset,
        val_start=first_val_key and first_val_key[0],
        test_start=first_test_key and first_test_key[0],
    )


def purge_split_overlap(table: SplitTable) -> DataFrame:
    """Align split boundaries to whole dates and mark rows whose ``label_date`` falls in a later split as 'purged'."""
    val_start, test_start = (
        literal(start or datetime.date.max)
        for start in (table.val_start, table.test_start)
    )
    split_expr = f"""CASE WHEN date >= {test_start} THEN 'test'
                     WHEN date >= {val_start} AND label_date < {test_start} THEN 'val'
                     WHEN date < {val_start} AND label_date < {val_start} THEN 'train'
                     ELSE 'purged' END"""
    return extend(table.rows.drop("split"), {"split": split_expr})


def _get_keys_at_positions(
    df: DataFrame,
    order_by: Sequence[str],
    daily_counts: Sequence,
    positions: Sequence[int],
) -> list[tuple | None]:
    """Return the sort key of the row at each 0-based position, or None for a position past the end."""
    offsets = list(accumulate((count for _, count in daily_counts), initial=0))
    day_indices = {
        position: bisect_right(offsets, position) - 1
        for position in positions
        if position < offsets[-1]
    }
    date_ranks = {
        position: (daily_counts[i].date, position - offsets[i] + 1)
        for position, i in day_indices.items()
    }
    if not date_ranks:
        return [None] * len(positions)

    candidates_df = df.filter(
        " OR ".join(f"date = {literal(date)}" for date, _ in date_ranks.values())
    ).select(*order_by)
    groups = Groups.from_sizes(
        df.sparkSession, ["date"], [daily_counts[i] for i in set(day_indices.values())]
    )
    is_target_row = " OR ".join(
        f"(date = {literal(date)} AND place = {rank})"
        for date, rank in date_ranks.values()
    )
    rows = (
        apply_rolling_window(candidates_df, groups, order_by[1:], "place")
        .filter(is_target_row)
        .collect()
    )
    keys_by_date_rank = {
        (row.date, row.place): tuple(row[name] for name in order_by) for row in rows
    }
    return [keys_by_date_rank.get(date_ranks.get(position)) for position in positions]


def _sorts_before_expr(order_by: Sequence[str], key: tuple | None) -> str:
    """Build a SQL predicate that is true for rows that sort before the given key."""
    if key is None:
        return "TRUE"
    condition = "FALSE"
    for name, value in reversed(list(zip(order_by, key, strict=True))):
        condition = f"({name} < {literal(value)} OR ({name} = {literal(value)} AND {condition}))"
    return condition
