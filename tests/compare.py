"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from barloom.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    columns, rows = run_sql(query, data_dir)
    assert actual.columns == columns
    assert_same_rows(actual, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual_rows, expected_rows)
        if not _is_close(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, the first:\n{mismatches[0][0]}\n{mismatches[0][1]}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
