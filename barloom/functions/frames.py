"""Helpers that apply SQL expression strings to DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.numeric import is_finite
from barloom.functions.sql import aliased, array_of, literal, quoted, struct_of


def extend(frame: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Append computed columns, given as a mapping of names to SQL expressions."""
    return frame.selectExpr("*", *aliased(columns))


def project(
    frame: DataFrame, keep_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Select ``keep_cols``, followed by the computed ``columns``."""
    return frame.selectExpr(*map(quoted, keep_cols), *aliased(columns))


def project_with_barrier(
    frame: DataFrame, keep_cols: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Like :func:`project`, but block predicate pushdown. Use this for expensive expressions such as parsers.

    Spark pushes a downstream filter through a projection by duplicating the projected expressions. It does not push
    filters on a generator's output, so these columns are evaluated once per row.
    """
    return frame.selectExpr(
        *map(quoted, keep_cols), f"inline(array({struct_of(aliased(columns))}))"
    )


def all_not_null(columns: Sequence[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) + ")"


def select_non_null_rows(
    frame: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select the required and optional columns, dropping rows with a null in any required column.

    A plain filter would duplicate every column's expression and push the generated code past the JVM's JIT method
    size limit. A generator that emits zero or one row avoids this.
    """
    row_struct = struct_of(map(quoted, [*required, *optional]))
    return frame.selectExpr(
        f"inline(IF({all_not_null(required)}, array({row_struct}), NULL))"
    )


def aggregate(
    frame: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Group by the key columns and compute aggregates; without keys the result is one row."""
    return frame.groupBy(*map(quoted, keys)).agg(*map(expr, aliased(columns)))


def unpivot_features(
    frame: DataFrame, keep_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per finite feature value, with ``keep_cols``, ``feature_no`` (zero-based) and ``value``."""
    values = f"cast({array_of(map(quoted, features))} AS array<double>)"
    return frame.selectExpr(
        *map(quoted, keep_cols), f"posexplode({values}) AS (feature_no, value)"
    ).where(is_finite("value"))


def feature_name_expr(features: Sequence[str], index_col: str = "feature_no") -> str:
    """Build an expression that maps a feature index to its name."""
    return f"cast({literal(features)} AS array<string>)[{index_col}]"


def broadcast_join_on_feature(frame: DataFrame, per_feature_df: DataFrame) -> DataFrame:
    """Left-join a table with at most one row per ``feature_no``, which is therefore small enough to broadcast."""
    return frame.join(broadcast(per_feature_df), "feature_no", "left")


def fill_missing_features(
    per_feature_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add feature names to a table keyed by ``feature_no``, with a null-filled row for each missing feature."""
    names_df = create_literal_df(
        per_feature_df.sparkSession,
        enumerate(features),
        "feature_no int, feature string",
    )
    return broadcast_join_on_feature(names_df, per_feature_df)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few Python rows, such as model terms. Reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
