"""Builders for Spark SQL literals, identifiers and window clauses."""

import datetime
import math
from collections.abc import Iterable, Mapping, Sequence

ROWS_THROUGH_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ROWS_BEFORE_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def literal(value: object) -> str:
    """Render a Python value as a SQL literal. Floats become full-precision doubles, never decimals."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"({value})"
        case float():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\")
                .replace("'", "\\'")
                .replace("$", "\\u0024")
                + "'"
            )
        case datetime.datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat()}'"
        case datetime.date():
            return f"DATE'{value.isoformat()}'"
        case list() | tuple():
            return array_of(literal(item) for item in value)
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def quoted(name: str) -> str:
    """Backtick-quote a column name, which may contain spaces, dots or other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def aliased(columns: Mapping[str, str]) -> list[str]:
    """Build ``expression AS name`` select-list items from a mapping of names to expressions."""
    return [f"{expression} AS {quoted(name)}" for name, expression in columns.items()]


def array_of(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct_of(expressions: Iterable[str]) -> str:
    """Build a struct from the given columns or aliased expressions."""
    return f"struct({', '.join(expressions)})"


def window_spec(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    """Build the body of an OVER clause, sorted ascending with nulls last. A frame clause may be appended."""
    ordering = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by)
    return f"PARTITION BY {', '.join(map(quoted, partition_by))} ORDER BY {ordering}"


def trailing_rows_frame(num_rows: int) -> str:
    """Build a window frame over the last ``num_rows`` rows, including the current row."""
    return f"ROWS BETWEEN {num_rows - 1} PRECEDING AND CURRENT ROW"
