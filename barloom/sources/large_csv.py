"""Distributed parsing of CSV files that are too large to read whole, using the same grammar as for small files.

Spark splits a file at line boundaries, so a task cannot tell whether its split starts inside a quoted cell. However,
each line, and therefore each split, either preserves, toggles or resets the quote state. Two running sums, first within
each split and then across splits, give the state of every line without any task reading a whole file.
"""

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.parsing import split_csv_cells, split_csv_records, ends_in_quotes
from barloom.functions.sql import ROWS_BEFORE_CURRENT, ROWS_THROUGH_CURRENT, window_spec
from barloom.sources.storage import stage

_FILE_SPLIT_KEY = ["file_id", "split"]
_IN_SPLIT = window_spec(_FILE_SPLIT_KEY, ["line_no"])
_IN_FILE = window_spec(["file_id"], ["split"])


def parse_records_with_headers(lines: DataFrame, file_id_expr: str) -> DataFrame:
    """Return ``file_id``, the file's ``header`` cells and each data ``record`` from a text scan split only on LF."""
    position = {
        "file_id": file_id_expr,
        "split": "_metadata.file_block_start",
        "line_no": "monotonically_increasing_id()",
    }
    # Materialize the lines so that line numbers and splits are stable across the passes below and files are read once.
    lines = stage(
        project(
            lines, ["value"], {**position, "opens": f"int({ends_in_quotes('value')})"}
        ),
        "lines",
    )
    multiline_files = lines.filter("opens = 1").select("file_id").distinct()
    chunks = lines.drop("opens")
    if not multiline_files.isEmpty():
        splits = stage(
            lines.select(*_FILE_SPLIT_KEY).distinct().join(multiline_files, "file_id"),
            "splits",
        )
        merged_records = stage(
            _merge_multiline_records(lines.join(splits, _FILE_SPLIT_KEY, "left_semi")),
            "records",
        )
        chunks = chunks.join(splits, _FILE_SPLIT_KEY, "left_anti").unionByName(
            merged_records
        )

    chunks = chunks.filter(r"value NOT IN ('', '\r')")
    first_lines = aggregate(chunks, _FILE_SPLIT_KEY, {"first_line": "min(line_no)"})
    header_lines = project(
        first_lines,
        _FILE_SPLIT_KEY,
        {"header_no": f"first(first_line) OVER ({_IN_FILE})"},
    )
    raw_headers = stage(header_lines, "splits").join(
        chunks.selectExpr("line_no AS header_no", "value"), "header_no"
    )
    headers = project(
        raw_headers,
        header_lines.columns,
        {"header": split_csv_cells(f"get({split_csv_records('value')}, 0)")},
    )
    records = chunks.join(stage(headers, "headers"), _FILE_SPLIT_KEY)
    records = records.selectExpr(
        "*", f"posexplode({split_csv_records('value')}) AS (record_no, record)"
    )
    return records.filter("line_no != header_no OR record_no > 0").select(
        "file_id", "header", "record"
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record, keeping the split and line number of the record's first line."""
    stays_quoted = ends_in_quotes("""'"' || value""")
    lines = _with_quote_counts(
        extend(lines, {"resets": f"opens = int({stays_quoted})"}), _IN_SPLIT
    )
    split_aggs = {
        "opens": f"max_by({_ends_in_quotes_expr('0')}, line_no)",
        "resets": "bool_or(resets)",
        "ends_if_closed": f"count_if({_ends_in_quotes_expr('0')} = 0)",
        "ends_if_open": f"count_if({_ends_in_quotes_expr('1')} = 0)",
    }
    splits = _with_quote_counts(aggregate(lines, _FILE_SPLIT_KEY, split_aggs), _IN_FILE)
    splits = extend(
        splits,
        {"starts_open": f"lag({_ends_in_quotes_expr('0')}, 1, 0) OVER ({_IN_FILE})"},
    )
    record_offset = f"coalesce(sum(IF(starts_open = 1, ends_if_open, ends_if_closed)) OVER ({_IN_FILE} {ROWS_BEFORE_CURRENT}), 0)"
    lines = lines.join(
        project(
            splits, [*_FILE_SPLIT_KEY, "starts_open"], {"earlier": record_offset}
        ).hint("shuffle_hash"),
        _FILE_SPLIT_KEY,
    )

    record_index = f"earlier + count_if({_ends_in_quotes_expr('starts_open')} = 0) OVER ({_IN_SPLIT} {ROWS_BEFORE_CURRENT})"
    record_aggs = {"parts": "sort_array(collect_list(struct(split, line_no, value)))"}
    records = aggregate(
        extend(lines, {"ended": record_index}), ["file_id", "ended"], record_aggs
    )
    record_exprs = {
        "split": "parts[0].split",
        "line_no": "parts[0].line_no",
        "value": r"array_join(parts.value, '\n')",
    }
    return project(records, ["file_id"], record_exprs)


def _with_quote_counts(df: DataFrame, window: str) -> DataFrame:
    """Add a running count of rows that end in quotes if they start unquoted, and its value before the latest reset."""
    counts_df = extend(
        df, {"opened": f"sum(opens) OVER ({window} {ROWS_THROUGH_CURRENT})"}
    )
    return extend(
        counts_df,
        {
            "forgotten": f"max(IF(resets, opened - opens, NULL)) OVER ({window} {ROWS_THROUGH_CURRENT})"
        },
    )


def _ends_in_quotes_expr(initial_state: str) -> str:
    """Return SQL that is 1 if the row ends inside a quoted cell, else 0, given the state before the first row."""
    return f"(opened - coalesce(forgotten, -{initial_state})) % 2"
