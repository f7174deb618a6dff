"""Deduplicate lines across documents to remove boilerplate such as menus, notices and licence lines."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from barloom.functions.frames import aggregate, project, project_with_barrier
from barloom.llm.frames import (
    TEXT,
    apply_doc_results,
    select_keyed_texts,
    let,
    materialize,
    with_group_aggregates,
)

WHITE_SPACE = r"' \t\n\u000B\u000C\r'"


def find_repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, keep_first: bool = True
) -> DataFrame:
    """Return the 0-based ``positions`` of the lines to drop per ``doc`` and ``variant``. Only hashes are shuffled."""
    lines_df = select_keyed_texts(docs).selectExpr(
        "doc", "variant", r"posexplode(split(text, '\n')) AS (position, line)"
    )
    # Use lower() only for ASCII lines: it is much faster than translate(), but also changes letters outside A-Z.
    lowercase_expr = (
        "IF(char_length(line) = octet_length(line), lower(line), "
        f"translate(line, '{string.ascii_uppercase}', '{string.ascii_lowercase}'))"
    )
    normalized_df = project_with_barrier(
        lines_df,
        ["doc", "variant", "position"],
        {"key": f"btrim({lowercase_expr}, {WHITE_SPACE})"},
    )
    hashed_df = project(
        normalized_df.filter(f"char_length(key) >= {min_chars}"),
        ["doc", "variant", "position"],
        {"high": "xxhash64(1, key)", "low": "xxhash64(2, key)"},
    )
    # All lines of a document get the same salt, so the per-salt distinct counts can be summed.
    aggs = {"n_docs": ("count(DISTINCT doc)", "sum"), "first_doc": ("min(doc)", "min")}
    repeated_df = with_group_aggregates(
        materialize(hashed_df, "lines"),
        ["high", "low"],
        "doc",
        aggs,
        f"n_docs >= {min_docs}",
    )
    to_drop_df = repeated_df.filter("doc > first_doc") if keep_first else repeated_df
    return aggregate(
        to_drop_df, ["doc", "variant"], {"positions": "collect_set(position)"}
    )


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 2, min_chars: int = 10, keep_first: bool = True
) -> DataFrame:
    """Remove repeated lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line is dropped if it has at least
    ``min_chars`` code points and appears in at least ``min_docs`` documents. With ``keep_first``, it is retained in the
    document with the smallest id.

    All rows are returned. Null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same id count as one document and are not deduplicated against each other; null ids sort last. Existing ``n_lines``
    and ``n_dropped`` columns are overwritten.
    """

    def build_output_columns(result_col: str) -> dict[str, Column]:
        kept_positions_expr = (
            f"array_except(sequence(0, size(pieces) - 1), {result_col}.positions)"
        )
        deduped_text_expr = let(
            "pieces",
            rf"split({TEXT}, '\n')",
            rf"array_join(transform({kept_positions_expr}, at -> pieces[at]), '\n')",
        )
        return {
            "text": expr(f"IF({result_col} IS NULL, {TEXT}, {deduped_text_expr})"),
            "n_lines": expr(
                rf"1L + octet_length({TEXT}) - octet_length(replace({TEXT}, '\n'))"
            ),
            "n_dropped": expr(
                f"cast(coalesce(array_size({result_col}.positions), 0) AS bigint)"
            ),
        }

    repeated_lines_df = materialize(
        find_repeated_lines(docs, min_docs, min_chars, keep_first), "repeated-lines"
    )
    return apply_doc_results(docs, repeated_lines_df, build_output_columns)
