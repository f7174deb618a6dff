"""Parsing and validation of scoring requests: JSON objects with a symbol, six bar values and optional features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import project, project_with_barrier
from barloom.functions.parsing import parse_number
from barloom.functions.sql import array_of, literal, quoted
from barloom.sources.tables import BAR_VALUE_COLUMNS

REJECT_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, reject_reason string, body string"
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_requests(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse each body into typed columns and set ``reject_reason`` to its first validation error, or null if valid.

    The reason is 'bad_json' unless the body is exactly one standard JSON object. Otherwise it is the name of the first
    field that is missing or of the wrong type. Numbers may be sent as strings. Supports batch and streaming input.

    As the JSON standard allows, the parser has limits, which also apply to unknown fields: about 1,000 levels of
    nesting, numbers of 1,000 digits and names of 50,000 characters. A body that exceeds them is 'bad_json'.
    """
    numeric_cols = [*BAR_VALUE_COLUMNS, *features]
    input_cols = requests.columns

    # Spark's parser ignores text after the first value and unwraps arrays. To detect both, wrap the body in an array
    # and append a sentinel derived from its hash. Only a single object leaves the sentinel as the second element.
    sentinel = "string(xxhash64(body))"
    schema = f"array<struct<symbol: variant, {', '.join(f'{quoted(name)}: string' for name in numeric_cols)}>>"
    parse_expr = f"""from_json('[' || body || ',{{"open":' || {sentinel} || '}}]', {literal(schema)}, {_STRICT_JSON_OPTIONS})"""
    parsed_df = project_with_barrier(requests, input_cols, {"sealed": parse_expr})
    fields = {
        "is_object": f"size(sealed) = 2 AND get(sealed, 0) IS NOT NULL AND get(sealed, 1).open = {sentinel}",
        "symbol": "IF(schema_of_variant(get(sealed, 0).symbol) = 'STRING', string(get(sealed, 0).symbol), NULL)",
        "texts": array_of(f"get(sealed, 0).{quoted(name)}" for name in numeric_cols),
    }
    numbers_expr = f"transform(texts, text -> {parse_number('text')})"
    typed_df = project_with_barrier(
        project(parsed_df, input_cols, fields),
        [*input_cols, *fields],
        {"numbers": numbers_expr},
    )

    is_invalid = f"(number, place) -> number IS NULL AND (place < {len(BAR_VALUE_COLUMNS)} OR texts[place] IS NOT NULL)"
    first_invalid_field = f"get({literal(numeric_cols)}, int(array_position(transform(numbers, {is_invalid}), TRUE)) - 1)"
    output_exprs = {
        "reject_reason": f"IF(is_object, IF(symbol IS NULL, 'symbol', {first_invalid_field}), 'bad_json')",
        "symbol": "symbol",
        **{name: f"numbers[{i}]" for i, name in enumerate(numeric_cols)},
    }
    return project(typed_df, input_cols, output_exprs)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id``, which retries reuse."""
    return requests.dropDuplicates(["request_id"])


def get_valid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the requests that passed validation, with their typed fields."""
    return parsed_df.filter("reject_reason IS NULL").drop("body", "reject_reason")


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with their reject reason and raw body."""
    return parsed_df.filter("reject_reason IS NOT NULL").select(
        "request_id", "received_at", "reject_reason", "body"
    )
