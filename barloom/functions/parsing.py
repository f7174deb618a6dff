"""Strict parsers for raw text. Spark's casts accept values like '1f', 'Infinity' and '2023-1', which these reject."""

from barloom.functions.numeric import finite_or_null

_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A CSV cell is an optional quoted section followed by anything up to a comma or line ending. Possessive quantifiers
# prevent backtracking, so matching takes linear time and long cells cannot overflow the stack.
_OPEN_QUOTED_CELL = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_OPEN_QUOTED_CELL}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)\r?+(?:\n|\z)"
_ENDS_IN_QUOTES = rf"\A(?:(?!{_OPEN_QUOTED_CELL}\z){_CELL},)*+{_OPEN_QUOTED_CELL}\z"


def parse_number(text: str) -> str:
    """Parse a finite decimal number, allowing an exponent and surrounding spaces. Invalid input becomes null."""
    return finite_or_null(
        f"IF({text} RLIKE r'{_DECIMAL}', try_cast({text} AS double), NULL)"
    )


def parse_date(text: str) -> str:
    """Parse a yyyy-MM-dd calendar date. Invalid input becomes null."""
    return f"IF({text} RLIKE r'{_DATE}', try_cast({text} AS date), NULL)"


def parse_text(text: str) -> str:
    """Convert empty strings to null and leave other text unchanged, so a ticker such as NA is preserved."""
    return f"nullif({text}, '')"


def split_csv_records(content: str, starts_file: bool = False) -> str:
    """Split CSV text into records, dropping empty lines and a file's leading BOM. Quoted line breaks are preserved."""
    bom_pattern = r"(?:\A\x{FEFF})?+" if starts_file else ""
    return (
        f"array_remove(regexp_extract_all({content}, r'{bom_pattern}{_RECORD}', 1), '')"
    )


def ends_in_quotes(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted cell."""
    return f"""(contains({line}, '"') AND ({line}) RLIKE r'{_ENDS_IN_QUOTES}')"""


def split_csv_cells(record: str) -> str:
    """Split a CSV record into a variable-length array of unquoted cells."""
    unquoted_cell = """IF(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    quote_aware_split = f"transform(regexp_extract_all(',' || {record}, r',({_CELL})', 1), cell -> {unquoted_cell})"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""
