"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from barloom.functions.frames import create_literal_df
from tests.compare import assert_same_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"doc variant found Found_ salt key line position positions node root bucket part place first tie rank run".split(),
    *"words lines body point cohort model passed given at pieces whole pair landed round_no name payload".split(),
    "a.b",
    "back`tick",
)


def prose(seed: object, words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds are very unlikely to share a word 5-gram."""
    rng = random.Random(str(seed))
    syllables = "an be co di el fo gu ha in jo ka lé mü no or pa".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicates, extreme IDs, control and non-BMP characters, and very long text."""
    shared_text = prose("shared", 30)
    other_text = prose("other", 30)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\n"),
        (4, shared_text),
        (4, shared_text),
        (4, f"{other_text}\n{shared_text}"),
        (5, f"\v{shared_text.upper()} \r\n{prose(5, 20)}\n{shared_text}\n"),
        (5, f"{other_text}\n{prose(55, 20)}"),
        (None, f"{shared_text}\n{prose('null', 30)}"),
        (None, prose("null", 30)),
        (None, None),
        (-(2**63), f"\0\0 🙂 é ΑΣ İ ß   x <|endoftext|>it's 12  '\n{other_text}"),
        (2**62, "\0" * 120),
        (6, "\0" * 49 + "a" * 300),
        (
            7,
            "\n".join(prose(line_no, 12) for line_no in range(12_000))
            + f"\n{shared_text}",
        ),
        (8, "a" * 50),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_literal_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.drop("text", "kept", "ids", "html").collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def store(df: DataFrame, folder: object, table_name: str) -> str:
    """Write ``df`` as a Parquet table in ``folder`` and return the folder path."""
    pq.write_table(df.toArrow(), f"{folder}/{table_name}.parquet")
    return str(folder)


def assert_matches_sql(
    actual: DataFrame, query: str, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = connection.sql(query)
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual, expected.fetchall())
