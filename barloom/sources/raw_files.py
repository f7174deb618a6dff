"""Readers for raw CSV files of bars, index levels and companies.

Files differ in column order and may have missing or extra columns, so cells are resolved by header name for each
file. A cell that cannot be parsed becomes null and never fails the job.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import (
    extend,
    project,
    project_with_barrier,
    create_literal_df,
)
from barloom.functions.parsing import (
    split_csv_cells,
    split_csv_records,
    parse_date,
    parse_number,
    parse_text,
)
from barloom.functions.sql import literal
from barloom.settings import InputSettings
from barloom.sources.large_csv import parse_records_with_headers
from barloom.sources.storage import (
    Location,
    compute_checksum,
    count_input_files,
    fingerprint,
)
from barloom.sources.tables import BAR_VALUE_COLUMNS, read_table, get_table_path

FILE_KINDS = ("bars", "index", "companies")
SMALL_FILE_BYTES = 2 * 2**20

_FILE_ID = "xxhash64(_metadata.file_path)"
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
_ABSOLUTE_PATH_PATTERN = re.compile(r"/|\w+:/")


class CsvField(NamedTuple):
    """A column of a raw file: its CSV header, its name in the typed table and its parser."""

    header: str
    name: str
    parse: Callable[[str], str]


# The headers that the data vendor uses.
BAR_FIELDS = (
    CsvField("Symbol", "symbol", parse_text),
    CsvField("Date", "date", parse_date),
    CsvField("Open", "open", parse_number),
    CsvField("High", "high", parse_number),
    CsvField("Low", "low", parse_number),
    CsvField("Close", "close", parse_number),
    CsvField("Adj Close", "adj_close", parse_number),
    CsvField("Volume", "volume", parse_number),
)
INDEX_FIELDS = (
    CsvField("Date", "date", parse_date),
    CsvField("S&P500", "sp500", parse_number),
)
COMPANY_FIELDS = (
    CsvField("Symbol", "symbol", parse_text),
    CsvField("Shortname", "shortname", parse_text),
    CsvField("Sector", "sector", parse_text),
    CsvField("Industry", "industry", parse_text),
    CsvField("Currentprice", "currentprice", parse_number),
    CsvField("Marketcap", "marketcap", parse_number),
    CsvField("Weight", "weight", parse_number),
)


class RawFiles(ABC):
    """Base class for reading raw files as typed tables, with the source ``file_id`` on each row.

    Bars also keep the raw text of all unrequested columns in the ``other_cells`` map, keyed by header. The map costs
    nothing if a job drops it.
    """

    def bars(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Read bars with at least one non-null value. ``extra_columns`` lists more headers to parse as numbers."""
        extra_fields = [
            CsvField(header, header, parse_number) for header in extra_columns
        ]
        return self.read("bars", [*BAR_FIELDS, *extra_fields]).dropna(
            how="all", subset=list(BAR_VALUE_COLUMNS)
        )

    def index(self) -> DataFrame:
        """Read all benchmark index records."""
        return self.read("index", INDEX_FIELDS).drop("other_cells")

    def companies(self) -> DataFrame:
        """Read all company records."""
        return self.read("companies", COMPANY_FIELDS).drop("other_cells")

    def read(self, kind: str, fields: Sequence[CsvField]) -> DataFrame:
        """Read and parse the given fields from all files of one kind."""
        cells = self.cells(kind, [field.header for field in fields])
        parse_exprs = {
            field.name: field.parse(f"cell_{i}") for i, field in enumerate(fields)
        }
        return project(
            project_with_barrier(cells, ["file_id", "other_cells"], parse_exprs),
            ["file_id", *parse_exprs, "other_cells"],
            {},
        )

    @abstractmethod
    def fingerprint(self) -> str:
        """Return a fingerprint that changes whenever any file changes."""

    @abstractmethod
    def cells(self, kind: str, headers: Sequence[str]) -> DataFrame:
        """Return one row per record: ``file_id``, the raw text for each header as ``cell_<i>``, and ``other_cells``."""


class LandingTable(RawFiles):
    """Raw files stored as table rows of ``file_id``, ``kind`` and ``content``."""

    def __init__(self, files: DataFrame):
        self.files = files.select("file_id", "kind", "content")

    def fingerprint(self) -> str:
        return compute_checksum(self.files)

    def cells(self, kind: str, headers: Sequence[str]) -> DataFrame:
        files = self.files.filter(f"kind = {literal(kind)}")

        # Parse records in the task that reads their file. Rebalance only if the file is large or read tasks are few.
        num_read_tasks = count_input_files(files) or files.rdd.getNumPartitions()
        if num_read_tasks < files.sparkSession.sparkContext.defaultParallelism:
            return _parse_csv_documents(files, headers, deal_out=True)
        is_small = f"octet_length(content) <= {SMALL_FILE_BYTES}"
        large_file_cells = _parse_csv_documents(
            files.filter(f"NOT {is_small}"), headers, deal_out=True
        )
        return _parse_csv_documents(files.filter(is_small), headers).unionByName(
            large_file_cells
        )


class LandingFolder(RawFiles):
    """Raw files of any size, read from ``paths`` or, for kinds with no configured path, the subdirectory of that name.

    A configured file that does not exist is an error, whereas a glob pattern may match nothing. Files of up to
    ``small_file_bytes`` are read whole and larger ones are split across tasks, with the same result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        small_file_bytes: int = SMALL_FILE_BYTES,
        paths: InputSettings = InputSettings(),
    ):
        self.spark = spark
        self.folder = folder
        self.small_file_bytes = small_file_bytes
        self.patterns = {
            kind: pattern
            for kind in FILE_KINDS
            if (pattern := self._pattern(kind, getattr(paths, kind)))
        }

    def fingerprint(self) -> str:
        return fingerprint(
            *(
                (kind, compute_checksum(self._whole(kind).drop("content")))
                for kind in self.patterns
            )
        )

    def cells(self, kind: str, headers: Sequence[str]) -> DataFrame:
        if kind not in self.patterns:
            return _parse_csv_documents(
                create_literal_df(self.spark, [], "file_id bigint, content string"),
                headers,
            )
        files = self._whole(kind)
        small_files = files.filter(f"length <= {self.small_file_bytes}")
        cells = _parse_csv_documents(
            project(
                small_files, [], {"file_id": _FILE_ID, "content": "string(content)"}
            ),
            headers,
        )
        if files.filter(f"length > {self.small_file_bytes}").isEmpty():
            return cells
        lines = self.spark.read.text(self.patterns[kind], lineSep="\n")
        records = parse_records_with_headers(
            lines.filter(f"_metadata.file_size > {self.small_file_bytes}"), _FILE_ID
        )
        return cells.unionByName(
            _extract_cells_by_header(_with_header_positions(records, headers), headers)
        )

    def _pattern(self, kind: str, configured_path: str | None) -> str | None:
        """Resolve the glob pattern to pass to Spark's readers for a kind, or return None if no files match."""
        path = (
            configured_path
            if configured_path and _ABSOLUTE_PATH_PATTERN.match(configured_path)
            else f"{self.folder}/{configured_path or kind}"
        )
        if Location(self.spark, path).exists():
            return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)
        if configured_path and not _GLOB_CHARACTERS.search(configured_path):
            raise FileNotFoundError(
                f"The setting input.{kind} names {path}, which does not exist"
            )
        return path if Location(self.spark, path).matches_any() else None

    def _whole(self, kind: str) -> DataFrame:
        return self.spark.read.load(self.patterns[kind], format="binaryFile")


def open_raw_files(
    spark: SparkSession, data_dir: str, paths: InputSettings = InputSettings()
) -> RawFiles:
    """Open the raw files in ``paths``, defaulting to the data directory's ``csv_files`` table or its subdirectories."""
    if paths == InputSettings():
        if Location(spark, get_table_path(data_dir, "csv_files")).exists():
            return LandingTable(read_table(spark, data_dir, "csv_files"))
        if not set(FILE_KINDS) & set(Location(spark, str(data_dir)).names()):
            raise FileNotFoundError(
                f"{data_dir} has no csv_files table and no folder of {FILE_KINDS}; set input.bars"
            )
    return LandingFolder(spark, data_dir, paths=paths)


def _parse_csv_documents(
    files: DataFrame, headers: Sequence[str], deal_out: bool = False
) -> DataFrame:
    """Split whole CSV documents into records and cells. ``deal_out`` rebalances the records across tasks."""
    documents = project_with_barrier(
        files, ["file_id"], {"records": split_csv_records("content", starts_file=True)}
    )
    documents = _with_header_positions(
        extend(documents, {"header": split_csv_cells("get(records, 0)")}), headers
    )
    records = extend(
        documents, {"record": "explode(slice(records, 2, size(records)))"}
    ).drop("records")
    return _extract_cells_by_header(
        records.hint("rebalance") if deal_out else records, headers
    )


def _with_header_positions(df: DataFrame, headers: Sequence[str]) -> DataFrame:
    positions = {
        f"place_{i}": f"int(array_position(header, {literal(name)})) - 1"
        for i, name in enumerate(headers)
    }
    return extend(df, positions)


def _extract_cells_by_header(records: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Extract each record's cells using the header of its source file."""
    other_headers = f"array_except(header, {literal(headers)})"
    other_values = f"transform({other_headers}, name -> nullif(get(cells, int(array_position(header, name)) - 1), ''))"
    cell_exprs = {f"cell_{i}": f"get(cells, place_{i})" for i in range(len(headers))}
    cell_exprs["other_cells"] = f"map_from_arrays({other_headers}, {other_values})"
    return project(
        project_with_barrier(
            records, records.columns, {"cells": split_csv_cells("record")}
        ),
        ["file_id"],
        cell_exprs,
    )
