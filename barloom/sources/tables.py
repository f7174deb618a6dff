"""Input table schemas and readers. Each table is NAME.parquet in the data directory, as a file or a directory."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.indicators import feature_names
from barloom.functions.sql import quoted
from barloom.settings import DEFAULT_SETTINGS
from barloom.sources.storage import compute_checksum

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("symbol", "date", *BAR_VALUE_COLUMNS)


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema string that declares the given columns as doubles."""
    return ", ".join(f"{quoted(name)} double" for name in names)


SCHEMAS = {
    "daily_bars": f"symbol string, date date, {double_columns_ddl(BAR_VALUE_COLUMNS)}",
    "bar_updates": f"update_id bigint, issued_at timestamp_ntz, symbol string, date date, {double_columns_ddl(BAR_VALUE_COLUMNS)}",
    "csv_files": "file_id bigint, kind string, received_at timestamp_ntz, content string",
    "market_index": "date date, sp500 double",
    "companies": (
        "symbol string, shortname string, sector string, industry string, "
        "currentprice double, marketcap double, weight double"
    ),
    "score_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "prediction_log": (
        "entry_id bigint, timestamp timestamp_ntz, symbol string, prediction int, confidence double, "
        + double_columns_ddl(feature_names(DEFAULT_SETTINGS.features))
    ),
    "signal_outcomes": (
        "outcome_id bigint, model_type string, symbol string, date date, "
        "prediction int, score double, actual_signal int, daily_return double"
    ),
    "outcome_bookings": "outcome_id bigint, booked_at timestamp_ntz",
    "model_terms": "model_version bigint, term_no int, feature string, weight double",
    "training_runs": (
        "run_id bigint, session_id bigint, experiment string, model_type string, started_at timestamp_ntz, "
        "status string, n_features int, train_size bigint, val_size bigint, test_size bigint"
    ),
    "run_metrics": "run_id bigint, metric string, metric_value double, logged_at timestamp_ntz",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def get_table_fingerprint(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return a fingerprint of a table's file paths, sizes and modification times, without reading file contents."""
    files = spark.read.load(
        get_table_path(data_dir, table_name),
        format="binaryFile",
        recursiveFileLookup=True,
    )
    return compute_checksum(files.drop("content"))


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read an input table, including any ``extra_columns`` as doubles.

    The prediction log is read with its stored schema, because its columns depend on the feature settings.
    """
    schema = (
        f"{SCHEMAS[table_name]}, {double_columns_ddl(extra_columns)}"
        if extra_columns
        else SCHEMAS[table_name]
    )
    reader = spark.read if table_name == "prediction_log" else spark.read.schema(schema)
    return reader.parquet(get_table_path(data_dir, table_name))
