"""Jobs that summarize the training run history."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import runs
from barloom.sources.journal import KeyedTable
from barloom.sources.storage import resolve_output_dir
from barloom.sources.tables import read_table


def run_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed training runs into the run table, which holds one comparable record per run."""
    records_df = runs.build_run_records(*_read_tracking_tables(spark, data_dir))
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/run_records",
        records_df.schema,
        ["run_id"],
    )
    table.upsert_changed(records_df)
    return table.read()


def best_run_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best run in each training session by validation F1, with its margin over the second-best run."""
    return runs.select_best_run_per_session(*_read_tracking_tables(spark, data_dir))


def _read_tracking_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "training_runs"), read_table(
        spark, data_dir, "run_metrics"
    )
