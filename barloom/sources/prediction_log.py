"""The JSON Lines log of served predictions, used for monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.journal import AppendTable
from barloom.sources.tables import double_columns_ddl

_BASE_SCHEMA = "request_id bigint, timestamp timestamp_ntz, symbol string, prediction int, confidence double"
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class PredictionLog(AppendTable):
    """A log with one line per prediction and the features as top-level fields. Missing features are JSON nulls."""

    def __init__(self, spark: SparkSession, path: str, features: Sequence[str]):
        super().__init__(
            spark,
            path,
            f"{_BASE_SCHEMA}, {double_columns_ddl(features)}",
            "json",
            _JSON_OPTIONS,
        )
        self._ids = AppendTable(spark, f"{path}/_request_ids", "request_id bigint")

    def logged_ids(self) -> DataFrame:
        """Return all logged request IDs from a narrow Parquet index. Each commit's JSON is parsed for it only once."""
        indexed_commit_ids = {commit.number for commit in self._ids.journal.steps()}
        for commit in self.journal.steps():
            if commit.number not in indexed_commit_ids:
                self._ids.append(self.read_step(commit.number), commit.number)
        return self._ids.read()

    def record(self, responses: DataFrame, commit_id: int | None = None) -> DataFrame:
        """Log responses, timestamped with the time their request was received, and return the new entries."""
        return self.append(
            responses.withColumnsRenamed(
                {"received_at": "timestamp", "signal": "prediction"}
            ),
            commit_id,
        )
