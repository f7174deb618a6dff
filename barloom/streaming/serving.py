"""Streaming prediction service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.models.base import Model
from barloom.models.scoring import predict_with_confidence
from barloom.sources.journal import AppendTable
from barloom.sources.prediction_log import PredictionLog
from barloom.sources.requests import (
    REJECT_SCHEMA,
    get_valid_requests,
    parse_requests,
    get_rejected_requests,
)
from barloom.streaming.job import (
    StreamJob,
    get_checkpoint_path,
    deduplicate_stream,
    with_cached_batch,
)


class RequestLogStore:
    """Stores scored requests in the prediction log, and rejected ones in a dead-letter table with the reason."""

    def __init__(self, spark: SparkSession, folder: str, features: Sequence[str]):
        self.features = features
        self.log = PredictionLog(
            spark, f"{folder}/prediction_log", ["probability", *features]
        )
        self.rejects = AppendTable(spark, f"{folder}/rejected_requests", REJECT_SCHEMA)

    def serve(self, parsed_df: DataFrame, model: Model, batch_id: int) -> DataFrame:
        """Score one batch of parsed requests, store the rejected ones, and return the logged entries."""
        self.rejects.append(get_rejected_requests(parsed_df), batch_id)
        return self.log.record(
            predict_with_confidence(
                model, get_valid_requests(parsed_df), self.features
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per request, with either its prediction or its ``reject_reason``."""
        columns = [
            "request_id",
            "symbol",
            "prediction AS signal",
            "probability",
            "confidence",
        ]
        rejected_df = self.rejects.read().select("request_id", "reject_reason")
        return (
            self.log.read()
            .selectExpr(*columns)
            .unionByName(rejected_df, allowMissingColumns=True)
        )


def serve_requests(
    requests_df: DataFrame, model: Model, folder: str, features: Sequence[str]
) -> StreamJob:
    """Score each request once, dropping retries however late they arrive. Malformed bodies never fail the stream."""
    log_store = RequestLogStore(requests_df.sparkSession, folder, features)
    return StreamJob(
        stream=parse_requests(
            deduplicate_stream(requests_df, ["request_id"]), features
        ),
        handle=with_cached_batch(
            lambda batch_df, batch_id: log_store.serve(batch_df, model, batch_id)
        ),
        checkpoint=get_checkpoint_path(folder, "prediction_log"),
        result=log_store.read,
    )
