"""Serving, monitoring and retraining in a single stream that promotes better models without downtime."""

import datetime
import math
from functools import cache, reduce

from pyspark.sql import DataFrame, Row, SparkSession

from barloom.functions.frames import extend, project, create_literal_df
from barloom.functions.indicators import model_input_names
from barloom.functions.sql import literal
from barloom.models.base import Model
from barloom.models.retraining import DEPLOYED, challenge
from barloom.models.training import get_model_store
from barloom.operators.bars import get_daily_prices
from barloom.operators.performance import (
    MAX_PRICE_AGE_DAYS,
    compute_accuracy,
    label_predictions,
)
from barloom.operators.splits import SplitTable, split_by_time
from barloom.settings import Settings
from barloom.sources.journal import AppendTable, month_partition_expr
from barloom.sources.requests import parse_requests
from barloom.sources.storage import stage
from barloom.sources.tables import BAR_VALUE_COLUMNS
from barloom.streaming.job import (
    StreamJob,
    get_checkpoint_path,
    deduplicate_stream,
    with_cached_batch,
)
from barloom.streaming.monitoring import ReferenceHistograms
from barloom.streaming.serving import RequestLogStore
from barloom.warehouse import BarStore, FeatureStore

# Maps each source table to its event kind, ID column and event-time column.
FEEDS = {
    "score_requests": ("request", "request_id", "received_at"),
    "signal_outcomes": ("outcome", "outcome_id", "date"),
    "bar_updates": ("update", "update_id", "issued_at"),
}

# A pending prediction expires once its prices are this many days overdue, e.g. for a symbol with no bars.
MAX_OVERDUE_DAYS = 30

_PENDING_SCHEMA = "model_type string, entry_id bigint, symbol string, timestamp timestamp_ntz, prediction int, actual_signal int"
_ACCURACY_SCHEMA = "batch_no bigint, model_type string, n_known bigint, n_pending bigint, accuracy double, accuracy_alert boolean"
_DECISION_SCHEMA = (
    "batch_no bigint, as_of date, model_version bigint, n_scored bigint, n_buy bigint, n_rejected bigint, "
    "features_drifted int, n_known bigint, accuracy double, other_models_alerted bigint, needs_retraining boolean, "
    "deployed_val_f1 double, new_val_f1 double, promoted boolean, last_fitted_table bigint"
)


def merge_event_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Union the batch or streaming ``FEEDS`` into ``kind``, ``id``, ``day`` and one source-row struct per kind."""
    event_dfs = (
        feeds[name].selectExpr(
            f"'{kind}' AS kind",
            f"{id_col} AS id",
            f"date({time_col}) AS day",
            f"struct(*) AS {kind}",
        )
        for name, (kind, id_col, time_col) in FEEDS.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), event_dfs
    )


class AccuracyMonitor:
    """Tracks per-model accuracy, evaluating each prediction as soon as its label is available, without look-ahead.

    The loop's predictions are labelled from the stored bars. Predictions from other models arrive labelled and are
    deferred until the label horizon has passed. Only pending predictions are carried over between batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bars: BarStore, settings: Settings
    ):
        self.bars, self.settings = bars, settings
        self.waiting = AppendTable(
            spark, f"{folder}/waiting_predictions", _PENDING_SCHEMA
        )
        self.reports = AppendTable(spark, f"{folder}/accuracy", _ACCURACY_SCHEMA)

    def judge(
        self, predictions_df: DataFrame, as_of_date: datetime.date | None, batch_id: int
    ) -> DataFrame:
        """Store and return each model's accuracy over the predictions that became due in this batch."""
        horizon_days = math.ceil(self.settings.features.label_horizon * 7 / 5)
        as_of_expr = f"date({literal(as_of_date)})"
        expiry_days = horizon_days + MAX_OVERDUE_DAYS
        candidates_df = predictions_df.unionByName(self.waiting.read_step(batch_id - 1))
        unlabelled_df = candidates_df.filter("actual_signal IS NULL").drop(
            "actual_signal"
        )
        start_month, end_month = (
            month_partition_expr(f"date(timestamp) + {days}")
            for days in (-MAX_PRICE_AGE_DAYS, expiry_days)
        )
        bars_df = self.bars.read(
            self.bars.partitions_among(
                unlabelled_df, f"explode(sequence({start_month}, {end_month}))"
            )
        )
        labels_df = label_predictions(
            unlabelled_df,
            get_daily_prices(bars_df.filter(f"date <= {as_of_expr}")),
            self.settings.features,
        )

        internal_df = unlabelled_df.join(
            labels_df.select("entry_id", "actual_signal"), "entry_id"
        )
        external_df = extend(
            candidates_df.filter("actual_signal IS NOT NULL"),
            {"is_due": f"date(timestamp) + {horizon_days} <= {as_of_expr}"},
        )
        flagged_df = stage(
            extend(internal_df, {"is_due": "actual_signal IS NOT NULL"}).unionByName(
                external_df
            ),
            "predictions",
        )
        is_expired = (
            f"actual_signal IS NULL AND date(timestamp) + {expiry_days} < {as_of_expr}"
        )
        self.waiting.append(
            flagged_df.filter(f"(is_due OR {is_expired}) IS NOT TRUE"), batch_id
        )
        evaluation_df = project(
            flagged_df,
            ["model_type", "prediction"],
            {"actual_signal": "IF(is_due, actual_signal, NULL)"},
        )
        accuracy_df = compute_accuracy(
            evaluation_df, ["model_type"], self.settings.monitoring
        )
        return self.reports.append(
            extend(accuracy_df, {"batch_no": f"bigint({batch_id})"}), batch_id
        )


class RetrainingLoop:
    """Scores and monitors each batch with the deployed model, and trains a challenger model on an alert.

    Alerts are raised on feature drift in the batch's requests or low accuracy of the served version. Training
    histograms are stored per feature table version, and each version is trained on at most once, so the cost of a
    batch without bar updates depends only on its own rows.

    A model promoted in batch n gets version ``first_version + n + 1`` and serves from batch n + 1, so a batch replayed
    after a restart is scored by the same model. Each batch appends one row to ``decisions``.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings):
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.features = model_input_names(settings.features)
        self.models = get_model_store(spark, folder, DEPLOYED)
        self.records = RequestLogStore(spark, folder, self.features)
        self.bars = BarStore(spark, folder, settings.features.extra_columns)
        self.feature_table = FeatureStore(spark, folder, settings.features)
        self.accuracy = AccuracyMonitor(spark, folder, self.bars, settings)
        self.decisions = AppendTable(spark, f"{folder}/decisions", _DECISION_SCHEMA)

    def job(self, events_df: DataFrame, model: Model, first_version: int) -> StreamJob:
        """Build the job for a :func:`merge_event_feeds` stream, serving ``model`` first. Backfill ``bars`` beforehand."""
        if not self.models.versions():
            self.models.publish(model, version=first_version)
        for table in (self.bars, self.feature_table):
            table.journal.hold()
        return StreamJob(
            stream=deduplicate_stream(events_df, ["kind", "id"]),
            handle=with_cached_batch(self._handle),
            checkpoint=get_checkpoint_path(self.folder, "decisions"),
            result=self.decisions.read,
        )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.decisions.read_step(batch_id).isEmpty():
            return
        requests_df, outcomes_df, updates_df = (
            batch_df.filter(f"kind = '{kind}'").select(f"{kind}.*")
            for kind, _, _ in FEEDS.values()
        )
        previous_decision = self.decisions.read_step(batch_id - 1).first() or Row(
            as_of=None, last_fitted_table=None
        )
        n_requests, n_updates, latest_date = batch_df.selectExpr(
            "count(request)", "count(update)", "max(IF(outcome IS NULL, day, NULL))"
        ).first()
        as_of_date = max({latest_date, previous_decision.as_of} - {None}, default=None)

        versions = self.models.versions()
        version = max(
            version for version in versions if version <= versions[0] + batch_id
        )
        model = self.models.load(version)
        log_df = self._serve(requests_df, model, batch_id)
        n_scored, n_buy = log_df.selectExpr(
            "count(*)", "count_if(prediction = 1)"
        ).first()

        if n_updates:
            self.bars.merge(updates_df)
        self.feature_table.refresh(self.bars)

        @cache
        def get_split_table() -> SplitTable:
            return split_by_time(
                stage(self.feature_table.read().drop(*BAR_VALUE_COLUMNS), "features"),
                self.settings.training,
            )

        monitoring = self.settings.monitoring
        table_version = self.feature_table.version()
        monitored_features = [
            name
            for name in self.features
            if monitoring.features is None or name in monitoring.features
        ]
        baseline = ReferenceHistograms(
            self.spark, f"{self.feature_table.journal.path}/baselines/{table_version}"
        )
        if not baseline.exist():
            baseline.freeze(
                get_split_table().part("train"), monitored_features, monitoring.bins
            )
        n_drifted = baseline.drift(log_df, [], monitoring).filter("drifted").count()
        n_known, accuracy, has_accuracy_alert, n_other_alerts = self._judge(
            log_df, outcomes_df, version, as_of_date, batch_id
        )
        needs_retraining = (
            has_accuracy_alert
            or n_drifted > monitoring.drifted_share * len(monitored_features)
        )

        retraining_result = (None, None, False)
        fitted_table_version = previous_decision.last_fitted_table
        if needs_retraining and fitted_table_version != table_version:
            retraining_result = challenge(
                model,
                get_split_table(),
                self.folder,
                self.settings.training,
                versions[0] + batch_id + 1,
            )
            fitted_table_version = table_version

        serving_stats = (
            batch_id,
            as_of_date,
            version,
            n_scored,
            n_buy,
            n_requests - n_scored,
        )
        decision = (
            *serving_stats,
            n_drifted,
            n_known,
            accuracy,
            n_other_alerts,
            needs_retraining,
            *retraining_result,
            fitted_table_version,
        )
        self.decisions.append(
            create_literal_df(self.spark, [decision], _DECISION_SCHEMA), batch_id
        )

    def _serve(self, requests_df: DataFrame, model: Model, batch_id: int) -> DataFrame:
        """Score requests and return the logged entries. Request bodies and log lines are each parsed only once."""
        parsed_df = parse_requests(requests_df, self.features).persist()
        try:
            return stage(self.records.serve(parsed_df, model, batch_id), "log-entries")
        finally:
            parsed_df.unpersist()

    def _judge(
        self,
        log_df: DataFrame,
        outcomes_df: DataFrame,
        version: int,
        as_of_date: datetime.date | None,
        batch_id: int,
    ) -> Row:
        """Return the served version's label count, accuracy and alert flag, and the number of other models alerting."""
        served_model_type = literal(f"{DEPLOYED} {version}")
        internal_exprs = {
            "model_type": served_model_type,
            "entry_id": "request_id",
            "actual_signal": "int(NULL)",
        }
        external_df = project(
            outcomes_df.filter("actual_signal IS NOT NULL"),
            ["model_type", "symbol", "prediction", "actual_signal"],
            {"entry_id": "outcome_id", "timestamp": "cast(date AS timestamp_ntz)"},
        )
        predictions_df = project(
            log_df, ["symbol", "timestamp", "prediction"], internal_exprs
        ).unionByName(external_df)
        served_filter = f"FILTER (WHERE model_type = {served_model_type})"
        summary_exprs = [
            f"coalesce(sum(n_known) {served_filter}, 0)",
            f"max(accuracy) {served_filter}",
            f"count_if(accuracy_alert) {served_filter} > 0",
            f"count_if(accuracy_alert AND model_type != {served_model_type})",
        ]
        return (
            self.accuracy.judge(predictions_df, as_of_date, batch_id)
            .selectExpr(*summary_exprs)
            .first()
        )
