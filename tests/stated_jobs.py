"""Map each job that has a SQL equivalent to its reference query."""

from barloom.plans import (
    datasets,
    datasets_sql,
    end_to_end,
    end_to_end_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    monitoring,
    monitoring_sql,
    runs,
    runs_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)

SQL_BY_JOB = {
    end_to_end.features_from_files: end_to_end_sql.FILE_FEATURES,
    ingest.load_bar_files: ingest_sql.FILE_BARS,
    ingest.load_index_files: ingest_sql.FILE_INDEX_LEVELS,
    ingest.load_company_files: ingest_sql.FILE_COMPANIES,
    ingest.ingest_and_validate: ingest_sql.VALIDATION_REPORT,
    ingest.validate_stored_bars: ingest_sql.STORED_VALIDATION_REPORT,
    ingest.clean_bar_series: ingest_sql.BAR_SERIES,
    ingest.filter_tickers: ingest_sql.WATCHLIST_BARS,
    ingest.symbol_quality_report: ingest_sql.SYMBOL_QUALITY,
    ingest.quarantine_bad_bars: ingest_sql.QUARANTINED_BARS,
    ingest.missing_trading_days: ingest_sql.TRADING_GAPS,
    ingest.stale_price_runs: ingest_sql.STALE_PRICES,
    ingest.merge_bar_updates: ingest_sql.MERGED_BARS,
    ingest.bar_revision_history: ingest_sql.BAR_VERSIONS,
    features.build_feature_table: features_sql.COMPLETE_FEATURES,
    features.refresh_feature_table: features_sql.REFRESHED_FEATURES,
    features.custom_feature_table: features_sql.SHORT_WINDOW_FEATURES,
    features.daily_returns: features_sql.DAILY_RETURNS,
    features.momentum: features_sql.MOMENTUM,
    features.rolling_volatility: features_sql.VOLATILITY,
    features.moving_averages: features_sql.MOVING_AVERAGES,
    features.relative_strength: features_sql.RELATIVE_STRENGTH,
    features.volume_features: features_sql.VOLUME_FEATURES,
    features.candle_features: features_sql.CANDLE_FEATURES,
    features.forward_labels: features_sql.FORWARD_LABELS,
    features.gap_filled_changes: features_sql.GAP_FILLED_CHANGES,
    features.smoothed_indicators: features_sql.SMOOTHED_INDICATORS,
    features.market_relative_features: features_sql.MARKET_RELATIVE_FEATURES,
    features.sector_returns: features_sql.SECTOR_RETURNS,
    datasets.time_split: datasets_sql.TIME_SPLIT,
    datasets.purged_time_split: datasets_sql.PURGED_SPLIT,
    datasets.label_distribution: datasets_sql.LABEL_DISTRIBUTION,
    datasets.label_setting_sweep: datasets_sql.LABEL_SWEEP,
    datasets.label_revisions: datasets_sql.LABEL_REVISIONS,
    datasets.feature_correlations: datasets_sql.FEATURE_CORRELATIONS,
    datasets.feature_rank_correlation: datasets_sql.RANK_CORRELATIONS,
    runs.run_records: runs_sql.RUN_RECORDS,
    runs.best_run_per_session: runs_sql.SESSION_WINNERS,
    serving.validate_requests: serving_sql.REQUEST_VERDICTS,
    serving.service_health: serving_sql.REQUEST_HEALTH,
    serving.serve_request_batch: serving_sql.RESPONSES,
    serving.append_prediction_log: serving_sql.LOGGED_PREDICTIONS,
    serving.align_request_features: serving_sql.ALIGNED_FEATURES,
    serving.complete_bare_requests: serving_sql.COMPLETED_REQUESTS,
    serving.shadow_score_versions: serving_sql.VERSION_COMPARISON,
    serving.latest_signals: serving_sql.LATEST_SIGNALS,
    serving.point_in_time_signals: serving_sql.POINT_IN_TIME_SIGNALS,
    serving.top_daily_picks: serving_sql.TOP_PICKS,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.exact_roc_auc: evaluation_sql.ROC_AUC,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    evaluation.pooled_backtest: evaluation_sql.POOLED_BACKTEST,
    evaluation.equity_curve: evaluation_sql.EQUITY_CURVE,
    evaluation.backtest_per_symbol: evaluation_sql.SYMBOL_BACKTEST,
    evaluation.backtest_after_costs: evaluation_sql.RETURNS_AFTER_COSTS,
    evaluation.portfolio_vs_index: evaluation_sql.PORTFOLIO_AGAINST_INDEX,
    evaluation.performance_by_sector: evaluation_sql.SECTOR_PERFORMANCE,
    monitoring.monitoring_report: monitoring_sql.MONITORING_REPORT,
    monitoring.drift_report: monitoring_sql.DRIFT_REPORT,
    monitoring.served_log_drift: monitoring_sql.SERVED_LOG_DRIFT,
    monitoring.publish_performance_reports: monitoring_sql.DAILY_PERFORMANCE,
    monitoring.drift_histograms: monitoring_sql.DRIFT_HISTOGRAMS,
    monitoring.symbol_drift: monitoring_sql.SYMBOL_DRIFT,
    monitoring.quantile_drift: monitoring_sql.QUANTILE_DRIFT,
    monitoring.serving_skew: monitoring_sql.SERVING_SKEW,
    monitoring.signal_performance: monitoring_sql.SIGNAL_PERFORMANCE,
    monitoring.rolling_performance: monitoring_sql.ROLLING_PERFORMANCE,
    monitoring.retraining_calendar: monitoring_sql.RETRAINING_CALENDAR,
    monitoring.label_logged_predictions: monitoring_sql.LABELLED_PREDICTIONS,
    monitoring.signal_distribution: monitoring_sql.SIGNAL_DISTRIBUTION,
    monitoring.heavy_symbols: monitoring_sql.HEAVY_SYMBOLS,
    streams.stream_ingest_files: streams_sql.FILE_REPORTS,
    streams.stream_bar_upserts: streams_sql.CURRENT_BARS,
    streams.stream_latest_features: streams_sql.LATEST_FEATURES,
    streams.serve_request_stream: streams_sql.SERVED_REQUESTS,
    streams.stream_signal_counts: streams_sql.HOURLY_SIGNAL_COUNTS,
    streams.stream_daily_drift: streams_sql.DAILY_DRIFT,
    streams.stream_accuracy_alerts: streams_sql.ACCURACY_ALERTS,
    streams.stream_match_outcomes: streams_sql.MATCHED_OUTCOMES,
}
