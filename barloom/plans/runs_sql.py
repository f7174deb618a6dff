"""DuckDB reference SQL for the training run history jobs."""

from barloom.plans.inputs_sql import expand_template

_METRICS = (
    *(
        f"{split}_{name}"
        for split in ("val", "test")
        for name in ("accuracy", "precision", "recall", "f1", "roc_auc")
    ),
    *("strategy_total_return", "buyhold_total_return", "excess_return", "sharpe_ratio"),
)

_RUNS_WITH_METRICS = f"""
    WITH latest AS (
        SELECT * FROM run_metrics WHERE isfinite(metric_value)
        QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, metric_value DESC) = 1)
    SELECT * FROM training_runs
    LEFT JOIN (SELECT run_id, {expand_template("max(metric_value) FILTER (metric = '@') AS @", _METRICS)}
               FROM latest GROUP BY run_id) USING (run_id)"""

RUN_RECORDS = f"SELECT * EXCLUDE (started_at) FROM ({_RUNS_WITH_METRICS})"

SESSION_WINNERS = f"""
    SELECT session_id, run_id, experiment, model_type, val_f1, test_f1,
           count(*) OVER (PARTITION BY session_id) AS n_candidates, val_f1 - lead(val_f1) OVER w AS margin
    FROM ({_RUNS_WITH_METRICS}) WHERE status = 'finished' AND val_f1 IS NOT NULL
    WINDOW w AS (PARTITION BY session_id ORDER BY val_f1 DESC, started_at, run_id)
    QUALIFY row_number() OVER w = 1"""
