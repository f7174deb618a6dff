"""DuckDB reference queries for the evaluation jobs."""

from barloom.plans.inputs_sql import (
    ACCURACY,
    BUYHOLD_RETURN,
    DAILY_PRICES,
    F1,
    INDEX_LEVELS,
    STRATEGY_RETURN,
)

_METRIC_COLUMNS = """
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""
_SCORED_OUTCOMES = (
    "SELECT * FROM signal_outcomes WHERE actual_signal IS NOT NULL AND isfinite(score)"
)
_WITH_USABLE_RETURN = """
    SELECT *, CASE WHEN isfinite(daily_return) AND daily_return > -1 THEN daily_return END AS r FROM signal_outcomes"""
_LATEST_OUTCOMES = f"""
    SELECT * FROM ({_WITH_USABLE_RETURN})
    QUALIFY outcome_id = max(outcome_id) OVER (PARTITION BY model_type, symbol, date)"""

CLASSIFICATION_METRICS = f"""
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, {_METRIC_COLUMNS}
    FROM (SELECT model_type,
                 count(*) FILTER (prediction = 1 AND actual_signal = 1) AS tp,
                 count(*) FILTER (prediction = 1 AND actual_signal = 0) AS fp,
                 count(*) FILTER (prediction = 0 AND actual_signal = 1) AS fn,
                 count(*) FILTER (prediction = 0 AND actual_signal = 0) AS tn
          FROM signal_outcomes WHERE actual_signal IS NOT NULL GROUP BY model_type)"""

ROC_AUC = f"""
    WITH ranked AS (SELECT *, rank() OVER (PARTITION BY model_type ORDER BY score)
                                  + (count(*) OVER (PARTITION BY model_type, score) - 1) / 2 AS place FROM ({_SCORED_OUTCOMES}))
    SELECT model_type, count(*) FILTER (actual_signal = 1) AS n_positive,
           count(*) FILTER (actual_signal = 0) AS n_negative,
           coalesce((sum(place * actual_signal) - n_positive * (n_positive + 1) / 2)
                    / nullif(n_positive * n_negative, 0), 0) AS roc_auc
    FROM (SELECT DISTINCT model_type FROM signal_outcomes) LEFT JOIN ranked USING (model_type) GROUP BY model_type"""

THRESHOLD_SWEEP = f"""
    WITH counts AS (
        SELECT model_type, pct::INTEGER AS threshold_pct,
               count(*) FILTER (score > pct / 100 AND actual_signal = 1) AS tp,
               count(*) FILTER (score > pct / 100 AND actual_signal = 0) AS fp,
               count(*) FILTER (score <= pct / 100 AND actual_signal = 1) AS fn
        FROM ({_SCORED_OUTCOMES}), range(101) AS thresholds(pct) GROUP BY ALL)
    SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY f1 DESC, threshold_pct) = 1 AS is_best
    FROM (SELECT *, {_METRIC_COLUMNS} FROM counts)"""

CALIBRATION = """
    SELECT model_type, least(floor(10 * score), 9)::INTEGER AS bin, count(*) AS n, avg(score) AS mean_score,
           avg(actual_signal) AS positive_rate, avg((score - actual_signal) ** 2) AS brier
    FROM signal_outcomes WHERE actual_signal IS NOT NULL AND score >= 0 AND score <= 1 GROUP BY ALL"""

POOLED_BACKTEST = f"""
    WITH sums AS (
        SELECT model_type, count(*) AS n, sum(ln(1 + prediction * r)) AS strategy_log_growth,
               sum(ln(1 + r)) AS buyhold_log_growth,
               CASE WHEN strategy_log_growth <= 690 THEN exp(strategy_log_growth) - 1 END AS strategy,
               CASE WHEN buyhold_log_growth <= 690 THEN exp(buyhold_log_growth) - 1 END AS buyhold,
               coalesce(avg(prediction * r) / nullif(stddev_samp(prediction * r), 0) * sqrt(252), 0) AS sharpe
        FROM ({_WITH_USABLE_RETURN}) WHERE r IS NOT NULL GROUP BY model_type)
    SELECT model_type, n, round_even(strategy, 4) AS strategy_total_return,
           round_even(buyhold, 4) AS buyhold_total_return, round_even(strategy - buyhold, 4) AS excess_return,
           round_even(sharpe, 4) AS sharpe_ratio, strategy_log_growth, buyhold_log_growth
    FROM sums"""

EQUITY_CURVE = f"""
    WITH logs AS (
        SELECT *, CASE WHEN r IS NOT NULL THEN sum(ln(1 + prediction * r)) OVER w END AS log_strategy,
               CASE WHEN r IS NOT NULL THEN sum(ln(1 + r)) OVER w END AS log_buyhold
        FROM ({_WITH_USABLE_RETURN}) WINDOW w AS (PARTITION BY model_type ORDER BY date, symbol, outcome_id))
    SELECT outcome_id, model_type, date, symbol, prediction * r AS strategy_return,
           CASE WHEN abs(log_strategy) <= 690 THEN exp(log_strategy) END AS cumulative_strategy,
           CASE WHEN abs(log_buyhold) <= 690 THEN exp(log_buyhold) END AS cumulative_buyhold, log_strategy, log_buyhold
    FROM logs"""

SYMBOL_BACKTEST = f"""
    WITH positions AS (
        SELECT *, lag(prediction, 1, 0) OVER (PARTITION BY model_type, symbol ORDER BY date) AS held
        FROM ({_LATEST_OUTCOMES})
    ), curve AS (
        SELECT *, product(1 + held * coalesce(r, 0)) OVER w AS equity, held != lag(held) OVER w AS traded
        FROM positions WINDOW w AS (PARTITION BY model_type, symbol ORDER BY date)
    ), peaks AS (
        SELECT *, greatest(1, max(equity) OVER (PARTITION BY model_type, symbol ORDER BY date)) AS peak FROM curve)
    SELECT model_type, symbol, count(*) AS n_days, count(*) FILTER (traded) AS n_trades,
           arg_max(equity, date) - 1 AS strategy_total_return, product(1 + coalesce(r, 0)) - 1 AS buyhold_total_return,
           max(1 - equity / peak) AS max_drawdown
    FROM peaks GROUP BY ALL"""

RETURNS_AFTER_COSTS = f"""
    SELECT model_type, cost_bps, count(*) AS n_symbols, sum(n_trades)::BIGINT AS n_trades, avg(net) AS mean_net_return,
           avg(net - buyhold_total_return) AS mean_excess_return, count(*) FILTER (net > 0) AS n_profitable
    FROM (SELECT *, (1 + strategy_total_return) * (1 - cost_bps / 10000) ** n_trades - 1 AS net
          FROM ({SYMBOL_BACKTEST}), (VALUES (0), (5), (10), (25)) AS costs(cost_bps))
    GROUP BY model_type, cost_bps"""

PORTFOLIO_AGAINST_INDEX = f"""
    WITH prices AS ({DAILY_PRICES}),
    periods AS (SELECT date, lead(date) OVER (ORDER BY date) AS next_date,
                       lead(level) OVER (ORDER BY date) / level - 1 AS index_return FROM ({INDEX_LEVELS})),
    daily AS (
        SELECT model_type, periods.date, count(sold.price / bought.price) FILTER (prediction = 1) AS n_holdings,
               coalesce(avg(sold.price / bought.price - 1) FILTER (prediction = 1), 0) AS portfolio_return, index_return
        FROM ({_LATEST_OUTCOMES}) AS outcomes JOIN periods USING (date)
        LEFT JOIN prices AS bought ON bought.symbol = outcomes.symbol AND bought.date = periods.date
        LEFT JOIN prices AS sold ON sold.symbol = outcomes.symbol AND sold.date = next_date
        WHERE next_date IN (SELECT date FROM prices) GROUP BY ALL)
    SELECT *, product(1 + portfolio_return) OVER w AS portfolio_growth, product(1 + index_return) OVER w AS index_growth
    FROM daily WINDOW w AS (PARTITION BY model_type ORDER BY date)"""

SECTOR_PERFORMANCE = f"""
    WITH placed AS (
        SELECT signal_outcomes.*, coalesce(sector, 'Unknown') AS in_sector, coalesce(industry, 'Unknown') AS in_industry
        FROM signal_outcomes
        LEFT JOIN (SELECT * FROM companies
                   QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY sector, industry) = 1)
        USING (symbol) WHERE actual_signal IS NOT NULL)
    SELECT model_type,
           CASE WHEN in_sector IS NULL THEN 'total' WHEN in_industry IS NULL THEN 'sector' ELSE 'industry' END AS level,
           coalesce(in_sector, 'All') AS sector, coalesce(in_industry, 'All') AS industry, count(*) AS n,
           {ACCURACY} AS accuracy, {F1} AS f1, {STRATEGY_RETURN} AS strategy_return, {BUYHOLD_RETURN} AS buyhold_return
    FROM placed GROUP BY model_type, ROLLUP (in_sector, in_industry)"""
