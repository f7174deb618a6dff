"""DuckDB reference queries for the jobs that split and profile the feature table."""

from barloom.plans.ingest_sql import MERGED_BARS
from barloom.plans.inputs_sql import (
    CLEAN_BARS,
    DERIVED_BARS,
    FEATURE_LIST,
    FEATURE_TABLE,
    FEATURES,
    SPLIT_ROWS,
    TRAIN_ROWS,
    derived_bars_sql,
    safe_divide,
    expand_template,
    unpivot_features_sql,
    numbered_bars_sql,
)

TIME_SPLIT = f"SELECT symbol, bar_no, date, split, signal, [{expand_template('@', FEATURES)}] AS features FROM ({SPLIT_ROWS})"

PURGED_SPLIT = f"""
    SELECT symbol, bar_no, date, label_date,
           CASE WHEN date >= test_start THEN 'test'
                WHEN date >= val_start AND label_date < test_start THEN 'val'
                WHEN date < val_start AND label_date < val_start THEN 'train' ELSE 'purged' END AS split
    FROM (SELECT symbol, bar_no, date, min(date) FILTER (split != 'train') OVER () AS val_start,
                 min(date) FILTER (split = 'test') OVER () AS test_start FROM ({SPLIT_ROWS}))
    JOIN (SELECT symbol, bar_no, label_date FROM ({DERIVED_BARS})) USING (symbol, bar_no)"""

LABEL_DISTRIBUTION = f"""
    SELECT coalesce(split, 'all') AS split, signal, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
    FROM ({SPLIT_ROWS}) GROUP BY GROUPING SETS ((split, signal), (signal))"""

LABEL_SWEEP = f"""
    WITH settings AS (SELECT * FROM (VALUES (1), (5), (10), (21)) AS h(horizon),
                                    (VALUES (0), (1), (2)) AS t(threshold_pct)),
    bars AS ({CLEAN_BARS}),
    returns AS (SELECT horizon, {safe_divide("later.adj_close", "bars.adj_close")} - 1 AS r
                FROM (SELECT *, unnest([1, 5, 10, 21]) AS horizon FROM bars) AS bars
                JOIN bars AS later ON later.symbol = bars.symbol AND later.bar_no = bars.bar_no + horizon)
    SELECT horizon, threshold_pct, count(r) AS n, count(*) FILTER (r > threshold_pct / 100) AS n_buy,
           n_buy / nullif(n, 0) AS buy_share, avg(r) FILTER (r > threshold_pct / 100) AS mean_buy_return
    FROM settings LEFT JOIN returns USING (horizon) GROUP BY horizon, threshold_pct"""

_LABELS_TEMPLATE = "SELECT symbol, date, forward_return > 0 AS {} FROM ({})"
_FIRST_BAR_OF_DAY = f"""(
    SELECT * FROM ({CLEAN_BARS}) WHERE date IS NOT NULL QUALIFY bar_no = min(bar_no) OVER (PARTITION BY symbol, date)
)"""
LABEL_REVISIONS = f"""
    SELECT symbol, count(was) AS labels_before, count(now) FILTER (was IS NULL) AS labels_added,
           count(was) FILTER (now IS NULL) AS labels_removed, count(*) FILTER (was != now) AS labels_flipped
    FROM ({_LABELS_TEMPLATE.format("now", derived_bars_sql(numbered_bars_sql(f"({MERGED_BARS})")))})
    LEFT JOIN ({_LABELS_TEMPLATE.format("was", derived_bars_sql(numbered_bars_sql(_FIRST_BAR_OF_DAY)))}) USING (symbol, date)
    GROUP BY symbol"""

_CORRELATION_COLUMNS = [*FEATURES, "forward_return"]
FEATURE_CORRELATIONS = f"""
    WITH names AS (SELECT unnest({_CORRELATION_COLUMNS}) AS name, unnest(range(1, {len(_CORRELATION_COLUMNS) + 1})) AS place),
    train AS (SELECT [{expand_template("@", _CORRELATION_COLUMNS)}] AS x FROM ({TRAIN_ROWS}))
    SELECT a.name AS feature_a, b.name AS feature_b, count(x) AS n,
           CASE WHEN min(x[a.place]) < max(x[a.place]) AND min(x[b.place]) < max(x[b.place])
                THEN corr(x[a.place], x[b.place]) END AS correlation
    FROM names AS a JOIN names AS b ON a.place < b.place LEFT JOIN train ON TRUE GROUP BY a.name, b.name"""

RANK_CORRELATIONS = f"""
    WITH rounded AS (SELECT feature, date, round(value, 8) AS x, round(forward_return, 8) AS y
                     FROM ({unpivot_features_sql(f"({FEATURE_TABLE})", "date, forward_return")})),
    ranks AS (SELECT feature, date,
                     rank() OVER (PARTITION BY feature, date ORDER BY x)
                         + (count(*) OVER (PARTITION BY feature, date, x) - 1) / 2 AS x_rank,
                     rank() OVER (PARTITION BY feature, date ORDER BY y)
                         + (count(*) OVER (PARTITION BY feature, date, y) - 1) / 2 AS y_rank
              FROM rounded),
    daily AS (SELECT feature, date, corr(x_rank, y_rank) AS correlation FROM ranks GROUP BY ALL
              HAVING count(*) >= 3 AND count(DISTINCT x_rank) > 1 AND count(DISTINCT y_rank) > 1)
    SELECT feature, count(date) AS n_dates, avg(correlation) AS mean_correlation,
           stddev_samp(correlation) AS std_correlation
    FROM ({FEATURE_LIST}) LEFT JOIN daily USING (feature) GROUP BY feature"""
