"""DuckDB SQL equivalents of the serving jobs' outputs."""

from barloom.plans.ingest_sql import MERGED_BARS, parse_decimal_expr
from barloom.plans.inputs_sql import (
    CLEAN_BARS,
    DERIVED_BARS,
    FEATURES,
    VALUE_COLUMNS,
    derived_bars_sql,
    expand_template,
    usable_bars_sql,
)

# DuckDB's JSON parser is lenient, so a regex rejects NaN, Infinity and trailing commas outside string literals.
_IS_STANDARD_OBJECT = r"""
    CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND NOT regexp_matches(
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') ELSE FALSE END"""

PARSED_REQUESTS = f"""
    WITH bodies AS (SELECT DISTINCT *, {_IS_STANDARD_OBJECT} AS is_object FROM score_requests),
    fields AS (SELECT request_id, field.key AS name, field.type AS kind, field.value ->> '$' AS text
               FROM bodies, json_each(CASE WHEN is_object THEN body ELSE '{{}}' END) AS field
               QUALIFY row_number() OVER (PARTITION BY request_id, field.key ORDER BY field.id DESC) = 1),
    typed AS (SELECT request_id, list(name) FILTER (kind != 'NULL') AS sent,
                     any_value(text) FILTER (name = 'symbol' AND kind = 'VARCHAR') AS symbol,
                     {expand_template("any_value(number) FILTER (name = '@') AS @", (*VALUE_COLUMNS, *FEATURES))}
              FROM (SELECT *, {parse_decimal_expr("text")} AS number FROM fields) GROUP BY request_id)
    SELECT * EXCLUDE (body, is_object, sent),
           CASE WHEN NOT is_object THEN 'bad_json'
                {expand_template("WHEN @ IS NULL THEN '@'", ("symbol", *VALUE_COLUMNS), " ")}
                {expand_template("WHEN @ IS NULL AND list_contains(sent, '@') THEN '@'", FEATURES, " ")} END AS reject_reason
    FROM bodies LEFT JOIN typed USING (request_id)"""

_ACCEPTED_REQUESTS = f"SELECT * FROM ({PARSED_REQUESTS}) WHERE reject_reason IS NULL"
_DEPLOYED_TERMS = "SELECT * FROM model_terms WHERE model_version = (SELECT max(model_version) FROM model_terms)"
_TERM_VALUE = (
    "CASE feature WHEN 'intercept' THEN 1 "
    + expand_template("WHEN '@' THEN @", FEATURES, " ")
    + " END"
)


def _scores_sql(
    source_sql: str, group_keys: str, terms_sql: str = _DEPLOYED_TERMS
) -> str:
    return f"""
        SELECT *, (z > 0)::INTEGER AS signal, 1 / (1 + exp(-z)) AS probability,
               round_even(greatest(probability, 1 - probability), 4) AS confidence
        FROM (SELECT {group_keys}, sum(weight * coalesce({_TERM_VALUE}, 0) ORDER BY term_no) AS z
              FROM ({source_sql}), ({terms_sql}) GROUP BY ALL)"""


REQUEST_VERDICTS = f"""
    SELECT request_id, reject_reason IS NULL AS accepted, reject_reason,
           CASE WHEN reject_reason IS NULL THEN symbol END AS symbol
    FROM ({PARSED_REQUESTS})"""

REQUEST_HEALTH = f"""
    SELECT received_at::DATE AS date, count(*) AS n_requests, sum(deliveries - 1)::BIGINT AS n_retries,
           count(reject_reason) AS n_rejected, count(*) FILTER (reject_reason = 'bad_json') AS n_bad_json,
           count(*) FILTER ({expand_template("@ IS NULL", ("reject_reason", *FEATURES), " AND ")}) AS n_bare,
           count(*) FILTER (reject_reason IS NULL AND {expand_template("@ IS NOT NULL", FEATURES, " AND ")}) AS n_complete
    FROM ({PARSED_REQUESTS})
    JOIN (SELECT request_id, count(*) AS deliveries FROM score_requests GROUP BY ALL) USING (request_id) GROUP BY ALL"""

RESPONSES = f"SELECT * EXCLUDE (z) FROM ({_scores_sql(_ACCEPTED_REQUESTS, 'request_id, symbol')})"

LOGGED_PREDICTIONS = f"""
    SELECT request_id, received_at AS timestamp, symbol, signal AS prediction, confidence, {expand_template("@", FEATURES)}
    FROM ({_scores_sql(_ACCEPTED_REQUESTS, "request_id, received_at, symbol, " + expand_template("@", FEATURES))})"""

ALIGNED_FEATURES = f"""
    SELECT request_id, list(coalesce(value, 0) ORDER BY term_no) AS features,
           (count(*) - count(value))::INTEGER AS n_defaulted,
           coalesce(list(feature ORDER BY term_no) FILTER (value IS NULL), []) AS defaulted
    FROM (SELECT request_id, term_no, feature, {_TERM_VALUE} AS value FROM ({_ACCEPTED_REQUESTS}), ({_DEPLOYED_TERMS}))
    WHERE feature != 'intercept' GROUP BY request_id"""

VERSION_COMPARISON = f"""
    WITH scores AS (
        SELECT *, first_value(signal) OVER w AS deployed_signal, first_value(probability) OVER w AS deployed_probability
        FROM ({_scores_sql(_ACCEPTED_REQUESTS, "request_id, model_version", "SELECT * FROM model_terms")})
        WINDOW w AS (PARTITION BY request_id ORDER BY model_version DESC))
    SELECT model_version, count(request_id) AS n_scored, count(*) FILTER (signal = 1) AS n_buy,
           avg(probability) AS mean_probability, count(*) FILTER (signal != deployed_signal) AS n_flipped,
           avg(abs(probability - deployed_probability)) AS mean_abs_change
    FROM (SELECT DISTINCT model_version FROM model_terms) LEFT JOIN scores USING (model_version) GROUP BY ALL"""

_SCORED_BARS = _scores_sql(
    f"SELECT * FROM ({DERIVED_BARS}) WHERE {expand_template('@ IS NOT NULL', ('date', *FEATURES), ' AND ')}",
    "symbol, bar_no, date",
)

LATEST_SIGNALS = f"""
    SELECT symbol, date, signal, probability, confidence, (max(date) OVER () - date)::INTEGER AS days_stale
    FROM ({_SCORED_BARS}) QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol)"""

TOP_PICKS = f"""
    SELECT date, (row_number() OVER (PARTITION BY date ORDER BY z DESC, symbol))::INTEGER AS pick_no,
           symbol, probability
    FROM (SELECT * FROM ({_SCORED_BARS}) QUALIFY bar_no = max(bar_no) OVER (PARTITION BY symbol, date))
    WHERE z > 0 QUALIFY pick_no <= 10"""

# Build one series per request: the 49 preceding bars, followed by the request's own bar at position 0.
_HISTORY_WITH_REQUEST_BARS = f"""
    SELECT request_id AS symbol, 0 AS bar_no, NULL::DATE AS date, {expand_template("@", VALUE_COLUMNS)} FROM requests
    UNION ALL
    SELECT request_id, -row_number() OVER (PARTITION BY request_id ORDER BY bar_no DESC) AS place, date,
           {expand_template("bars.@", VALUE_COLUMNS)}
    FROM requests JOIN ({CLEAN_BARS}) AS bars ON bars.symbol = requests.symbol AND date < received_at::DATE
    QUALIFY place >= -49"""

COMPLETED_REQUESTS = f"""
    WITH requests AS MATERIALIZED ({_ACCEPTED_REQUESTS})
    SELECT request_id, requests.symbol, {expand_template("(requests.@ IS NOT NULL)::INTEGER", FEATURES, " + ")} AS n_sent,
           {expand_template("(requests.@ IS NULL AND own.@ IS NOT NULL)::INTEGER", FEATURES, " + ")} AS n_computed,
           {len(FEATURES)} - n_sent - n_computed AS n_defaulted, {expand_template("coalesce(requests.@, own.@, 0) AS @", FEATURES)}
    FROM requests JOIN ({derived_bars_sql(_HISTORY_WITH_REQUEST_BARS)}) AS own ON own.symbol = request_id AND bar_no = 0"""

# Build two full series per new bar (point-in-time and final). A surrogate key in the symbol column puts each series
# in its own window partition during feature computation.
_POINT_IN_TIME_AND_FINAL_SERIES = f"""
    WITH updates AS ({usable_bars_sql("bar_updates")}),
    versions AS (FROM updates UNION ALL BY NAME FROM ({CLEAN_BARS})),
    new_bars AS (SELECT symbol, date AS new_date, min(issued_at) AS known_at
                 FROM updates SEMI JOIN (FROM ({MERGED_BARS}) WHERE action = 'inserted') USING (symbol, date)
                 GROUP BY ALL),
    seen AS (SELECT symbol AS ticker, new_date, known_at, is_final, date, {expand_template("@", VALUE_COLUMNS)}
             FROM new_bars JOIN versions USING (symbol), (VALUES (FALSE), (TRUE)) AS views(is_final)
             WHERE date <= new_date AND (is_final OR coalesce(issued_at <= known_at, TRUE))
             QUALIFY row_number() OVER (PARTITION BY symbol, new_date, is_final, date
                                        ORDER BY issued_at DESC NULLS LAST, update_id DESC, bar_no) = 1)
    SELECT *, dense_rank() OVER (ORDER BY ticker, new_date, is_final) AS symbol,
           row_number() OVER (PARTITION BY ticker, new_date, is_final ORDER BY date) AS bar_no
    FROM seen"""

POINT_IN_TIME_SIGNALS = f"""
    WITH featured AS MATERIALIZED (
        SELECT * EXCLUDE (signal) FROM ({derived_bars_sql(_POINT_IN_TIME_AND_FINAL_SERIES)}) WHERE date = new_date),
    scores AS ({_scores_sql("FROM featured WHERE " + expand_template("@ IS NOT NULL", FEATURES, " AND "), "symbol")})
    SELECT *, signal != final_signal AS flipped FROM (
        SELECT ticker AS symbol, date, known_at, {expand_template("max(@) FILTER (NOT is_final) AS @", ("probability", "signal"))},
               {expand_template("max(@) FILTER (is_final) AS final_@", ("probability", "signal"))}
        FROM featured LEFT JOIN scores USING (symbol) GROUP BY ticker, date, known_at)"""
