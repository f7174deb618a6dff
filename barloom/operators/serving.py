"""Model serving operators: request monitoring, feature preparation, version comparison and batch scoring of bars."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, select_non_null_rows, extend, project
from barloom.functions.indicators import feature_names, model_input_names
from barloom.functions.numeric import sigmoid
from barloom.functions.sql import (
    ROWS_BEFORE_CURRENT,
    aliased,
    array_of,
    literal,
    quoted,
    struct_of,
    window_spec,
)
from barloom.models.base import Model
from barloom.models.linear import LinearModel
from barloom.models.scoring import CONFIDENCE, align_inputs, predict_with_confidence
from barloom.operators.bars import HAS_KEY, build_bar_series, drop_empty_bars
from barloom.operators.features import (
    BAR_ID_COLUMNS,
    compute_features_from_arrays,
    with_features,
)
from barloom.operators.groups import skew_aware_join
from barloom.settings import FeatureSettings
from barloom.sources.requests import parse_requests
from barloom.sources.storage import stage
from barloom.sources.tables import BAR_VALUE_COLUMNS


def compute_request_health(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute daily counts of raw requests, retries, rejections and requests with none or all of the features."""
    delivery_counts = aggregate(requests, requests.columns, {"deliveries": "count(*)"})
    sent_feature_count = f"IF(reject_reason IS NULL, size(array_compact({array_of(map(quoted, features))})), NULL)"
    parsed_df = extend(
        parse_requests(delivery_counts, features),
        {"date": "date(received_at)", "n_sent": sent_feature_count},
    )
    count_aggs = {
        "n_requests": "count(*)",
        "n_retries": "sum(deliveries - 1)",
        "n_rejected": "count(reject_reason)",
        "n_bad_json": "count_if(reject_reason = 'bad_json')",
        "n_bare": "count_if(n_sent = 0)",
        "n_complete": f"count_if(n_sent = {len(features)})",
    }
    return aggregate(parsed_df, ["date"], count_aggs)


def align_features(
    requests: DataFrame, model: Model, available_features: Sequence[str]
) -> DataFrame:
    """Return each request's feature values in model input order, and the names of the features defaulted to 0.0."""
    missing_conditions = (
        f"{quoted(name)} IS NULL" if name in available_features else "TRUE"
        for name in model.features
    )
    defaulted_names = array_of(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in zip(model.features, missing_conditions, strict=True)
    )
    columns = {
        "features": f"cast({array_of(align_inputs(model, available_features))} AS array<double>)",
        "defaulted": f"array_compact(cast({defaulted_names} AS array<string>))",
    }
    return project(requests, ["request_id"], columns).selectExpr(
        "request_id", "features", "size(defaulted) AS n_defaulted", "defaulted"
    )


def compare_model_versions(
    requests: DataFrame,
    models_by_version: Mapping[int, LinearModel],
    available_features: Sequence[str],
) -> DataFrame:
    """Score the requests with every model version in a single pass and compare each with the highest version."""
    margins = {
        f"margin_{i}": models_by_version[version].margin(
            align_inputs(models_by_version[version], available_features)
        )
        for i, version in enumerate(sorted(models_by_version))
    }
    *_, deployed_margin = margins

    def build_summary_struct(version: int, margin: str) -> str:
        columns = {
            "model_version": f"bigint({version})",
            "n_scored": "count(*)",
            "n_buy": f"count_if({margin} > 0)",
            "mean_probability": f"avg({sigmoid(margin)})",
            "n_flipped": f"count_if(({margin} > 0) != ({deployed_margin} > 0))",
            "mean_abs_change": f"avg(abs({sigmoid(margin)} - {sigmoid(deployed_margin)}))",
        }
        return struct_of(aliased(columns))

    summaries = array_of(map(build_summary_struct, sorted(models_by_version), margins))
    return aggregate(
        project(requests, [], margins), [], {"rows": summaries}
    ).selectExpr("inline(rows)")


def get_scorable_bars(bars: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return bars with a date and all features. Unlike training rows they need no label, so the latest are included."""
    return select_non_null_rows(
        with_features(bars, settings), [*BAR_ID_COLUMNS, *model_input_names(settings)]
    )


def get_latest_signals(
    bars: DataFrame, model: Model, settings: FeatureSettings
) -> DataFrame:
    """Return the signal for each symbol's latest scorable bar, and its staleness in days versus the latest overall."""
    scored_df = predict_with_confidence(
        model, get_scorable_bars(bars, settings), model_input_names(settings)
    )
    latest_aggs = {
        name: f"max_by({name}, bar_no)" for name in ("date", "signal", "probability")
    }
    signals = stage(
        extend(
            aggregate(scored_df, ["symbol"], latest_aggs), {"confidence": CONFIDENCE}
        ),
        "signals",
    )
    latest_date = signals.selectExpr("max(date)").first()[0]
    return extend(signals, {"days_stale": f"datediff({literal(latest_date)}, date)"})


def select_top_picks(
    bars: DataFrame, model: Model, settings: FeatureSettings, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` strongest buy signals per date. Each task applies the limit locally before the shuffle."""
    scored_df = predict_with_confidence(
        model, get_scorable_bars(bars, settings), model_input_names(settings)
    )
    latest_aggs = {
        name: f"max_by({name}, bar_no)" for name in ("signal", "margin", "probability")
    }
    buy_signals = aggregate(scored_df, ["symbol", "date"], latest_aggs).filter(
        "signal = 1"
    )
    ranked_df = extend(
        buy_signals,
        {
            "pick_no": "row_number() OVER (PARTITION BY date ORDER BY margin DESC, symbol)"
        },
    )
    return ranked_df.filter(f"pick_no <= {top_n}").select(
        "date", "pick_no", "symbol", "probability"
    )


def fill_missing_features(
    requests: DataFrame, bars: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Compute the features missing from each request, treating its bar as the next one in the symbol's history.

    Only bars dated before the request date are used. Features that still cannot be computed default to 0.0.
    """
    features = feature_names(settings)
    columns = {"day": "date(received_at)", "sent": array_of(map(quoted, features))}
    requests = stage(
        project(requests, ["request_id", "symbol", *BAR_VALUE_COLUMNS], columns),
        "requests",
    )
    history = _get_prior_bars(requests.select("symbol", "day"), bars, settings.lookback)

    series_columns = {
        "prices": "array(adj_close) || coalesce(history.adj_close, array())",
        "volumes": "array(volume) || coalesce(history.volume, array())",
    }
    requests_with_history = project(
        skew_aware_join(requests, history, ["symbol", "day"], "left"),
        requests.columns,
        series_columns,
    )
    computed_df = compute_features_from_arrays(
        requests_with_history, "prices", "volumes", settings
    )
    coalesced_features = array_of(
        f"coalesce(sent[{i}], {quoted(name)})" for i, name in enumerate(features)
    )
    merged_df = project(
        computed_df,
        ["request_id", "symbol"],
        {"n_sent": "size(array_compact(sent))", "known": coalesced_features},
    )
    output_columns = {
        "n_computed": "size(array_compact(known)) - n_sent",
        "n_defaulted": f"{len(features)} - size(array_compact(known))",
        **{name: f"coalesce(known[{i}], 0D)" for i, name in enumerate(features)},
    }
    return project(merged_df, ["request_id", "symbol", "n_sent"], output_columns)


def _get_prior_bars(
    request_days: DataFrame, bars: DataFrame, lookback: int
) -> DataFrame:
    """Return the last ``lookback`` bars before each distinct symbol and ``day``, newest first.

    A running count of bars by date gives the number of the last prior bar. Bars are bucketed into pages of
    ``lookback`` rows, so each lookback window spans at most two pages and can be fetched with an equi-join.
    """
    keyed_bars = bars.filter(HAS_KEY)
    events = drop_empty_bars(keyed_bars).selectExpr(
        "symbol", "date AS day", "TRUE AS is_bar"
    )
    events = events.unionByName(extend(request_days, {"is_bar": "FALSE"}))
    daily_counts = aggregate(
        events,
        ["symbol", "day"],
        {"bars": "count_if(is_bar)", "is_wanted": "bool_or(NOT is_bar)"},
    )
    cumulative_counts = extend(
        daily_counts,
        {
            "last_bar": f"sum(bars) OVER ({window_spec(['symbol'], ['day'])} {ROWS_BEFORE_CURRENT})"
        },
    )
    page_expr = f"explode(array(last_bar DIV {lookback} - 1, last_bar DIV {lookback}))"
    page_lookups = project(
        cumulative_counts.filter("is_wanted AND last_bar > 0"),
        ["symbol", "day", "last_bar"],
        {"page": page_expr},
    )

    paged_bars = extend(
        build_bar_series(keyed_bars), {"page": f"bar_no DIV {lookback}"}
    )
    pages = aggregate(
        paged_bars,
        ["symbol", "page"],
        {"bars": "collect_list(struct(bar_no, adj_close, volume))"},
    )
    prior_bars_expr = (
        "flatten(collect_list(filter(bars, bar -> bar.bar_no <= last_bar)))"
    )
    history_agg = {
        "history": f"slice(sort_array({prior_bars_expr}, FALSE), 1, {lookback})"
    }
    return aggregate(
        page_lookups.join(pages, ["symbol", "page"]), ["symbol", "day"], history_agg
    )
