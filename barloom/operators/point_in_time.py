"""Point-in-time features and signals for new bars, as first published and after all corrections."""

from pyspark.sql import DataFrame

from barloom.functions.frames import (
    aggregate,
    all_not_null,
    extend,
    project,
    project_with_barrier,
)
from barloom.functions.indicators import model_input_names
from barloom.functions.sql import quoted, struct_of, window_spec
from barloom.models.base import Model
from barloom.models.scoring import predict_with_confidence
from barloom.operators.bars import HAS_KEY, drop_empty_bars, keep_tickers
from barloom.operators.features import compute_features_from_arrays
from barloom.operators.groups import skew_aware_join
from barloom.operators.revisions import BAR_KEY, deduplicate_daily_bars
from barloom.settings import FeatureSettings
from barloom.sources.storage import stage
from barloom.sources.tables import BAR_VALUE_COLUMNS

_NEW_BAR_KEY = [*BAR_KEY, "known_at"]


def compute_point_in_time_signals(
    history: DataFrame, updates: DataFrame, model: Model, settings: FeatureSettings
) -> DataFrame:
    """Compute the signal and features as of ``known_at``, and the final signal, for bars found only in ``updates``."""
    input_columns = model_input_names(settings)
    scored = predict_with_confidence(
        model,
        compute_point_in_time_and_final_features(history, updates, settings),
        input_columns,
    )
    columns = {
        f"{prefix}{name}": f"max(IF({condition} AND {all_not_null(input_columns)}, {name}, NULL))"
        for prefix, condition in (("", "NOT is_final"), ("final_", "is_final"))
        for name in ("probability", "signal")
    }
    columns |= {
        name: f"max(IF(is_final, NULL, {quoted(name)}))" for name in input_columns
    }
    return extend(
        aggregate(scored, _NEW_BAR_KEY, columns), {"flipped": "signal != final_signal"}
    )


def compute_point_in_time_and_final_features(
    history: DataFrame, updates: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Return two feature rows per new bar: one as of ``known_at`` and one, flagged ``is_final``, using all data.

    The arrival times of a symbol's new bars split its timeline into epochs. Only a bar's latest version in each epoch
    is ever visible, so the versions kept per symbol are bounded by the number of dates, not the number of corrections.
    """
    value_columns = [*BAR_VALUE_COLUMNS, *settings.extra_columns]
    history, updates = (
        keep_tickers(df, settings.tickers).filter(HAS_KEY) for df in (history, updates)
    )
    updates = drop_empty_bars(updates)
    first_seen = aggregate(updates, BAR_KEY, {"known_at": "min(issued_at)"})
    new_bars = first_seen.join(
        drop_empty_bars(history).select(*BAR_KEY).distinct(), BAR_KEY, "left_anti"
    )
    arrival_aggs = {
        "arrivals": "collect_list(struct(date, known_at))",
        "moments": "sort_array(collect_set(known_at))",
    }
    symbol_arrivals = stage(aggregate(new_bars, ["symbol"], arrival_aggs), "new-bars")

    bar_struct = struct_of(["issued_at", "update_id", *map(quoted, value_columns)])
    epoch_updates = skew_aware_join(
        updates, symbol_arrivals.drop("arrivals"), ["symbol"]
    )
    epoch_updates = extend(
        epoch_updates,
        {"epoch": "size(filter(moments, moment -> moment < issued_at)) + 1"},
    )
    versions = aggregate(
        epoch_updates, [*BAR_KEY, "epoch"], {"bar": f"max({bar_struct})"}
    ).unionByName(
        project(
            deduplicate_daily_bars(history, value_columns),
            BAR_KEY,
            {"epoch": "0", "bar": bar_struct},
        )
    )
    versions = extend(
        versions,
        {
            "replaced": f"lead(epoch, 1, {2**31 - 1}) OVER ({window_spec(BAR_KEY, ['epoch'])})"
        },
    )
    version_aggs = {
        "versions": "sort_array(collect_list(struct(date, epoch, replaced, bar)), FALSE)"
    }
    series = _build_lookback_series(
        aggregate(versions, ["symbol"], version_aggs).join(symbol_arrivals, "symbol"),
        settings.lookback,
    )

    current_values = {name: f"series[0].{quoted(name)}" for name in value_columns}
    array_columns = {"prices": "series.adj_close", "volumes": "series.volume"}
    bars = project(
        series, [*_NEW_BAR_KEY, "is_final"], {**current_values, **array_columns}
    )
    return compute_features_from_arrays(bars, *array_columns, settings).drop(
        *array_columns
    )


def _build_lookback_series(per_symbol: DataFrame, lookback: int) -> DataFrame:
    """Build an array of each new bar and its preceding bars, newest first, as of its own epoch and the final epoch."""
    per_symbol = project_with_barrier(
        per_symbol, per_symbol.columns, {"first_new": "array_min(arrivals.date)"}
    )
    lookback_start = f"get(filter(versions, v -> v.epoch = 0 AND v.date < first_new), {lookback - 1}).date"
    per_symbol = project_with_barrier(
        per_symbol, per_symbol.columns, {"oldest": lookback_start}
    )
    pruned_versions = {
        "versions": "filter(versions, v -> coalesce(v.date >= oldest, TRUE))"
    }
    new_bars = project_with_barrier(
        per_symbol, ["symbol", "arrivals", "moments"], pruned_versions
    ).selectExpr("*", "inline(arrivals)")

    snapshots = extend(new_bars, {"is_final": "explode(array(FALSE, TRUE))"})
    as_of_epoch = {
        "seen": "IF(is_final, size(moments) + 1, array_position(moments, known_at))"
    }
    visible_versions = "filter(versions, v -> v.date <= date AND v.epoch <= seen AND seen < v.replaced)"
    snapshots = project_with_barrier(
        snapshots, [*_NEW_BAR_KEY, "is_final", "versions"], as_of_epoch
    )
    return project_with_barrier(
        snapshots,
        [*_NEW_BAR_KEY, "is_final"],
        {"series": f"slice({visible_versions}, 1, {lookback + 1}).bar"},
    )
