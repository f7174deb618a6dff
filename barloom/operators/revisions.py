"""Bars that are published more than once: which version holds, and when each one held."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, extend, project
from barloom.functions.numeric import INFINITY, finite_or_null
from barloom.functions.sql import literal, quoted, struct_of, window_spec
from barloom.operators.bars import HAS_KEY, drop_empty_bars
from barloom.operators.features import forward_return
from barloom.operators.groups import Groups
from barloom.operators.series import apply_rolling_window
from barloom.settings import FeatureSettings
from barloom.sources.tables import BAR_VALUE_COLUMNS

BAR_KEY = ["symbol", "date"]


def deduplicate_daily_bars(
    history: DataFrame, values: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """The usable bars of a history; of several for one day, the first in the order of the values, nulls last."""
    ordered = struct_of(
        f"coalesce({name}, {INFINITY}) AS {name}" for name in map(quoted, values)
    )
    first = aggregate(
        drop_empty_bars(history).filter(HAS_KEY), BAR_KEY, {"bar": f"min({ordered})"}
    )
    columns = {name: finite_or_null(f"bar.{quoted(name)}") for name in values}
    return project(
        first,
        BAR_KEY,
        {
            "issued_at": "cast(NULL AS timestamp_ntz)",
            "update_id": "bigint(NULL)",
            **columns,
        },
    )


def get_latest_updates(
    updates: DataFrame, values: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Per symbol and date, the non-empty update that was issued last; the higher id decides a tie."""
    version = struct_of(["issued_at", "update_id", *map(quoted, values)])
    newest = aggregate(
        drop_empty_bars(updates).filter(HAS_KEY), BAR_KEY, {"bar": f"max({version})"}
    )
    return newest.select(*BAR_KEY, "bar.*")


def get_updates_to_apply(
    stored: DataFrame, updates: DataFrame, values: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """The updates that are newer than the stored bar of their day, with the ``action`` that they amount to.

    A day stays 'inserted' through later corrections, so the outcome does not depend on how updates are portioned.
    """
    known = project(
        stored,
        BAR_KEY,
        {"stored_at": "issued_at", "stored_id": "update_id", "stored_action": "action"},
    )
    is_newer = "stored_id IS NULL OR issued_at > stored_at OR (issued_at = stored_at AND update_id > stored_id)"
    winners = (
        get_latest_updates(updates, values)
        .join(known, BAR_KEY, "left")
        .filter(is_newer)
    )
    action = "IF(stored_action IN ('kept', 'updated'), 'updated', 'inserted')"
    return project(
        winners, [*BAR_KEY, "issued_at", "update_id", *values], {"action": action}
    )


def count_label_changes(
    history: DataFrame, updates: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Per symbol, how many labels of the history the updates add, remove and flip.

    The labels are derived before and after in one pass: each day is listed under the states in which it has a bar.
    """
    before = deduplicate_daily_bars(history).selectExpr(
        *BAR_KEY, "struct(adj_close) AS before"
    )
    after = get_latest_updates(updates).selectExpr(
        *BAR_KEY, "struct(adj_close) AS after"
    )
    states = before.join(after, BAR_KEY, "full").repartition("symbol")
    states = states.selectExpr(
        *BAR_KEY, "posexplode(array(before, coalesce(after, before))) AS (state, bar)"
    )
    ahead = forward_return(
        window_spec(["symbol", "state"], ["date"]), settings.label_horizon
    )
    labels = extend(
        states.filter("bar IS NOT NULL").select(*BAR_KEY, "state", "bar.adj_close"),
        {"label": f"int({ahead} > {literal(settings.label_threshold)})"},
    )
    sides = {
        "old": "max(IF(state = 0, label, NULL))",
        "new": "max(IF(state = 1, label, NULL))",
    }
    counts = {
        "labels_before": "count(old)",
        "labels_added": "count_if(old IS NULL AND new IS NOT NULL)",
        "labels_removed": "count_if(old IS NOT NULL AND new IS NULL)",
        "labels_flipped": "count_if(old != new)",
    }
    return aggregate(aggregate(labels, BAR_KEY, sides), ["symbol"], counts)


def build_revision_history(updates: DataFrame) -> DataFrame:
    """Every published version of each bar, with the period in which it was the current one."""

    def compare_neighbours(versions: DataFrame, over: str) -> DataFrame:
        unchanged = " AND ".join(
            f"{name} <=> lag({name}) OVER ({over})" for name in BAR_VALUE_COLUMNS
        )
        return extend(
            versions,
            {
                "valid_to": f"lead(issued_at) OVER ({over})",
                "changed": f"NOT ({unchanged})",
            },
        )

    versions = drop_empty_bars(updates).distinct()
    groups = Groups.measure(updates, BAR_KEY)
    history = apply_rolling_window(
        versions,
        groups,
        ["issued_at", "update_id"],
        "place",
        compare_neighbours,
        before=1,
        after=1,
    )
    return history.selectExpr(
        "update_id",
        *BAR_KEY,
        "int(place) AS version_no",
        "issued_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "changed",
        *BAR_VALUE_COLUMNS,
    )
