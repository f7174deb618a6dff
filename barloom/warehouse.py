"""Bar and feature tables, updated incrementally as bars are added and corrected.

Both are partitioned by month, so an update reads and rewrites only nearby partitions instead of the full history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import (
    aggregate,
    all_not_null,
    select_non_null_rows,
    extend,
    project,
)
from barloom.functions.indicators import model_input_names
from barloom.functions.sql import quoted
from barloom.operators.bars import keep_tickers
from barloom.operators.features import (
    compute_incremental_features,
    compute_daily_features,
)
from barloom.operators.revisions import (
    BAR_KEY,
    deduplicate_daily_bars,
    get_updates_to_apply,
)
from barloom.settings import FeatureSettings
from barloom.sources.journal import KeyedTable, month_partition_expr
from barloom.sources.storage import Location, fingerprint, stage
from barloom.sources.tables import BAR_VALUE_COLUMNS, double_columns_ddl

# Conservative estimate of calendar days per bar, allowing for weekends and holidays.
DAYS_PER_BAR = 2

# Maximum number of symbols in a pushed-down filter, which lets Parquet skip the row groups of other symbols.
MAX_NAMED_SYMBOLS = 1000

# Feature rows are five times as wide as bars, so they are only repartitioned by month to avoid files smaller than this.
MIN_ROWS_PER_FILE = 1000


class BarStore(KeyedTable):
    """Stores the latest bar per symbol and date, along with the update it came from, if any.

    Each list of extra columns gets a separate table. Historical data and updates must include those columns.
    """

    def __init__(
        self, spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
    ):
        self.values = [*BAR_VALUE_COLUMNS, *extra_columns]
        version_ddl = "update_id bigint, issued_at timestamp_ntz"
        schema = f"symbol string, date date, {version_ddl}, {double_columns_ddl(self.values)}, action string"
        table_name = f"bars-{fingerprint(*extra_columns)}" if extra_columns else "bars"
        super().__init__(
            spark,
            f"{folder}/{table_name}",
            schema,
            BAR_KEY,
            partition=month_partition_expr("date"),
            changes_by="symbol",
        )

    def start_from(self, history: DataFrame, edition: str = "") -> None:
        """Load historical bars, or upsert the diff if ``edition`` has changed. Applied updates take precedence."""
        edition_file = Location(self.spark, f"{self.journal.path}/_history")
        if edition_file.holds(edition):
            return
        bars_df = extend(
            deduplicate_daily_bars(history, self.values), {"action": "'kept'"}
        )
        if self.version() is None:
            self.replace(bars_df)
        else:
            self.upsert(self._differences(bars_df), delete_where="action IS NULL")
        edition_file.write_text(edition)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert the updates that are newer than the stored bars, ignoring stale and duplicate ones."""
        self.upsert(
            get_updates_to_apply(self.read_keys(updates_df), updates_df, self.values)
        )

    def around(self, changed: DataFrame, context: int) -> DataFrame:
        """Return each changed symbol's bars, from ``context`` bars before its first change to as many after its last.

        A fixed margin of calendar days almost always covers enough bars. Further partitions are scanned only for
        symbols where it does not, because of gaps or a short history.
        """
        margin_days = DAYS_PER_BAR * context
        range_exprs = {
            "since": f"min(date) - {margin_days}",
            "until": f"max(date) + {margin_days}",
        }
        ranges_df = stage(aggregate(changed, ["symbol"], range_exprs), "symbols")
        months = self.partitions_among(
            ranges_df,
            f"explode(sequence({month_partition_expr('since')}, {month_partition_expr('until')}))",
        )
        in_range_df = stage(
            self.read(months)
            .join(ranges_df, "symbol")
            .filter("date BETWEEN since AND until"),
            "bars",
        )

        count_exprs = {
            "before": f"count_if(date < since + {margin_days})",
            "after": f"count_if(date > until - {margin_days})",
        }
        counts_df = ranges_df.join(
            aggregate(in_range_df, ["symbol"], count_exprs), "symbol", "left"
        )
        stored_months = self.partitions() or [0]
        fallback_bound_exprs = {
            "since": f"IF(before >= {context} OR {month_partition_expr('since')} < {min(stored_months)}, NULL, since)",
            "until": f"IF(after >= {context} OR {month_partition_expr('until')} > {max(stored_months)}, NULL, until)",
        }
        incomplete_df = stage(
            project(counts_df, ["symbol"], fallback_bound_exprs).filter(
                "coalesce(since, until) IS NOT NULL"
            ),
            "symbols",
        )
        incomplete_rows = incomplete_df.selectExpr(
            "symbol", month_partition_expr("since"), month_partition_expr("until")
        ).take(MAX_NAMED_SYMBOLS + 1)
        if not incomplete_rows:
            return in_range_df
        fallback_df = self.read()
        if len(incomplete_rows) <= MAX_NAMED_SYMBOLS:
            symbols, start_months, end_months = zip(*incomplete_rows, strict=True)
            latest_start = max(set(start_months) - {None}, default=0)
            earliest_end = min(set(end_months) - {None}, default=max(stored_months) + 1)
            fallback_df = keep_tickers(
                self.read(
                    [
                        month
                        for month in stored_months
                        if not latest_start < month < earliest_end
                    ]
                ),
                symbols,
            )
        return in_range_df.unionByName(
            fallback_df.join(incomplete_df, "symbol").filter(
                "date < since OR date > until"
            )
        )

    def _differences(self, history: DataFrame) -> DataFrame:
        """Return the rows changed by a new history snapshot. Deleted rows have a null ``action``."""
        fields = ", ".join(map(quoted, self.schema.names[len(BAR_KEY) :]))
        stored_df = project(self.read(), BAR_KEY, {"old": f"struct({fields})"})
        joined_df = stored_df.join(
            project(history, BAR_KEY, {"new": f"struct({fields})"}), BAR_KEY, "full"
        )
        old_fields = ", ".join(
            f"old.{quoted(name)}" for name in self.schema.names[len(BAR_KEY) : -1]
        )
        bar_expr = f"IF(old.update_id IS NULL, new, struct({old_fields}, IF(new IS NULL, 'inserted', 'updated') AS action))"
        return (
            extend(joined_df, {"bar": bar_expr})
            .filter("bar IS DISTINCT FROM old")
            .select(*BAR_KEY, "bar.*")
        )


class FeatureStore(KeyedTable):
    """Stores the complete (non-null) feature rows derived from a :class:`BarStore`.

    The table version matches the source bars version, so a refresh can always resume from the unprocessed changes
    after an interruption. Features depend on the settings, so each configuration gets a separate table.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: FeatureSettings):
        values_ddl = double_columns_ddl(
            [*BAR_VALUE_COLUMNS, *model_input_names(settings), "forward_return"]
        )
        path = f"{folder}/daily_features/{fingerprint(settings)}"
        schema = f"symbol string, date date, {values_ddl}, signal int"
        super().__init__(
            spark,
            path,
            schema,
            BAR_KEY,
            partition=month_partition_expr("date"),
            changes_by="symbol",
        )
        self.settings = settings

    def refresh(self, bars: BarStore) -> None:
        """Recompute the rows affected by changed bars, deleting any that are now incomplete or have no source bar."""
        current_version = self.version()
        target_version = bars.version()
        if current_version == target_version:
            return
        if current_version is None:
            history_df = bars.read()
            n_files = (
                len(bars.partitions()) * self.spark.sparkContext.defaultParallelism
            )
            features_df = select_non_null_rows(
                compute_daily_features(history_df, self.settings), self.schema.names
            )
            self.replace(
                features_df,
                target_version,
                gather=history_df.count() < MIN_ROWS_PER_FILE * n_files,
            )
            return
        changed_keys_df = bars.changed_keys(after=current_version)
        context_df = bars.around(
            changed_keys_df, self.settings.lookback + self.settings.label_horizon + 1
        )
        deleted_keys_df = bars.changed_keys(
            after=current_version, deleted_only=True
        ).join(context_df, BAR_KEY, "left_anti")
        affected_df = compute_incremental_features(
            context_df, changed_keys_df, self.settings
        ).unionByName(deleted_keys_df, allowMissingColumns=True)
        self.upsert(
            affected_df,
            target_version,
            delete_where=f"NOT {all_not_null(self.schema.names)}",
        )
