"""Jobs that load raw files, validate bars and keep the stored history up to date."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.frames import extend, project
from barloom.operators import quality
from barloom.operators.bars import build_bar_series, drop_empty_bars, keep_tickers
from barloom.operators.features import BAR_ID_COLUMNS
from barloom.operators.revisions import build_revision_history
from barloom.operators.series import with_row_number_by_date
from barloom.plans.inputs import sync_bar_store, bar_updates, load_prices
from barloom.settings import DEFAULT_SETTINGS, Settings
from barloom.sources.raw_files import open_raw_files
from barloom.sources.storage import resolve_output_dir, save_table
from barloom.sources.tables import BAR_VALUE_COLUMNS, read_table

# The ten tickers tracked by the trading desk.
WATCHLIST = (
    "ZYQORV",
    "BMLZNS",
    "WWRFXJ",
    "SJZKHZ",
    "LGNVZF",
    "DDCHSL-B",
    "VZPRLR",
    "NWDDFX",
    "JLJVBW.A",
    "QOQOQO",
)
WATCHLIST_SETTINGS = DEFAULT_SETTINGS.updated(features={"tickers": WATCHLIST})


def load_bar_files(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read raw bar files of any layout into one typed table, dropping records whose values are all null."""
    return (
        open_raw_files(spark, data_dir, settings.input)
        .bars(settings.features.extra_columns)
        .drop("other_cells")
    )


def load_index_files(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the raw benchmark index into a typed series, numbered in date order."""
    index_df = open_raw_files(spark, data_dir, settings.input).index().drop("file_id")
    return with_row_number_by_date(index_df, ["sp500"], "row_no").select(
        "row_no", "date", "sp500"
    )


def load_company_files(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read raw company files into one typed table, filling missing columns with nulls."""
    return open_raw_files(spark, data_dir, settings.input).companies()


def ingest_named_files(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load bars, index and companies from the paths in the ``input`` settings, and report data quality for each."""
    raw_files = open_raw_files(spark, data_dir, settings.input)
    bars_df = keep_tickers(
        raw_files.bars(settings.features.extra_columns), settings.features.tickers
    )
    report_dfs = (
        quality.build_table_report(df.drop("file_id", "other_cells")).selectExpr(
            f"'{kind}' AS kind", "*"
        )
        for kind, df in {
            "bars": bars_df,
            "index": raw_files.index(),
            "companies": raw_files.companies(),
        }.items()
    )
    return reduce(DataFrame.unionByName, report_dfs)


def ingest_and_validate(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report row count, date range, duplicate keys and null rates for the raw bars. Bad data never fails the job."""
    bars_df = load_bar_files(spark, data_dir, settings=settings).drop("file_id")
    return quality.build_validation_report(
        keep_tickers(bars_df, settings.features.tickers)
    )


def validate_stored_bars(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the same validation report for the stored history as for raw files."""
    bars_df = keep_tickers(
        read_table(spark, data_dir, "daily_bars"), settings.features.tickers
    )
    return quality.build_validation_report(drop_empty_bars(bars_df))


def clean_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop empty bars and number each symbol's bars in the deterministic order that all features use."""
    return build_bar_series(read_table(spark, data_dir, "daily_bars")).select(
        *BAR_ID_COLUMNS, *BAR_VALUE_COLUMNS
    )


def filter_tickers(
    spark: SparkSession, data_dir: str, *, settings: Settings = WATCHLIST_SETTINGS
) -> DataFrame:
    """Return the non-empty bars for the configured tickers, which default to the watchlist."""
    return drop_empty_bars(
        keep_tickers(
            read_table(spark, data_dir, "daily_bars"), settings.features.tickers
        )
    )


def symbol_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's empty, incomplete, duplicate and conflicting bars."""
    return quality.build_symbol_report(read_table(spark, data_dir, "daily_bars"))


def quarantine_bad_bars(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write passed and quarantined partitions in a single write, and return the quarantined bars with their reasons."""
    validated_df = quality.with_rule_violations(
        read_table(spark, data_dir, "daily_bars")
    )
    validated_df = extend(
        validated_df, {"verdict": "IF(size(reasons) = 0, 'passed', 'quarantined')"}
    )
    saved_df = save_table(
        validated_df,
        f"{resolve_output_dir(spark, output_dir)}/checked_bars",
        partition_by=["verdict"],
    )
    return saved_df.filter("verdict = 'quarantined'").drop("verdict")


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of missing trading days per symbol; they silently lengthen the time span of row-based windows."""
    return quality.find_trading_gaps(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "market_index"),
    )


def stale_price_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULT_SETTINGS,
    min_days: int = 3,
) -> DataFrame:
    """Find runs of unchanged prices (trading halts or stale feeds), which look like low volatility in the features."""
    return quality.find_stale_prices(load_prices(spark, data_dir, settings), min_days)


def merge_bar_updates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert new and corrected bars into the stored history, creating it on the first run, and return the result."""
    bar_store = sync_bar_store(
        spark, data_dir, resolve_output_dir(spark, output_dir), settings
    )
    bar_store.merge(bar_updates(spark, data_dir, settings))
    return project(
        bar_store.read(),
        [*bar_store.keys, *bar_store.values, "update_id", "action"],
        {},
    )


def bar_revision_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each bar with its validity period (SCD Type 2), so past training data can be rebuilt."""
    versions_df = build_revision_history(read_table(spark, data_dir, "bar_updates"))
    return save_table(
        versions_df, f"{resolve_output_dir(spark, output_dir)}/bar_versions"
    )
