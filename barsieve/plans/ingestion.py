"""Queries that ingest sheets, pages, files and raw loads into clean tables and validate them."""

from pyspark.sql import DataFrame, SparkSession

from barsieve.jobs import loads, snapshots
from barsieve.operators import bars, ingestion, settings
from barsieve.plans.inputs import InputTables
from barsieve.runtime import new_work_dir
from barsieve.sources import bar_files, pages
from barsieve.sources.inputs import read_input, read_pages


def preset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the preset sheet as JSON and load it back as validated parameter sets."""
    sheet_df = read_input(spark, data_dir, "presets")
    presets_df = snapshots.refresh_presets(sheet_df, new_work_dir(spark, "presets"))
    return settings.validate_presets(presets_df)


def subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the subscriber sheet as JSON and load it back with typed flags."""
    sheet_df = read_input(spark, data_dir, "subscribers")
    return snapshots.refresh_subscribers(sheet_df, new_work_dir(spark, "subscribers"))


def profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the company profile from each listed symbol's latest valid page."""
    inputs = InputTables(spark, data_dir)
    path = new_work_dir(spark, "profiles")
    return snapshots.refresh_profiles(
        inputs.table("listings"), inputs.table("profile_pages"), path
    )


def filter_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct symbols eligible for a history load."""
    return ingestion.get_symbol_universe(read_input(spark, data_dir, "listings"))


def parse_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the daily bars from every fetched history page."""
    return pages.parse_history_bars(read_pages(spark, data_dir, "history_pages"))


def parse_quote_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid quote page into one tick."""
    return pages.parse_quote_ticks(read_pages(spark, data_dir, "quote_pages"))


def index_performance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the index's 3-month, 6-month and year-to-date returns, one row per day."""
    index_pages_df = read_input(spark, data_dir, "index_pages")
    index_history_df = loads.upsert_index_history(
        index_pages_df, new_work_dir(spark, "index")
    )
    return index_history_df.select("as_of", *pages.INDEX_RETURNS)


def _load_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "history-load")
    return loads.load_history(
        inputs.profiles(), inputs.table("history_pages"), work_dir
    )


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the bar store from the latest history page of each symbol that has a profile."""
    return _load_history(spark, data_dir)[0]


def history_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log when the history load ran and its attempted, loaded and failed symbol counts."""
    return _load_history(spark, data_dir)[1]


def bar_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the bar store from raw loads, keeping the last loaded bar per symbol and date."""
    return loads.refresh_bar_store(
        read_input(spark, data_dir, "bars"), new_work_dir(spark, "store")
    )


def read_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directory of per-symbol daily CSV files as one typed table."""
    files_dir = InputTables(spark, data_dir).file_folder()
    return bar_files.read_daily_files(spark, f"{files_dir}/daily").drop("line_no")


def export_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each symbol's lookback window as a daily CSV for file-based tools and read it back."""
    output_dir = new_work_dir(spark, "daily-files")
    lookback_df = (
        InputTables(spark, data_dir)
        .horizon()
        .selectExpr("*", "close_price AS adj_close")
    )
    bar_files.write_daily_files(lookback_df, output_dir)
    return bar_files.read_daily_files(spark, output_dir).drop("line_no")


def read_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the directory of multi-year vendor CSV files as bars, resolving columns by name."""
    return bar_files.read_vendor_files(
        spark, f"{InputTables(spark, data_dir).file_folder()}/vendor"
    )


def consolidate_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge loaded bars, pages, and daily and vendor files into one history, tagged by source."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "long-history")
    files_dir = inputs.file_folder()
    pages_df = read_pages(spark, data_dir, "history_pages")
    daily_dir = f"{files_dir}/daily"
    vendor_dir = f"{files_dir}/vendor"
    return loads.consolidate_history(
        inputs.table("bars"), pages_df, daily_dir, vendor_dir, work_dir
    )


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each symbol's loaded bars and whether it can be scanned."""
    return bars.audit_bar_quality(read_input(spark, data_dir, "bars"))


def reconcile_bar_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the vendor history with the loaded bars for each symbol."""
    return bars.reconcile_bars(
        InputTables(spark, data_dir).bars(), read_vendor_files(spark, data_dir)
    )


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest bar and its lag in trading days."""
    return bars.latest_bars(read_input(spark, data_dir, "bars"))
