"""Queries that maintain and analyse the stored signal history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barsieve.jobs import monitoring, retention, signals, tick_store
from barsieve.operators import history
from barsieve.operators.dates import get_latest_date
from barsieve.operators.keyed import lookup_first
from barsieve.operators.scan import rank_runs, scan
from barsieve.plans.inputs import InputTables
from barsieve.runtime import run_concurrently, new_work_dir
from barsieve.schemas import INPUT_SCHEMAS, PAIR_KEY
from barsieve.sources.csv_tables import append_csv, create_csv, read_csv
from barsieve.sources.inputs import read_input
from barsieve.sources.store import SnapshotTable


def merge_signal_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the local and shared copies of the history, preferring shared rows on conflict."""
    return history.merge_copies(read_input(spark, data_dir, "signal_log"))


def signal_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a CSV table, append the latest run, and publish a verified copy."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "publish")
    local_path = f"{work_dir}/local"
    shared_path = f"{work_dir}/shared"
    signals.history_csv_mirror(spark, shared_path).seed(
        history.select_shared_copy(inputs.table("signal_log"))
    )
    is_latest = col("rec_date") == lit(inputs.latest_run_date())
    create_csv(inputs.history().filter(~is_latest), local_path)
    append_csv(inputs.history().filter(is_latest), local_path)
    return signals.publish_history(
        read_csv(spark, local_path, signals.HISTORY_SCHEMA), shared_path
    )


def log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain the latest 6,000 signal history rows and the latest 20,000 ticks."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "retention")
    signals_df, ticks_df = retention.copy_latest_records(
        inputs.history(), inputs.table("ticks"), work_dir
    )
    return (
        signals_df.selectExpr("'signals'", "row_no", "recency", "symbol", "rec_date")
        .union(ticks_df.selectExpr("'ticks'", "seq", "recency", "symbol", "date(ts)"))
        .toDF("log_name", "record_id", "recency", "symbol", "record_date")
    )


def upsert_and_trim_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's scan results and ticks into the stored logs, then apply retention limits."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "upkeep")

    def upsert_signals() -> None:
        history_table = signals.open_history(inputs.history(), work_dir)
        run_df = scan(inputs.bars_by_symbol(), inputs.presets())
        signals.upsert_run(history_table, run_df, inputs.latest_bar_date())

    def upsert_ticks() -> None:
        log_table = tick_store.open_tick_log(inputs.table("tick_log"), work_dir)
        monitoring.log_ticks(log_table, inputs.table("ticks"), inputs.watchlist())

    run_concurrently(spark, upsert_signals, upsert_ticks)
    retained_signals_df, retained_ticks_df = retention.trim_store(spark, work_dir)
    common_exprs = (
        "row_number() OVER (ORDER BY row_no DESC) AS recency",
        "row_no",
        *PAIR_KEY,
    )
    signal_exprs = (
        "rec_date",
        "bar_date AS record_date",
        "CAST(NULL AS timestamp_ntz) AS ts",
    )
    tick_exprs = ("date(ts) AS record_date", "ts", "buy_sent", "sell_sent")
    signals_df = retained_signals_df.selectExpr(
        "'signals' AS log_name",
        *common_exprs,
        *signal_exprs,
        "close_price AS price",
        "signal_label",
    )
    ticks_df = retained_ticks_df.selectExpr(
        "'ticks' AS log_name",
        *common_exprs,
        *tick_exprs,
        "last_price AS price",
        "signal_label",
    )
    return signals_df.unionByName(ticks_df, allowMissingColumns=True)


def first_signal_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first record in the shared signal history for each listed symbol."""
    inputs = InputTables(spark, data_dir)
    record_cols = ("row_no", "rec_date", "preset", "signal_label", "close_price")
    shared_df = history.select_shared_copy(inputs.table("signal_log")).select(
        "symbol", *record_cols
    )
    return lookup_first(shared_df, inputs.table("listings"), "symbol", "row_no")


def purge_unlisted_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all signals for symbols that are no longer listed."""
    inputs = InputTables(spark, data_dir)
    table = SnapshotTable(
        spark, new_work_dir(spark, "purge"), INPUT_SCHEMAS["signal_log"]
    )
    table.seed(inputs.table("signal_log"))
    remaining_df = signals.purge_unlisted(table, inputs.table("listings"))
    output_cols = (
        "row_no",
        "origin",
        "rec_date",
        "bar_date",
        *PAIR_KEY,
        "signal_label",
        "close_price",
    )
    return remaining_df.select(*output_cols)


def rank_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the signals within each stored run in report order."""
    inputs = InputTables(spark, data_dir)
    ranking_cols = ("signal_label", "value_m", "gl_ratio", "buy_score")
    runs_df = history.runs(
        inputs.history().select("row_no", "rec_date", *PAIR_KEY, *ranking_cols)
    )
    is_latest = (
        col("rec_date") == get_latest_date(inputs.history(), "rec_date")
    ).alias("is_latest")
    return rank_runs(runs_df).select(
        "rec_date", *PAIR_KEY, "run_rank", *ranking_cols, is_latest
    )


def signals_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich stored signals with company name, market and sector, keeping unmatched signals."""
    inputs = InputTables(spark, data_dir)
    profile_cols = ("has_profile", "company", "market", "sector")
    enriched_df = history.with_profile(inputs.runs(), inputs.profiles())
    return enriched_df.select(
        "rec_date", *PAIR_KEY, "signal_label", "close_price", *profile_cols
    )


def sector_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's Entry and Exit signals by market and sector."""
    inputs = InputTables(spark, data_dir)
    return history.summarize_by_sector(
        history.with_profile(inputs.runs(), inputs.profiles())
    )


def signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols that were added, removed or relabelled since the previous run."""
    return history.signal_changes(InputTables(spark, data_dir).runs())


def preset_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the presets' signals agree or conflict for each run and symbol."""
    return history.compute_preset_consensus(InputTables(spark, data_dir).runs())
