"""Queries that run, explain or backfill the daily scan."""

from pyspark.sql import DataFrame, SparkSession

from barsieve.jobs import evening, expiry, files, restatement, signals, snapshots
from barsieve.operators import scan
from barsieve.operators.dates import get_latest_date
from barsieve.plans.inputs import InputTables
from barsieve.runtime import new_work_dir
from barsieve.schemas import PAIR_KEY, names
from barsieve.sources.inputs import read_input
from barsieve.sources.own_files import OwnFiles
from barsieve.sources.store import publish_snapshot


def daily_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen, score, label and rank each symbol on its latest bar, for every preset."""
    inputs = InputTables(spark, data_dir)
    eligible_df = scan.scan(inputs.bars(), inputs.presets(), scan.INDICATORS)
    run_df = scan.build_ranked_run(
        eligible_df, get_latest_date(inputs.table("bars"), "bar_date")
    )
    return publish_snapshot(
        run_df.select(names(scan.RANKED_RUN_SCHEMA)), new_work_dir(spark, "scan")
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full evening job for the latest history fetch date and return its messages."""
    history_pages_df = read_input(spark, data_dir, "history_pages")
    run_date = history_pages_df.selectExpr("date(max(fetched_at))").first()[0]
    messages_df = evening.run_evening(
        spark, data_dir, new_work_dir(spark, "evening"), run_date
    )
    metadata_cols = (
        "subscriber_id",
        "message_no",
        "rec_date",
        "preset",
        "kind",
        "channel",
    )
    pick_cols = ("symbol", "signal_label", "close_price", "change_m")
    return messages_df.select(
        *metadata_cols, *pick_cols, "entry_count", "exit_count", "message"
    )


def evening_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evening job for every history fetch date and return the archived runs.

    Each row includes its chart row and message counts, and whether it is still in the history.
    """
    work_dir = new_work_dir(spark, "evenings")
    _run_evening_jobs(spark, data_dir, work_dir)
    return evening.audit_evening_runs(spark, work_dir)


def store_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all evening jobs on one store, expire superseded data and summarize what remains."""
    work_dir = new_work_dir(spark, "expiry")
    with OwnFiles(work_dir) as owned_files:
        _run_evening_jobs(spark, data_dir, work_dir)
    return expiry.build_evening_inventory(
        spark, work_dir, expiry.expire_store(spark, work_dir, owned_files)
    )


def _run_evening_jobs(spark: SparkSession, data_dir: str, folder: str) -> None:
    history_pages_df = read_input(spark, data_dir, "history_pages")
    for (run_date,) in sorted(
        history_pages_df.selectExpr("date(fetched_at)").distinct().collect()
    ):
        evening.run_evening(spark, data_dir, folder, run_date, catching_up=True)


def scan_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scan on the daily CSV files and preset JSON, and write the ranked run as CSV."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "file-scan")
    snapshots.refresh_presets(inputs.table("presets"), f"{work_dir}/presets")
    return files.scan_files(
        spark, f"{inputs.file_folder()}/daily", f"{work_dir}/presets", work_dir
    )


def signal_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert today's scan into the signal history so that reruns do not create duplicates."""
    inputs = InputTables(spark, data_dir)
    history_table = signals.open_history(
        inputs.history(), new_work_dir(spark, "history")
    )
    signals.upsert_run(
        history_table,
        scan.scan(inputs.bars(), inputs.presets()),
        inputs.latest_bar_date(),
    )
    return history_table.read().drop("row_no")


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all condition flags and the buy score per symbol and preset, eligible or not."""
    inputs = InputTables(spark, data_dir)
    rule_cols = (
        *scan.ENTRY_CONDITIONS,
        *scan.EXIT_CONDITIONS,
        "buy_score",
        *scan.SCREEN_CONDITIONS,
        "eligible",
    )
    return scan.explain_scan(inputs.bars(), inputs.presets()).select(
        *PAIR_KEY, "bar_date", *rule_cols
    )


def screen_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols that pass each scan stage per preset, for tuning its thresholds."""
    inputs = InputTables(spark, data_dir)
    return scan.compute_scan_funnel(inputs.bars(), inputs.presets())


def scan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the signal history by computing the scan as of each past date."""
    inputs = InputTables(spark, data_dir)
    history_df = scan.rebuild_signal_history(inputs.bars(), inputs.presets())
    return publish_snapshot(history_df, new_work_dir(spark, "backfill"))


def signal_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bar corrections to the backfilled history and log the past signals that change."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "restatement")
    raw_bars_df = inputs.table("bars")
    presets = inputs.presets()
    restatement.initialize_history(raw_bars_df, presets, work_dir, corrected=False)
    return restatement.restate(raw_bars_df, presets, work_dir)


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day, one-week and one-month forward returns by signal label and score."""
    inputs = InputTables(spark, data_dir)
    return scan.compute_forward_returns(inputs.bars(), inputs.presets())
