"""Queries that replay a recorded table through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from barsieve.jobs.monitoring import open_monitor, open_recorder, replay_trading_days
from barsieve.jobs.retention import MAX_RETAINED_TICKS
from barsieve.plans.inputs import InputTables
from barsieve.runtime import new_work_dir
from barsieve.sources.inputs import read_input
from barsieve.streaming import quotes
from barsieve.streaming.alerts import AlertLatch
from barsieve.streaming.replay import replay
from barsieve.streaming.scan import IncrementalScan
from barsieve.streaming.watching import WatchingJob


def _replay_monitor_job(
    spark: SparkSession, data_dir: str, job_type: type[WatchingJob]
) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    job = job_type(
        spark, new_work_dir(spark, job_type.__name__), inputs.watchlist().pinned()
    )
    return replay(job, inputs.table("ticks"), "seq")


def intraday_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live monitor end to end and return the alerts in the subscribers' outbox."""
    work_dir = new_work_dir(spark, "monitor")
    monitor = open_monitor(spark, data_dir, f"{work_dir}/state", f"{work_dir}/outbox")
    return replay(monitor, read_input(spark, data_dir, "ticks"), "seq")


def monitor_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live monitor with tick log retention and report what remains per symbol and preset."""
    work_dir = new_work_dir(spark, "trimmed-monitor")
    monitor = open_monitor(spark, data_dir, f"{work_dir}/state", f"{work_dir}/outbox")
    ticks_df = read_input(spark, data_dir, "ticks")
    replay(
        monitor, ticks_df, "seq", upkeep=lambda: monitor.log.trim(MAX_RETAINED_TICKS)
    )
    return monitor.log.pairs()


def scan_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scan alongside the monitor, which picks up each evening's run without a restart."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "rehearsal")
    return replay_trading_days(
        inputs.bars(), inputs.presets(), inputs.table("ticks"), work_dir
    ).drop("low_price")


def stream_alert_latch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per state transition of each symbol and preset, ignoring stale quotes."""
    return _replay_monitor_job(spark, data_dir, AlertLatch)


def stream_classified_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify live quotes against the active watchlist and append them to a table."""
    return _replay_monitor_job(spark, data_dir, quotes.ClassifiedTicks)


def stream_minute_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest classified quote per symbol, preset and minute."""
    return _replay_monitor_job(spark, data_dir, quotes.MinuteSnapshots)


def silent_recorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record quotes and alert flags without filtering by trading session or sending messages."""
    recorder = open_recorder(spark, data_dir, new_work_dir(spark, "recorder"))
    return replay(recorder, read_input(spark, data_dir, "ticks"), "seq")


def stream_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming quote pages into a table of current quotes and failed fetches."""
    job = quotes.QuoteBoard(spark, new_work_dir(spark, "quote-board"))
    return replay(job, read_input(spark, data_dir, "quote_pages"), "page_id")


def stream_polling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's quotes so that outages appear as gaps between polling sessions."""
    job = quotes.PollingSessions(spark, new_work_dir(spark, "spells"))
    return replay(job, read_input(spark, data_dir, "ticks"), "seq")


def stream_incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the scan result incrementally as new, late and corrected bars arrive."""
    inputs = InputTables(spark, data_dir)
    job = IncrementalScan(spark, new_work_dir(spark, "live-scan"), inputs.presets())
    return replay(job, inputs.table("bars"), "bar_id")
