"""Intraday monitoring of live or recorded ticks. See `barsieve.jobs.polling` for quote pages."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from barsieve.jobs.sharing import PublishedTickLog
from barsieve.jobs.signals import HISTORY_SCHEMA, get_run_partitions
from barsieve.jobs.tick_store import TickLog
from barsieve.operators import tick_log
from barsieve.operators.bars import get_horizon_bars_since
from barsieve.operators.dates import AsOf
from barsieve.operators.scan import scan
from barsieve.operators.settings import Preset, get_current_subscribers
from barsieve.operators.ticks import Watchlist, filter_session_ticks, get_run_entries
from barsieve.runtime import materialize
from barsieve.schemas import LEVEL_COLUMNS
from barsieve.sources.csv_tables import compute_fingerprint
from barsieve.sources.inputs import read_input
from barsieve.sources.store import PartitionedSnapshotTable
from barsieve.streaming.alerts import AlertAuditLog, IntradayMonitor
from barsieve.streaming.quotes import QuoteStateRecorder
from barsieve.streaming.replay import replay_live
from barsieve.streaming.watching import DynamicWatchlist


def _runs_table(spark: SparkSession, path: str) -> PartitionedSnapshotTable:
    return PartitionedSnapshotTable(spark, path, HISTORY_SCHEMA, part="rec_date")


def _sync_signal_log_runs(signal_log: DataFrame, path: str) -> PartitionedSnapshotTable:
    """Store the Entry rows from both log copies, partitioned by run, if the log's files changed."""
    runs = _runs_table(signal_log.sparkSession, path)
    metadata_cols = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    fingerprint = str(
        tuple(compute_fingerprint(signal_log.select(*metadata_cols).distinct()))
    )
    if runs.note().get("files") != fingerprint:
        run_rows = materialize(get_run_entries(signal_log))
        entries = run_rows.filter("symbol IS NOT NULL").withColumn(
            "signal_label", lit("Entry")
        )
        runs.replace_parts(
            entries, runs.parts_of(run_rows), runs.parts(), note={"files": fingerprint}
        )
    return runs


def load_followed_runs(
    spark: SparkSession, input_dir: str, state_dir: str, signals: str | None = None
) -> DynamicWatchlist:
    """Build a watchlist from the table at ``signals``, defaulting to the input signal log."""
    if signals is None:
        runs = _sync_signal_log_runs(
            read_input(spark, input_dir, "signal_log"), f"{state_dir}/watchlists"
        )
    elif not (runs := _runs_table(spark, signals)).find():
        raise FileNotFoundError(f"no signal history at {signals}")
    return DynamicWatchlist(runs, f"{state_dir}/watched")


class CsvPublishingMonitor(IntradayMonitor):
    """A monitor that syncs its tick log's CSV mirror after writing each micro-batch's alerts."""

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        super().process(ticks, batch_id)
        PublishedTickLog(self.spark, self.folder).follow(self.log)


def open_monitor(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    outbox_dir: str,
    signals: str | None = None,
    share: bool = False,
) -> IntradayMonitor:
    """Create a live monitor from the signal log, tick log and subscribers in ``input_dir``.

    If ``signals`` is the path to the evening job's ``runs`` or ``signal_history`` table, the
    monitor uses it instead of the signal log and picks up new runs without a restart. Call
    ``start`` on the result with the tick source directory. If ``share`` is set, returns a
    `CsvPublishingMonitor`.
    """
    subscribers = get_current_subscribers(read_input(spark, input_dir, "subscribers"))
    return (CsvPublishingMonitor if share else IntradayMonitor)(
        spark,
        state_dir,
        outbox_dir,
        watchlist=load_followed_runs(spark, input_dir, state_dir, signals),
        subscribers=subscribers,
        logged=read_input(spark, input_dir, "tick_log"),
    )


def open_recorder(
    spark: SparkSession, input_dir: str, state_dir: str, signals: str | None = None
) -> QuoteStateRecorder:
    """Create a recorder that tracks alert flags like `open_monitor` but sends no messages."""
    if signals is not None:
        return QuoteStateRecorder(
            spark, state_dir, load_followed_runs(spark, input_dir, state_dir, signals)
        )
    # A static watchlist determines up front which ticks can be left out of the streaming state.
    watchlist = Watchlist.from_log(read_input(spark, input_dir, "signal_log"))
    return QuoteStateRecorder(spark, state_dir, watchlist.pinned())


def replay_trading_days(
    bars: DataFrame, presets: Sequence[Preset], ticks: DataFrame, store_dir: str
) -> DataFrame:
    """Replay recorded ticks through one running monitor, with an evening scan between days.

    Each run uses only bars up to its own date and is written just before the first tick it
    applies to. Returns the contents of the monitor's `AlertAuditLog`.
    """
    spark, bars = bars.sparkSession, materialize(bars)
    runs = _runs_table(spark, f"{store_dir}/runs")

    previous_day = expr("date_sub(date(ts), 1)")
    ticks_with_run_date = AsOf.among(bars, "bar_date").attach(
        filter_session_ticks(ticks), previous_day, "inner"
    )
    run_starts = ticks_with_run_date.groupBy("bar_date").agg(F.min("seq")).collect()
    recent_bars = (
        materialize(get_horizon_bars_since(bars, min(run_starts).bar_date))
        if run_starts
        else bars
    )

    def run_evening_scan(rec_date: date) -> None:
        run = scan(
            recent_bars.filter(col("bar_date") <= rec_date), presets, LEVEL_COLUMNS
        )
        runs.replace_parts(
            run.withColumn("rec_date", lit(rec_date)), get_run_partitions(rec_date)
        )

    monitor = AlertAuditLog(
        spark, f"{store_dir}/monitor", DynamicWatchlist(runs, f"{store_dir}/watched")
    )
    callbacks_by_seq = {
        seq: partial(run_evening_scan, rec_date) for rec_date, seq in run_starts
    }
    return replay_live(monitor, ticks, "seq", callbacks_by_seq)


def log_ticks(log: TickLog, ticks: DataFrame, watchlist: Watchlist) -> None:
    """Classify recorded ticks and idempotently upsert them into the tick log."""
    session_ticks = filter_session_ticks(ticks)
    watchlist = watchlist.fitted_to(session_ticks)
    flags = tick_log.derive_flags_from_labels(
        watchlist.classify(watchlist.watchable(session_ticks))
    )
    log.upsert_minutes(
        tick_log.build_minute_closing_rows(session_ticks, watchlist), flags
    )
