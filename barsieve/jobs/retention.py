"""Trim logs to their latest rows. Retention is applied only here; upserts never trim."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsieve.functions.clock import epoch_seconds
from barsieve.jobs.signals import history_table, trim_history
from barsieve.jobs.tick_store import TickLog
from barsieve.operators.ranking import validate_retention_limit, retain_latest_records
from barsieve.runtime import run_concurrently
from barsieve.sources.expiry import Table, expire
from barsieve.sources.own_files import OwnFiles
from barsieve.sources.store import publish_snapshot
from barsieve.streaming.tick_log import LiveTickLog

# Default number of records retained in each log after a trim.
MAX_RETAINED_SIGNALS = 6_000
MAX_RETAINED_TICKS = 20_000


def trim_store(
    spark: SparkSession,
    folder: str,
    max_signals: int = MAX_RETAINED_SIGNALS,
    ticks: int = MAX_RETAINED_TICKS,
) -> tuple[DataFrame, DataFrame]:
    """Trim ``signal_history`` and ``tick_log`` in ``folder`` to their latest rows.

    ``folder`` is the evening job's output or a monitor's state directory. Returns both trimmed
    tables, treating a missing one as empty. A pair keeps its flags even if all its ticks are deleted.
    """
    validate_retention_limit(min(max_signals, ticks))
    history = history_table(spark, f"{folder}/signal_history")
    log = find_tick_log(spark, folder)
    run_concurrently(
        spark, lambda: trim_history(history, max_signals), lambda: log.trim(ticks)
    )
    return history.read(), log.read()


def find_tick_log(spark: SparkSession, folder: str) -> LiveTickLog | TickLog:
    """Return the live monitor's tick log in ``folder`` if present, else the batch and polling log."""
    live_log = LiveTickLog(spark, folder)
    return TickLog(spark, folder) if live_log.table.last_batch() is None else live_log


def await_with_retention(
    query: StreamingQuery,
    log: LiveTickLog,
    ticks: int,
    own_files: OwnFiles,
    interval_seconds: float = 600,
    copies: Sequence[Table] = (),
) -> None:
    """Wait for a monitor's ``query`` to terminate, trimming its log periodically and at the end.

    Superseded versions of the log, the state and their ``copies`` are deleted once no batch can
    still read them, provided they are tracked in ``own_files``.
    """
    is_terminated = False
    while not is_terminated:
        is_terminated = query.awaitTermination(interval_seconds)
        for table in (log.table, log.state, *copies):
            expire(table, own_files)
        log.trim(ticks)


def copy_latest_records(
    history: DataFrame, ticks: DataFrame, folder: str
) -> list[DataFrame]:
    """Write the latest rows of both logs, with their ``recency``, to ``signals`` and ``ticks``."""

    def copy_signals() -> DataFrame:
        latest = retain_latest_records(
            history, MAX_RETAINED_SIGNALS, ["row_no"], "row_no", age="row_no"
        )
        return publish_snapshot(latest, f"{folder}/signals")

    def copy_ticks() -> DataFrame:
        latest = retain_latest_records(
            ticks, MAX_RETAINED_TICKS, ["ts", "seq"], "seq", epoch_seconds("ts")
        )
        return publish_snapshot(latest, f"{folder}/ticks")

    return run_concurrently(history.sparkSession, copy_signals, copy_ticks)
