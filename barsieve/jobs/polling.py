"""Polling monitor: process quote pages in cycles and write each alert to the outbox exactly once.

Each pair stores a watermark, the last page applied to it, in the same commit as its flags and
ticks. Pages at or before the watermark are ignored, so cycles may overlap or replay any old pages.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from barsieve.jobs.monitoring import load_followed_runs
from barsieve.jobs.sharing import PublishedTickLog
from barsieve.jobs.tick_store import TickLog, open_tick_log
from barsieve.operators import alerts
from barsieve.operators.joins import skew_aware_join
from barsieve.operators.settings import get_current_subscribers
from barsieve.operators.tick_log import FLAG_COLUMNS
from barsieve.operators.ticks import Watchlist, filter_session_ticks
from barsieve.runtime import materialize, run_concurrently
from barsieve.schemas import PAIR_KEY
from barsieve.sources.expiry import expire
from barsieve.sources.inputs import read_input
from barsieve.sources.own_files import OwnFiles
from barsieve.sources.pages import parse_quote_ticks
from barsieve.sources.store import SnapshotTable
from barsieve.streaming.base import BatchLog, StreamJob

PAGE_OUTBOX_SCHEMA = alerts.OUTBOX_SCHEMA.replace("seq bigint", "page_id bigint")

_TICK_ORDER_KEY = "struct(ts, page_id)"


def open_page_outbox(spark: SparkSession, path: str) -> BatchLog:
    """Open the message outbox, which has one version per cycle that ingested a new tick."""
    return BatchLog(spark, path, PAGE_OUTBOX_SCHEMA)


def run_cycle(
    pages: DataFrame,
    input_dir: str,
    state_dir: str,
    outbox_dir: str,
    signals: str | None = None,
) -> DataFrame:
    """Process one cycle's quote ``pages`` and return the messages appended to the outbox.

    ``input_dir`` holds the subscribers, the signal log and the initial tick log. For ``signals``,
    see `barsieve.jobs.monitoring.open_monitor`. Messages are staged first, then the log is
    committed with the cycle number, and only then are they appended to the outbox. If a cycle fails
    after that commit, the next cycle delivers them. If it fails earlier, it has no effect and its
    pages must be replayed.
    """
    spark = pages.sparkSession
    ticks, log, runs, listeners = run_concurrently(
        spark,
        lambda: _extract_session_ticks(pages),
        lambda: open_tick_log(read_input(spark, input_dir, "tick_log"), state_dir),
        lambda: load_followed_runs(spark, input_dir, state_dir, signals),
        lambda: alerts.listeners(
            get_current_subscribers(read_input(spark, input_dir, "subscribers"))
        ),
    )
    outbox = open_page_outbox(spark, outbox_dir)
    pending = _pending_table(spark, state_dir)
    last_cycle = log.table.note().get("cycle", -1)
    if outbox.has(last_cycle + 1):
        raise ValueError(
            f"the outbox {outbox_dir} was filled from another state folder"
        )
    if last_cycle >= 0 and not outbox.has(last_cycle):
        outbox.append(pending.read(last_cycle), last_cycle)

    resolved = _resolve_new_ticks(log, ticks, runs.for_ticks(ticks))
    triggered_alerts = alerts.extract_alerts(resolved, "page_id")
    messages = alerts.route_alerts(triggered_alerts, listeners, PAGE_OUTBOX_SCHEMA)
    if resolved.isEmpty():
        return messages
    staged_messages = pending.rewrite(messages, last_cycle + 1)
    _commit(log, resolved, {"cycle": last_cycle + 1})
    return outbox.append(staged_messages, last_cycle + 1)


class PollingMonitor(StreamJob):
    """Streaming job that calls `run_cycle` for each micro-batch of page files in an inbox.

    Each file is read once, and the files of a failed cycle are replayed automatically. With
    ``keep_ticks``, each cycle ends by trimming the log and deleting superseded files written by
    this job. With ``share``, it also syncs the log's CSV mirror.
    """

    source = "quote_pages"

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        state_dir: str,
        outbox_dir: str,
        signals: str | None = None,
        keep_ticks: int | None = None,
        share: bool = False,
    ):
        super().__init__(spark, state_dir)
        self._folders = (input_dir, state_dir, outbox_dir)
        self._signals = signals
        self._keep_ticks = keep_ticks
        self._own = OwnFiles(state_dir)
        self.log = TickLog(spark, state_dir)
        self.outbox = open_page_outbox(spark, outbox_dir)
        self._share = share
        self.shared = PublishedTickLog(spark, state_dir)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(lambda pages, _: self.process(pages))

    def process(self, pages: DataFrame) -> None:
        """Run one cycle."""
        should_trim = self._keep_ticks is not None
        with self._own if should_trim else nullcontext():
            run_cycle(pages, *self._folders, self._signals)
            if should_trim:
                self.log.trim(self._keep_ticks)
            if self._share:
                self.shared.follow(self.log)
            if should_trim:
                pending = _pending_table(self.spark, self.folder)
                for table in (
                    self.log.table,
                    pending,
                    self.shared.ticks,
                    self.shared.flags,
                ):
                    expire(table, self._own)

    def read(self) -> DataFrame:
        """Return all messages in the outbox."""
        return self.outbox.read()


def poll_cycle(log: TickLog, pages: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Update the stored flags from new pages and log their ticks, without producing messages.

    Returns every new classified tick with its alert ``side``, if any, and the resulting flags.
    """
    resolved = _resolve_new_ticks(log, _extract_session_ticks(pages), watchlist)
    if not resolved.isEmpty():
        _commit(log, resolved)
    return resolved


def _pending_table(spark: SparkSession, state_dir: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{state_dir}/pending", PAGE_OUTBOX_SCHEMA)


def _extract_session_ticks(pages: DataFrame) -> DataFrame:
    return materialize(
        filter_session_ticks(parse_quote_ticks(pages)).dropDuplicates(
            ["page_id", "symbol"]
        )
    )


def _resolve_new_ticks(
    log: TickLog, ticks: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Resolve ticks past their pair's watermark against its stored flags. Nothing is written."""
    state = materialize(
        log.state().join(ticks.select("symbol").distinct(), "symbol", "left_semi")
    )
    watermarks = state.select(*PAIR_KEY, "reached")
    classified = skew_aware_join(
        watchlist.classify(ticks), watermarks, PAIR_KEY, "left"
    )
    new_ticks = classified.filter(
        f"reached IS NULL OR {_TICK_ORDER_KEY} > reached"
    ).drop("reached")
    marked = materialize(
        alerts.mark_transitions(
            alerts.assign_time_blocks(new_ticks, ticks), ["ts", "page_id"]
        )
    )
    return materialize(alerts.resolve_transitions(marked, state))


def _commit(log: TickLog, resolved: DataFrame, metadata: dict | None = None) -> None:
    flag_aggs = (expr(f"max_by({flag}, alert_no) AS {flag}") for flag in FLAG_COLUMNS)
    state = resolved.groupBy(*PAIR_KEY).agg(
        *flag_aggs, expr(f"max({_TICK_ORDER_KEY}) AS reached")
    )
    log.upsert(resolved, "page_id", state, metadata)
