"""Streaming alerts, emitted exactly once per state transition in arrival order.

A per-key stateful function would send all ticks for a hot symbol through a single task. Instead,
each micro-batch runs through the block-wise operators in `barsieve.operators.alerts`, starting
from a state table with one row per (symbol, preset) pair. State never expires.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from barsieve.functions.select import CUMULATIVE_FRAME
from barsieve.operators import alerts, tick_log
from barsieve.operators.ticks import (
    CLASSIFIED_TICK_SCHEMA,
    deduplicate_ticks,
    filter_session_ticks,
)
from barsieve.runtime import materialize, run_concurrently
from barsieve.schemas import PAIR_KEY, names
from barsieve.sources.store import SnapshotTable
from barsieve.streaming.base import BatchLog
from barsieve.streaming.tick_log import LiveTickLog, get_alert_state_table
from barsieve.streaming.watching import WatchlistSource, WatchingJob


def _drop_stale_ticks(labelled_ticks: DataFrame, state: DataFrame) -> DataFrame:
    """Drop ticks processed by an earlier batch and ticks that arrive out of event-time order.

    The remaining ticks include their pair's ``prior`` state and their block's maximum ``ts`` and
    ``seq``.
    """
    block_aggs = (F.max("ts").alias("block_ts"), F.max("seq").alias("block_seq"))
    blocks = labelled_ticks.groupBy(*PAIR_KEY, "block").agg(*block_aggs)
    blocks_with_state = blocks.join(state, list(PAIR_KEY), "left").selectExpr(
        *blocks.columns,
        "struct(buy_sent, sell_sent, alerts, last_seq) AS prior",
        f"greatest(last_ts, max(block_ts) OVER {alerts.PRECEDING_BLOCKS_WINDOW}) AS newest_before",
    )
    running_max_ts = f"max(ts) OVER (PARTITION BY symbol, preset, block ORDER BY seq {CUMULATIVE_FRAME})"
    return (
        labelled_ticks.selectExpr("*", f"{running_max_ts} AS newest_in_block")
        .join(blocks_with_state.hint("shuffle_hash"), [*PAIR_KEY, "block"])
        .filter("ts = greatest(newest_in_block, newest_before)")
        .filter("prior.last_seq IS NULL OR seq > prior.last_seq")
        .drop("newest_in_block", "newest_before")
    )


def _one_per_day(ticks: DataFrame) -> DataFrame:
    """Keep one arbitrary tick per symbol and day, since the same presets apply to all of them."""
    dated_ticks = ticks.selectExpr(
        "symbol", "date(ts) AS day", "ts", "last_price", "low_price"
    )
    return materialize(dated_ticks.dropDuplicates(["symbol", "day"]))


class AlertLatch(WatchingJob):
    """Raises alerts from ticks that arrive in ``seq`` order, ignoring stale ones.

    A tick is a duplicate if its ``seq`` does not exceed its pair's maximum from earlier batches.
    The state through version n is the state before batch n, so a replayed batch starts from the
    same state and produces the same alerts. Each batch writes state only for the affected pairs.
    """

    def __init__(self, spark: SparkSession, folder: str, watchlist: WatchlistSource):
        super().__init__(spark, folder, watchlist)
        self.state = get_alert_state_table(spark, folder)
        self.alerts = BatchLog(spark, f"{folder}/alerts", alerts.ALERT_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return filter_session_ticks(stream).writeStream.foreachBatch(self.process)

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of in-session ticks, dropping unwatched ones before any shuffle."""
        watchlist = self.in_force(ticks, batch_id)
        watched_ticks = (
            ticks if watchlist.entries.is_broadcast else watchlist.watchable(ticks)
        )
        self.raise_alerts(watched_ticks, watchlist.classify(watched_ticks), batch_id)

    def raise_alerts(
        self,
        ticks: DataFrame,
        classified_ticks: DataFrame,
        batch_id: int,
        watched_pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Write the batch's alerts, upsert the resulting state and return the alerts.

        A duplicate tick directly follows the original and has the same label, so it is never a
        transition. If ``watched_pairs`` covers every pair watched in the batch, only the labelled
        ticks need to be passed.
        """
        state = self.state.read(
            through=batch_id, keys=ticks.select("symbol").distinct()
        )
        labelled_ticks = classified_ticks.filter("signal_label IS NOT NULL").select(
            *alerts.ALERT_INPUT_COLUMNS
        )
        marked_ticks = alerts.mark_transitions(
            _drop_stale_ticks(
                alerts.assign_arrival_blocks(labelled_ticks, ticks), state
            ),
            ["seq"],
        )
        transitions = materialize(marked_ticks.filter("turn"))
        resolved_df = alerts.resolve_transitions(
            transitions, transitions.select(*PAIR_KEY, "prior.*").distinct()
        )
        resolved_df = resolved_df.withColumn(
            "alert_no", expr("alert_no + coalesce(prior.alerts, 0)")
        )
        resolved_df = materialize(
            resolved_df.drop("prior", "block", "turn", "turn_no", "signal_label")
        )
        watched_df = classified_ticks if watched_pairs is None else watched_pairs
        state_updates = self._state_changes(resolved_df, watched_df, batch_id + 1)
        stored_alerts, _ = run_concurrently(
            ticks.sparkSession,
            lambda: self.alerts.append(alerts.extract_alerts(resolved_df), batch_id),
            lambda: self.state.upsert(state_updates, batch_id + 1),
        )
        return stored_alerts

    def _state_changes(
        self, resolved_df: DataFrame, watched_df: DataFrame, version: int
    ) -> DataFrame:
        """Return the updated state for only the pairs that received a non-stale tick."""
        agg_exprs = (
            *(f"max_by({flag}, alert_no) AS {flag}" for flag in tick_log.FLAG_COLUMNS),
            "max(alert_no) AS alerts",
            "max(block_ts) AS last_ts",
            "max(block_seq) AS last_seq",
        )
        pair_states = resolved_df.groupBy(*PAIR_KEY).agg(*map(expr, agg_exprs))
        return pair_states.selectExpr("*", f"{version}L AS version")

    def read(self) -> DataFrame:
        return self.alerts.read()


class AlertAuditLog(AlertLatch):
    """An alert latch that also logs each watched tick once, with the alert it raised, if any."""

    _SCHEMA = (
        f"{CLASSIFIED_TICK_SCHEMA}, side string, stop_price double, stop_pct double"
    )

    def __init__(self, spark: SparkSession, folder: str, watchlist: WatchlistSource):
        super().__init__(spark, folder, watchlist)
        self.tape = BatchLog(spark, f"{folder}/tape", self._SCHEMA)
        self._reached = SnapshotTable(spark, f"{folder}/reached", "seq bigint")

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        high_water_mark = self._reached.read(through=batch_id)
        last_seq = high_water_mark.agg(F.max("seq")).first()[0]
        ticks = ticks if last_seq is None else ticks.filter(col("seq") > last_seq)
        deduped_ticks = materialize(
            deduplicate_ticks(
                self.classify(ticks, batch_id).select(names(CLASSIFIED_TICK_SCHEMA))
            )
        )
        raised_alerts, _ = run_concurrently(
            ticks.sparkSession,
            lambda: self.raise_alerts(deduped_ticks, deduped_ticks, batch_id),
            lambda: self._reached.replace(
                high_water_mark.union(ticks.select("seq")).agg(
                    F.max("seq").alias("seq")
                ),
                batch_id + 1,
            ),
        )
        alert_details = raised_alerts.select(
            "seq", "preset", "side", "stop_price", "stop_pct"
        )
        self.tape.append(
            deduped_ticks.join(alert_details, ["seq", "preset"], "left"), batch_id
        )

    def read(self) -> DataFrame:
        """Read the audit log."""
        return self.tape.read()


class IntradayMonitor(AlertLatch):
    """An alert latch that also maintains the tick log and writes subscriber alerts to an outbox.

    ``logged`` is the existing tick log, used to bootstrap the first run and ignored on restarts.
    The outbox is keyed by batch ID, so it cannot be shared between state directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        outbox_path: str,
        watchlist: WatchlistSource,
        subscribers: DataFrame,
        logged: DataFrame,
    ):
        super().__init__(spark, folder, watchlist)
        self.listeners = alerts.listeners(subscribers)
        self.outbox = BatchLog(spark, outbox_path, alerts.OUTBOX_SCHEMA)
        self.log = LiveTickLog(spark, folder)
        self._one_per_day = lru_cache(1)(_one_per_day)
        if self.state.last_batch() is None:
            if self.outbox.has(0):
                raise ValueError(
                    f"the outbox {outbox_path} was filled from another state folder"
                )
            self.log.table.upsert(tick_log.prepare_stored_rows(logged), 0)
            initial_flags = tick_log.get_logged_flags(logged).select(
                *PAIR_KEY, *tick_log.FLAG_COLUMNS
            )
            self.state.upsert(
                initial_flags.selectExpr("*", "0L AS alerts", "0L AS version"), 0
            )

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        """Process a micro-batch in three scans: for symbols and days, labels, and the tick log."""
        watchlist = self.in_force(ticks, batch_id)

        def publish_alerts() -> None:
            labelled_ticks = self.classify(ticks, batch_id).filter(
                "signal_label IS NOT NULL"
            )
            alert_input = materialize(
                labelled_ticks.select(*alerts.ALERT_INPUT_COLUMNS)
            )
            raised_alerts = self.raise_alerts(
                alert_input,
                alert_input,
                batch_id,
                watchlist.classify(self._days(ticks)),
            )
            self.outbox.append(
                alerts.route_alerts(raised_alerts, self.listeners), batch_id
            )

        def update_tick_log() -> None:
            self.log.table.upsert(
                tick_log.build_minute_closing_rows(ticks, watchlist), batch_id + 1
            )

        run_concurrently(ticks.sparkSession, publish_alerts, update_tick_log)

    def _days(self, ticks: DataFrame) -> DataFrame:
        return self._one_per_day(ticks)

    def _state_changes(
        self, resolved_df: DataFrame, watched_df: DataFrame, version: int
    ) -> DataFrame:
        """Add placeholder state rows so unlabelled pairs persist after their logged ticks expire."""
        placeholder_rows = (
            watched_df.select(*PAIR_KEY).distinct().selectExpr("*", "-1L AS version")
        )
        state_updates = super()._state_changes(resolved_df, watched_df, version)
        return state_updates.unionByName(placeholder_rows, allowMissingColumns=True)

    def read(self) -> DataFrame:
        """Read the outbox."""
        return self.outbox.read()
