"""Streaming jobs over quotes whose results are independent of arrival order.

Each tick is counted exactly once however late it arrives, so there is no watermark: the state store
keeps the ``seq`` of every potentially relevant tick. Use the RocksDB state store for long-running
jobs, as `barsieve.runtime.get_session` does.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from barsieve.functions.clock import truncate_to_minute
from barsieve.operators.coverage import (
    POLLING_SESSION_SCHEMA,
    join_spells,
    build_partial_sessions,
)
from barsieve.operators.keyed import keep_last
from barsieve.operators.ticks import CLASSIFIED_TICK_SCHEMA, filter_session_ticks
from barsieve.runtime import materialize
from barsieve.schemas import PAIR_KEY, QUOTE_SCHEMA, names
from barsieve.sources.pages import parse_quote_attempts
from barsieve.streaming.base import BatchLog, MergeOnReadTable, StreamJob
from barsieve.streaming.watching import WatchlistSource, WatchingJob


def _deduplicate_ticks(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    return ticks.select(
        "seq", "symbol", "ts", "last_price", *extra_columns
    ).dropDuplicates(["seq"])


def _foreach_materialized_batch(
    ticks: DataFrame, process_batch: Callable
) -> DataStreamWriter:
    """Materialize each batch first, as a join with an empty watchlist would skip state updates."""
    return ticks.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(materialize(df), batch_id)
    )


class ClassifiedTicks(WatchingJob):
    """Appends each in-session tick with its levels and label, once per preset watching it."""

    def __init__(self, spark: SparkSession, folder: str, watchlist: WatchlistSource):
        super().__init__(spark, folder, watchlist)
        self.table = BatchLog(spark, f"{folder}/ticks", CLASSIFIED_TICK_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        ticks = _deduplicate_ticks(
            self.watchable(filter_session_ticks(stream)), "low_price"
        )
        return _foreach_materialized_batch(ticks, self.process)

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        """Classify and append a batch of deduplicated ticks."""
        self.table.append(
            self.classify(ticks, batch_id).select(names(CLASSIFIED_TICK_SCHEMA)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class MinuteSnapshots(WatchingJob):
    """Maintains the last classified tick and the tick count per (symbol, preset) pair and minute.

    Late ticks can update any minute, so aggregates are kept in the table, not the state store.
    """

    _LAST_TICK = """seq bigint, ts timestamp_ntz, last_price double, low_price double,
        volume bigint, signal_label string"""
    _SCHEMA = f"""symbol string, preset string, minute_start timestamp_ntz, tick_count bigint,
        {_LAST_TICK}, batch bigint"""

    def __init__(self, spark: SparkSession, folder: str, watchlist: WatchlistSource):
        super().__init__(spark, folder, watchlist)
        self.table = MergeOnReadTable(
            spark, f"{folder}/snapshots", self._SCHEMA, self._merge
        )

    def _per_minute(self, df: DataFrame, *keys: str) -> DataFrame:
        tick_columns = [name for name in names(self._LAST_TICK) if name in df.columns]
        last_tick = max_by(struct(*tick_columns), struct("ts", "seq")).alias("last")
        grouped = df.groupBy(*keys, "minute_start")
        aggregated_df = grouped.agg(F.sum("tick_count").alias("tick_count"), last_tick)
        return aggregated_df.select(*keys, "minute_start", "tick_count", "last.*")

    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge snapshots, shuffling only minutes written by multiple batches or an unknown batch.

        The list of such minutes is bounded by the calendar, so it is safe to broadcast. The result
        is treated as a single batch with ID -1.
        """
        is_shared = expr(
            "min(batch) < max(batch) OR count(batch) < count(*) AS is_shared"
        )
        minutes_df = df.groupBy("minute_start").agg(is_shared)
        shared_minutes_df = broadcast(
            minutes_df.filter("is_shared").select("minute_start")
        )
        single_batch_df = df.join(shared_minutes_df, "minute_start", "left_anti").drop(
            "batch"
        )
        merged_df = self._per_minute(
            df.join(shared_minutes_df, "minute_start", "left_semi"), *PAIR_KEY
        )
        return merged_df.unionByName(single_batch_df).selectExpr("*", "-1L AS batch")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        ticks = _deduplicate_ticks(
            self.watchable(filter_session_ticks(stream)), "low_price", "volume"
        )
        return _foreach_materialized_batch(ticks, self.process)

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        """Aggregate and upsert a batch of deduplicated ticks.

        A symbol's presets are constant within a day, so ticks are aggregated by minute before the
        watchlist join fans them out per preset.
        """
        df = ticks.selectExpr(
            "*", f"{truncate_to_minute('ts')} AS minute_start", "1 AS tick_count"
        )
        snapshots_df = self.in_force(ticks, batch_id).classify(
            self._per_minute(df, "symbol")
        )
        changes_df = snapshots_df.selectExpr("*", f"{batch_id}L AS batch")
        self.table.upsert(changes_df.select(names(self._SCHEMA)), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")


class QuoteStateRecorder(WatchingJob):
    """Tracks each pair's latest quote and alert flags at all hours, without sending alerts."""

    _SCHEMA = """symbol string, preset string, tick_count bigint,
        last_tick struct<ts: timestamp_ntz, seq: bigint, last_price: double>,
        last_label struct<ts: timestamp_ntz, seq: bigint, signal_label: string>"""

    def __init__(self, spark: SparkSession, folder: str, watchlist: WatchlistSource):
        super().__init__(spark, folder, watchlist)
        self.table = MergeOnReadTable(
            spark, f"{folder}/state", self._SCHEMA, self._per_pair
        )

    @staticmethod
    def _per_pair(df: DataFrame) -> DataFrame:
        latest_aggs = (F.max(name).alias(name) for name in ("last_tick", "last_label"))
        return df.groupBy(*PAIR_KEY).agg(
            F.sum("tick_count").alias("tick_count"), *latest_aggs
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        ticks = _deduplicate_ticks(self.watchable(stream), "low_price")
        return _foreach_materialized_batch(ticks, self.process)

    def process(self, ticks: DataFrame, batch_id: int) -> None:
        """Upsert per-pair state from a batch of deduplicated ticks."""
        updates_df = self.classify(ticks, batch_id).selectExpr(
            *PAIR_KEY,
            "1 AS tick_count",
            "struct(ts, seq, last_price) AS last_tick",
            "IF(signal_label IS NULL, NULL, struct(ts, seq, signal_label)) AS last_label",
        )
        self.table.upsert(self._per_pair(updates_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *PAIR_KEY,
            "tick_count",
            "last_tick.ts AS last_ts",
            "last_tick.last_price",
            "last_label.signal_label <=> 'Entry' AS buy_sent",
            "NOT buy_sent AS sell_sent",
        )


class QuoteBoard(StreamJob):
    """Maintains each symbol's latest parsable quote and its counts of valid and invalid pages."""

    source = "quote_pages"
    _QUOTE = f"page_id bigint, ts timestamp_ntz, {QUOTE_SCHEMA}"
    _SCHEMA = f"symbol string, good_pages bigint, bad_pages bigint, {_QUOTE}"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(
            spark, f"{folder}/board", self._SCHEMA, self._current
        )

    @staticmethod
    def _current(updates_df: DataFrame) -> DataFrame:
        return keep_last(updates_df, ["symbol"], ["good_pages + bad_pages"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        quote_struct = f"struct({', '.join(names(self._QUOTE))})"
        agg_exprs = (
            "count_if(readable) AS good_pages",
            "count_if(NOT readable) AS bad_pages",
            f"max_by({quote_struct}, IF(readable, struct(ts, page_id), NULL)) AS quote",
        )
        per_symbol_df = (
            parse_quote_attempts(stream).groupBy("symbol").agg(*map(expr, agg_exprs))
        )
        board_df = per_symbol_df.select("symbol", "good_pages", "bad_pages", "quote.*")
        return board_df.writeStream.outputMode("update").foreachBatch(self.table.upsert)

    def read(self) -> DataFrame:
        return self.table.read()


class PollingSessions(StreamJob):
    """Sessionizes each symbol's polls. A late tick may merge two sessions."""

    source = "ticks"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeOnReadTable(
            spark, f"{folder}/spells", POLLING_SESSION_SCHEMA, join_spells
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return _deduplicate_ticks(stream).writeStream.foreachBatch(
            lambda df, batch_id: self.table.upsert(build_partial_sessions(df), batch_id)
        )

    def read(self) -> DataFrame:
        return self.table.read()
