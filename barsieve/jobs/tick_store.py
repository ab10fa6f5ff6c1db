"""Tick log storage: one row per pair and minute, plus each pair's alert state."""

from collections import defaultdict
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from barsieve.jobs import numbered_logs
from barsieve.operators import tick_log
from barsieve.operators.alerts import DEFAULT_PAIR_FLAGS
from barsieve.operators.ranking import get_max_number
from barsieve.operators.tick_log import PARTITION_MINUTES, QUARTER_HOUR_SQL
from barsieve.runtime import materialize
from barsieve.schemas import INPUT_SCHEMAS, PAIR_KEY
from barsieve.sources.csv_tables import checksum_sql
from barsieve.sources.store import PartitionedSnapshotTable

# State partitions are compacted into one when their count reaches this threshold.
STATE_PARTS = 20

# Ticks compress so well that a default-sized file split has too many rows to sort in memory.
TICKS_PER_TASK = 1_000_000

_STATE = "state-"
_SCHEMA = (
    f"{INPUT_SCHEMAS['tick_log']}, reached struct<ts: timestamp_ntz, page_id: bigint>"
)
_PART = f"IF(ts IS NULL, '{_STATE}' || row_no, {QUARTER_HOUR_SQL})"
_SUMMARY = (
    *numbered_logs.row_number_aggregates("IF(ts IS NULL, NULL, row_no)"),
    checksum_sql(tick_log.VALUE_COLUMNS),
)


class TickLog:
    """The ``tick_log`` table in ``folder``.

    Ticks are stored in 15-minute partitions. Pair state is stored separately, in rows with a null
    timestamp, and joined to the ticks on read. An upsert reads only the partitions it has ticks
    for, and commits them atomically with the state of only the affected pairs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = PartitionedSnapshotTable(
            spark, f"{folder}/tick_log", _SCHEMA, part=_PART, summary=_SUMMARY
        )

    def start(self, logged: DataFrame) -> None:
        """Overwrite the log with the last row per minute and the latest pair flags in ``logged``."""
        timestamped = logged.filter("ts IS NOT NULL")
        ticks = tick_log.last_per_minute(tick_log.prepare_stored_rows(timestamped))
        flags = tick_log.get_logged_flags(logged).select(
            *PAIR_KEY, *tick_log.FLAG_COLUMNS
        )
        partitions = self.table.parts_of(timestamped)
        self._commit(
            ticks,
            flags,
            partitions,
            self.table.parts(),
            {"part_minutes": PARTITION_MINUTES},
        )

    def is_started(self) -> bool:
        """Return whether the log exists, migrating it first if it uses a different layout."""
        if self.table.find() and "part_minutes" not in self.table.note():
            self.start(self.table.read())
        return bool(self.table.find())

    def state(self) -> DataFrame:
        """Return each pair's flags and its ``reached`` watermark, the last polled page applied."""
        return _aggregate_latest_state(self.table.read_parts(self._state_parts()))

    def read(self) -> DataFrame:
        """Return the logged ticks joined with their pair's current flags."""
        ticks = self.table.read().filter("ts IS NOT NULL")
        flags = tick_log.select_non_default_flags(self.state())
        return tick_log.overwrite_flags(ticks, flags).fillna(DEFAULT_PAIR_FLAGS)

    def quarters(self) -> dict[str, dict]:
        """Return each tick partition's ``checksum``, scanning only those stored without one."""
        summaries = {
            partition: summary
            for partition, summary in self.table.summaries().items()
            if summary["n_rows"]
        }
        if missing_checksum := [
            partition
            for partition in summaries
            if "checksum" not in summaries[partition]
        ]:
            summaries |= self.table.summarize(self.table.read_parts(missing_checksum))
        return {
            partition: {"checksum": summary["checksum"]}
            for partition, summary in summaries.items()
        }

    def read_quarters(self, partitions: Collection[str]) -> DataFrame:
        """Read the ticks in ``partitions`` without flags, about `TICKS_PER_TASK` or one file per task.

        Spark spreads every scan across all cores, so each scan is limited to the rows they can hold.
        """
        rows_per_scan = (
            TICKS_PER_TASK * self.table.spark.sparkContext.defaultParallelism
        )
        summaries = self.table.summaries()
        scan_groups = defaultdict(list)
        cumulative_rows = 0
        for partition in sorted(partitions):
            scan_groups[cumulative_rows // rows_per_scan].append(partition)
            cumulative_rows += summaries[partition]["n_rows"]
        return reduce(
            DataFrame.union, map(self.table.read_parts, scan_groups.values() or [()])
        )

    def upsert(
        self,
        classified: DataFrame,
        tick_id: str,
        state: DataFrame,
        note: dict | None = None,
    ) -> None:
        """Upsert the last tick for each pair and minute, and update ``state``.

        New rows are numbered after all retained rows, ordered by time, ``tick_id`` and preset.
        """
        new_rows = materialize(
            tick_log.last_per_minute(tick_log.prepare_new_rows(classified, tick_id))
        )
        self.upsert_minutes(new_rows, state, note)

    def upsert_minutes(
        self, new_rows: DataFrame, state: DataFrame, note: dict | None = None
    ) -> None:
        """Like `upsert`, for ``new_rows`` that are already deduplicated by pair and minute.

        They are shuffled only once: the sort that numbers them also clusters them by partition.
        """
        new_rows = tick_log.assign_row_numbers_after(new_rows, 0)
        affected_partitions = self.table.parts_of(new_rows)
        retained = materialize(
            tick_log.get_retained_log_rows(
                self.table.read_parts(affected_partitions), new_rows
            )
        )
        max_unaffected_row_no = numbered_logs.max_row_number_excluding(
            self.table.summaries(), affected_partitions
        )
        max_row_no = max(get_max_number(retained, "row_no"), max_unaffected_row_no)
        numbered = new_rows.withColumn("row_no", col("row_no") + max_row_no)
        to_compact = (
            state_partitions
            if len(state_partitions := self._state_parts()) >= STATE_PARTS
            else set()
        )
        if to_compact:
            new_state = state.withColumn("row_no", self._next_number())
            previous_state = self.table.read_parts(to_compact)
            state = _aggregate_latest_state(
                previous_state.unionByName(new_state, allowMissingColumns=True)
            )
        ticks = retained.repartitionByRange("ts").union(numbered)
        self._commit(
            ticks,
            state.hint("rebalance"),
            affected_partitions,
            to_compact,
            note,
            gathered=True,
        )

    def trim(self, limit: int) -> None:
        """Retain the ``limit`` most recently written ticks and the state of all pairs."""
        if self.is_started():
            numbered_logs.trim(self.table, limit)

    def _commit(
        self,
        ticks: DataFrame,
        state: DataFrame,
        partitions: set,
        forget: set,
        note: dict | None,
        gathered: bool = False,
    ) -> None:
        state = state.withColumn("row_no", self._next_number())
        rows = ticks.drop("is_new").unionByName(state, allowMissingColumns=True)
        self.table.replace_parts(rows, partitions, forget, note, gathered=gathered)

    def _next_number(self) -> Column:
        return lit(
            latest_version.number + 1 if (latest_version := self.table.find()) else 0
        ).cast("long")

    def _state_parts(self) -> set[str]:
        return {
            partition
            for partition in self.table.parts()
            if partition.startswith(_STATE)
        }


def _aggregate_latest_state(changes: DataFrame) -> DataFrame:
    flag_aggs = map(expr, tick_log.LAST_FLAG_AGGREGATES)
    return changes.groupBy(*PAIR_KEY).agg(*flag_aggs, F.max("reached").alias("reached"))


def open_tick_log(initial_rows: DataFrame, folder: str) -> TickLog:
    """Open the tick log in ``folder``, seeding it from ``initial_rows`` on first use."""
    log = TickLog(initial_rows.sparkSession, folder)
    if not log.is_started():
        log.start(initial_rows)
    return log
