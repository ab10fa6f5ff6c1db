"""Publish the monitor's log as verified CSV mirrors, and repair mirrors that were later corrupted.

Ticks and flags are published separately. If flags were denormalized onto every tick, one alert would
change every file containing its pair. This way a cycle rewrites only its own 15-minute partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from barsieve.jobs import signals
from barsieve.jobs.retention import find_tick_log
from barsieve.jobs.tick_store import TickLog
from barsieve.operators.alerts import DEFAULT_PAIR_FLAGS
from barsieve.operators.joins import skew_aware_join
from barsieve.operators.tick_log import (
    FLAG_COLUMNS,
    QUARTER_HOUR_SQL,
    VALUE_COLUMNS,
    select_non_default_flags,
)
from barsieve.runtime import materialize, run_concurrently
from barsieve.schemas import INPUT_SCHEMAS, PAIR_KEY, select_fields
from barsieve.sources.csv_tables import CsvMirror, checksum_sql
from barsieve.streaming.tick_log import LiveTickLog, LogPosition


class PublishedTickLog:
    """The ``shared_ticks`` (15-minute partitions) and ``shared_flags`` CSV mirrors in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        def create_mirror(
            name: str, columns: list[str], partition_sql: str
        ) -> CsvMirror:
            schema = select_fields(INPUT_SCHEMAS["tick_log"], columns)
            summary = [checksum_sql(columns)]
            return CsvMirror(
                spark, f"{folder}/{name}", schema, part=partition_sql, summary=summary
            )

        self.ticks = create_mirror("shared_ticks", VALUE_COLUMNS, QUARTER_HOUR_SQL)
        self.flags = create_mirror(
            "shared_flags", [*PAIR_KEY, *FLAG_COLUMNS], "'pairs'"
        )

    def follow(self, log: TickLog | LiveTickLog, repair: bool = False) -> int:
        """Sync the mirrors with ``log`` and return the number of partitions written.

        Only partitions that may have changed are read. See `CsvMirror.update` for ``repair``.
        """
        if isinstance(log, TickLog):
            sync_ticks, state = self._follow_polled, log.state()
        else:
            sync_ticks, state = self._follow_live, log.state.read()
        flags = state.select(*PAIR_KEY, *FLAG_COLUMNS).fillna(DEFAULT_PAIR_FLAGS)
        written_partitions = run_concurrently(
            self.ticks.spark,
            lambda: sync_ticks(log, repair),
            lambda: self.flags.follow(flags, repair),
        )
        return sum(map(len, written_partitions))

    def read(self) -> DataFrame:
        """Return the published ticks joined with their pair's current flags."""
        rows = skew_aware_join(
            self.ticks.read(),
            select_non_default_flags(self.flags.read()),
            PAIR_KEY,
            "left",
        )
        return rows.select(*VALUE_COLUMNS, *FLAG_COLUMNS).fillna(DEFAULT_PAIR_FLAGS)

    def _follow_polled(self, log: TickLog, repair: bool) -> set[str]:
        """Sync from a polling log, which stores a checksum and separate files for each partition."""
        return self.ticks.update(
            log.quarters(), log.read_quarters, repair, gathered=True
        )

    def _follow_live(self, log: LiveTickLog, repair: bool) -> set[str]:
        """Sync the partitions changed by batches after the log position stored with the mirror.

        All partitions are compared on the first sync, after a trim, during a repair, and when those
        batches have expired.
        """
        last_position = self.ticks.note().get("position")
        position = log.position()
        changed = (
            log.changed_quarters(LogPosition(*last_position), position)
            if last_position and not repair
            else None
        )
        if changed is None:
            ticks, unchanged_summaries = materialize(log.table.read(position.batch)), {}
        else:
            ticks, summaries = (
                materialize(log.read_quarters(changed, position)),
                self.ticks.summaries(),
            )
            unchanged_summaries = {
                partition: summaries[partition]
                for partition in summaries.keys() - changed
            }
        target_summaries = unchanged_summaries | self.ticks.summarize(ticks)
        return self.ticks.update(
            target_summaries, lambda _: ticks, repair, note={"position": list(position)}
        )


def publish_store(spark: SparkSession, folder: str, repair: bool = False) -> int:
    """Publish the signal history and the tick log, whichever exist in ``folder``.

    Returns the number of partitions written, which is 0 if the mirrors were up to date.
    """
    history = signals.history_table(spark, f"{folder}/signal_history")
    log = find_tick_log(spark, folder)
    written_counts = []
    if history.find():
        mirror = signals.history_csv_mirror(spark, f"{folder}/shared_signals")
        written_counts.append(len(mirror.follow(history, repair)))
    if isinstance(log, LiveTickLog) or log.is_started():
        written_counts.append(PublishedTickLog(spark, folder).follow(log, repair))
    if not written_counts:
        raise FileNotFoundError(f"no signal history or tick log in {folder}")
    return sum(written_counts)
