"""Persistent state of the live monitor: alert state per (symbol, preset) pair, and the tick log."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from barsieve.operators import tick_log
from barsieve.operators.alerts import DEFAULT_PAIR_FLAGS
from barsieve.operators.keyed import keep_last
from barsieve.operators.ranking import get_max_number
from barsieve.runtime import materialize, create_small_df
from barsieve.schemas import INPUT_SCHEMAS, PAIR_KEY
from barsieve.streaming.base import MergeOnReadTable, TrimmableTable

ALERT_STATE_SCHEMA = """symbol string, preset string, buy_sent boolean, sell_sent boolean, alerts bigint,
    last_ts timestamp_ntz, last_seq bigint, version bigint"""

# Pre-existing rows sort first in write order, then the monitor's new rows by time, tick and preset.
_LOG_ORDER = ("is_new", "IF(is_new, string(ts), '')", "row_no", "preset")


def get_alert_state_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the state table: one non-expiring row per pair. Version n precedes batch n."""

    def get_latest_state(versions_df: DataFrame) -> DataFrame:
        return keep_last(versions_df, PAIR_KEY, ["version"])

    return MergeOnReadTable(
        spark, f"{folder}/state", ALERT_STATE_SCHEMA, get_latest_state, compact_every=20
    )


class LogPosition(NamedTuple):
    """A live log's latest batch ID and trim floor. Equal positions imply identical ticks."""

    batch: int
    floor: list | None


def _with_sorted_quarter(ticks: DataFrame) -> DataFrame:
    return ticks.withColumn(
        "quarter", expr(tick_log.QUARTER_HOUR_SQL)
    ).sortWithinPartitions("quarter")


def _quarter_pruning_filter(place: Sequence) -> Column:
    """Build a ``quarter`` predicate that holds for all rows at or after the sort key ``place``.

    `_LOG_ORDER` sorts only the monitor's new rows by time, so other keys allow no pruning. Files
    without the column are read in full.
    """
    is_new, ts, *_ = place
    if not is_new:
        return lit(True)
    hour, minute, _ = ts.replace(" ", "T").split(":")
    min_quarter = f"{hour}{int(minute) - int(minute) % tick_log.PARTITION_MINUTES:02d}"
    return col("quarter").isNull() | (col("quarter") >= min_quarter)


class LiveTickLog:
    """The ``tick_log`` table in a monitor's state folder, readable and trimmable while it runs.

    Flags are stored separately from ticks, so trimming never affects alerts. Each tick file is
    sorted by ``quarter`` (15-minute bucket), so readers can skip data using Parquet page statistics.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 100):
        empty_df = tick_log.prepare_stored_rows(
            create_small_df(spark, [], INPUT_SCHEMAS["tick_log"])
        )
        path = f"{folder}/tick_log"
        schema = _with_sorted_quarter(empty_df).schema
        self.state = get_alert_state_table(spark, folder)
        self.table = TrimmableTable(
            spark,
            path,
            schema,
            tick_log.last_per_minute,
            _LOG_ORDER,
            compact_every,
            arrange=_with_sorted_quarter,
            may_reach=_quarter_pruning_filter,
        )

    def read(self) -> DataFrame:
        """Return the last row per pair and minute, each with the pair's current flags.

        The monitor's new rows are numbered after the pre-existing rows.
        """
        log_df = materialize(self.table.read())
        existing_df = log_df.filter("NOT is_new")
        new_df = tick_log.assign_row_numbers_after(
            log_df.filter("is_new"), get_max_number(existing_df, "row_no")
        )
        return tick_log.overwrite_flags(
            existing_df.union(new_df), self.state.read()
        ).fillna(DEFAULT_PAIR_FLAGS)

    def position(self) -> LogPosition:
        """Return the current log position. The batch ID is -1 before the first batch."""
        batch_id = self.table.last_batch()
        return LogPosition(-1 if batch_id is None else batch_id, self.table.floor())

    def changed_quarters(
        self, since: LogPosition, until: LogPosition
    ) -> set[str] | None:
        """Return the quarter hours that received ticks between two positions.

        Return None if a trim or an expired batch makes this impossible to determine.
        """
        if since.floor != until.floor or since.batch > until.batch:
            return None
        if (changes_df := self.table.changes(since.batch, until.batch)) is None:
            return None
        return {
            quarter
            for (quarter,) in changes_df.selectExpr(tick_log.QUARTER_HOUR_SQL)
            .distinct()
            .collect()
        }

    def read_quarters(
        self, quarters: Collection[str], position: LogPosition
    ) -> DataFrame:
        """Return the ticks in ``quarters``, without flags.

        Files without the ``quarter`` column are read in full.
        """
        quarter_col = col("quarter")
        sorted_quarters = sorted(quarters)
        pruning_filter = quarter_col.isNull() | quarter_col.isin(sorted_quarters)
        return self.table.read(
            position.batch,
            where=pruning_filter
            & expr(tick_log.QUARTER_HOUR_SQL).isin(sorted_quarters),
        )

    def trim(self, limit: int) -> None:
        """Retain the latest ``limit`` rows. Earlier trims do not affect what a later one retains."""
        self.table.trim(limit)

    def pairs(self) -> DataFrame:
        """Return every pair ever logged, with its flags, alert count and retained-row summary."""
        state_df = self.state.read().select(*PAIR_KEY, *tick_log.FLAG_COLUMNS, "alerts")
        summary_df = tick_log.summarize_log_by_pair(self.table.read())
        return (
            state_df.join(summary_df, list(PAIR_KEY), "left")
            .select(*summary_df.columns, *tick_log.FLAG_COLUMNS, "alerts")
            .fillna({**DEFAULT_PAIR_FLAGS, "kept_rows": 0, "alerts": 0})
        )
