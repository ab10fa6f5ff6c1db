"""Incrementally update scan results as new, late and corrected bars arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barsieve.operators.bars import current_bars, get_trailing_bars
from barsieve.operators.joins import broadcast_if_small
from barsieve.operators.scan import scan
from barsieve.operators.settings import Preset
from barsieve.schemas import BAR_STORE_SCHEMA, LEVEL_COLUMNS, names
from barsieve.streaming.base import MergeOnReadTable, StreamJob

SCAN_SIGNAL_SCHEMA = """symbol string, preset string, bar_date date, signal_label string, buy_score int,
    close_price double, value_m double, gl_ratio double, breakout_h double, breakout_l double,
    breakout_mh double, breakout_ml double"""

_COMPACT_EVERY = 50


def _get_lookback_bars(raw_bars: DataFrame) -> DataFrame:
    return get_trailing_bars(current_bars(raw_bars)).drop("day_no")


def _get_latest_scans(scans_df: DataFrame) -> DataFrame:
    """Return each symbol's latest scan rows, dropping the null-preset rows that mark a rescan."""
    with_last_batch_df = scans_df.selectExpr(
        "*", "max(batch_id) OVER (PARTITION BY symbol) AS last_batch"
    )
    return with_last_batch_df.filter(
        "batch_id = last_batch AND preset IS NOT NULL"
    ).drop("last_batch")


class IncrementalScan(StreamJob):
    """Rescans the symbols in each batch and replaces their rows in the signal table.

    Dates are only ever added, so a bar that leaves a symbol's lookback window never re-enters it,
    and these windows are the only state needed. A batch writes only its own bars and its symbols'
    signals. Both tables are compacted periodically.
    """

    source = "bars"

    def __init__(self, spark: SparkSession, folder: str, presets: Sequence[Preset]):
        super().__init__(spark, folder)
        self.presets = presets
        self.horizons = MergeOnReadTable(
            spark,
            f"{folder}/bars",
            BAR_STORE_SCHEMA,
            _get_lookback_bars,
            _COMPACT_EVERY,
        )
        self.signals = MergeOnReadTable(
            spark,
            f"{folder}/signals",
            f"{SCAN_SIGNAL_SCHEMA}, batch_id bigint",
            _get_latest_scans,
            _COMPACT_EVERY,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.process)

    def process(self, raw_bars: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch of raw bars and rescan the affected symbols."""
        self.horizons.upsert(_get_lookback_bars(raw_bars), batch_id)
        affected_symbols = raw_bars.select("symbol").distinct()
        bars = self.horizons.read(batch_id, keys=broadcast_if_small(affected_symbols))
        signals_df = scan(bars, self.presets, ["value_m", "gl_ratio", *LEVEL_COLUMNS])
        changes_df = signals_df.select(names(SCAN_SIGNAL_SCHEMA)).unionByName(
            affected_symbols, allowMissingColumns=True
        )
        self.signals.upsert(
            changes_df.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id
        )

    def read(self) -> DataFrame:
        return self.signals.read().drop("batch_id")
