"""Standalone scan and backtest jobs over CSV directories or a stored bar table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsieve.jobs.snapshots import read_presets
from barsieve.operators import evaluation
from barsieve.operators.dates import get_latest_date
from barsieve.operators.scan import build_ranked_run, scan
from barsieve.operators.settings import Preset, collect_usable_presets
from barsieve.runtime import materialize
from barsieve.schemas import OHLCV_SCHEMA, SIGNAL_SCHEMA, names
from barsieve.sources.bar_files import read_daily_bars, read_vendor_files
from barsieve.sources.csv_tables import CsvSnapshot
from barsieve.sources.store import SnapshotTable, publish_snapshot

_RUN_FILE_SCHEMA = f"{SIGNAL_SCHEMA}, run_rank bigint"


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """Read bars from a stored table, such as ``bars`` or ``bar_history``."""
    table = SnapshotTable(spark, path, f"symbol string, bar_date date, {OHLCV_SCHEMA}")
    if not table.find():
        raise FileNotFoundError(f"no table of bars at {path}")
    return table.read()


def scan_files(
    spark: SparkSession, bar_dir: str, presets_path: str, output_dir: str
) -> DataFrame:
    """Run `scan_bars` on a directory of daily files using presets from a JSON file."""
    presets = collect_usable_presets(read_presets(spark, presets_path))
    return scan_bars(materialize(read_daily_bars(spark, bar_dir)), presets, output_dir)


def scan_bars(bars: DataFrame, presets: Sequence[Preset], output_dir: str) -> DataFrame:
    """Scan the bars and write the ranked run to the ``signals`` CSV table."""
    run = build_ranked_run(
        scan(bars, presets), get_latest_date(bars, "bar_date")
    ).select(names(_RUN_FILE_SCHEMA))
    return CsvSnapshot(
        bars.sparkSession, f"{output_dir}/signals", _RUN_FILE_SCHEMA
    ).replace(run)


def backtest_files(
    spark: SparkSession, vendor_dir: str, presets: Sequence[Preset], output_dir: str
) -> DataFrame:
    """Run `backtest_bars` on a directory of vendor files."""
    return backtest_bars(
        materialize(read_vendor_files(spark, vendor_dir)), presets, output_dir
    )


def backtest_bars(
    bars: DataFrame, presets: Sequence[Preset], output_dir: str
) -> DataFrame:
    """Backtest the presets on the bars and write the ``curves`` and ``summary`` tables."""
    signals = evaluation.compute_historical_signals(bars, presets)
    curves = publish_snapshot(
        evaluation.strategy_curves(signals), f"{output_dir}/curves"
    )
    return publish_snapshot(
        evaluation.strategy_summary(curves), f"{output_dir}/summary"
    )
