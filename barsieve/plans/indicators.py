"""Queries that derive indicators and chart data from the bars."""

from pyspark.sql import DataFrame, SparkSession

from barsieve.operators import bars, charts, scan
from barsieve.operators.indicators import (
    PERIODS,
    with_bar_indicators,
    compute_indicators,
)
from barsieve.plans.inputs import InputTables
from barsieve.runtime import new_work_dir
from barsieve.schemas import PAIR_KEY, PRICE_COLUMNS
from barsieve.sources.store import publish_snapshot


def _query_bar_indicators(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    indicators_df = with_bar_indicators(InputTables(spark, data_dir).bars(), columns)
    return indicators_df.select("symbol", "bar_date", *columns)


def _query_preset_indicators(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return compute_indicators(inputs.bars(), inputs.presets(), columns).select(
        *PAIR_KEY, "bar_date", *columns
    )


def trailing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan's lookback window: the latest 101 bars of each symbol."""
    lookback_df = InputTables(spark, data_dir).horizon()
    return lookback_df.select("symbol", "bar_date", "day_no", *PRICE_COLUMNS, "volume")


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bar count, averages and min/max values over each symbol's lookback window."""
    return bars.compute_history_stats(InputTables(spark, data_dir).horizon())


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly close changes on a fixed per-symbol base and as returns."""
    columns = [
        f"{metric}_{period}" for metric in ("change", "return") for period in PERIODS
    ]
    return _query_bar_indicators(spark, data_dir, *columns)


def volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded value in millions, volume moving averages and the five-bar volume high."""
    return _query_bar_indicators(
        spark, data_dir, "value_m", "volume_sma_s", "volume_sma_l", "volume_break_h"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the short and long moving averages of the close for each bar and preset."""
    return _query_preset_indicators(spark, data_dir, "sma_s", "sma_l")


def slow_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slow stochastic oscillator and its signal line for each bar and preset."""
    return _query_preset_indicators(spark, data_dir, "sto_k", "sto_d")


def breakout_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price channel, its inner levels and the close's distance to each bound."""
    level_cols = [f"breakout_{level}" for level in ("h", "l", "m", "mh", "ml")]
    return _query_preset_indicators(
        spark, data_dir, *level_cols, "room_down_pct", "room_up_pct"
    )


def gain_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain from the recent low, loss from the recent high and their smoothed ratio."""
    return _query_preset_indicators(
        spark, data_dir, "gain", "loss", "gl_ratio", "gl_ratio_slow"
    )


def channel_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drawdown from the channel high to each bar's low, and its rolling maximum."""
    return _query_preset_indicators(spark, data_dir, "drawdown", "nday_drawdown")


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily percentage range, its rolling maximum and that maximum's moving average."""
    return _query_preset_indicators(
        spark, data_dir, "range_pct", "nday_range", "atr_pct"
    )


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 27 scan indicators over each symbol's lookback window for every preset."""
    inputs = InputTables(spark, data_dir)
    indicators_df = scan.compute_horizon_indicators(inputs.horizon(), inputs.presets())
    return indicators_df.select(*PAIR_KEY, "bar_date", "day_no", *scan.INDICATORS)


def candle_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candlestick's body, wicks and direction, and its volume bar's direction."""
    return charts.compute_candle_shapes(InputTables(spark, data_dir).bars())


def regime_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the bars in the lookback window where trend, momentum and gain/loss are favourable."""
    inputs = InputTables(spark, data_dir)
    indicators_df = scan.compute_horizon_indicators(
        inputs.horizon(), inputs.presets(), charts.REGIME_INDICATORS
    )
    return charts.compute_regime_flags(indicators_df)


def price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume-weighted support and resistance zones for each bar in the lookback window."""
    zones_df = charts.compute_price_zones(InputTables(spark, data_dir).horizon())
    return zones_df.select(
        "symbol", "bar_date", "kind", "zone_low", "zone_high", "weight"
    )


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's overlapping zones into a density per price interval."""
    return charts.zone_density(
        charts.compute_price_zones(InputTables(spark, data_dir).horizon())
    )


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate linearly between the first and last close in each symbol's lookback window."""
    return charts.compute_trend_line(InputTables(spark, data_dir).horizon())


def signal_chart_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the chart data for every Entry and Exit signal, for use in any plotting tool."""
    inputs = InputTables(spark, data_dir)
    charts_df = charts.build_signal_charts(
        inputs.bars(), inputs.presets(), inputs.profiles()
    )
    return publish_snapshot(charts_df, new_work_dir(spark, "charts"))
