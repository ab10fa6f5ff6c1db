"""Queries that backtest the signal rules over the full bar history."""

from pyspark.sql import DataFrame, SparkSession

from barsieve.jobs import files
from barsieve.operators import evaluation, ingestion, portfolio
from barsieve.operators.bars import current_bars
from barsieve.plans.inputs import InputTables
from barsieve.runtime import new_work_dir
from barsieve.schemas import PAIR_KEY
from barsieve.sources.inputs import read_input


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = InputTables(spark, data_dir)
    return evaluation.compute_historical_signals(
        inputs.table("bars"), inputs.presets(), clean=current_bars
    )


def historical_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the evaluation rules to every historical bar for each symbol and preset."""
    value_cols = ("close_price", "close_avg", *evaluation.EVALUATION_INDICATORS)
    return _signals(spark, data_dir).select(
        *PAIR_KEY, "bar_date", *value_cols, "signal_label"
    )


def strategy_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position and cumulative return per bar, compared with buy-and-hold."""
    return evaluation.strategy_curves(_signals(spark, data_dir))


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize return, market exposure and maximum drawdown per symbol and preset."""
    return evaluation.strategy_summary(strategy_curves(spark, data_dir))


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the round-trip trades implied by historical signals, with holding period and return."""
    return evaluation.trade_ledger(_signals(spark, data_dir))


def cut_loss_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List historical trades with each alert's recommended stop-loss as an additional exit."""
    return evaluation.cut_loss_trades(_signals(spark, data_dir))


def preset_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare presets with buy-and-hold across all symbols, with and without look-ahead."""
    return evaluation.preset_leaderboard(strategy_summary(spark, data_dir))


def walk_forward_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's preset on one quarter and evaluate it on the next."""
    return evaluation.evaluate_walk_forward(_signals(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal and open-position breadth per day and preset, alongside index returns."""
    index_returns_df = ingestion.upsert_index_returns(
        read_input(spark, data_dir, "index_pages")
    )
    return evaluation.market_breadth(_signals(spark, data_dir), index_returns_df)


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying each report's top picks and selling on Exit signals, versus the market."""
    inputs = InputTables(spark, data_dir)
    return portfolio.compute_portfolio_curves(
        inputs.bars(), inputs.presets(), inputs.recipients()
    )


def vendor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every preset on the multi-year vendor files and compare with buy-and-hold."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "backtest")
    summary_df = files.backtest_files(
        spark, f"{inputs.file_folder()}/vendor", inputs.presets(), work_dir
    )
    coverage_cols = ("first_date", "last_date", "bar_count")
    return summary_df.select(
        *PAIR_KEY, *coverage_cols, "last_close", "hold_pct", "strategy_pct"
    )
