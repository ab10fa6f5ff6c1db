"""The daily scan: screen, score and label each symbol's latest bar under every preset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from barsieve.functions.select import SYMBOL_WINDOW, UNBOUNDED_FRAME
from barsieve.operators.bars import MIN_BARS, SCAN_HORIZON, get_trailing_bars
from barsieve.operators.indicators import PERIODS, IndicatorScope, compute_indicators
from barsieve.operators.ranking import (
    asc_nulls_last_keys,
    desc_nulls_last_keys,
    with_row_number,
)
from barsieve.operators.settings import Preset
from barsieve.runtime import materialize
from barsieve.schemas import OHLCV_SCHEMA, LEVEL_COLUMNS, names

INDICATORS = (
    "value_m",
    "change_d",
    "change_w",
    "change_m",
    "sto_k",
    "sto_d",
    "volume_sma_s",
    "volume_sma_l",
    "volume_break_h",
    "volume_avg",
    "breakout_l",
    "breakout_h",
    "breakout_m",
    "breakout_mh",
    "breakout_ml",
    "sma_s",
    "sma_l",
    "gain",
    "loss",
    "gl_ratio",
    "gl_ratio_slow",
    "gl_ratio_avg",
    "drawdown",
    "max_drawdown",
    "nday_drawdown",
    "nday_range",
    "atr_pct",
)
STORED_INDICATORS = (
    "value_m",
    "change_d",
    "change_w",
    "change_m",
    "gl_ratio",
    *LEVEL_COLUMNS,
    "nday_drawdown",
    "max_drawdown",
)

RANKED_RUN_SCHEMA = f"""symbol string, preset string, rec_date date, bar_date date, signal_label string,
    buy_score int, run_rank bigint, {OHLCV_SCHEMA}, """ + ", ".join(
    f"{name} {'bigint' if name == 'volume_break_h' else 'double'}"
    for name in INDICATORS
)

_REBUILT_INDICATORS = (
    "value_m",
    "change_d",
    "gl_ratio",
    *LEVEL_COLUMNS,
    "max_drawdown",
)
REBUILT_HISTORY_SCHEMA = """symbol string, preset string, bar_date date, signal_label string,
    buy_score int, close_price double, """ + ", ".join(
    f"{n} double" for n in _REBUILT_INDICATORS
)

ENTRY_CONDITIONS = {
    "sma_up": "sma_s > sma_l",
    "sto_up": "sto_k > sto_d",
    "gl_up": "gl_ratio > gl_ratio_slow",
    "volume_up": "volume_break_h >= prior_volume_break_h",
}
EXIT_CONDITIONS = {
    "sma_down": "sma_s < sma_l",
    "gl_down": "gl_ratio < gl_ratio_slow",
}
SCREEN_CONDITIONS = {
    "value_ok": "value_m >= min_value_m",
    "price_ok": "close_price > price_min AND close_price < price_max",
    "above_mean": "close_price > close_avg",
}
CONDITIONS = {**ENTRY_CONDITIONS, **EXIT_CONDITIONS, **SCREEN_CONDITIONS}
_CONDITION_INDICATORS = (
    "sma_s",
    "sma_l",
    "sto_k",
    "sto_d",
    "gl_ratio",
    "gl_ratio_slow",
    "volume_break_h",
    "prior_volume_break_h",
    "value_m",
    "close_avg",
)

REPORT_ORDER = (
    *asc_nulls_last_keys("signal_label"),
    "preset",
    *desc_nulls_last_keys("value_m"),
    *desc_nulls_last_keys("gl_ratio"),
    *desc_nulls_last_keys("buy_score"),
    "symbol",
)


def with_conditions(df: DataFrame, condition_names: Sequence[str]) -> DataFrame:
    """Add the named `CONDITIONS` as boolean columns. A condition with a null operand is false."""
    return df.selectExpr(
        "*",
        *(f"coalesce({CONDITIONS[name]}, false) AS {name}" for name in condition_names),
    )


def apply_daily_rules(
    bars: DataFrame,
    presets: Sequence[Preset],
    columns: Sequence[str],
    scope: IndicatorScope,
) -> DataFrame:
    """Compute all conditions, ``buy_score``, ``eligible`` and ``signal_label`` per bar and preset.

    Bars before a symbol's 21st are never eligible. The label is computed regardless of
    eligibility, but applies only to eligible bars.
    """
    required_columns = list(dict.fromkeys([*columns, *_CONDITION_INDICATORS, "bar_no"]))
    indicators_df = compute_indicators(bars, presets, required_columns, scope)
    entry_terms, exit_terms = (
        [f"int({name})" for name in conditions]
        for conditions in (ENTRY_CONDITIONS, EXIT_CONDITIONS)
    )
    return with_conditions(indicators_df, list(CONDITIONS)).selectExpr(
        "*",
        f"{' + '.join(entry_terms)} - {' - '.join(exit_terms)} AS buy_score",
        f"bar_no >= {MIN_BARS} AND {' AND '.join(SCREEN_CONDITIONS)} AS eligible",
        f"""CASE WHEN {" AND ".join(ENTRY_CONDITIONS)} THEN 'Entry'
            WHEN {" AND ".join(EXIT_CONDITIONS)} THEN 'Exit' END AS signal_label""",
    )


def compute_horizon_indicators(
    trailing_bars: DataFrame,
    presets: Sequence[Preset],
    columns: Sequence[str] = INDICATORS,
) -> DataFrame:
    """Compute indicators over the `get_trailing_bars` output only, for symbols with enough bars."""
    indicators_df = compute_indicators(trailing_bars, presets, [*columns, "bar_count"])
    return indicators_df.filter(f"bar_count >= {MIN_BARS}")


def prefilter_horizons(bars: DataFrame) -> DataFrame:
    """Return `get_trailing_bars` without symbols whose latest close is clearly below their mean.

    These symbols fail the screen under every preset, so their indicators need not be computed.
    """
    close = "nanvl(close_price, NULL)"
    full_window = f"OVER ({SYMBOL_WINDOW} {UNBOUNDED_FRAME})"
    mean_lower_bound = (
        f"avg({close}) {full_window} - 1e-9 * avg(abs({close})) {full_window}"
    )
    may_pass = f"last(close_price) {full_window} >= {mean_lower_bound} AS may_pass"
    return (
        get_trailing_bars(bars)
        .selectExpr("*", may_pass)
        .filter("may_pass")
        .drop("may_pass")
    )


def explain_scan(
    bars: DataFrame, presets: Sequence[Preset], columns: Sequence[str] = ()
) -> DataFrame:
    """Run `apply_daily_rules` on the latest bar, even if stale, of each symbol with enough bars."""
    return _evaluate_latest_bar(get_trailing_bars(bars), presets, columns)


def scan(
    bars: DataFrame,
    presets: Sequence[Preset],
    columns: Sequence[str] = STORED_INDICATORS,
) -> DataFrame:
    """Return the symbol-preset pairs that pass the screen at the latest bar, labelled or not."""
    eligible_df = _evaluate_latest_bar(
        prefilter_horizons(bars), presets, columns
    ).filter("eligible")
    return eligible_df.select(
        *bars.columns, "preset", "signal_label", "buy_score", *columns
    )


def _evaluate_latest_bar(
    trailing_bars: DataFrame, presets: Sequence[Preset], columns: Sequence[str]
) -> DataFrame:
    evaluated_df = apply_daily_rules(
        trailing_bars, presets, columns, IndicatorScope(newest_only=True)
    )
    return evaluated_df.filter(f"day_no = {SCAN_HORIZON - 1} AND bar_no >= {MIN_BARS}")


def rank_runs(signals: DataFrame) -> DataFrame:
    """Add ``run_rank``, each row's rank within its ``rec_date`` by `REPORT_ORDER`."""
    return with_row_number(signals, "rec_date", REPORT_ORDER, "run_rank")


def build_ranked_run(signals: DataFrame, rec_date: Column) -> DataFrame:
    """Add ``rec_date`` to the output of `scan` and rank it as a single run."""
    return rank_runs(materialize(signals.withColumn("rec_date", rec_date)))


def backfill(
    bars: DataFrame,
    presets: Sequence[Preset],
    columns: Sequence[str],
    every_bar: bool = False,
) -> DataFrame:
    """Compute the `scan` result as of every historical bar, in a single pass.

    With ``every_bar``, the first preset's rows are kept even if they are not ``eligible``.
    """
    predicate = col("eligible")
    if every_bar and presets:
        predicate |= col("preset") == presets[0].name
    return apply_daily_rules(
        bars, presets, columns, IndicatorScope(SCAN_HORIZON)
    ).filter(predicate)


def rebuild_signal_history(
    bars: DataFrame,
    presets: Sequence[Preset],
    extra_columns: Sequence[str] = (),
    every_bar: bool = False,
) -> DataFrame:
    """Run `backfill` and select the `REBUILT_HISTORY_SCHEMA` columns plus ``extra_columns``."""
    history = backfill(bars, presets, _REBUILT_INDICATORS, every_bar)
    return history.select(*names(REBUILT_HISTORY_SCHEMA), *extra_columns)


def compute_scan_funnel(bars: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Count the symbols remaining after each stage of the scan, per preset."""
    stages = {
        "long_enough": "true",
        "pass_value": "value_ok",
        "pass_price": "value_ok AND price_ok",
        "eligible": "eligible",
        "entries": "eligible AND signal_label = 'Entry'",
        "exits": "eligible AND signal_label = 'Exit'",
        "unlabelled": "eligible AND signal_label IS NULL",
    }
    count_exprs = [
        expr(f"count_if({condition}) AS {stage}") for stage, condition in stages.items()
    ]
    stage_counts = explain_scan(bars, presets).groupBy("preset").agg(*count_exprs)
    preset_names = lit([preset.name for preset in presets]).cast("array<string>")
    totals = bars.selectExpr("count(DISTINCT symbol) AS symbols")
    totals = totals.select(explode(preset_names).alias("preset"), "symbols")
    return totals.join(stage_counts, "preset", "left").fillna(0)


def compute_forward_returns(bars: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Summarize one-day, one-week and one-month forward returns by preset, label and score."""
    outcome_columns = {
        bars_ahead: f"outcome_{period}" for period, bars_ahead in PERIODS.items()
    }
    agg_exprs = [
        f"struct({bars_ahead} AS bars_ahead, count({column}) AS outcomes,"
        f" count_if({column} > 0) AS rises, avg({column}) AS mean_return_pct)"
        for bars_ahead, column in outcome_columns.items()
    ]
    label = expr("coalesce(signal_label, 'Neutral') AS signal_label")
    return (
        backfill(bars, presets, list(outcome_columns.values()))
        .groupBy("preset", label, "buy_score")
        .agg(expr(f"array({', '.join(agg_exprs)}) AS measures"))
        .selectExpr("preset", "signal_label", "buy_score", "inline(measures)")
        .filter("outcomes > 0")
    )
