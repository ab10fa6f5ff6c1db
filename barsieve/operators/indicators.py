"""Compute technical indicators for all symbols and presets in one pass over the bars.

Window lengths must be constants, so each distinct rolling series that the presets need is
computed once, as its own column. Each bar is then exploded to one row per preset, and `FORMULAS`
derive the rounded indicators from that preset's series.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from barsieve.functions.exact import (
    UNITS_PER_CENT,
    UNITS_PER_WHOLE,
    from_units,
    mean_cents,
    percent,
    rounded_percent,
    rounded_ratio,
    scaled_ratio,
    round_with_tolerance,
    to_units,
    unscale,
)
from barsieve.operators.rolling import (
    Series,
    derive_series,
    lag,
    lead,
    newest,
    partition_agg,
    rolling_agg,
    collect_dependencies,
    rolling,
    cumulative_agg,
    with_series,
)
from barsieve.operators.settings import LENGTH_COLUMNS, Preset

# Window lengths, in bars, shared by all presets.
PERIODS = {"d": 1, "w": 5, "m": 20}
VOLUME_SHORT = 2
VOLUME_LONG = 20
VOLUME_BREAKOUT = 5
RATIO_SMOOTHING = 3
DRAWDOWN_LIMIT = 30

# Presets are split across multiple passes if together they need more distinct series than this.
MAX_SERIES_PER_PASS = 800

HIGH = derive_series("high", to_units("high_price"))
LOW = derive_series("low", to_units("low_price"))
CLOSE = derive_series("close", to_units("close_price"))

_MIDDLE = f"{mean_cents('top + bottom', '2')} * {UNITS_PER_CENT}"

# Prices in these formulas are in the units of `barsieve.functions.exact`.
FORMULAS = {
    "bar_no": "bars_so_far",
    "bar_count": "bars_in_all",
    # Close price changes against a fixed base, trailing returns, and forward returns.
    **{
        f"change_{p}": rounded_percent(f"close - past_{p}", f"base_{p}")
        for p in PERIODS
    },
    **{
        f"return_{p}": rounded_percent(f"close - past_{p}", f"past_{p}")
        for p in PERIODS
    },
    **{f"outcome_{p}": percent(f"future_{p} - close", "close") for p in PERIODS},
    "rose": "future_w > close",
    "week_end": "date_from_unix_date(int(future_day))",
    # Traded value in millions, single- and double-smoothed volume, and rolling maximum volume.
    "value_m": unscale("value_hundredths", 2),
    "volume_sma_s": f"shares_short / {VOLUME_SHORT}",
    "volume_sma_l": f"shares_long / {VOLUME_SHORT * VOLUME_LONG}",
    "volume_break_h": "try_cast(volume_peak AS bigint)",
    "prior_volume_break_h": "try_cast(prior_volume_peak AS bigint)",
    "volume_avg": "try_divide(shares_sum, shares_count)",
    # Close averages. `unbroken_close_avg` requires a horizon and is null unless its window is full.
    "close_avg": f"try_divide(close_sum, close_count * {UNITS_PER_WHOLE})",
    "unbroken_close_avg": "unbroken_mean",
    "sma_s": unscale(mean_cents("short_sum", "sma_short"), 2),
    "sma_l": unscale(mean_cents("long_sum", "sma_long"), 2),
    # Slow stochastic %K, and its %D signal line computed from the unrounded values.
    "sto_k": unscale(round_with_tolerance("(k_sum / sto_slow)"), 2),
    "sto_d": unscale(round_with_tolerance("(d_sum / sto_slow / sto_slow)"), 2),
    # Breakout channel bounds, midpoint and quarter lines, and the close's distance to each bound.
    "breakout_h": from_units("top"),
    "breakout_l": from_units("bottom"),
    "prior_breakout_l": from_units("prior_bottom"),
    "breakout_m": from_units(_MIDDLE),
    "breakout_mh": from_units(f"({_MIDDLE} + top) / 2"),
    "breakout_ml": from_units(f"({_MIDDLE} + bottom) / 2"),
    "room_down_pct": rounded_percent("close - bottom", "close"),
    "room_up_pct": rounded_percent("top - close", "close"),
    # Gain from the rolling low, loss from the rolling high, and the ratio of their means.
    "gain": rounded_ratio("close - bottom", "bottom", 6),
    "loss": rounded_ratio("peak - close", "peak", 6),
    "gl_ratio": unscale("ratio", 2),
    "gl_ratio_slow": f"ratio_smoothed / {RATIO_SMOOTHING}e2 + 0D",
    "gl_ratio_avg": "try_divide(ratio_sum, ratio_count * 1e2)",
    # Drawdown from the channel high to the bar's low: current, rolling maximum and scope maximum.
    "drawdown": percent("top - low", "top"),
    "nday_drawdown": unscale("recent_fall", 1),
    "max_drawdown": unscale("deepest_fall", 2),
    # High-low range, its rolling maximum, and the mean of that maximum. Price gaps are ignored.
    "range_pct": percent("high - low", "high"),
    "nday_range": unscale("widest", 1),
    "atr_pct": unscale("rint(widest_sum / breakout_high)", 1),
}


@dataclass(frozen=True)
class IndicatorScope:
    """The lookback range of an indicator and the bars at which it is evaluated.

    Without a ``horizon``, averages, the maximum drawdown and the base for price changes use the
    symbol's full history. With one, each bar is evaluated point-in-time, as if it were the latest
    and only ``horizon`` bars had been loaded, so later bars never affect it. ``newest_only`` is
    cheaper, but its values are valid only for each symbol's latest bar.
    """

    horizon: int | None = None
    newest_only: bool = False

    def last(self, agg_func: str, series: Series, length: int) -> Series:
        """Aggregate the last ``length`` values. The result must not feed another window."""
        return (newest if self.newest_only else rolling)(agg_func, series, length)

    def all(self, agg_func: str, series: Series) -> Series:
        """Aggregate the values of ``series`` that can be computed from in-scope bars only."""
        if self.horizon is None:
            return partition_agg(agg_func, series)
        return rolling_agg(agg_func, series, max(self.horizon - series.reach + 1, 1))

    def fits(self, series: Series) -> bool:
        """Return whether the lookback required by ``series`` fits within the horizon."""
        return self.horizon is None or series.reach <= self.horizon


ALL_BARS = IndicatorScope()


def _build_bar_series(scope: IndicatorScope) -> dict[str, Series]:
    """Build the preset-independent series, keyed by the names used in `FORMULAS`."""
    day = derive_series("day", "unix_date(bar_date)")
    shares = derive_series("shares", "volume")
    value = derive_series(
        "value", f"{shares} * {CLOSE} / ({UNITS_PER_WHOLE} * 1e4)", shares, CLOSE
    )
    shares_short = rolling("sum", shares, VOLUME_SHORT)
    volume_peak = rolling("max", shares, VOLUME_BREAKOUT)
    series = {
        "high": HIGH,
        "low": LOW,
        "close": CLOSE,
        "bars_so_far": cumulative_agg("count", day),
        "bars_in_all": partition_agg("count", day),
        "future_day": lead(day, PERIODS["w"]),
        "value_hundredths": derive_series(
            "value_hundredths", round_with_tolerance(value.name), value
        ),
        "shares_short": shares_short,
        "shares_long": scope.last("sum", shares_short, VOLUME_LONG),
        "volume_peak": volume_peak,
        "prior_volume_peak": lag(volume_peak, 1),
    }
    for agg_func in ("sum", "count"):
        series[f"shares_{agg_func}"] = scope.all(agg_func, shares)
        series[f"close_{agg_func}"] = scope.all(agg_func, CLOSE)
    if scope.horizon:
        close_sum = rolling("sum", CLOSE, scope.horizon)
        mean_expr = f"{close_sum} / ({scope.horizon} * {UNITS_PER_WHOLE})"
        series["unbroken_mean"] = derive_series("unbroken_mean", mean_expr, close_sum)
    for period, offset in PERIODS.items():
        lagged_close = series[f"past_{period}"] = lag(CLOSE, offset)
        series[f"base_{period}"] = (
            partition_agg("last", lagged_close) if scope == ALL_BARS else lagged_close
        )
        series[f"future_{period}"] = lead(CLOSE, offset)
    return series


def _build_stochastic(length: int) -> Series:
    """Build the close's position within the rolling high-low range, in hundredths of a percent."""
    low = rolling("min", LOW, length)
    high = rolling("max", HIGH, length)
    sql = f"try_divide(({CLOSE} - {low}) * 1e4, {high} - {low})"
    return derive_series(f"stochastic{length}", sql, CLOSE, low, high)


def _build_gain_loss_ratio(length: int) -> Series:
    """Build the ratio of mean gain from the low to mean loss from the high, in whole hundredths.

    With no loss the ratio is 0, or null if there is also no gain. Invalid bars produce terms of
    both signs, so a sum within floating-point error of zero is treated as zero.
    """
    low = rolling("min", LOW, length)
    high = rolling("max", HIGH, length)
    gain = derive_series(
        f"gain{length}", f"try_divide({CLOSE} - {low}, {low})", CLOSE, low
    )
    loss = derive_series(
        f"loss{length}", f"try_divide({high} - {CLOSE}, {high})", CLOSE, high
    )
    gain_sum = rolling("sum", gain, length)
    loss_sum = rolling("sum", loss, length)
    sql = f"""CASE WHEN abs({loss_sum}) > 1e-15 THEN {gain_sum} * 1e2 / {loss_sum}
        WHEN abs({gain_sum}) > 1e-15 AND NOT isnan({gain_sum}) THEN 0D END"""
    quotient = derive_series(f"quotient{length}", sql, gain_sum, loss_sum)
    return derive_series(
        f"ratio{length}", round_with_tolerance(quotient.name), quotient
    )


def _build_drawdown(name: str, start: Series, decimals: int) -> Series:
    """Build the percent drawdown from ``start`` to the low, scaled by ``10 ** decimals``.

    Values are rounded to whole numbers. Rounding is monotonic, so the maximum of the rounded
    values equals the rounded maximum.
    """
    return derive_series(
        name, scaled_ratio(f"{start} - {LOW}", start.name, decimals + 2), start, LOW
    )


def _build_preset_series(preset: Preset, scope: IndicatorScope) -> dict[str, Series]:
    """Build the series for a preset's window lengths, keyed by the names used in `FORMULAS`."""
    high_length = preset.breakout_high
    low_length = preset.breakout_low
    top = rolling("max", HIGH, high_length)
    bottom = rolling("min", LOW, low_length)
    k_sum = rolling("sum", _build_stochastic(preset.sto_fast), preset.sto_slow)
    ratio = _build_gain_loss_ratio(low_length)
    max_range = rolling("max", _build_drawdown("spread", HIGH, 1), low_length)
    drawdown_1dp, drawdown_2dp = (
        _build_drawdown(f"fall{high_length}_{decimals}", top, decimals)
        for decimals in (1, 2)
    )
    return {
        "short_sum": scope.last("sum", CLOSE, preset.sma_short),
        "long_sum": scope.last("sum", CLOSE, preset.sma_long),
        "k_sum": k_sum,
        "d_sum": rolling("sum", k_sum, preset.sto_slow),
        "top": top,
        "bottom": bottom,
        "prior_bottom": lag(bottom, 1),
        "peak": rolling("max", HIGH, low_length),
        "ratio": ratio,
        "ratio_smoothed": rolling("sum", ratio, RATIO_SMOOTHING),
        "ratio_sum": scope.all("sum", ratio),
        "ratio_count": scope.all("count", ratio),
        "recent_fall": scope.last(
            "max", drawdown_1dp, min(high_length, DRAWDOWN_LIMIT)
        ),
        "deepest_fall": scope.all("max", drawdown_2dp),
        "widest": max_range,
        "widest_sum": scope.last("sum", max_range, high_length),
    }


def _select_referenced_series(
    columns: Sequence[str], series: dict[str, Series]
) -> dict[str, Series]:
    tokens = set(re.findall(r"\w+", " ".join(FORMULAS[column] for column in columns)))
    return {name: value for name, value in series.items() if name in tokens}


def _finish(
    rows: DataFrame,
    passthrough_columns: list[str],
    input_exprs: dict[str, str],
    columns: Sequence[str],
) -> DataFrame:
    inputs_df = rows.selectExpr(
        *passthrough_columns,
        *(f"nanvl({input_exprs[name]}, NULL) AS {name}" for name in input_exprs),
    )
    return inputs_df.selectExpr(
        *passthrough_columns, *(f"{FORMULAS[name]} AS {name}" for name in columns)
    )


def with_bar_indicators(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add preset-independent ``columns`` from `FORMULAS`, such as price changes and volumes."""
    series = _select_referenced_series(columns, _build_bar_series(ALL_BARS))
    input_exprs = {name: value.name for name, value in series.items()}
    return _finish(
        with_series(bars, list(series.values())), bars.columns, input_exprs, columns
    )


def compute_indicators(
    bars: DataFrame,
    presets: Sequence[Preset],
    columns: Sequence[str],
    scope: IndicatorScope = ALL_BARS,
) -> DataFrame:
    """Return one row per bar and preset, with the requested ``columns`` from `FORMULAS`.

    ``bars`` must be unique by symbol and date. The output keeps the input columns and adds the
    preset's name and settings, with ``min_value_m`` in millions.
    """
    if not presets:
        placeholder = Preset("", 0, 0, 0, 1, 1, 1, 1, 1, 1)
        return compute_indicators(bars, [placeholder], columns, scope).limit(0)
    batch_dfs = [
        _one_pass(bars, group, columns, scope)
        for group in _batch_presets(presets, columns, scope)
    ]
    return reduce(DataFrame.union, batch_dfs)


def _batch_presets(
    presets: Sequence[Preset], columns: Sequence[str], scope: IndicatorScope
) -> Iterator[dict[Preset, dict[str, Series]]]:
    """Yield presets and their series in batches that limit each pass's row width and plan size."""
    group = {}
    series_names = set()
    shared_series = _build_bar_series(scope)
    for preset in presets:
        series = _select_referenced_series(
            columns, shared_series | _build_preset_series(preset, scope)
        )
        dependencies = collect_dependencies(series.values()).keys()
        if group and len(series_names | dependencies) > MAX_SERIES_PER_PASS:
            yield group
            group, series_names = {}, set()
        group[preset] = series
        series_names |= dependencies
    yield group


def _build_preset_literals(preset: Preset) -> dict[str, object]:
    """Build the SQL literals for a preset. The name is hex-encoded to avoid escaping."""
    return {
        "preset": f"string(X'{preset.name.encode().hex()}')",
        "min_value_m": f"double('{preset.min_value_m}')",
        "price_min": f"double('{preset.price_min}')",
        "price_max": f"double('{preset.price_max}')",
        **{length: getattr(preset, length) for length in LENGTH_COLUMNS},
    }


def _one_pass(
    bars: DataFrame,
    group: dict[Preset, dict[str, Series]],
    columns: Sequence[str],
    scope: IndicatorScope,
) -> DataFrame:
    """Compute the group's series as one array per bar, then explode by preset and index into it."""
    all_series = [series for inputs in group.values() for series in inputs.values()]
    in_scope_series = {
        series.name: series for series in all_series if scope.fits(series)
    }
    slots = {name: slot for slot, name in enumerate(in_scope_series)}
    packed_df = with_series(
        bars, list(in_scope_series.values()), scope.newest_only
    ).selectExpr(
        *bars.columns, f"CAST(array({', '.join(slots)}) AS array<double>) AS series"
    )

    structs = []
    for preset, inputs in group.items():
        slot_fields = {
            f"{name}_slot": slots.get(series.name, -1)
            for name, series in inputs.items()
        }
        fields = [
            f"{value} AS {name}"
            for name, value in (_build_preset_literals(preset) | slot_fields).items()
        ]
        structs.append(f"struct({', '.join(fields)})")
    exploded_df = packed_df.selectExpr("*", f"inline(array({', '.join(structs)}))")

    preset, inputs = next(iter(group.items()))
    input_exprs = {name: f"get(series, {name}_slot)" for name in inputs}
    return _finish(
        exploded_df,
        [*bars.columns, *_build_preset_literals(preset)],
        input_exprs,
        columns,
    )
