"""Chart data for signals: candlesticks, regime shading, price zones and the trend line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barsieve.functions.exact import from_units, to_units
from barsieve.functions.select import (
    SYMBOL_PRESET_WINDOW,
    SYMBOL_WINDOW,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
)
from barsieve.operators.bars import SCAN_HORIZON
from barsieve.operators.indicators import ALL_BARS
from barsieve.operators.scan import INDICATORS, apply_daily_rules, prefilter_horizons
from barsieve.operators.settings import Preset
from barsieve.runtime import materialize
from barsieve.schemas import LEVEL_COLUMNS, PAIR_KEY, PRICE_COLUMNS

# Stochastic guide lines, and the divisor that gives the highest-volume bar's zones a weight of 1/8.
STOCHASTIC_GUIDES = (20, 50, 80)
ZONE_DAMPING = 8

REGIME_INDICATORS = ("sma_s", "sma_l", "sto_k", "sto_d", "gl_ratio", "gl_ratio_slow")
CHART_INDICATORS = (
    "volume_break_h",
    *LEVEL_COLUMNS,
    *REGIME_INDICATORS,
    "drawdown",
    "nday_drawdown",
    "nday_range",
)
CHART_KEY = "concat(preset, '_', symbol)"

_IS_DOWN_CANDLE = "open_price >= close_price"
_FULL_SYMBOL_WINDOW = f"({SYMBOL_WINDOW} {UNBOUNDED_FRAME})"


def _price_difference_sql(high: str, low: str) -> str:
    return from_units(f"{to_units(high)} - {to_units(low)}")


def _volume_weight_sql(volume: str) -> str:
    return f"try_divide(double({volume}), volume_max) / {ZONE_DAMPING}"


def _with_volume_max(bars: DataFrame) -> DataFrame:
    return bars.selectExpr("*", f"max(volume) OVER {_FULL_SYMBOL_WINDOW} AS volume_max")


def compute_candle_shapes(bars: DataFrame) -> DataFrame:
    """Compute each bar's body, wicks and direction; all are null if the open or close is null."""
    top = f"CASE {_IS_DOWN_CANDLE} WHEN true THEN open_price WHEN false THEN close_price END"
    bottom = f"CASE {_IS_DOWN_CANDLE} WHEN true THEN close_price WHEN false THEN open_price END"
    return bars.selectExpr(
        "symbol",
        "bar_date",
        f"{_price_difference_sql('open_price', 'close_price')} AS body",
        f"{top} AS body_top",
        f"{bottom} AS body_bottom",
        f"{_price_difference_sql('high_price', 'body_top')} AS upper_wick",
        f"{_price_difference_sql('body_bottom', 'low_price')} AS lower_wick",
        f"{_IS_DOWN_CANDLE} AS candle_down",
        "close_price >= open_price AS volume_bar_up",
    )


def compute_regime_flags(indicators: DataFrame) -> DataFrame:
    """Flag favourable trend, momentum and gain/loss. Unlike the scan, comparisons are inclusive."""
    band = " + ".join(f"int(sto_k >= {guide})" for guide in STOCHASTIC_GUIDES)
    return indicators.selectExpr(
        "symbol",
        "preset",
        "bar_date",
        "sma_s >= sma_l AS sma_on",
        "sto_k >= sto_d AS sto_on",
        "gl_ratio >= gl_ratio_slow AS gl_on",
        "gl_ratio >= 1 AS gl_over_one",
        f"{band} AS sto_band",
    )


def compute_price_zones(bars: DataFrame) -> DataFrame:
    """Emit a resistance zone (upper wick) and a support zone (lower wick) per complete bar."""
    zones_expr = """stack(2,
        'resistance', greatest(open_price, close_price), high_price,
        'support', low_price, least(open_price, close_price)) AS (kind, zone_low, zone_high)"""
    return (
        _with_volume_max(bars)
        .dropna(subset=list(PRICE_COLUMNS))
        .selectExpr("*", zones_expr, f"{_volume_weight_sql('volume')} AS weight")
    )


def zone_density(zones: DataFrame) -> DataFrame:
    """Split the price axis at every zone boundary and sum the zones covering each interval.

    A sweep line over the boundaries avoids a range join between intervals and zones. It
    accumulates integer volumes rather than weights, so an ended zone leaves no rounding error.
    """
    sweep_window = f"(PARTITION BY symbol, kind ORDER BY price_from {CUMULATIVE_FRAME})"
    return (
        zones.filter("weight IS NOT NULL AND zone_low < zone_high")
        .selectExpr("*", "stack(2, zone_low, 1, zone_high, -1) AS (price_from, sign)")
        .groupBy("symbol", "kind", "volume_max", "price_from")
        .agg(expr("sum(sign) AS zones"), expr("sum(sign * double(volume)) AS shares"))
        .selectExpr(
            "symbol",
            "kind",
            "price_from",
            "lead(price_from) OVER (PARTITION BY symbol, kind ORDER BY price_from) AS price_to",
            f"sum(zones) OVER {sweep_window} AS zone_count",
            f"{_volume_weight_sql(f'sum(shares) OVER {sweep_window}')} AS density",
        )
        .filter("zone_count > 0")
    )


def compute_trend_line(bars: DataFrame) -> DataFrame:
    """Linearly interpolate from each symbol's oldest close to its latest, one point per bar."""
    close = to_units("close_price")
    offset = "(latest - oldest) * step / greatest(steps, 1)"
    return bars.selectExpr(
        "*",
        f"first({close}) OVER {_FULL_SYMBOL_WINDOW} AS oldest",
        f"last({close}) OVER {_FULL_SYMBOL_WINDOW} AS latest",
        f"count(*) OVER {_FULL_SYMBOL_WINDOW} - 1 AS steps",
        f"row_number() OVER ({SYMBOL_WINDOW}) - 1 AS step",
    ).selectExpr(
        "symbol",
        "bar_date",
        "close_price",
        f"{from_units(f'oldest + {offset}')} AS trend_price",
    )


def build_signal_charts(
    bars: DataFrame, presets: Sequence[Preset], profiles: DataFrame
) -> DataFrame:
    """Return all horizon bars of each symbol in ``profiles`` that the scan labels Entry or Exit."""
    return _build_chart_rows(
        _label_horizon_bars(bars, presets, CHART_INDICATORS), profiles
    )


def scan_with_charts(
    bars: DataFrame, presets: Sequence[Preset], profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute the scan with all indicators and the `build_signal_charts` output in one pass."""
    is_signal = f"day_no = {SCAN_HORIZON - 1} AND eligible"
    signal_cols = (
        *PAIR_KEY,
        "bar_date",
        *PRICE_COLUMNS,
        "volume",
        "signal_label",
        "buy_score",
        *INDICATORS,
    )
    df = _label_horizon_bars(bars, presets, INDICATORS).select(
        *signal_cols, "day_no", "eligible", "volume_max"
    )
    df = materialize(df.filter(f"signal_label IS NOT NULL OR {is_signal}"))
    return df.filter(is_signal).select(*signal_cols), _build_chart_rows(df, profiles)


def _label_horizon_bars(
    bars: DataFrame, presets: Sequence[Preset], columns: Sequence[str]
) -> DataFrame:
    """Label every horizon bar with the scan's label for its pair's latest bar."""
    df = apply_daily_rules(
        _with_volume_max(prefilter_horizons(bars)), presets, columns, ALL_BARS
    )
    latest_label = f"last(IF(eligible, signal_label, NULL)) OVER ({SYMBOL_PRESET_WINDOW} {UNBOUNDED_FRAME})"
    return df.withColumn("signal_label", expr(latest_label))


def _build_chart_rows(labelled: DataFrame, profiles: DataFrame) -> DataFrame:
    company_info = profiles.selectExpr(
        "symbol", "upper(company) AS company", "market", "sector"
    )
    enriched = labelled.filter("signal_label IS NOT NULL").join(company_info, "symbol")
    return enriched.selectExpr(
        *PAIR_KEY,
        "bar_date",
        f"{CHART_KEY} AS chart_key",
        "signal_label",
        "company",
        "market",
        "sector",
        "day_no",
        *PRICE_COLUMNS,
        "volume",
        *CHART_INDICATORS,
        f"{_IS_DOWN_CANDLE} AS candle_down",
        f"{_volume_weight_sql('volume')} AS zone_weight",
    )
