"""DuckDB reference SQL for `barsieve.plans.indicators` queries expressible in integer math."""

from barsieve.plans.inputs_sql import (
    CURRENT_PRESETS_CTE,
    HORIZON_CTE,
    DEDUPLICATED_BARS_CTE,
    divide_half_even_sql,
    over,
    rounded_quotient_sql,
    to_units_sql,
)

_IN_UNITS = f"""{to_units_sql("open_price")} AS o, {to_units_sql("high_price")} AS h,
    {to_units_sql("low_price")} AS l, {to_units_sql("close_price")} AS c"""
_BARS = f"{DEDUPLICATED_BARS_CTE}, priced AS (SELECT *, {_IN_UNITS} FROM kept_bars)"
_PAIRS = f"{_BARS}, {CURRENT_PRESETS_CTE}, pairs AS (FROM priced, current_presets WHERE usable)"
_PERIODS = {"d": 1, "w": 5, "m": 20}

TRAILING_BARS = f"""WITH {HORIZON_CTE}
SELECT symbol, bar_date, day_no, open_price, high_price, low_price, close_price, volume
FROM horizon"""

HISTORY_STATS = f"""WITH {HORIZON_CTE}
SELECT symbol, count(*) AS bar_count, min(bar_date) AS first_date, max(bar_date) AS last_date,
    sum(volume)::DOUBLE / count(volume) AS volume_avg,
    sum({to_units_sql("close_price")})::DOUBLE / (count(close_price) * 1e8) AS close_avg,
    max(volume) AS volume_max, min(low_price) AS low_min, max(high_price) AS high_max
FROM horizon GROUP BY symbol"""

PRICE_CHANGES = f"""WITH {_BARS}, lagged AS (
    SELECT *, {", ".join(f"lag(c, {n}) OVER w AS past_{p}" for p, n in _PERIODS.items())}
    FROM priced WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
), based AS (
    SELECT *, {", ".join(f"first_value(past_{p}) OVER w AS base_{p}" for p in _PERIODS)}
    FROM lagged WINDOW w AS (PARTITION BY symbol ORDER BY bar_date DESC))
SELECT symbol, bar_date,
    {", ".join(f"{rounded_quotient_sql(f'100 * (c - past_{p})', f'base_{p}', 2)} AS change_{p}" for p in "dwm")},
    {", ".join(f"{rounded_quotient_sql(f'100 * (c - past_{p})', f'past_{p}', 2)} AS return_{p}" for p in "dwm")}
FROM based"""

VOLUME_INDICATORS = f"""WITH {_BARS}, smoothed AS (
    SELECT *, {over("sum", "volume", "2", "symbol")} AS two_bars FROM priced)
SELECT symbol, bar_date, {rounded_quotient_sql("volume * c", "100000000000000", 2)} AS value_m,
    two_bars::DOUBLE / 2 AS volume_sma_s,
    ({over("sum", "two_bars", "20", "symbol")})::DOUBLE / 40 AS volume_sma_l,
    {over("max", "volume", "5", "symbol")} AS volume_break_h
FROM smoothed"""

MOVING_AVERAGES = f"""WITH {_PAIRS}, summed AS (
    SELECT *, {over("sum", "c", "sma_short")} AS short_sum,
        {over("sum", "c", "sma_long")} AS long_sum
    FROM pairs)
SELECT symbol, preset, bar_date,
    {rounded_quotient_sql("short_sum", "sma_short::HUGEINT * 100000000", 2)} AS sma_s,
    {rounded_quotient_sql("long_sum", "sma_long::HUGEINT * 100000000", 2)} AS sma_l
FROM summed"""

_CHANNELS = f"""{_PAIRS}, channels AS (
    SELECT *, {over("max", "h", "breakout_high")} AS top,
        {over("min", "l", "breakout_low")} AS bottom
    FROM pairs)"""

BREAKOUT_CHANNELS = f"""WITH {_CHANNELS}, halved AS (
    SELECT *, {divide_half_even_sql("top + bottom", "2000000")} * 1000000 AS middle FROM channels)
SELECT symbol, preset, bar_date, top::DOUBLE / 1e8 AS breakout_h,
    bottom::DOUBLE / 1e8 AS breakout_l, middle::DOUBLE / 1e8 AS breakout_m,
    (middle + top)::DOUBLE / 2e8 AS breakout_mh, (middle + bottom)::DOUBLE / 2e8 AS breakout_ml,
    {rounded_quotient_sql("100 * (c - bottom)", "c", 2)} AS room_down_pct,
    {rounded_quotient_sql("100 * (top - c)", "c", 2)} AS room_up_pct
FROM halved"""

CHANNEL_DRAWDOWN = f"""WITH {_CHANNELS}, falls AS (
    SELECT *, {rounded_quotient_sql("100 * (top - l)", "top", 1)} AS fall FROM channels)
SELECT symbol, preset, bar_date, (100 * (top - l))::DOUBLE / nullif(top, 0) AS drawdown,
    {over("max", "fall", "least(breakout_high, 30)")} AS nday_drawdown
FROM falls"""

RANGE_VOLATILITY = f"""WITH {_PAIRS}, ranges AS (
    SELECT *, {divide_half_even_sql("1000 * (h - l)", "h")} AS tenths FROM pairs
), peaks AS (SELECT *, {over("max", "tenths", "breakout_low")} AS widest FROM ranges
), summed AS (SELECT *, {over("sum", "widest", "breakout_high")} AS total FROM peaks)
SELECT symbol, preset, bar_date, (100 * (h - l))::DOUBLE / nullif(h, 0) AS range_pct,
    widest::DOUBLE / 10 AS nday_range,
    {rounded_quotient_sql("total", "breakout_high::HUGEINT * 10", 1)} AS atr_pct
FROM summed"""

CANDLE_SHAPES = f"""WITH {_BARS}, bodies AS (
    SELECT *, (o + c + abs(o - c)) // 2 AS top, (o + c - abs(o - c)) // 2 AS bottom FROM priced)
SELECT symbol, bar_date, (o - c)::DOUBLE / 1e8 AS body, top::DOUBLE / 1e8 AS body_top,
    bottom::DOUBLE / 1e8 AS body_bottom, (h - top)::DOUBLE / 1e8 AS upper_wick,
    (bottom - l)::DOUBLE / 1e8 AS lower_wick, o >= c AS candle_down, c >= o AS volume_bar_up
FROM bodies"""

_ZONES = f"""{HORIZON_CTE}, complete AS (
    SELECT *, nullif(max(volume) OVER (PARTITION BY symbol), 0) AS busiest FROM horizon
    QUALIFY open_price + high_price + low_price + close_price IS NOT NULL
), zones AS (
    SELECT *, 'resistance' AS kind, greatest(open_price, close_price) AS zone_low,
        high_price AS zone_high
    FROM complete
    UNION ALL SELECT *, 'support', low_price, least(open_price, close_price) FROM complete)"""

PRICE_ZONES = f"""WITH {_ZONES}
SELECT symbol, bar_date, kind, zone_low, zone_high, volume / busiest / 8 AS weight FROM zones"""

ZONE_DENSITY = f"""WITH {_ZONES}, weighted AS (
    FROM zones WHERE volume + busiest IS NOT NULL AND zone_low < zone_high
), cuts AS (
    SELECT symbol, kind, zone_low AS price_from FROM weighted
    UNION SELECT symbol, kind, zone_high FROM weighted
), stretches AS (
    SELECT *, lead(price_from) OVER (PARTITION BY symbol, kind ORDER BY price_from) AS price_to
    FROM cuts)
SELECT symbol, kind, price_from, price_to, count(*) AS zone_count,
    sum(volume)::DOUBLE / max(busiest) / 8 AS density
FROM stretches JOIN weighted USING (symbol, kind)
WHERE zone_low <= price_from AND price_to <= zone_high GROUP BY ALL"""

TREND_LINE = f"""WITH {HORIZON_CTE}, ends AS (
    SELECT symbol, first({to_units_sql("close_price")} ORDER BY bar_date)::DOUBLE AS a,
        last({to_units_sql("close_price")} ORDER BY bar_date)::DOUBLE AS z, min(day_no) AS first_day
    FROM horizon GROUP BY symbol)
SELECT symbol, bar_date, close_price,
    (a + (z - a) * (day_no - first_day) / greatest(100 - first_day, 1)) / 1e8 AS trend_price
FROM horizon JOIN ends USING (symbol)"""
