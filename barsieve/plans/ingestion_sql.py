"""DuckDB reference SQL for the `barsieve.plans.ingestion` queries that read typed tables."""

from barsieve.plans.inputs_sql import (
    CURRENT_PRESETS_CTE,
    CURRENT_SUBSCRIBERS_CTE,
    HORIZON_CTE,
    DEDUPLICATED_BARS_CTE,
)

PRESET_SNAPSHOT = f"WITH {CURRENT_PRESETS_CTE} SELECT * FROM current_presets"

SUBSCRIBER_SNAPSHOT = (
    f"WITH {CURRENT_SUBSCRIBERS_CTE} SELECT * FROM current_subscribers"
)

FILTER_UNIVERSE = """
SELECT symbol, min(line_no) AS first_line, count(*) AS times_listed
FROM listings WHERE left(symbol, 1) BETWEEN 'A' AND 'Z' GROUP BY symbol"""

BAR_STORE_REFRESH = f"""WITH {DEDUPLICATED_BARS_CTE}
SELECT symbol, bar_date, bar_id, open_price, high_price, low_price, close_price, volume
FROM kept_bars"""

EXPORT_DAILY_FILES = f"""WITH {HORIZON_CTE}
SELECT symbol, bar_date, day_no, open_price, high_price, low_price, close_price,
    close_price AS adj_close, volume
FROM horizon"""

BAR_QUALITY_AUDIT = f"""WITH {DEDUPLICATED_BARS_CTE}, loaded AS (
    SELECT symbol, count(*) AS raw_rows, count(*) - count(bar_date) AS undated,
        count(DISTINCT bar_date) AS kept, min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM bars GROUP BY symbol
), market AS (SELECT DISTINCT bar_date FROM kept_bars)
SELECT symbol, raw_rows, undated, raw_rows - undated - kept AS superseded, kept,
    (SELECT count(*) FROM kept_bars k WHERE k.symbol = loaded.symbol
        AND open_price + high_price + low_price + close_price + volume IS NULL) AS incomplete,
    (SELECT count(*) FROM kept_bars k WHERE k.symbol = loaded.symbol
        AND (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
            OR high_price < low_price)) AS implausible,
    (SELECT count(*) FROM market WHERE bar_date BETWEEN first_date AND last_date) - kept
        AS missing_days,
    kept >= 21 AS scannable
FROM loaded"""

LATEST_BARS = f"""WITH {DEDUPLICATED_BARS_CTE}
SELECT symbol, bar_date, open_price, high_price, low_price, close_price, volume,
    dense_rank() OVER (ORDER BY bar_date DESC) - 1 AS days_behind
FROM kept_bars QUALIFY bar_date = max(bar_date) OVER (PARTITION BY symbol)"""
