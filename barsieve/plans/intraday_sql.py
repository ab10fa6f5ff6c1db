"""DuckDB SQL for the `barsieve.plans.intraday` queries that do not parse HTML."""

from barsieve.plans.inputs_sql import (
    CLASSIFIED_TICKS_CTE,
    DEDUPLICATED_BARS_CTE,
    POLLS_CTE,
    WATCHLIST_CTE,
    to_units_sql,
)

_LOGGED = """logged AS (
    SELECT symbol, preset, count(*) AS logged_rows, max(ts) AS last_logged_at,
        last(buy_sent ORDER BY row_no) FILTER (buy_sent IS NOT NULL) AS bought,
        last(sell_sent ORDER BY row_no) FILTER (sell_sent IS NOT NULL) AS sold
    FROM tick_log GROUP BY symbol, preset)"""

WATCHLISTS = f"WITH {WATCHLIST_CTE} SELECT * FROM watched"

SESSION_TICKS = f"""WITH {POLLS_CTE}
SELECT seq, symbol, ts, session_name, ts::DATE AS trade_date, hour(ts)::INT AS tick_hour,
    minute(ts)::INT AS tick_minute, strftime(ts, '%H:%M:%S') AS time_text,
    strftime(ts, '%d/%m/%Y') AS date_text, last_price
FROM polls WHERE session_name IS NOT NULL"""

CLASSIFY_TICKS = f"""WITH {CLASSIFIED_TICKS_CTE}
SELECT seq, preset, symbol, ts, rec_date, last_price, low_price, breakout_h, breakout_l,
    breakout_mh, breakout_ml, signal_label
FROM classified"""

ALERT_ROUND_TRIPS = f"""WITH {CLASSIFIED_TICKS_CTE}, stances AS (
    SELECT *, last_value(signal_label IGNORE NULLS) OVER w = 'Entry' AS is_long,
        coalesce(lag(signal_label IGNORE NULLS) OVER w = 'Entry', false) AS was_long
    FROM classified WHERE last_price <> 0 WINDOW w AS (PARTITION BY symbol, preset ORDER BY ts, seq)
), held AS (
    SELECT *, count_if(NOT was_long) OVER (PARTITION BY symbol, preset ORDER BY ts, seq) AS trip
    FROM stances WHERE is_long OR was_long
), trips AS (
    SELECT first(seq ORDER BY ts, seq) AS buy_seq, preset, symbol, min(ts) AS buy_ts,
        max(ts) FILTER (NOT is_long) AS sell_ts, first(last_price ORDER BY ts, seq) AS buy_price,
        max(last_price) FILTER (NOT is_long) AS sell_price, count(*) AS tick_count,
        max(last_price) AS best_price, min(last_price) AS worst_price,
        last(last_price ORDER BY ts, seq) AS valued_at
    FROM held GROUP BY symbol, preset, trip)
SELECT * EXCLUDE (valued_at),
    (100 * ({to_units_sql("valued_at")} - {to_units_sql("buy_price")}))::DOUBLE / {to_units_sql("buy_price")}
        AS return_pct
FROM trips"""

PRIOR_ALERT_STATE = f"""WITH {WATCHLIST_CTE}, {_LOGGED}
SELECT symbol, preset, coalesce(bought, false) AS buy_sent, coalesce(sold, true) AS sell_sent,
    coalesce(logged_rows, 0) AS logged_rows, last_logged_at
FROM watched LEFT JOIN logged USING (symbol, preset) WHERE is_latest"""

BACKFILL_FLAGS = f"""WITH {_LOGGED}
SELECT row_no, symbol, preset, ts, last_price, bought AS buy_sent, sold AS sell_sent
FROM tick_log JOIN logged USING (symbol, preset)"""

MERGE_TICK_LOG = f"""WITH {CLASSIFIED_TICKS_CTE}, {_LOGGED}, labels AS (
    SELECT symbol, preset, last(signal_label = 'Entry' ORDER BY ts, seq) AS is_long
    FROM classified WHERE signal_label IS NOT NULL GROUP BY symbol, preset
), candidates AS (SELECT *, ts AS new_ts FROM classified UNION ALL BY NAME SELECT * FROM tick_log)
SELECT symbol, preset, date_trunc('minute', ts) AS minute_start, ts, last_price, low_price, volume,
    breakout_h, breakout_l, breakout_mh, breakout_ml, signal_label,
    coalesce(is_long, bought, false) AS buy_sent, coalesce(NOT is_long, sold, true) AS sell_sent
FROM candidates LEFT JOIN labels USING (symbol, preset) LEFT JOIN logged USING (symbol, preset)
QUALIFY row_number() OVER (PARTITION BY symbol, preset, minute_start
    ORDER BY new_ts DESC NULLS LAST, seq DESC, row_no DESC) = 1"""

# Reading the published copy must return the same rows as the tick log.
TICK_LOG_PUBLISH = MERGE_TICK_LOG

DAILY_BARS_FROM_TICKS = f"""WITH {POLLS_CTE}, {DEDUPLICATED_BARS_CTE}, days AS (
    SELECT symbol, ts::DATE AS trade_date, count(*) AS tick_count,
        first(last_price ORDER BY ts, seq) AS open_price, max(last_price) AS high_price,
        min(last_price) AS low_price, last(last_price ORDER BY ts, seq) AS close_price,
        max(volume) AS volume
    FROM polls WHERE session_name IS NOT NULL AND last_price > 0 GROUP BY symbol, trade_date)
SELECT days.*, kept_bars.close_price AS loaded_close
FROM days LEFT JOIN kept_bars ON days.symbol = kept_bars.symbol AND trade_date = bar_date"""
