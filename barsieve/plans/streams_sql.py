"""DuckDB SQL for the final tables of the `barsieve.plans.streams` queries."""

from barsieve.plans.inputs_sql import (
    CLASSIFIED_TICKS_CTE,
    POLLS_CTE,
    rounded_quotient_sql,
    to_units_sql,
)
from barsieve.plans.intraday_sql import CLASSIFY_TICKS

STREAM_CLASSIFIED_TICKS = CLASSIFY_TICKS

STREAM_ALERT_LATCH = f"""WITH {CLASSIFIED_TICKS_CTE}, fresh AS (
    FROM classified WHERE signal_label IS NOT NULL
    QUALIFY ts = max(ts) OVER (PARTITION BY symbol, preset ORDER BY seq)
), turns AS (
    SELECT *, CASE WHEN signal_label = 'Entry' THEN breakout_l END AS stop_price,
        {to_units_sql("last_price")} AS price, price - {to_units_sql("stop_price")} AS room
    FROM fresh QUALIFY signal_label
        <> lag(signal_label, 1, 'Exit') OVER (PARTITION BY symbol, preset ORDER BY seq))
SELECT seq, preset, symbol, ts,
    row_number() OVER (PARTITION BY symbol, preset ORDER BY seq) AS alert_no,
    CASE signal_label WHEN 'Entry' THEN 'buy' ELSE 'sell' END AS side, last_price, stop_price,
    {rounded_quotient_sql("100 * room", "price", 2)} AS stop_pct
FROM turns"""

STREAM_MINUTE_SNAPSHOTS = f"""WITH {CLASSIFIED_TICKS_CTE}
SELECT symbol, preset, date_trunc('minute', ts) AS minute_start,
    count(*) OVER (PARTITION BY symbol, preset, minute_start) AS tick_count,
    seq, ts, last_price, low_price, volume, signal_label
FROM classified QUALIFY row_number() OVER (
    PARTITION BY symbol, preset, minute_start ORDER BY ts DESC, seq DESC) = 1"""

SILENT_RECORDER = f"""WITH {CLASSIFIED_TICKS_CTE}
SELECT symbol, preset, count(*) AS tick_count, max(ts) AS last_ts,
    last(last_price ORDER BY ts, seq) AS last_price,
    coalesce(last(signal_label = 'Entry' ORDER BY ts, seq) FILTER (signal_label IS NOT NULL), false)
        AS buy_sent,
    NOT buy_sent AS sell_sent
FROM around_the_clock GROUP BY symbol, preset"""

STREAM_POLLING_SPELLS = f"""WITH {POLLS_CTE}, gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS gap FROM polls
), chained AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECONDS)
        OVER (PARTITION BY symbol ORDER BY ts, seq) AS spell
    FROM gaps)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS tick_count,
    count(*) FILTER (last_price = 0 OR last_price IS NULL) AS no_price_count
FROM chained GROUP BY symbol, spell"""
