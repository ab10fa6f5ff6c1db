"""DuckDB SQL for the `barsieve.plans.reporting` queries."""

from barsieve.plans.inputs_sql import (
    CURRENT_PRESETS_CTE,
    CURRENT_SUBSCRIBERS_CTE,
    RANKED_RUNS_CTE,
)

_AUDIENCE = f"""{RANKED_RUNS_CTE}, {CURRENT_PRESETS_CTE}, {CURRENT_SUBSCRIBERS_CTE}, recipients AS (
    FROM current_subscribers
    WHERE active AND preset IN (SELECT preset FROM current_presets WHERE usable)
), signals AS (FROM ranked WHERE is_latest AND signal_label IN ('Entry', 'Exit'))"""

SIGNAL_DIGEST = f"""WITH {_AUDIENCE}, lists AS (
    SELECT preset, (SELECT max(rec_date) FROM runs) AS day,
        coalesce(list(symbol ORDER BY run_rank) FILTER (signal_label = 'Entry'), []) AS entries,
        coalesce(list(symbol ORDER BY run_rank) FILTER (signal_label = 'Exit'), []) AS exits
    FROM current_presets LEFT JOIN signals USING (preset) WHERE usable GROUP BY preset)
SELECT preset, day AS rec_date, strftime(day, '%d/%m/%Y') AS date_text,
    entries AS entry_symbols, exits AS exit_symbols,
    concat(coalesce(date_text, 'No run yet'), ' preset ', preset,
        chr(10), 'Entry: ', array_to_string(entries, ' '),
        chr(10), 'Exit: ', array_to_string(exits, ' ')) AS message
FROM lists"""

ROUTE_REPORTS = f"""WITH {_AUDIENCE}
SELECT subscriber_id, symbol, preset, rec_date, signal_label, run_rank,
    CASE WHEN wants_message AND wants_image THEN 'image' WHEN wants_message THEN 'text'
        ELSE 'none' END AS channel,
    destination
FROM recipients JOIN signals USING (preset)"""

TOP_PICKS = f"""WITH {_AUDIENCE}, picks AS (
    SELECT *, (row_number() OVER (PARTITION BY subscriber_id, signal_label
        ORDER BY change_d NULLS LAST, change_w NULLS LAST, nday_drawdown NULLS LAST,
            volume DESC NULLS LAST, symbol))::INT AS side_rank
    FROM recipients JOIN signals USING (preset)
    QUALIFY side_rank <= send_limit // 2 + (send_limit % 4 = 3)::INT)
SELECT subscriber_id,
    (row_number() OVER (PARTITION BY subscriber_id ORDER BY signal_label DESC, side_rank))::INT
        AS pick_no,
    preset, signal_label, side_rank, symbol, close_price, change_d, change_w, nday_drawdown, volume
FROM picks"""

STAMP_LAST_SENT = f"""WITH {_AUDIENCE}, marked AS (
    SELECT *, (SELECT max(rec_date) + TIME '20:00' FROM runs) AS sent_at,
        row_no = min(row_no) OVER (PARTITION BY subscriber_id)
            AND subscriber_id IN (SELECT subscriber_id FROM recipients) AS reported
    FROM subscribers)
SELECT row_no, subscriber_id, preset, active,
    CASE WHEN reported AND sent_at IS NOT NULL THEN sent_at ELSE last_sent END AS last_sent,
    coalesce(reported AND sent_at IS NOT NULL, false) AS stamped
FROM marked"""
