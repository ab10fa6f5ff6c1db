"""DuckDB SQL that states what queries return; the tests compare the two.

Each ``*_sql`` module stands beside the queries it describes. This one has the common table
expressions and the whole-number arithmetic that they share.
"""


def to_units_sql(price: str) -> str:
    """A price as a 128-bit whole number of 1e-8."""
    return f"({price}::VARCHAR::DECIMAL(28, 8) * 100000000)::HUGEINT"


def divide_half_even_sql(dividend: str, divisor: str) -> str:
    """The quotient of two whole numbers, rounded half to even; null when the divisor is 0."""
    a = f"abs({dividend})"
    b = f"nullif(abs({divisor}), 0)"
    rounds_up = f"2 * ({a} % {b}) + {a} // {b} % 2 > {b}"
    return f"sign({dividend}) * sign({divisor}) * ({a} // {b} + ({rounds_up})::INT)"


def rounded_quotient_sql(dividend: str, divisor: str, places: int) -> str:
    """The quotient of two whole numbers as a double with so many places."""
    return f"({divide_half_even_sql(f'({dividend}) * {10**places}', divisor)})::DOUBLE / {10**places}"


def over(function: str, value: str, length: str, keys: str = "symbol, preset") -> str:
    """An aggregate over the last ``length`` bars, null unless all have a value."""
    frame = f"OVER (PARTITION BY {keys} ORDER BY bar_date ROWS {length} - 1 PRECEDING)"
    return f"CASE WHEN count({value}) {frame} = {length} THEN {function}({value}) {frame} END"


def _parse_flag_sql(name: str) -> str:
    return (
        f"coalesce(lower(trim({name}, ' ')) IN ('1', 'true', 'yes'), false) AS {name}"
    )


DEDUPLICATED_BARS_CTE = """kept_bars AS (
    SELECT * FROM bars WHERE bar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY bar_id DESC) = 1)"""

HORIZON_CTE = f"""{DEDUPLICATED_BARS_CTE}, horizon AS (
    SELECT *, (101 - row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC))::INT AS day_no
    FROM kept_bars QUALIFY day_no >= 0)"""

CURRENT_PRESETS_CTE = """current_presets AS (
    SELECT * EXCLUDE (row_no), coalesce(
        min_value IS NOT NULL AND price_min IS NOT NULL AND price_max IS NOT NULL
        AND sma_short >= 1 AND sma_long >= 1 AND breakout_high >= 1 AND breakout_low >= 1
        AND sto_fast >= 1 AND sto_slow >= 1, false) AS usable
    FROM presets WHERE preset <> '' QUALIFY row_no = max(row_no) OVER (PARTITION BY preset))"""

CURRENT_SUBSCRIBERS_CTE = f"""current_subscribers AS (
    SELECT subscriber_id, description, preset, destination, send_limit, {_parse_flag_sql("active")},
        {_parse_flag_sql("realtime")}, {_parse_flag_sql("wants_message")}, {_parse_flag_sql("wants_image")}, last_sent
    FROM subscribers WHERE subscriber_id <> ''
    QUALIFY row_no = max(row_no) OVER (PARTITION BY subscriber_id))"""

RANKED_RUNS_CTE = """runs AS (
    SELECT * FROM signal_log WHERE origin = 'local'
    QUALIFY row_no = max(row_no) OVER (PARTITION BY rec_date, symbol, preset)
), ranked AS (
    SELECT *, rec_date = max(rec_date) OVER () AS is_latest, row_number() OVER (
        PARTITION BY rec_date ORDER BY signal_label NULLS LAST, preset, value_m DESC NULLS LAST,
        gl_ratio DESC NULLS LAST, buy_score DESC NULLS LAST, symbol) AS run_rank
    FROM runs)"""

MERGED_COPIES_CTE = """merged AS (
    SELECT * FROM signal_log QUALIFY row_number() OVER (
        PARTITION BY bar_date, symbol, preset, close_price
        ORDER BY origin = 'shared' DESC, row_no DESC) = 1)"""

WATCHLIST_CTE = f"""{MERGED_COPIES_CTE}, spans AS (
    SELECT rec_date, rec_date + 1 AS valid_from, lead(rec_date) OVER (ORDER BY rec_date) AS valid_to
    FROM merged GROUP BY rec_date
), watched AS (
    SELECT rec_date, symbol, preset, breakout_h, breakout_l, breakout_mh, breakout_ml,
        valid_from, valid_to, valid_to IS NULL AS is_latest
    FROM merged JOIN spans USING (rec_date) WHERE signal_label = 'Entry'
    QUALIFY row_number() OVER (
        PARTITION BY rec_date, symbol, preset ORDER BY origin = 'shared' DESC, row_no DESC) = 1)"""

POLLS_CTE = """polls AS (
    SELECT DISTINCT *, CASE
        WHEN isodow(ts) > 5 THEN NULL
        WHEN strftime(ts, '%H%M') BETWEEN '0945' AND '1245' THEN 'morning'
        WHEN strftime(ts, '%H%M') BETWEEN '1415' AND '1715' THEN 'afternoon'
        END AS session_name
    FROM ticks)"""

CLASSIFIED_TICKS_CTE = f"""{WATCHLIST_CTE}, {POLLS_CTE}, around_the_clock AS (
    SELECT polls.*, watched.* EXCLUDE (symbol), CASE WHEN last_price <> 0 THEN CASE
        WHEN breakout_l < last_price AND last_price < breakout_ml THEN 'Entry'
        WHEN last_price < breakout_l THEN 'Exit'
        WHEN low_price < breakout_l AND breakout_l < last_price THEN 'Entry'
        WHEN breakout_mh < last_price THEN 'Entry' END END AS signal_label
    FROM polls JOIN watched ON polls.symbol = watched.symbol
        AND ts::DATE BETWEEN valid_from AND coalesce(valid_to, 'infinity')
), classified AS (SELECT * FROM around_the_clock WHERE session_name IS NOT NULL)"""
