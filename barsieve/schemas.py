"""Explicit schemas as DDL strings. Readers never use schema inference."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
LEVEL_COLUMNS = ("breakout_h", "breakout_l", "breakout_mh", "breakout_ml")
PAIR_KEY = ("symbol", "preset")

QUOTE_SCHEMA = """last_price double, price_change double, change_pct double, prior_close double,
    open_price double, high_price double, low_price double, volume bigint, traded_value double"""

OHLCV_SCHEMA = """open_price double, high_price double, low_price double, close_price double,
    volume bigint"""

SIGNAL_SCHEMA = """rec_date date, bar_date date, symbol string, preset string, signal_label string,
    buy_score int, close_price double, volume bigint, value_m double, change_d double,
    change_w double, change_m double, gl_ratio double, breakout_h double, breakout_l double,
    breakout_mh double, breakout_ml double, nday_drawdown double, max_drawdown double"""

PRESET_RECORD_SCHEMA = """description string, min_value double, price_min double, price_max double,
    sma_short int, sma_long int, breakout_high int, breakout_low int, sto_fast int, sto_slow int"""

SUBSCRIBER_RECORD_SCHEMA = """description string, preset string, destination string, send_limit int,
    active boolean, realtime boolean, wants_message boolean, wants_image boolean,
    last_sent timestamp_ntz"""

PROFILE_RECORD_SCHEMA = """company string, market string, industry string, sector string, pe string,
    dividend string, pbv string, market_cap string, par string, authorized_capital string,
    paid_up_capital string"""

BAR_STORE_SCHEMA = f"symbol string, bar_date date, bar_id bigint, {OHLCV_SCHEMA}"

_PAGE_SCHEMA = "page_id bigint, symbol string, fetched_at timestamp_ntz, html string"

INPUT_SCHEMAS = {
    "bars": f"bar_id bigint, symbol string, bar_date date, {OHLCV_SCHEMA}",
    "ticks": f"seq bigint, symbol string, ts timestamp_ntz, {QUOTE_SCHEMA}",
    "signal_log": f"row_no bigint, origin string, {SIGNAL_SCHEMA}",
    "tick_log": f"""row_no bigint, symbol string, ts timestamp_ntz, {QUOTE_SCHEMA}, preset string,
        breakout_h double, breakout_l double, breakout_mh double, breakout_ml double,
        signal_label string, buy_sent boolean, sell_sent boolean""",
    "bar_files": "file_path string, body string",
    "history_pages": _PAGE_SCHEMA,
    "quote_pages": _PAGE_SCHEMA,
    "profile_pages": _PAGE_SCHEMA,
    "index_pages": "page_id bigint, fetched_at timestamp_ntz, html string",
    "listings": "line_no bigint, symbol string",
    "presets": f"row_no bigint, preset string, {PRESET_RECORD_SCHEMA}",
    "subscribers": """row_no bigint, subscriber_id string, description string, preset string,
        destination string, send_limit int, active string, realtime string,
        wants_message string, wants_image string, last_sent timestamp_ntz""",
}


def names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return [field.split()[0] for field in schema.split(",")]


def select_fields(schema: str, columns: list[str]) -> str:
    """Return the DDL for ``columns`` from a flat ``schema``, in the order given."""
    fields_by_name = dict(zip(names(schema), schema.split(","), strict=True))
    return ", ".join(fields_by_name[name].strip() for name in columns)
