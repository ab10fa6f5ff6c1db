"""Report and alert message templates, as Spark SQL expressions that reference columns by name."""

from barsieve.functions.exact import UNITS_PER_WHOLE, rounded_ratio, to_units


def format_plain_number(value: str, missing: str = "n/a") -> str:
    """Format a number without scientific notation or thousands separators."""
    return f"coalesce(format_number({value}, '0.################'), '{missing}')"


def _format_one_decimal(value: str) -> str:
    return f"coalesce(format_number({rounded_ratio(to_units(value), UNITS_PER_WHOLE, 1)}, '0.0'), 'n/a')"


DIGEST_MESSAGE = r"""concat(
    coalesce(date_text, 'No run yet'), ' preset ', preset,
    '\nEntry: ', array_join(entry_symbols, ' '),
    '\nExit: ', array_join(exit_symbols, ' '))"""

DETAIL_MESSAGE = rf"""concat(
    symbol, ' closed at ', {format_plain_number("close_price")},
    '\nChange over a month: ', {format_plain_number("change_m")},
    '%\nChannel: ', {format_plain_number("breakout_l")}, ' to ', {format_plain_number("breakout_h")},
    '\nDrawdown: ', {_format_one_decimal("nday_drawdown")}, '% lately, ', {_format_one_decimal("max_drawdown")},
    '% at worst\nShares traded: ', coalesce(string(volume), 'n/a'))"""

ALERT_MESSAGE = f"""CASE side
    WHEN 'buy' THEN concat(
        'buy ', symbol, ' at ', {format_plain_number("last_price")},
        ' with a stop at ', {format_plain_number("stop_price")}, ' (', {format_plain_number("stop_pct")}, '% lower)')
    WHEN 'sell' THEN concat('sell ', symbol, ' at ', {format_plain_number("last_price")})
    END"""
