"""Spark SQL expression builders that parse manually entered and scraped cells into typed values.

Unparseable cells become null instead of raising an error, regardless of ANSI mode.
"""

_DECIMAL_PATTERN = r"\A(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\z"
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/(?!0000)([0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return rf"regexp_replace({text}, r'(?U)\A\s+|(?<!\s)\s++\z', '')"


def _scale_decimal_text(text: str, zeros: int) -> str:
    """Scale a decimal string by ``10 ** zeros``, appending an exponent to avoid precision loss."""
    return f"concat(regexp_extract({text}, r'{_DECIMAL_PATTERN}'), 'E{zeros}')"


def number(text: str, zeros: int = 0) -> str:
    """Parse a plain decimal as a double scaled by ``10 ** zeros``; any other text yields null."""
    return f"try_cast({_scale_decimal_text(text, zeros)} AS double)"


def whole_number(text: str, zeros: int = 0, kind: str = "bigint") -> str:
    """Parse like `number`, then round half to even to an integer of SQL type ``kind``."""
    return f"try_cast(bround(try_cast({_scale_decimal_text(text, zeros)} AS decimal(38, 18))) AS {kind})"


def parse_day_first_date(text: str) -> str:
    """Parse a dd/MM/yyyy date; invalid dates yield null."""
    matched_text = f"regexp_extract({text}, r'{_DAY_FIRST_DATE_PATTERN}', 0)"
    return f"try_cast(regexp_replace({matched_text}, r'{_DAY_FIRST_DATE_PATTERN}', '$3-$2-$1') AS date)"


def iso_date(text: str) -> str:
    """Parse a yyyy-MM-dd date; invalid dates yield null."""
    return f"try_cast(regexp_extract({text}, r'{_ISO_DATE_PATTERN}', 0) AS date)"


def parse_boolean(text: str) -> str:
    """Parse 1, true or yes as true, ignoring case and padding; null and other values are false."""
    return rf"coalesce({text} RLIKE r'(?i)\A *(1|true|yes) *\z', false)"


def parse_company_name(title: str) -> str:
    """Extract the name from a ``SYMBOL : NAME`` title and convert it to sentence case."""
    name = trim_whitespace(rf"replace(substring_index({title}, ':', -1), '\n')")
    return f"concat(upper(substr({name}, 1, 1)), lower(substr({name}, 2)))"
