"""Spark SQL expression builders for decimal-exact price arithmetic using doubles for speed.

Signals compare rounded values, so a mean of exactly 2.675 must round to 2.68 regardless of
floating-point error. Prices are therefore converted to fixed-point *units* of 1e-8. A double
represents these integers exactly, their sums and differences are exact, and a single division is
correctly rounded, so ``rint`` of a quotient detects the same ties as decimal arithmetic. Prices
with more than eight decimal places, or too large to represent exactly, fall back to ordinary
floating-point precision.
"""

UNITS_PER_WHOLE = "1e8"
UNITS_PER_CENT = "1e6"


def to_units(price: str) -> str:
    """Convert a price to fixed-point units."""
    rounded_units = f"rint({price} * {UNITS_PER_WHOLE})"
    return f"IF({rounded_units} / {UNITS_PER_WHOLE} = {price}, {rounded_units}, {price} * {UNITS_PER_WHOLE})"


def from_units(units: str) -> str:
    """Convert fixed-point units to the double nearest their decimal value."""
    return f"(({units}) / {UNITS_PER_WHOLE})"


def exact_difference(high: str, low: str) -> str:
    """Subtract two prices, using slower decimal arithmetic beyond eight decimal places."""
    fixed_point_diff = from_units(f"{to_units(high)} - {to_units(low)}")
    is_exact = " AND ".join(
        f"rint({price} * {UNITS_PER_WHOLE}) / {UNITS_PER_WHOLE} = {price}"
        for price in (high, low)
    )
    decimal_diff = " - ".join(
        f"try_cast({price} AS decimal(37, 22))" for price in (high, low)
    )
    return f"IF({is_exact}, {fixed_point_diff}, coalesce(double({decimal_diff}), {fixed_point_diff}))"


def percent(dividend: str, divisor: str) -> str:
    """Return the quotient as an unrounded percentage, or null if ``divisor`` is 0."""
    return f"try_divide(({dividend}) * 1e2, {divisor})"


def scaled_ratio(dividend: str, divisor: str, places: int) -> str:
    """Return the quotient scaled by ``10 ** places`` and rounded half to even to an integer."""
    return f"rint(try_divide(({dividend}) * 1e{places}, {divisor}))"


def unscale(scaled: str, places: int) -> str:
    """Divide a scaled integer by ``10 ** places``. Adding 0 normalizes negative zero."""
    return f"(({scaled}) / 1e{places} + 0D)"


def rounded_ratio(dividend: str, divisor: str, places: int) -> str:
    """Return the quotient rounded half to even, or null if ``divisor`` is 0."""
    return unscale(scaled_ratio(dividend, divisor, places), places)


def rounded_percent(dividend: str, divisor: str, places: int = 2) -> str:
    """Return the quotient as a percentage rounded half to even, or null if ``divisor`` is 0."""
    return unscale(scaled_ratio(dividend, divisor, places + 2), places)


def mean_cents(total_units: str, count: str) -> str:
    """Return the mean of ``count`` prices in whole cents, rounded half to even."""
    return f"rint(({total_units}) / ({count} * {UNITS_PER_CENT}))"


def price_return(start_price: str, end_price: str) -> str:
    """Compute the unrounded percentage return between two prices; null if ``start_price`` is 0."""
    return percent(
        f"{to_units(end_price)} - {to_units(start_price)}", to_units(start_price)
    )


def round_with_tolerance(value: str) -> str:
    """Round half to even, allowing for accumulated floating-point error.

    A sum of quotients such as 1/3 + 1/6 can miss an exact tie by a few ULPs, so a value that
    matches a tie to about 14 digits is treated as a tie.
    """
    nearest_half = f"(rint({value} * 2) / 2)"
    return f"rint(IF(abs({value} - {nearest_half}) <= 4e-15 * (abs({value}) + 2e3), {nearest_half}, {value}))"
