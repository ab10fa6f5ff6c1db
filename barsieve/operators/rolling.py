"""Rolling sums, minimums and maximums over each symbol's bars, shared between presets.

Spark re-aggregates a sliding frame for every row, so a frame of n bars costs O(n) per bar. This
module instead builds 5-bar blocks from lags, 25-bar blocks from 5-bar blocks, and so on. Each
window then needs only a few lags, and windows of different lengths reuse the same blocks.

Missing values are represented as NaN, which propagates through sums and sorts above every other
number in Spark. A window that contains a gap or starts before the first bar therefore evaluates
to NaN without a separate count.

Window lengths are in bars, not days. Bars must be unique per symbol and date, which bounds each
symbol's partition by the number of dates regardless of skew in the raw loads.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cache
from itertools import groupby
from math import inf
from operator import attrgetter

from pyspark.sql import DataFrame

from barsieve.functions.select import SYMBOL_WINDOW, CUMULATIVE_FRAME, UNBOUNDED_FRAME

_MISSING_VALUE = "double('nan')"
_IDENTITY_VALUES = {"sum": "0D", "count": "0D", "max": "double('-inf')"}
_BLOCK_SIZE = 5


@dataclass(frozen=True, eq=False)
class Series:
    """A numeric column with one value per bar. Series with the same name are computed once.

    ``reach`` is the number of bars, including the current one, required to produce a value.
    ``step`` is its position in the evaluation order: (window passes, projections since the last
    pass). ``looks_back`` is the number of preceding bars it reads from its inputs.
    """

    name: str
    sql: str
    inputs: tuple["Series", ...]
    reach: int
    step: tuple[int, int]
    looks_back: float = 0

    def __str__(self) -> str:
        return self.name


def derive_series(name: str, sql: str, *inputs: Series) -> Series:
    """Define a series computed row by row from the bar's columns and the ``inputs`` series."""
    return _projection_series(name, f"coalesce({sql}, {_MISSING_VALUE})", *inputs)


def _projection_series(name: str, sql: str, *inputs: Series) -> Series:
    window_passes, projections = max((series.step for series in inputs), default=(0, 0))
    min_bars = max((series.reach for series in inputs), default=1)
    return Series(name, sql, inputs, min_bars, (window_passes, projections + 1))


def _window_series(
    name: str, function_sql: str, series: Series, frame: str = "", looks_back: float = 0
) -> Series:
    sql = f"{function_sql} OVER ({SYMBOL_WINDOW} {frame})"
    min_bars = series.reach if looks_back == inf else series.reach + looks_back
    return Series(name, sql, (series,), min_bars, (series.step[0] + 1, 0), looks_back)


def lag(series: Series, offset: int, default: str = _MISSING_VALUE) -> Series:
    """Return the value ``offset`` bars earlier."""
    if offset == 0:
        return series
    function_sql = f"lag({series}, {offset}, {default})"
    return _window_series(
        f"{series}_lag{offset}", function_sql, series, looks_back=offset
    )


def lead(series: Series, offset: int) -> Series:
    """Return the value ``offset`` bars later."""
    return _window_series(
        f"{series}_lead{offset}", f"lead({series}, {offset}, {_MISSING_VALUE})", series
    )


def cumulative_agg(function: str, series: Series) -> Series:
    """Aggregate the symbol's values up to the current bar, treating NaN as null."""
    function_sql = f"{function}(nanvl({series}, NULL))"
    return _window_series(
        f"{series}_{function}_so_far", function_sql, series, CUMULATIVE_FRAME, inf
    )


def partition_agg(function: str, series: Series) -> Series:
    """Aggregate all of the symbol's values, treating NaN as null."""
    function_sql = f"{function}(nanvl({series}, NULL))"
    return _window_series(
        f"{series}_{function}_overall", function_sql, series, UNBOUNDED_FRAME, inf
    )


def rolling(function: str, series: Series, length: int) -> Series:
    """Return the ``sum``, ``max`` or ``min`` of the last ``length`` values; NaN if any is missing."""
    if function != "min":
        return _rolling_agg_by_blocks(function, series, length, _MISSING_VALUE)
    negated = _projection_series(f"{series}_negated", f"-{series}", series)
    rolling_max = _rolling_agg_by_blocks("max", negated, length, _MISSING_VALUE)
    return _projection_series(f"{series}_min{length}", f"-{rolling_max}", rolling_max)


def rolling_agg(function: str, series: Series, length: int) -> Series:
    """Return the ``sum``, ``count`` or ``max`` of the last ``length`` values, skipping NaN."""
    identity = _IDENTITY_VALUES[function]
    term_sql = (
        f"IF(isnan({series}), {identity}, {'1D' if function == 'count' else series})"
    )
    terms = derive_series(f"{series}_to_{function}", term_sql, series)
    if function != "max":
        return replace(
            _rolling_agg_by_blocks("sum", terms, length, identity), reach=series.reach
        )
    rolling_max = _rolling_agg_by_blocks("max", terms, length, identity)
    max_or_nan = derive_series(
        f"{rolling_max}_found",
        f"IF({rolling_max} > {identity}, {rolling_max}, NULL)",
        rolling_max,
    )
    return replace(max_or_nan, reach=series.reach)


def newest(function: str, series: Series, length: int) -> Series:
    """Return the `rolling` ``sum`` or ``max`` at the symbol's latest bar, repeated on every bar.

    Uses a single aggregate instead of lags, for callers that keep only the latest bar.
    """
    row_number, row_count = _row_number_and_count()
    term_sql = f"IF({row_count} - {row_number} >= {length}, {_IDENTITY_VALUES[function]}, {series})"
    name = f"{series}_newest_{function}{length}"
    terms = _projection_series(
        name,
        f"IF({row_count} < {length}, {_MISSING_VALUE}, {term_sql})",
        series,
        row_number,
        row_count,
    )
    return _window_series(
        f"{name}_overall", f"{function}({terms})", terms, UNBOUNDED_FRAME, length - 1
    )


def _row_number_and_count() -> tuple[Series, Series]:
    one = _projection_series("one", "1D")
    return cumulative_agg("count", one), partition_agg("count", one)


def _rolling_agg_by_blocks(
    function: str, series: Series, length: int, default: str
) -> Series:
    @cache
    def aggregate_window(window_size: int) -> Series:
        if window_size == 1:
            return series
        block_size = 1
        while block_size * _BLOCK_SIZE < window_size:
            block_size *= _BLOCK_SIZE
        blocks = [
            lag(
                aggregate_window(min(block_size, window_size - offset)), offset, default
            )
            for offset in range(0, window_size, block_size)
        ]
        names = [block.name for block in blocks]
        sql = (
            " + ".join(names) if function == "sum" else f"greatest({', '.join(names)})"
        )
        return _projection_series(f"{series}_{function}{window_size}", sql, *blocks)

    return aggregate_window(length)


def collect_dependencies(targets: Iterable[Series]) -> dict[str, Series]:
    """Return ``targets`` and their transitive dependencies, keyed by name."""
    series_by_name, pending = {}, list(targets)
    while pending:
        series = pending.pop()
        if series.name not in series_by_name:
            series_by_name[series.name] = series
            pending.extend(series.inputs)
    return series_by_name


def _compute_lookbacks(ordered_series: list[Series]) -> dict[str, float]:
    """Return how many trailing bars each series reads when only the latest bar is output."""
    required_bars, lookbacks = {}, {}
    for series in reversed(ordered_series):
        lookbacks[series.name] = required_bars.get(series.name, 1) + series.looks_back
        for dependency in series.inputs:
            required_bars[dependency.name] = max(
                required_bars.get(dependency.name, 1), lookbacks[series.name]
            )
    return lookbacks


def with_series(
    bars: DataFrame, targets: list[Series], newest_only: bool = False
) -> DataFrame:
    """Add the ``targets`` series as columns. All window passes share one shuffle and one sort.

    With ``newest_only``, the values are valid only for each symbol's latest bar, and older bars are
    dropped as soon as no later pass reads them.
    """
    row_number, row_count = _row_number_and_count()
    targets = [*targets, row_number, row_count] if newest_only else targets
    ordered_series = sorted(
        collect_dependencies(targets).values(), key=attrgetter("step", "name")
    )
    output_columns = {*bars.columns, *(series.name for series in targets)}
    columns, lookbacks = bars.columns, _compute_lookbacks(ordered_series)
    for step, group in groupby(ordered_series, attrgetter("step")):
        step_series, remaining_series = list(group), [
            series for series in ordered_series if series.step > step
        ]
        downstream_inputs = {
            dependency.name
            for series in remaining_series
            for dependency in series.inputs
        }
        columns = [
            name
            for name in columns
            if name in output_columns or name in downstream_inputs
        ]
        bars = bars.selectExpr(
            *columns, *(f"{series.sql} AS {series}" for series in step_series)
        )
        columns += [series.name for series in step_series]
        max_lookback = max(
            (lookbacks[series.name] for series in remaining_series), default=1
        )
        if newest_only and step[1] == 0 and max_lookback < inf:
            bars = bars.filter(f"{row_count} - {row_number} < {max_lookback}")
    return bars
